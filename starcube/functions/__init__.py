"""Column-level building blocks: parsers, key rendering and RDF terms."""
