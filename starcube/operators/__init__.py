"""DataFrame operators of the warehouse: cleaning, matching, dimensions,
labels, the fact, the cube, quality reports and RDF triples."""
