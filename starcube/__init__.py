"""starcube: a Spark-native station-measurement warehouse published as linked data.

Raw lake metadata and a validity-dated station registry are cleaned, matched,
keyed and loaded into a star schema; the star is rolled up along the cube's
hierarchies and exported as RDF triples.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

from starcube.session import configure, local_session, shared_dir

__all__ = ["configure", "local_session", "shared_dir"]
