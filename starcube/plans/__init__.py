"""Jobs: the warehouse build and the reports, each a function of a session and
the folder holding the input tables."""
