"""Change-data-capture decoding, table keeping and stream enrichment on Apache Spark.

`changeflow.jobs` holds one ready-to-run function per job; the subpackages hold
the sources, column functions, operators, plans, sinks and streaming jobs they
are built from.
"""
