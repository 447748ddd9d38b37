"""skyfold: cloud cost and operations analytics on Apache Spark.

The package turns raw billing exports, stored objects, inventory snapshots and
operational event streams into report tables. Every job is a composition of
DataFrame operations, so Catalyst plans it and it scales with the cluster.

Layout:

- ``sources``: table readers with declared schemas and ingest of saved API pages.
- ``functions``: column expressions (dates, money labels, paths, addresses, names).
- ``operators``: DataFrame-to-DataFrame building blocks (aggregates, folds,
  windows, lookups, rules, document extraction).
- ``sinks``: partitioned, idempotent report writers.
- ``streaming``: Structured Streaming jobs (message relay, health, live costs).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
