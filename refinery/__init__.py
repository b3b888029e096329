"""refinery: customer-record cleansing, quarantine and table snapshots on Spark.

The package is organised by layer:

- ``functions``  column expressions (trimming, e-mail and phone rules, date parsing, city names)
- ``operators``  DataFrame-to-DataFrame building blocks (staging, validation, routing, reports,
  snapshots, run-state folding, identity clustering)
- ``sources``    table locations, fixed schemas, committed-version layers and landing files
- ``plans``      whole jobs and named queries over a dataset root (``fn(spark, root)``)
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
