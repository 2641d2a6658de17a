"""lakestar: turn raw border-arrival records and untidy lookup files into a
checked star schema with Spark, and answer analytical questions over it.

The package is organised by layer:

* ``lakestar.functions``  column expressions (date decoding, code conversion, text repair)
* ``lakestar.sources``    readers: raw tables, positional CSV lookups, lookup-line repair, landing
* ``lakestar.operators``  DataFrame -> DataFrame steps: filling, typing, star extraction,
                          joins, aggregates, sketches and data-quality checks
* ``lakestar.plans``      whole jobs of ``(spark, data_dir)``: reports, ETL, sinks, warehouse loads
* ``lakestar.streaming``  Structured Streaming ingest and running counts

Every step is built from Spark's DataFrame API so that Catalyst can prune
columns, push filters to Parquet and plan partial aggregation; nothing is
collected to the driver.
"""

__version__ = "0.1.0"
