"""Write tables into parts, one folder for each value of some columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Parts that one task writes at the same time; only rows of further parts are sorted first.
OPEN_PARTS = 32
OPEN_PARTS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Every open part holds a row group in memory, so these are kept small.
PART_OPTIONS = {"parquet.block.size": str(16 << 20)}


@contextmanager
def parts_kept_open(spark: SparkSession) -> Iterator[None]:
    """Within this, tasks keep a file open for each part instead of sorting, and spilling, all their rows."""
    before = spark.conf.get(OPEN_PARTS_SETTING)
    spark.conf.set(OPEN_PARTS_SETTING, str(OPEN_PARTS))
    try:
        yield
    finally:
        spark.conf.set(OPEN_PARTS_SETTING, before)


def replace_parts(rows: DataFrame, store: str, *columns: str) -> None:
    """Replace the parts of ``store`` that ``rows`` belong to, and no others."""
    with parts_kept_open(rows.sparkSession):
        (
            rows.write.mode("overwrite")
            .options(**PART_OPTIONS)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*columns)
            .parquet(store)
        )
