"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.workspace import new_run_dir

# Largest side, in bytes of its values, that a join copies to every executor.
BROADCAST_BYTES = 32 << 20
# Whether Spark removes the shuffle files of a query when it ends, and not only after the driver's next clean-up.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows that Spark hands to a Python function at once, and how many of them if they are whole texts.
BATCH_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"


def save(df: DataFrame, label: str, texts: bool = False) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that outlive a lost executor, and read only
    the columns they use.  Nothing needs the shuffle files behind the table then, so they go.
    With ``texts``, Python functions behind the table get few rows at a time, as each may be long.
    """
    path = new_run_dir(df.sparkSession, label)
    conf = df.sparkSession.conf
    wanted = {FREE_SHUFFLES: "true"} | ({BATCH_ROWS: TEXT_ROWS} if texts else {})
    before = {name: conf.get(name) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, width: Column | int) -> DataFrame:
    """``df``, marked for broadcast only if its rows (``width`` bytes each) are few enough.

    Beyond BROADCAST_BYTES the frame is returned as it is, and a join with it shuffles.
    """
    width = F.lit(width) if isinstance(width, int) else width
    total = df.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
