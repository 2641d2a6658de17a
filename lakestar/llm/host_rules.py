"""Quality rules with a verdict on each host.

Each document is held against simple rules.  A host whose documents fail them more often
than not is rejected as a whole, after its failure rate has been drawn towards the rate of
all hosts, the more so the fewer documents it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.tables import save, small
from lakestar.llm.text import covered, hash_words, rolling, words

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_HOST_FAILURES = 0.5
SYMBOLS = b"#*$%&|<>"
SPACE = re.compile(r"[ \t\n\v\f\r]+")

RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in 3-word runs found twice or more."""
    text = text or ""
    found = words(text)
    raw = text.encode("utf-8", "surrogatepass")
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in text.split("\n") if SPACE.sub("", line)]
    repeated = 0
    if len(found) > 3:
        runs = rolling(hash_words(found), 3)
        _, where, times = np.unique(runs, return_inverse=True, return_counts=True)
        repeated = int(covered(np.flatnonzero(times[where] > 1), 3, len(found)).sum())
    chars = len(SPACE.sub("", text))
    return len(found), chars, symbols, len(lines) - len(set(lines)), repeated


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([measure(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, 5)
        names = [part.split()[0] for part in RULES.split(", ")]
        columns = {name: pa.array(found[:, i]) for i, name in enumerate(names)}
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "host": batch.column("host")} | columns)


def host_verdicts(rated: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """(host, host_rate, host_rejected) from (host, base_failed) rows.

    The prior is a beta distribution with the mean and spread of the hosts' own rates (method
    of moments, each host weighing by its documents).  Where the hosts do not differ beyond
    chance, or there is just one, the prior is as strong as all documents together.
    """
    hosts = rated.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = save(hosts, "hosts")
    rate = F.col("failed") / F.col("n")
    all_hosts = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                          F.sum(F.col("n") * rate * rate).alias("squares"), F.sum(F.col("n") * F.col("n")).alias("sizes")).first()
    if not all_hosts.n:
        return hosts.select("host", F.lit(0.0).alias("host_rate"), F.lit(False).alias("host_rejected"))
    mean = all_hosts.failed / all_hosts.n
    spread = all_hosts.squares / all_hosts.n - mean * mean
    chance = mean * (1 - mean) * all_hosts.hosts / all_hosts.n
    between = max(0.0, spread - chance) / max(1e-12, 1 - all_hosts.sizes / all_hosts.n**2)
    strength = min(float(all_hosts.n), max(0.0, mean * (1 - mean) / between - 1)) if between > 0 else float(all_hosts.n)
    shrunk = (F.col("failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.select("host", shrunk.alias("host_rate")).withColumn("host_rejected", F.col("host_rate") > max_failures)


def rate_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row for each document: id, host, its measures, ``base_failed``, the host's rate, and ``kept``.

    A document fails with fewer than MIN_WORDS words, or with more than MAX_REPEATED_SHARE of its
    words in repeated runs.  It is kept if neither it fails nor its host is rejected.  Documents
    without a host form one group, which is never rejected.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).cast("string").alias("host"))
    kind = docs.schema[id_col].dataType.simpleString()
    measured = rows.mapInArrow(_measures, f"id {kind}, host string, {RULES}")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    rated = save(measured.withColumn("base_failed", failed), "rated-documents")
    verdicts = small(host_verdicts(rated.where(F.col("host").isNotNull())), F.length("host") + 16)
    rejected = F.coalesce("host_rejected", F.lit(False))
    return (
        rated.join(verdicts, "host", "left")
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .withColumnRenamed("id", id_col)
    )
