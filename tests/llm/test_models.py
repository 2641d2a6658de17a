"""The text models on held-out documents, and on tables without labels."""

import pytest
from pyspark.sql import functions as F

from lakestar.llm import queries
from lakestar.llm.quality_model import score_documents
from lakestar.llm.toxicity import score_toxicity


@pytest.mark.parametrize("job, label, least", [(queries.score_quality, "quality", 0.93), (queries.score_toxic, "toxic", 0.93)])
def test_accuracy_on_held_out_documents(spark, data_root, job, label, least):
    data = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = job(spark, data).where("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] >= least


def test_without_labels_every_document_still_gets_a_score(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words"), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in score_documents(docs, labels).collect()] == [0.5] * 4
    assert [r.toxic for r in score_toxicity(docs, labels, ["quality", "toxic"]).collect()] == [0.5] * 4
