"""From raw documents to training token ids, in five stages.

1. Documents whose weak quality rules make them likelier bad than good go.
2. Of every group of near duplicates one document stays.
3. Credentials in the texts are replaced by a marker.
4. Documents are drawn so that clean, toxic and low-quality text reach their target shares.
5. What is left is encoded into piece ids.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage before it
kept, and is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomline.llm.jaccard_join import keep_one_of_each
from loomline.llm.mixing import apply_mix, domain_label
from loomline.llm.quality_rules import keep_good_documents
from loomline.llm.secret_scan import redact_documents
from loomline.llm.sentencepiece_codec import encode_documents, model_path
from loomline.session import new_work_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_documents(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labelled = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", domain_label().alias("domain"))
    return apply_mix(docs, labelled)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, model_path())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's output."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
