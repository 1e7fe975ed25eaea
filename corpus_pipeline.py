"""Corpus pipeline: from raw documents to token ids.

``STAGES`` lists the stages in order.  Each takes the session, the documents its
predecessor kept and the folder of tables, and returns documents with the same
columns; the last returns token ids.  ``run`` writes every stage's result to the
shared checkpoint folder, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.bpe_automaton import encode_and_decode, tokenizer_definition
from edgeflow.llm.decontamination import contaminated
from edgeflow.llm.near_duplicates import near_duplicate_groups
from edgeflow.llm.quality_rules import judge
from edgeflow.llm.repeated_passages import WORDS_51, document_key, remaining_text, remove_repeats
from edgeflow.llm.storage import stored

#: Documents that share this much of their shingles are near copies.
NEAR_PERCENT = 80


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the basic rules or lie far from others of their language and source."""
    return _without(docs, judge(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each repeated document."""
    kept = _without(docs, near_duplicate_groups(docs, NEAR_PERCENT).where("not kept"))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, repeated).unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once out of the texts."""
    cut = remaining_text(remove_repeats(docs, WORDS_51).where("n_removed > 0"))
    out = docs.withColumn("_key", document_key()).join(cut.toDF("_key", "_rest"), "_key", "left").withColumn("text", F.coalesce("_rest", "text"))
    return out.withColumn("n_chars", F.when(F.col("_rest").isNull(), F.col("n_chars")).otherwise(F.char_length("_rest"))).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the checksum of the text they decode to."""
    decoded = encode_and_decode(docs, tokenizer_definition())
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", drop_outliers),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
