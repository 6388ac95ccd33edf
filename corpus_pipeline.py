"""From raw documents to token ids: five stages, each on all that the last one kept.

``STAGES`` lists them as (name, function of the session, the documents so far
and the folder of tables).  ``run`` writes every stage's result to the shared
working folder before the next one reads it, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.llm.bpe_automaton import encode_documents
from romcat.llm.decontamination import find_contamination
from romcat.llm.groups import written
from romcat.llm.language_id import identify_languages
from romcat.llm.line_dedup import dedup_lines
from romcat.llm.minhash import near_duplicates


def _without(docs: DataFrame, rejected: DataFrame, *hint: str) -> DataFrame:
    """The documents whose key is not among the rejected ones."""
    keys = written(rejected.select("doc_id").distinct(), "rejected")
    for name in hint:
        keys = keys.hint(name)
    return docs.join(keys, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter."""
    return _without(docs, identify_languages(docs).filter(F.col("lang_pred") == "und"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of nothing else."""
    cleaned = dedup_lines(docs).filter("removed_lines = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep the document with the least key."""
    # Near copies are a steady share of all documents: too many to broadcast.
    return _without(docs, near_duplicates(docs).filter(~F.col("kept")), "shuffle_hash")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten or more words running of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, find_contamination(docs, benchmark).filter("long_run"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids that training reads and the text they decode to, which shows
    what a model will see, with their count and digests."""
    return encode_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
