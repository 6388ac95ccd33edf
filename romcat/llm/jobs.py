"""Each operator applied, with production settings, to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from romcat.llm import (
    bpe_automaton,
    decontamination,
    html_wrappers,
    language_id,
    line_dedup,
    minhash,
    personal_data,
    token_counts,
    toxicity,
    vector_index,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, so that a filter can drop or review it."""
    docs = table(spark, folder, "documents")
    model = toxicity.train_toxicity_model(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens each document will take up, and whether it exceeds a context."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe_automaton.encode_documents(table(spark, folder, "documents"))
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that state theirs."""
    return language_id.identify_languages(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, and the one of each to keep."""
    return minhash.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return line_dedup.dedup_lines(table(spark, folder, "documents")).select("doc_id", "text", "removed_lines")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of it."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("long_run")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point the same way, and the one of each to keep."""
    return vector_index.near_vectors(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_wrappers.extract_main_text(table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, so that it can be masked: how many
    plain forms of each kind, their digest, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["base"])

    def count(kind: str):
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
    )
