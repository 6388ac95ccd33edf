"""Stages of the corpus pipeline on small made-up rows."""

from corpus_pipeline import drop_benchmark_leaks, encode
from romcat.llm.bpe_automaton import decode_documents


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([("a", "yes"), ("b", item)], "item_id string, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {1: "Yes, a clean text", 2: f"yes and {item}", 3: "one two three four five six seven eight nine", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {1, 3, 4}


def test_token_ids_come_with_the_text_they_decode_to(spark):
    docs = spark.createDataFrame([(1, "Two  Words"), (2, None)], "doc_id long, text string")
    coded = encode(spark, docs, "")
    decoded = {r.doc_id: r.decoded for r in decode_documents(coded).collect()}
    assert {r.doc_id: r.decoded for r in coded.collect()} == decoded
    assert decoded[1] and decoded[2] == ""
