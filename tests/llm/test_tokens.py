"""Encoding and counting against the tokenizer library the vocabulary is for."""

import hashlib
import os

from tokenizers import Tokenizer

from romcat.llm.bpe_automaton import decode_documents, encode_documents
from romcat.llm.token_counts import CountTransducer, count_tokens
from romcat.llm.word_bpe import WordBpe, tokenizer_spec

NAME = "word_bpe_49k.json"
TEXTS = [
    "", " \n", "Hello, world! It's 2024 and we'll see...", "aaaaaaaaa aaaa", "<|endoftext|>x<|startoftext|> <|endoftext",
    "ΟΔΟΣ ΣΑΣ İstanbul ½ ²", "a\x1cb\x85c d\x00e", "日本語テキスト 🎉👩‍👩‍👧", "é é ﬁ", "ab" * 3000, "word " * 20_000, None,
]


def _library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))


def test_encoding_and_counts_equal_the_library(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    coded, counted = encode_documents(docs).collect(), count_tokens(docs).collect()
    assert len(coded) == len(counted) == len(rows)
    library = _library()
    for row, count in zip(sorted(coded), sorted(counted), strict=True):
        text = TEXTS[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert row.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))
        assert (count.n_tokens, count.n_bytes, count.over_limit) == (len(ids), len(text.encode()), len(ids) > 2048)


def test_ids_and_decoding_equal_the_library(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    coded, library = encode_documents(docs), _library()
    decoded = {r.doc_id: r.decoded for r in decode_documents(coded).collect()}
    for row in coded.collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == decoded[row.doc_id] == library.decode(ids, skip_special_tokens=False)


def test_chunks_of_any_size_compose_to_the_same_count():
    transducer = CountTransducer(WordBpe(tokenizer_spec(NAME)), limit=50)
    for text in filter(None, TEXTS):
        want = transducer.count(text[:500])
        assert {transducer.count_text(text[:500], size) for size in (1, 2, 7, 64)} == {want}


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
