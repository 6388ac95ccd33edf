"""Language and toxicity on made-up documents: right where no label was learned."""

import random

import numpy as np

from romcat.llm.language_id import identify_languages
from romcat.llm.toxicity import estimate_prior, score_toxicity, train_toxicity_model

VOCABULARY = {"en": "the river runs under old stone bridges", "de": "der fluss läuft unter alten brücken durch"}


def _documents():
    rng = random.Random(3)
    rows = []
    for i in range(240):
        lang = "en" if i % 2 else "de"
        words = [rng.choice(VOCABULARY[lang].split()) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = "blorkhead"  # stands for an insult
        rows.append((i, " ".join(words), lang))
    return rows


def test_languages(spark):
    rows = [*_documents(), (900, None, "en"), (901, "12 % 7", "en"), (902, "", None), (903, "brückenlauf", None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:240])
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs).first().lang_pred == "und"
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(docs, train_toxicity_model(docs, labels)).first().predicted == 0


def test_toxicity_beyond_the_learned_documents(spark):
    rows = _documents()
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, lang string")
    # A third of the insults are not labelled as toxic.
    labels = spark.createDataFrame([(i, int(i % 5 == 0 and i % 3 > 0)) for i, _, _ in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()}
    assert all(found[i].score > found[j].score for i in range(0, 240, 5) for j in range(1, 240, 5))
    assert found[900].predicted == found[901].predicted == 0


def test_toxic_text_that_nobody_labelled(spark):
    """Half of the toxic texts are confirmed; nine in ten of the others are found."""
    rng = random.Random(8)
    words = VOCABULARY["en"].split()
    texts = []
    for i in range(3000):
        # Made-up words stand for insults.
        insults = [rng.choice(["blorkhead", "snarfling", "grobnik"]) for _ in range(4 * (i % 10 == 0))]
        texts.append((i, " ".join(rng.choices(words, k=20) + insults)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(3000)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()}
    assert sum(found[i] >= 0.7 for i in range(10, 3000, 20)) >= 135
    assert all(found[i] < 0.5 for i in range(3000) if i % 10)


def test_share_of_toxic_text():
    """One mark is common, one is only in toxic text, half of which is confirmed."""
    assert estimate_prior(np.array([90, 60]), np.array([900, 120]), 100, 1000) == 0.2
    assert estimate_prior(np.array([]), np.array([]), 100, 1000) == 0.1
