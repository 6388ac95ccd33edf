"""Toxicity from confirmed toxic examples and unlabelled text.

Few documents are confirmed toxic; the others are not confirmed clean.  The
classifier is therefore trained by non-negative positive-unlabelled learning
(Kiryo et al., 2017): its risk on clean text is estimated from unlabelled text
less the share that toxic text has in it, and never let below zero.  That share is
estimated from the data, as toxic text that nobody confirmed counts too.

A text is described by which words, and which word beginnings of three to five
letters, occur in it.  Beginnings catch inflected and compound forms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.llm.folds import held_out, sampled
from romcat.llm.texts import Memo, map_texts
from romcat.session import checkpointed

_WORD = regex.compile(r"\p{L}+")


def word_marks(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a final hyphen."""
    return [word, *(f"{word[:n]}-" for n in (3, 4, 5) if len(word) > n)]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def chance(self, total: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))


def fit_non_negative_pu(
    documents: list[list[int]], toxic: np.ndarray, marks: int, prior: float, steps: int = 1500, rate: float = 0.05, l2: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier under the non-negative risk.

    ``documents`` lists which of the ``marks`` each document has, and ``toxic``
    says which documents are confirmed toxic; all of them count as unlabelled.
    ``prior`` is the share of toxic text among the unlabelled.
    """
    document = np.repeat(np.arange(len(documents)), [len(x) for x in documents])
    mark = np.array([m for x in documents for m in x], int)
    w, b = np.zeros(marks), -1.0
    moment, spread = np.zeros(marks + 1), np.zeros(marks + 1)
    for step in range(1, steps + 1):
        total = np.bincount(document, w[mark], len(documents)) + b
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        # Logistic loss: -log(p) if taken as toxic, -log(1 - p) if taken as clean.
        loss = -np.log1p(-chance + 1e-12)
        clean = loss.mean() - prior * loss[toxic].mean()
        as_toxic = toxic * (chance - 1) / toxic.sum()
        as_clean = chance / len(documents) - prior * toxic * chance / toxic.sum()
        slope = prior * as_toxic + as_clean if clean >= 0 else -as_clean
        gradient = np.append(np.bincount(mark, slope[document], marks) + l2 * w, slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        change = rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], b - change[-1]
    return w, b


def estimate_prior(toxic_with: np.ndarray, all_with: np.ndarray, toxic: int, documents: int) -> float:
    """The share of toxic text in all text, confirmed or not, from how many confirmed
    toxic and how many of all documents have each mark.

    All text has a mark at least as often as toxic text has it, times that share;
    no more often if only toxic text has it.  So the mark with the lowest ratio tells
    the share.  Two standard errors are added to choose it, as rare marks vary.
    """
    if not len(toxic_with):
        return toxic / documents
    share = all_with / documents * toxic / toxic_with
    best = np.argmin(share * (1 + 2 / np.sqrt(toxic_with)))
    return float(min(share[best], 1.0))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    sample_documents: int = 12_000,
    marks: int = 1000,
) -> ToxicityModel:
    """Learn from labelled documents outside the held-out third.

    Only the label 1 is used as such; every sampled document counts as
    unlabelled text.  At most about ``sample_documents`` are read.  The
    ``marks`` that are most enriched in toxic text are the model's features.
    """
    usable = labels.filter(~held_out(key) & F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").alias("toxic"))
    rows, toxic = usable.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel({}, -30.0)
    chosen = usable.filter(sampled(key, rows, sample_documents))

    def start():
        return lambda content: (sorted({m for w in set(_WORD.findall(content.lower())) for m in word_marks(w)}),)

    # The sample's keys are bounded by sample_documents, so they may be broadcast.
    known = docs.select(key, text).join(F.broadcast(chosen), key)
    seen = checkpointed(map_texts(known, ["toxic"], text, "marks array<string>", start))
    size, positive = seen.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not positive:
        return ToxicityModel({}, -30.0)
    counted = seen.select("toxic", F.explode("marks").alias("mark")).groupBy("mark").agg(
        F.sum("toxic").alias("p"), F.count(F.lit(1)).alias("n")
    )
    # How far the toxic documents with a mark exceed their expected number.
    excess = (F.col("p") - F.col("n") * positive / size) / F.sqrt(F.col("n") * positive / size + 1)
    top = counted.filter("p >= 2").withColumn("excess", excess).filter("excess > 1")
    chosen_marks = top.orderBy(F.desc("excess"), "mark").limit(marks).collect()
    names = [r.mark for r in chosen_marks]
    prior = estimate_prior(np.array([r.p for r in chosen_marks]), np.array([r.n for r in chosen_marks]), positive, size)
    place = {x: i for i, x in enumerate(names)}
    found = F.array_intersect("marks", F.array(*map(F.lit, names))) if names else F.array().cast("array<string>")
    sample = seen.select("toxic", found.alias("marks")).collect()
    w, b = fit_non_negative_pu(
        [[place[x] for x in row.marks] for row in sample], np.array([row.toxic == 1 for row in sample]), len(names), prior
    )
    return ToxicityModel({x: float(v) for x, v in zip(names, w, strict=True)}, float(b))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """``key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every text.

    A null or empty text has none of the marks, and so the score of plain text.
    Without toxic examples to learn from every score is near 0.  Repeated rows
    give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        known = Memo(lambda piece: [m for w in _WORD.findall(piece) for m in word_marks(w) if m in model.weights])

        def work(content: str) -> tuple[float]:
            found = {m for marks in map(known.__getitem__, set(content.lower().split())) for m in marks}
            return (model.chance(sum(sorted(model.weights[m] for m in found))),)

        return work

    scored = map_texts(docs, [key], text, "score double", start)
    return scored.select(
        key, held_out(key).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
