"""Language identification: known words first, shorter and shorter n-grams after.

The model holds, for each language, the log frequency of common words.  A word
that it does not know is scored by its character n-grams instead: the longest
ones of which it knows any, down to single letters.  A text gets the language
with the highest sum over all of its words.
"""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.llm.folds import held_out, sampled
from romcat.llm.groups import written
from romcat.llm.texts import Memo, map_texts

_WORD = regex.compile(r"\p{L}+")
LONGEST = 5


def _grams(word: str, size: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language: ``words``, and ``grams`` by their length."""

    languages: list[str]
    words: dict[str, tuple[float, ...]] = field(default_factory=dict)
    grams: dict[int, dict[str, tuple[float, ...]]] = field(default_factory=dict)

    def score(self, word: str) -> tuple[float, ...]:
        """One number a language for a lower-case word; zeros if it says nothing."""
        known = self.words.get(word)
        if known is not None:
            return known
        for size in range(LONGEST, 0, -1):
            known = self.grams.get(size, {})
            found = [known[g] for g in _grams(word, size) if g in known]
            if found:
                return tuple([sum(x) / len(found) for x in zip(*found, strict=True)])
        return (0.0,) * len(self.languages)


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> dict[str, tuple[float, ...]]:
    names = set().union(*counts.values())
    total = [sum(counts[x].values()) + 0.5 * len(names) for x in languages]
    return {
        name: tuple([math.log((counts[x][name] + 0.5) / n) for x, n in zip(languages, total, strict=True)])
        for name in names
    }


def train_language_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    sample_documents: int = 6000,
    words_per_language: int = 20_000,
) -> LanguageModel:
    """Learn from labelled documents outside the held-out third.

    At most about ``sample_documents`` of them are read, and the most frequent
    ``words_per_language`` words of each language make the model; both bound
    its size.  Documents without a language or text teach nothing.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & ~held_out(key))
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([])
    chosen = F.lit(False)
    for name, rows in sizes.items():
        chosen = chosen | ((F.col(lang) == name) & sampled(key, rows, sample_documents // len(sizes)))

    def start():
        return lambda content: (list(Counter(_WORD.findall(content.lower())).items()),)

    pairs = map_texts(labelled.filter(chosen), [lang], text, "words array<struct<word: string, n: long>>", start)
    words = pairs.select(F.col(lang).alias("lang"), F.inline("words")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = written(words, "language-words")  # every language reads it
    counts: dict[str, Counter] = defaultdict(Counter)
    for name in sizes:
        top = words.filter(F.col("lang") == name).orderBy(F.desc("n"), "word").limit(words_per_language)
        counts[name] = Counter({r.word: r.n for r in top.collect()})
    languages = sorted(sizes)
    model = LanguageModel(languages, _log_frequencies(counts, languages))
    for size in range(1, LONGEST + 1):
        grams = {x: Counter() for x in languages}
        for name in languages:
            for word, n in counts[name].items():
                for gram in _grams(word, size):
                    grams[name][gram] += n
        model.grams[size] = _log_frequencies(grams, languages)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) of every text.

    ``und`` with score 0 stands for texts that are null or have no letter, and
    for all texts when there was nothing to learn from.  Of equally likely
    languages the first by name wins.  Without a ``model`` one is trained on
    ``docs``.  Repeated rows give repeated results; other columns are ignored.
    """
    model = model or train_language_model(docs, key, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        size = len(model.languages)
        nothing = bytes(8 * (size + 1))

        def weigh(piece: str) -> bytes:
            """The scores of the words in a piece between blanks, and their number."""
            words = _WORD.findall(piece)
            if not words:
                return nothing
            totals = map(sum, zip(*map(model.score, words), strict=True))
            return struct.pack(f"{size + 1}d", *totals, len(words))

        known = Memo(weigh, 100_000)

        def work(content: str) -> tuple[str, float]:
            pieces = Counter(content.lower().split())
            weights = np.frombuffer(b"".join(map(known.__getitem__, pieces))).reshape(-1, size + 1)
            *total, words = np.array(list(pieces.values()), float) @ weights
            if not words or not size:
                return "und", 0.0
            chance = np.exp(np.array(total) - max(total))
            best = int(chance.argmax())
            return model.languages[best], float(chance[best] / chance.sum())

        return work

    found = map_texts(docs, [key], text, "lang_pred string, score double", start)
    return found.select(key, held_out(key).alias("held_out"), "lang_pred", "score")
