"""Benchmark decontamination by winnowing, in DataFrame functions only.

A document's fingerprints are the least hash of its word grams in every window
of grams (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).  With grams of 5
words and windows of 6 grams, any shared run of 10 words has a gram that was
picked, so joining the picked hashes with all grams of the benchmark misses no
such run.  Documents that share a fingerprint with an item are then compared
with it in full: each run of 10 words of the item is looked up at every place
of the document.  Items of fewer words count as one run of their own length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romcat.llm.groups import written

#: What stands between words: ASCII characters but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM, RUN = 5, 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, not at each place it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    # Splitting is about eight times as fast as extracting every match.
    return F.array_remove(F.split(text, _BETWEEN), "")


def _places(words: Column, size: Column | int) -> Column:
    """1, 2, … for each run of ``size`` words."""
    count = F.size(words) - size + 1
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _grams(words: Column, size: int) -> Column:
    return F.transform(_places(words, size), lambda i: F.hash(F.slice(words, i, size)))


def _winnowed(words: Column) -> Column:
    window = RUN - GRAM + 1
    return _let(
        _grams(words, GRAM),
        lambda grams: F.array_distinct(
            F.transform(_places(grams, window), lambda i: F.array_min(F.slice(grams, i, window)))
        ),
    )


def _folded(text: Column) -> Column:
    """Lower case for fingerprints: texts equal after lower-casing A-Z stay equal."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def _exact(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return _words(F.translate(text, upper, upper.lower()))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """What each document shares with benchmark items.

    Columns: ``key``, ``n_words``, ``n_hit`` (words inside a shared run),
    ``n_items``, ``items_sha256`` (of the items' keys, sorted as strings and
    joined by commas), ``contaminated`` and ``long_run`` (whether a shared run has
    all 10 words, not just those of a shorter item).  Null and empty texts have no words.
    Items with a null key or without words are left out; items that share a key
    count as one.  Repeated documents give repeated results; other columns are
    ignored.
    """
    items = benchmark.filter(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"), _exact(F.col(text)).alias("words"), _words(_folded(F.col(text))).alias("folded"))
    items = written(items.filter(F.size("words") > 0).withColumn("run", F.least(F.size("words"), F.lit(RUN))), "items")
    # At most RUN - 1 lengths of short items; most benchmarks have none.
    short = sorted(r.run for r in items.filter(F.col("run") < RUN).select("run").distinct().collect())

    def prints(words: Column, of_item: bool) -> Column:
        parts = [_grams(words, GRAM) if of_item else _winnowed(words), *(_grams(words, n) for n in short)]
        return F.array_distinct(F.concat(*parts)) if short else parts[0]

    scanned = docs.select(
        key,
        F.inline(
            F.array(
                _let(
                    F.coalesce(_words(_folded(F.col(text))), F.array().cast("array<string>")),
                    lambda w: F.struct(F.size(w).alias("n_words"), prints(w, False).alias("prints")),
                )
            )
        ),
    )
    scanned = written(scanned, "fingerprints")
    known = items.select("item", F.explode(prints(F.col("folded"), True)).alias("print")).distinct()
    pairs = scanned.select(key, F.explode("prints").alias("print")).join(known, "print").select(key, "item").distinct()
    runs = items.select(
        "item",
        "run",
        F.explode(F.transform(_places(F.col("words"), F.col("run")), lambda i: F.xxhash64(F.slice("words", i, F.col("run"))))).alias("hash"),
    )
    runs = runs.groupBy("item", "run").agg(F.collect_set("hash").alias("hashes"))
    suspects = written(
        pairs.join(runs, "item").groupBy(key).agg(F.collect_list(F.struct("item", "run", "hashes")).alias("runs")), "suspects"
    )

    def found(words: Column) -> Column:
        """For each item, the places where one of its runs begins."""

        def of_item(x: Column) -> Column:
            starts = F.filter(
                _places(words, x["run"]), lambda i: F.array_contains(x["hashes"], F.xxhash64(F.slice(words, i, x["run"])))
            )
            return F.struct(x["item"].alias("item"), x["run"].alias("run"), starts.alias("starts"))

        return F.filter(F.transform("runs", of_item), lambda x: F.size(x["starts"]) > 0)

    # Keys alone are few and small: other texts need not be dealt out to meet them.
    keys = written(suspects.select(key), "suspect-keys")
    texts = docs.select(key, text).join(keys, key, "left_semi")
    hits = texts.join(suspects, key).select(key, _let(_exact(F.col(text)), found).alias("hits"))
    covered = F.flatten(
        F.transform("hits", lambda x: F.flatten(F.transform(x["starts"], lambda i: F.sequence(i, i + x["run"] - 1))))
    )
    hits = hits.select(
        key,
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("hits.item")).alias("items"),
        F.exists("hits", lambda x: x["run"] == RUN).alias("long_run"),
    ).dropDuplicates([key])
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return scanned.select(key, F.col("n_words").cast("long").alias("n_words")).join(hits, key, "left").select(
        key,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        F.coalesce("long_run", F.lit(False)).alias("long_run"),
    )
