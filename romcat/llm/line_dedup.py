"""Repeated passages across documents, found by lines and removed by alignment.

Documents meet through hashes of lines, or of short lines running where one alone
says little.  Each is paired with the earliest document that has the same: one pair
a hash, however common it is.
Each pair is aligned by patience diff.  Its anchors are the rare lines, those
that occur once in either document; they grow over equal neighbours into common
blocks, and the gaps between blocks are aligned again.  Passages that are repeated
or stand in another order have no place in an alignment, so what it leaves is
looked up in the whole earlier document.  Blocks are deleted from the later
document, so the earliest copy of a passage stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romcat.llm.groups import written
from romcat.session import ship_package


def _rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors that rises in both documents."""
    ends, tops, before = [], [], [-1] * len(anchors)
    for n, (_, at) in enumerate(anchors):
        pile = bisect_left(ends, at)
        before[n] = tops[pile - 1] if pile else -1
        ends[pile : pile + 1], tops[pile : pile + 1] = [at], [n]
    chain, n = [], tops[-1] if tops else -1
    while n >= 0:
        chain.append(anchors[n])
        n = before[n]
    return chain[::-1]


def common_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """First and last place in ``later`` of each block that both have in order."""
    blocks: list[tuple[int, int]] = []
    gaps = [(0, len(later), 0, len(earlier))]
    while gaps:
        at, stop, at_earlier, stop_earlier = gaps.pop()
        mine, its = later[at:stop], earlier[at_earlier:stop_earlier]
        if not mine or not its:
            continue
        once = {x for x, n in Counter(its).items() if n == 1} & {x for x, n in Counter(mine).items() if n == 1}
        place = {x: i for i, x in enumerate(its, at_earlier) if x in once}
        chain = _rising([(i, place[x]) for i, x in enumerate(mine, at) if x in once])
        for i, j in chain:
            if i < at:
                continue
            start, end = i, i + 1
            while start > at and j - i + start > at_earlier and later[start - 1] == earlier[j - i + start - 1]:
                start -= 1
            while end < stop and j - i + end < stop_earlier and later[end] == earlier[j - i + end]:
                end += 1
            blocks.append((start, end - 1))
            gaps.append((at, start, at_earlier, j - i + start))
            at, at_earlier = end, j - i + end
        if chain:
            gaps.append((at, stop, at_earlier, stop_earlier))
    return sorted(blocks)


class Passages:
    """All runs of lines in a document, as a suffix automaton: built and read in
    time in proportion to the lines, however often a line is repeated."""

    def __init__(self, lines: list[int]):
        self.after: list[dict[int, int]] = [{}]
        self.shorter, self.size = [-1], [0]
        after, shorter, size, last = self.after, self.shorter, self.size, 0
        for line in lines:
            new, at = len(after), last
            after.append({})
            shorter.append(0)
            size.append(size[last] + 1)
            while at >= 0 and line not in after[at]:
                after[at][line] = new
                at = shorter[at]
            if at >= 0:
                to = after[at][line]
                if size[to] > size[at] + 1:
                    whole, to = to, len(after)
                    after.append(dict(after[whole]))
                    shorter.append(shorter[whole])
                    size.append(size[at] + 1)
                    while at >= 0 and after[at].get(line) == whole:
                        after[at][line] = to
                        at = shorter[at]
                    shorter[whole] = to
                shorter[new] = to
            last = new

    def longest(self, lines: list[int]) -> list[int]:
        """For each line, the length of the longest run that ends with it."""
        found, at, length = [], 0, 0
        for line in lines:
            while at and line not in self.after[at]:
                at = self.shorter[at]
                length = self.size[at]
            if line in self.after[at]:
                at, length = self.after[at][line], length + 1
            found.append(length)
        return found


def shared_blocks(earlier: list[int], later: list[int], size: list[int], least: int) -> list[tuple[int, int]]:
    """Blocks of ``later`` that ``earlier`` has, each of ``least`` characters or
    more by the lines' ``size``.  No such block is left between them."""
    upto = list(accumulate(size, initial=0))
    blocks = [(a, b) for a, b in common_blocks(earlier, later) if upto[b + 1] - upto[a] >= least]
    known = set(earlier)
    open_lines = [x in known for x in later]
    for a, b in blocks:
        open_lines[a : b + 1] = [False] * (b + 1 - a)
    passages, stop = None, 0
    for is_open, run in groupby(open_lines):
        start, stop = stop, stop + len(list(run))
        if not is_open or upto[stop] - upto[start] < least:
            continue
        if stop - start == 1:
            blocks.append((start, start))
            continue
        passages = passages or Passages(earlier)
        longest, end = passages.longest(later[start:stop]), stop
        while end > start:
            first = end - longest[end - 1 - start]
            if upto[end] - upto[first] >= least:
                blocks.append((first, end - 1))
                end = first
            else:
                end -= 1
    return sorted(blocks)


def _beginnings(lines: DataFrame, least: int) -> DataFrame:
    """``doc`` and, for each line with text, a hash of the fewest lines from it on
    that have ``least`` characters.  Every block of that size begins with such lines."""
    places = F.transform("lines", lambda x, i: F.struct(x["line"].alias("line"), x["size"].alias("size"), i.alias("at")))
    none = F.struct(F.lit(0).alias("size"), F.lit(0).cast("long").alias("line"))

    def begin(x: Column, i: Column) -> Column:
        def grow(so_far: Column, y: Column) -> Column:
            # The distance tells how many empty lines lie between.
            line = F.xxhash64(so_far["line"], y["line"], y["at"] - x["at"])
            longer = F.struct((so_far["size"] + y["size"]).alias("size"), line.alias("line"))
            return F.when(so_far["size"] >= least, so_far).otherwise(longer)

        alone = F.struct(x["size"].alias("size"), x["line"].alias("line"))
        several = F.aggregate(F.slice("written", i + 1, F.lit(least)), none, grow)
        return F.when(x["size"] >= least, alone).otherwise(several)

    written_lines = lines.select("doc", F.filter(places, lambda x: x["size"] > 0).alias("written"))
    return written_lines.select("doc", F.inline(F.transform("written", begin))).filter(F.col("size") >= least).select("doc", "line")


def repeated_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 20) -> DataFrame:
    """``key`` and ``blocks`` (first and last line, from 0) of each document that
    repeats an earlier one in blocks of ``least`` characters or more."""
    ship_package(docs.sparkSession)
    trimmed = F.transform(F.split(F.col(text), "\n", -1), lambda x: F.trim(x))
    lines = written(
        docs.filter(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
            F.col(key).alias("doc"),
            F.transform(trimmed, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size"))).alias("lines"),
        ),
        "lines",
    )
    begun = _beginnings(lines, least)
    first = begun.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    pairs = begun.join(first, "line").filter("doc > first").select("doc", "first").distinct()
    both = pairs.join(lines, "doc").join(
        lines.select(F.col("doc").alias("first"), F.col("lines.line").alias("earlier")), "first"
    )

    def align(batches):
        import pyarrow as pa

        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
        for whole in batches:
            # A hundred pairs at a time: documents that share lines are often long.
            for at in range(0, whole.num_rows, 100):
                batch, found = whole.slice(at, 100), []
                for row in batch.to_pylist():
                    blocks = shared_blocks(row["earlier"], row["later"], row["size"], least)
                    found.append([{"a": a, "b": b} for a, b in blocks])
                yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, kind)], ["doc", "blocks"])

    kind = lines.schema["doc"].dataType.simpleString()
    aligned = both.select("doc", F.col("lines.line").alias("later"), F.col("lines.size").alias("size"), "earlier").mapInArrow(
        align, f"doc {kind}, blocks array<struct<a: int, b: int>>"
    )
    return (
        aligned.select("doc", F.explode("blocks").alias("block"))
        .groupBy(F.col("doc").alias(key))
        .agg(F.sort_array(F.collect_set("block")).alias("blocks"))
    )


def _free_name(table: DataFrame, name: str) -> str:
    """The name, made longer until no column of the table has it in any letter case."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 20) -> DataFrame:
    """``docs`` with the blocks that repeat earlier documents deleted from
    ``text``, and ``removed_lines``, the number of lines deleted.

    Lines are compared without blanks at their ends.  All rows stay: a full copy
    is left with an empty text.  Rows with a null key or text, and empty texts,
    stay as they are.  Rows that share a key count as one document and are not
    compared with each other.
    """
    own, kept_lines = (_free_name(docs, x) for x in ("blocks", "kept_lines"))
    blocks = repeated_blocks(docs, key, text, least).withColumnRenamed("blocks", own)
    # Documents with repeats are a steady share of all, so their list outgrows any
    # broadcast.  Hashing it keeps the plan the same at every size, and texts unsorted.
    joined = docs.join(written(blocks, "blocks").hint("shuffle_hash"), key, "left")
    lines = F.split(F.col(text), "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.exists(own, lambda b: i.between(b["a"], b["b"])))
    cleaned = joined.withColumn(kept_lines, F.when(F.col(own).isNotNull(), kept))
    is_whole = F.col(kept_lines).isNull()
    return cleaned.select(
        *[
            F.when(is_whole, F.col(text)).otherwise(F.array_join(kept_lines, "\n")).alias(text) if c == text else F.col(c)
            for c in docs.columns
            if c != "removed_lines"
        ],
        F.when(is_whole, 0).otherwise(F.size(lines) - F.size(kept_lines)).alias("removed_lines"),
    )
