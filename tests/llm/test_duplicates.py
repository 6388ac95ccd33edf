"""Duplicate finding on small made-up rows, against brute force."""

import random
import re

import numpy as np

from romcat.llm.decontamination import find_contamination
from romcat.llm.line_dedup import common_blocks, dedup_lines, repeated_blocks, shared_blocks
from romcat.llm.minhash import near_duplicates
from romcat.llm.vector_index import near_vectors


def _components(keys, linked):
    label = {k: k for k in keys}
    for _ in keys:
        for a in keys:
            for b in keys:
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(500)}" for _ in range(60)]
    texts = {0: " ".join(base), 1: " ".join(base).upper(), 2: None, 3: "", 4: "one two", 5: "ONE\ttwo", 6: "other words here now"}
    for i in range(10, 50):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(60)] = f"x{rng.randrange(99)}"
        texts[i] = " ".join(copy)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    want = _components(texts, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, kept int")
    got = near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in got} == {
        i: (want[i], len(sets[i]), want[i] == i) for i in texts
    }
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_meet_among_texts_of_one_form(spark):
    """Reports with the same sentence slots are all somewhat alike, so strangers share bands."""
    rng = random.Random(9)
    slots = [[" ".join(f"word{i}{c}{k}" for k in range(8)) for c in "ab"] for i in range(24)]
    texts = {i: [rng.choice(x) for x in slots] for i in range(3000)}
    for i in range(0, 200, 2):  # near copies: the next report differs in one slot
        texts[i + 1] = [*texts[i][:23], f"the end of report {i} is another"]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert all(got[i] == got[i + 1] for i in range(0, 200, 2))
    assert len(set(got.values())) > 2500


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=8)
    rows = [(i, (centre + rng.normal(size=8) * 0.2).tolist()) for i in range(40)] + [(i, rng.normal(size=8).tolist()) for i in range(40, 90)]
    odd = [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [1.0, None]), (94, rows[0][1]), (95, [1.0] * 3), (96, [])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in [*rows, odd[4]]}
    near = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= 0.9} for i in unit}
    want = _components(unit, lambda a, b: b in near[a])
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")).collect()}
    assert {i: (got[i].n_links, got[i].component_id) for i in unit} == {i: (len(near[i]), want[i]) for i in unit}
    assert all(got[i].n_links == 0 and got[i].kept for i in (90, 91, 92, 93, 95, 96))


def test_lines(spark):
    a, b, c = ("a long line number %d of text" % i for i in range(3))
    assert common_blocks([1, 2, 3, 9, 4], [7, 1, 2, 3, 8, 4]) == [(1, 3), (5, 5)]
    assert common_blocks([], [1]) == []
    texts = {1: f"{a}\n{b}\nend", 2: f"own first line, not short\n{a}\n{b}\nmore", 3: f"{a}\n{b}\nend", 4: None, 5: "", 6: "end", 7: f" {c}\n"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, removed_lines string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(docs).collect()}
    assert got == {
        1: (texts[1], 0), 2: ("own first line, not short\nmore", 2), 3: ("", 3), 4: (None, 0), 5: ("", 0), 6: ("end", 0), 7: (texts[7], 0),
    }


def test_repeated_and_reordered_lines(spark):
    a, b, c = ("a long line number %d of text" % i for i in range(3))
    texts = {1: f"{a}\nx\n{a}\n{b}\n{c}", 2: f"own\n{a}\nend", 3: f"{b}\nown\n{b}", 4: f"{c}\nmine\n{b}\n{a}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == {1: texts[1], 2: "own\nend", 3: "own", 4: "mine"}


def test_whole_tables_of_short_lines(spark):
    """No run of lines with enough text stays whole if an earlier document has it."""
    rng = random.Random(6)
    passage = "\n".join(f"step {i}" for i in range(40))
    texts = {i: "\n".join(rng.choice(["", "", "ab", "cde", "fghi", "a line of eighteen", "one line of twenty-four"]) for _ in range(9)) for i in range(1, 60)}
    texts |= {60: f"first\n{passage}", 61: f"{passage}\nlast", 62: "\n" * 3000 + "ab"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    blocks = {r.doc_id: [(b.a, b.b) for b in r.blocks] for r in repeated_blocks(docs).collect()}
    assert blocks[61] == [(0, 39)]
    earlier = set()
    for i, text in texts.items():
        lines = text.split("\n")
        gone = {n for a, b in blocks.get(i, []) for n in range(a, b + 1)}
        runs = set()
        for a in range(len(lines)):
            for b in range(a + 1, min(len(lines), a + 12) + 1):
                run = tuple(lines[a:b])
                if sum(map(len, run)) >= 20:
                    runs.add(run)
                    assert run not in earlier or gone & set(range(a, b))
        assert all(sum(map(len, lines[a : b + 1])) >= 20 for a, b in blocks.get(i, []))
        earlier |= runs


def test_columns_named_like_helpers_keep_their_values(spark):
    line = "a long line of text in both"
    rows = [(1, line, "b", "k", "B"), (2, f"own\n{line}", "b", "k", "B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, blocks string, Kept_Lines string, blocks_ string")
    assert sorted(map(tuple, dedup_lines(docs).collect())) == [(*rows[0], 0), (2, "own", "b", "k", "B", 1)]


def test_no_shared_block_is_left():
    rng = random.Random(3)
    for _ in range(3000):
        earlier, later = ([rng.randrange(6) for _ in range(rng.randrange(14))] for _ in range(2))
        size = [3 * x for x in later]
        runs = {tuple(earlier[i:j]) for i in range(len(earlier)) for j in range(i + 1, len(earlier) + 1)}
        blocks = shared_blocks(earlier, later, size, 10)
        assert all(tuple(later[a : b + 1]) in runs and sum(size[a : b + 1]) >= 10 for a, b in blocks)
        gone = [i for a, b in blocks for i in range(a, b + 1)]
        assert len(gone) == len(set(gone))
        for i in range(len(later)):
            for j in range(i + 1, len(later) + 1):
                if not set(gone) & set(range(i, j)) and tuple(later[i:j]) in runs:
                    assert sum(size[i:j]) < 10


def test_contamination_equals_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["Über", "ab", "c3", "D", "é", "KELVIN", "ΣΑΣ", "x"]) + str(rng.randrange(9))
    items = {"1": [word() for _ in range(25)], "2": [word() for _ in range(10)], "10": ["short", "item"], "3": [], "4": None}
    texts = {}
    for i in range(60):
        words = [word() for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            words[5:5] = items["1"][4 : 4 + rng.randrange(8, 14)]
        if i % 7 == 0:
            words[2:2] = items["2"] + ["Short", "ITEM"]
        texts[i] = rng.choice([" ", ", ", "--"]).join(words)
    texts |= {98: None, 99: ""}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, text in texts.items():
        words, hit, names = split(text), set(), set()
        for name, item in items.items():
            run = split(" ".join(item or []))
            size = min(10, len(run))
            for a in range(len(run) - size + 1 if run else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == run[a : a + size]:
                        hit.update(range(b, b + size))
                        names.add(name)
        want[i] = (len(words), len(hit), len(names))
    benchmark = spark.createDataFrame([(k, None if v is None else " ".join(v)) for k, v in items.items()], "item_id string, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in find_contamination(docs, benchmark).collect()} == want
