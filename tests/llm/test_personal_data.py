"""Personal data, all of it made up: plain forms against their patterns, and what is added."""

import random
import re

from romcat.llm.personal_data import base_spans, estimate_reliability, find_personal_data, span_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, text):
    digits = [int(x) for x in text if x.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        doubled = [x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits[::-1])]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _plain(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _passes(k, m[0])]


def test_plain_forms_equal_their_patterns():
    rng = random.Random(7)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", " ", "1", "255", "256", "007", "4111111111111111", "+1", "(20)", "é", "_x%", "\n", "٣", "10.0.0.1", "+49 30 1234567"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert base_spans(text) == _plain(text), text


def test_long_runs_take_no_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "a@" * 1_000_000, "+1(" * 700_000, "1 " * 1_000_000):
        base_spans(text)


def test_spans_beyond_the_plain_forms(spark):
    rng = random.Random(8)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = "4111111111111111"
    texts = {i: f"Some words and +1 ({number(3)}) 555-{number(4)} here, or {rng.choice('abc')}{i}@mail.example.com too." for i in range(300)}
    texts |= {i: f"Version {i}.2.3 of part {number(16)} was sold in 2024." for i in range(300, 500)}
    texts |= {i: f"Call +1 (234) 555-{number(4)} {card} now" for i in range(600, 640)}
    texts |= {900: f"Call +1 (234) 555-1234 {card} today", 901: None, 902: "", 903: "Write to jo.doe [at] mail [dot] org please"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, spans int")
    got = {r.doc_id: r for r in find_personal_data(docs).withColumn("list", span_text("spans")).collect()}
    assert len(got) == len(texts) and all(0 <= x.score <= 1 for r in got.values() for x in r.spans)
    for i, text in texts.items():
        assert [(x.kind, x.start, x.end) for x in got[i].spans if x.base] == _plain(text or "")
    # The number's run-on with the card hides both from the plain forms.
    assert got[900].list == "card:23:39,phone:5:22"
    assert not any(r.spans for i, r in got.items() if 300 <= i < 500 and not _plain(texts[i]))
    assert got[901].list == got[902].list == ""
    assert find_personal_data(docs.limit(0)).count() == 0


def test_reliability_follows_agreement():
    chance = estimate_reliability([("phone", "yy-", 90), ("phone", "nn-", 80), ("phone", "yn-", 5), ("phone", "nny", 40), ("phone", "yyn", 40)])
    # The third labeler contradicts the two that agree, so it counts for little.
    assert chance["phone", "yyn"] > 0.9 and chance["phone", "nny"] < 0.1
    assert estimate_reliability([]) == {}
