"""Personal data in texts, by weak supervision.

Mail addresses, IP addresses, card and phone numbers in their plain forms are always
reported.  Those forms miss some: a card number behind a phone number, an address
spelled "name at host dot org", a phone number without a plus, a person's name.
Looser patterns propose such spans, and nobody has labelled them.  So four labelers
vote on every span: a strict pattern, a gazetteer, the words before it, and the spans
around it.  Each may say yes, no or nothing.

Expectation-maximisation estimates how reliable each labeler is, and from that how
likely each combination of votes marks personal data (Dawid and Skene, 1979).  It
works on the counts of combinations over all documents.  A logistic classifier then
learns these chances from the spans' own shape and neighbours, and decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romcat.llm.folds import sampled
from romcat.llm.groups import written
from romcat.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "name")
FEATURES = 1024

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms.  No part is open-ended before something that may fail, so time is linear in the text.
_PROPOSED = {
    "email": re.compile(
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?: at [A-Za-z0-9-]{1,63}(?: dot [A-Za-z0-9-]{1,63}){1,5}"
        r"| ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]{1,63}){1,5})"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"),
    "name": re.compile(
        r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora|Sr|Sra)\b\.? ?[A-ZÄÖÜÉÈÁÍÓÚÑ][^\W\d_]{1,30}(?: [A-ZÄÖÜÉÈÁÍÓÚÑ][^\W\d_]{1,30})?"
    ),
}
_STRICT = {
    "email": re.compile(r"[\w.%+-]+(?:@| ?[\[(]at[\])] ?| at )[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]+)*(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z]{2,10}"),
    "phone": re.compile(r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"),
    "name": re.compile(r"\w+\.? \w+ \w+"),
}
#: Frequent endings of hosts, first digits of card issuers, and given names.
_ENDINGS = set("com org net edu gov info io de fr es it uk us eu nl at ch be pl pt br mx ca au jp cn in ru".split())
_ISSUERS = "3456"
_GIVEN_NAMES = set(
    "anna maria peter paul john mary james robert michael david sarah laura thomas hans klaus ursula jean pierre marie claire "
    "luc jose juan carlos carmen ana luis miguel sofia".split()
)
_CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|kontakt|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client|adresse|login)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telefon|téléphone|teléfono|call|mobile|fax|sms)\b", re.I),
    "name": re.compile(r"\b(?:dear|signed|by|from|regards|liebe|cher|querido)\b", re.I),
}
_OTHERWISE = re.compile(r"\b(?:version|release|isbn|issn|order|invoice|total|page|section|serial|part|build|no)\b\.?", re.I)


def _luhn(digits: str) -> bool:
    numbers = [int(x) for x in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * x, 10)) for x in numbers[1::2])) % 10 == 0


def _is_ip(text: str) -> bool:
    # Leading zeros say nothing; a part of thousands of digits is never made a number.
    return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in text.split("."))


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the plain forms, by kind and place.  Matches of a kind
    do not overlap; one that fails its test is passed over whole."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        # What stands before an @ is measured backwards, once, however long it is.
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at) if start < at else None
        end = host.end() if host else at + 1
        if host:
            found.append(("email", start, end))
        at = text.find("@", end)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def proposed_spans(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of the looser forms beside the ``base`` ones, from left to right.
    Of those that overlap, the first and then the longest is taken."""
    found = []
    for kind, pattern in _PROPOSED.items():
        # Few texts spell an address out, and searching for one is slow.
        if kind != "email" or any(x in text for x in (" dot ", "at]", "at)")):
            found += [(m.start(), -m.end(), kind) for m in pattern.finditer(text)]
    taken, end, i = [], 0, 0
    known = sorted((a, b) for _, a, b in base)
    for start, stop, kind in sorted(found):
        while i < len(known) and known[i][1] <= start:
            i += 1
        if start >= end and not (i < len(known) and known[i][0] < -stop):
            end = -stop
            taken.append((kind, start, end))
    return taken


def votes(kind: str, value: str, before: str, has_neighbour: bool) -> tuple[int, ...]:
    """1, -1 or 0 from each labeler: strict pattern, gazetteer, context, neighbours."""
    digits = _digits(value)
    if kind == "card":
        strict, listed = _luhn(digits), digits[0] in _ISSUERS
    elif kind == "ip":
        strict, listed = _is_ip(value), value.split(".")[0] not in ("0", "10", "127", "255")
    else:
        strict = bool(_STRICT[kind].fullmatch(value))
        words = re.findall(r"[^\W\d_]+", value.lower())
        listed = {
            "email": bool(words) and words[-1] in _ENDINGS,
            "phone": value[0] in "+(" or value.startswith("00"),
            "name": any(x in _GIVEN_NAMES for x in words),
        }[kind]
    context = 1 if _CUES[kind].search(before) else -1 if _OTHERWISE.search(before) else 0
    return 1 if strict else -1, 1 if listed else -1, context, int(has_neighbour)


def features(kind: str, value: str, before: str, after: str, is_valid: str) -> list[int]:
    """Places (from 1) of a span's features: its shape, length and neighbours, and
    whether the value itself ``is_valid``, since a check digit shows in no shape."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", value))
    words = (before.split() or [""])[-1].lower(), (after.split() or [""])[0].lower()
    marks = [shape, re.sub("9+", "9", shape), str(min(len(value), 40)), value[:2], f"<{words[0]}", f">{words[1]}", is_valid, ""]
    return sorted({crc32(f"{kind} {i} {x}".encode()) % FEATURES + 1 for i, x in enumerate(marks)})


def _described(text: str) -> tuple[list[dict]]:
    base = base_spans(text)
    spans = [(a, b, kind, True) for kind, a, b in base] + [(a, b, kind, False) for kind, a, b in proposed_spans(text, base)]
    order = sorted(spans)
    near = set()
    for left, right in zip(order, order[1:]):
        if right[0] - left[1] <= 100:
            near |= {left, right}
    found = []
    for span in sorted(spans, key=lambda x: (KINDS.index(x[2]), x)):
        start, end, kind, is_base = span
        before, after = text[max(start - 40, 0) : start], text[end : end + 40]
        # A run-on match may be long; its beginning tells its shape.
        value = text[start : min(end, start + 100)]
        vote = "".join("n-y"[x + 1] for x in votes(kind, value, before, span in near))
        marks = features(kind, value, before, after, vote[:2])
        found.append({"kind": kind, "start": start, "end": end, "base": is_base, "votes": vote, "marks": marks})
    return (found,)


def estimate_reliability(rows: list[tuple[str, str, int]], steps: int = 100) -> dict[tuple[str, str], float]:
    """How likely each kind and combination of votes is personal data.

    ``rows`` are kinds, votes and how many spans have them.  For personal and other
    spans alike, EM estimates how often each labeler says yes, nothing and no.  A
    few made-up spans on which every labeler is right keep the two sides apart.
    """
    if not rows:
        return {}
    kinds = sorted({kind for kind, _, _ in rows})
    kind = np.array([kinds.index(x) for x, _, _ in rows])
    said = np.array([["n-y".index(v) for v in vote] for _, vote, _ in rows])
    count = np.array([n for _, _, n in rows], float)
    chance = 1 / (1 + np.exp(-(said - 1).sum(axis=1).astype(float)))
    for _ in range(steps):
        logs = np.zeros((2, len(rows)))
        for side, weight in enumerate((count * (1 - chance), count * chance)):
            logs[side] = np.log(np.bincount(kind, weight, len(kinds)) + 1)[kind]
            for labeler in range(said.shape[1]):
                votes_given = np.bincount(said[:, labeler], weight, 3) + ([8, 2, 1], [1, 2, 8])[side]
                logs[side] += np.log(votes_given / votes_given.sum())[said[:, labeler]]
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return {(k, v): float(p) for (k, v, _), p in zip(rows, chance, strict=True)}


@dataclass
class SpanClassifier:
    """Weights of the features from 1 on, and a constant."""

    weights: list[float]
    bias: float

    def chance(self, marks: Column) -> Column:
        weights = F.lit(np.array(self.weights))
        total = F.aggregate(marks, F.lit(self.bias), lambda s, m: s + F.element_at(weights, m))
        return 1 / (1 + F.exp(-total))


def fit_classifier(marks: list[list[int]], chance: np.ndarray, steps: int = 300, rate: float = 1.0, l2: float = 1e-4) -> SpanClassifier:
    """Logistic regression on chances instead of labels."""
    w, b = np.zeros(FEATURES), 0.0
    if marks:
        row, mark = np.repeat(np.arange(len(marks)), [len(x) for x in marks]), np.concatenate(marks) - 1
        for _ in range(steps):
            off = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[mark], len(marks)) + b, -30, 30))) - chance
            w -= rate * (np.bincount(mark, off[row], FEATURES) / len(marks) + l2 * w)
            b -= rate * off.mean()
    return SpanClassifier(w.tolist(), float(b))


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.5, sample_spans: int = 20_000
) -> DataFrame:
    """``key`` and ``spans`` of every document: kind, start, end (in characters, end
    exclusive), whether the span is a plain form (``base``), and its ``score``.

    They are the plain forms and what the classifier finds likelier than
    ``threshold``, in the order of ``KINDS`` and place.  It learns from at most
    about ``sample_spans`` spans; votes are counted over all.  A null or empty text
    has no spans.  Repeated rows give repeated results; other columns are ignored.
    """
    fields = "spans array<struct<kind: string, start: int, end: int, base: boolean, votes: string, marks: array<int>>>"
    found = written(map_texts(docs, [key], text, fields, lambda: _described), "spans")
    single = found.select(F.col(key).alias("id"), F.inline("spans"))
    # At most 81 combinations for each kind.
    counted = single.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")).orderBy("kind", "votes").collect()
    chances = estimate_reliability([tuple(r) for r in counted])
    place = single.select("kind", "votes", "marks", F.struct("id", "start", "kind").alias("place"))
    learned = place.filter(sampled("place", sum(r.n for r in counted), sample_spans)).orderBy("place").collect()
    model = fit_classifier([r.marks for r in learned], np.array([chances[r.kind, r.votes] for r in learned]))
    scored = F.transform(
        "spans", lambda x: F.struct(x["kind"], x["start"], x["end"], x["base"], model.chance(x["marks"]).alias("score"))
    )
    return found.select(key, F.filter(scored, lambda x: x["base"] | (x["score"] > threshold)).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
