"""Main text of web pages through wrappers inferred for each host.

Pages of one host are made from few templates.  A page's template shows in the
order of its text slots, each known by the elements around it.  The slot lists
of a host are aligned one after another into a union-free regular expression, as
in RoadRunner (Crescenzi, Mecca and Merialdo, 2001): what some pages lack becomes
optional, what comes several times running becomes a repeated slot.  Pages with
little in common get wrappers of their own, one for each template.

Each page is matched against its wrapper, which tells the slots of main text.  They
are those of the article or main part, if the page's form has one; else they are what
varies, and texts that begin or end a slot alike on all pages are part of the template.
Menus, adverts, forms, comments and other surroundings never hold main text,
unless the whole article stands inside them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from difflib import SequenceMatcher
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.llm.groups import map_groups, written
from romcat.llm.texts import map_texts

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)
    |<(?P<raw>script|style|noscript|template|svg|textarea|iframe|title)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|$)|$)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|$)
    |<(?P<close2>/?)(?P<tag2>[a-z][^\s/>]*)[^>]*(?:>|$)""",
    re.I | re.S | re.X,
)
#: Elements within a line of text; all others begin a new block.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that group blocks; they make up the path of a slot.
_PARTS = set("article aside body div dialog fieldset footer form header main menu nav section select table ul ol dl button".split())
#: Parts that run on within a text; they count only as surroundings.
_RUNNING = set("table ul ol dl".split())
_AROUND = set("aside button dialog footer form header menu nav select fieldset".split())
_AROUND_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bhas.)(?<!\bwith.)(?<!\bno.)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|masthead|menu|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def text_slots(page: str) -> list[tuple[str, str]]:
    """Path and text of each block of a page, in order.  A path lists the parts
    around the block; ``!`` marks surroundings.  Unclosed parts end with the
    part they are in, and a part's end that was never begun is ignored."""
    found: list[tuple[str, str]] = []
    path: list[tuple[str, str]] = []
    line: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            found.append(("/".join(x for _, x in path if x), text))
        line.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        line.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            line.append(" " if tag == "br" else "")
            continue
        end_block()
        if tag not in _PARTS:
            continue
        if token["close"] or token["close2"]:
            places = [i for i, (name, _) in enumerate(path) if name == tag]
            if places:
                del path[places[-1] :]
        elif not (token["attributes"] or "").rstrip().endswith("/"):
            names = " ".join("".join(x) for x in _NAME.findall(token["attributes"] or ""))
            inside = any(name in ("article", "main") for name, _ in path)
            # An article's own header holds its title.
            around = (tag in _AROUND and not (tag == "header" and inside)) or (
                tag not in ("body", "article", "main") and _AROUND_NAME.search(names)
            )
            path.append((tag, f"!{tag}" if around else "" if tag in _RUNNING else tag))
    line.append(page[at:])
    end_block()
    return found


def align(wrapper: list[tuple[str, bool, bool]], slots: list[tuple[str, bool, bool]]) -> list[tuple[str, bool, bool]]:
    """One expression for both: (path, optional, repeated) for each slot."""
    merged: list[tuple[str, bool, bool]] = []
    left, right = [x[0] for x in wrapper], [x[0] for x in slots]
    for kind, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [(x[0], x[1] or y[1], x[2] or y[2]) for x, y in zip(wrapper[a:b], slots[c:d], strict=True)]
        else:
            merged += [(x[0], True, x[2]) for x in (*wrapper[a:b], *slots[c:d])]
    return fold(merged)


def fold(slots: list[tuple[str, bool, bool]]) -> list[tuple[str, bool, bool]]:
    """Equal neighbours become one repeated slot."""
    folded: list[tuple[str, bool, bool]] = []
    for path, optional, repeated in slots:
        if folded and folded[-1][0] == path:
            folded[-1] = (path, folded[-1][1] and optional, True)
        else:
            folded.append((path, optional, repeated))
    return folded


def marked_part(paths: set[str]) -> set[str]:
    """The paths inside the page's article, or else its main part; none if it
    marks neither.  One inside surroundings counts if no other is outside them."""
    found = []
    for rank, part in enumerate(("article", "main")):
        for path in paths:
            steps = path.split("/")
            if part in steps:
                outside, inside = steps[: steps.index(part)], steps[steps.index(part) :]
                if not any(x[0] == "!" for x in inside):
                    found.append((sum(x[0] == "!" for x in outside), rank, path))
    best = min(found, default=(0, 0, ""))[:2]
    return {path for *order, path in found if tuple(order) == best}


def _expression(slots: list[tuple[str, bool, bool]]) -> str:
    return " ".join(f"({path}){'*' if o and r else '+' if r else '?' if o else ''}" for path, o, r in slots)


def _parsed(expression: str) -> list[tuple[str, bool, bool]]:
    return [(p, s in ("?", "*"), s in ("+", "*")) for p, s in re.findall(r"\(([^)]*)\)([*+?]?)", expression)]


def page_blocks(page: str) -> tuple[str, list[dict]]:
    """The page's form, an expression, and its blocks: ``slot`` is the place in the
    form, ``start`` and ``end`` count the slot's blocks before and after."""
    found = text_slots(page)
    blocks = []
    for slot, (_, run) in enumerate(groupby(found, key=lambda x: x[0])):
        texts = [text for _, text in run]
        blocks += [{"slot": slot, "start": i, "end": len(texts) - 1 - i, "text": x} for i, x in enumerate(texts)]
    return _expression(fold([(path, False, False) for path, _ in found])), blocks


def main_slots(paths: list[str]) -> tuple[list[int], bool]:
    """The slots of a form that may hold main text, and whether the form marks them."""
    marked = marked_part(set(paths))
    return [i for i, path in enumerate(paths) if path in marked or not marked and "!" not in path], bool(marked)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def template_texts(forms: list[dict]) -> list[tuple]:
    """``host``, ``form``, its ``wrapper`` and its ``main`` slots, with the number of
    texts that begin and end each of them on every page of the template.

    Each form comes with ``seen``: for every slot and place from its start (0, 1,
    ...) or end (-1, -2, ...) the least and greatest digest and the pages.  It is
    empty for forms that mark their main text, which is kept whole."""
    templates: list[tuple[list, list[dict]]] = []
    for form in sorted(forms, key=lambda x: x["form"]):
        slots = _parsed(form["form"])
        for n, (wrapper, members) in enumerate(templates):
            if SequenceMatcher(None, [x[0] for x in wrapper], [x[0] for x in slots], autojunk=False).ratio() >= 0.5:
                templates[n] = (align(wrapper, slots), [*members, form])
                break
        else:
            templates.append((slots, [form]))
    found = []
    for wrapper, members in templates:
        paths, places = [x[0] for x in wrapper], []
        merged: dict[tuple[int, int], list[tuple[int, int, int]]] = defaultdict(list)
        for form in members:
            same = SequenceMatcher(None, paths, [x[0] for x in _parsed(form["form"])], autojunk=False).get_matching_blocks()
            places.append({b + i: a + i for a, b, size in same for i in range(size)})
            for x in form["seen"]:
                if x["slot"] in places[-1]:
                    merged[places[-1][x["slot"]], x["place"]].append((x["least"], x["most"], x["pages"]))
        pages = {at: sum(x[2] for x in seen) for at, seen in merged.items()}
        alike = {at for at, seen in merged.items() if min(x[0] for x in seen) == max(x[1] for x in seen)}
        if len(alike) == len(merged):
            alike = set()  # copies of one page do not show what varies

        def fixed(slot: int, place: int, step: int) -> int:
            # Two pages may be copies of one text; three that agree share a template.
            count = 0
            while (slot, place) in alike and pages[slot, place] == pages[slot, 0] >= 3:
                count, place = count + 1, place + step
            return count

        for form, place in zip(members, places, strict=True):
            slots, is_marked = main_slots([x[0] for x in _parsed(form["form"])])
            texts = [
                {"slot": own, "first": 0, "last": 0} if is_marked or own not in place
                else {"slot": own, "first": fixed(place[own], 0, 1), "last": fixed(place[own], -1, -1)}
                for own in slots
            ]
            found.append((form["host"], form["form"], _expression(wrapper), texts))
    return found


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The wrapper and main slots of each form of a host's pages, as ``template_texts``
    gives them.  Pages without a host share no template, so none of their texts is fixed."""

    def start():
        def work(content: str) -> tuple[str, list[dict]]:
            form, blocks = page_blocks(content)
            slots, is_marked = main_slots([x[0] for x in _parsed(form)])
            if is_marked:
                return form, []
            ends = [(x["slot"], at, _digest(x["text"])) for x in blocks if x["slot"] in slots for at in (x["start"], -1 - x["end"])]
            return form, [{"slot": slot, "place": at, "digest": digest} for slot, at, digest in ends]

        return work

    named = pages.select(host(url).alias("host"), page)
    seen = map_texts(named, ["host"], page, "form string, ends array<struct<slot: int, place: int, digest: long>>", start)
    ends = F.when(F.col("host") != "", F.col("ends"))
    places = seen.select("host", "form", F.inline_outer(ends)).groupBy("host", "form", "slot", "place")
    places = places.agg(F.min("digest").alias("least"), F.max("digest").alias("most"), F.count("*").alias("pages"))
    place = F.when(F.col("slot").isNotNull(), F.struct("slot", "place", "least", "most", "pages"))
    forms = places.groupBy("host", "form").agg(F.collect_list(place).alias("seen"))
    forms = written(forms, "page-forms")
    # A host with very many forms is shared out, some thousand forms a group.
    shares = forms.groupBy("host").agg(F.ceil(F.count("*") / 1000).alias("shares"))
    shared = forms.join(shares, "host").withColumn("share", F.pmod(F.hash("form"), F.col("shares"))).drop("shares")
    fields = "host string, form string, wrapper string, main array<struct<slot: int, first: int, last: int>>"
    return map_groups(shared, ["host", "share"], fields, template_texts)


def host(url: str):
    """Lower-case host of an address, empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks are joined by one line break.  A page without main text, or without
    html, has an empty text.  Repeated rows give repeated results; other columns
    are ignored.
    """
    wrappers = written(infer_wrappers(pages, url, page).select("host", "form", "main"), "page-wrappers")

    def start():
        return page_blocks

    fields = "form string, blocks array<struct<slot: int, start: int, end: int, text: string>>"
    known = map_texts(pages.select(key, url, page, host(url).alias("host")), [key, url, "host"], page, fields, start)

    def is_main(block):
        return F.exists(
            "main", lambda x: (x["slot"] == block["slot"]) & (block["start"] >= x["first"]) & (block["end"] >= x["last"])
        )

    text = F.array_join(F.transform(F.filter("blocks", is_main), lambda b: b["text"]), "\n")
    texts = known.join(wrappers, ["host", "form"]).select(key, url, text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
