"""BPE encoding and decoding with a tokenization automaton.

The automaton reads tokens and accepts exactly those sequences that BPE itself
would produce (Berglund, Martens and van der Merwe, "Constructing a BPE
Tokenization DFA", 2024).  It starts with one state that accepts every sequence
of single letters.  Each merge of ``u`` and ``v`` then adds a gadget, in order
of rank: ``v`` may no longer follow ``u``, and the new token ``uv`` may stand
where ``u`` could, with the followers that ``v`` had at that moment.

A state is thus known by the last token read.  Copying its followers at each of
some 49,000 merges would take gigabytes, so a state keeps only which state it
was copied from and when; `BpeAutomaton.follows` walks back through the copies
and remembers the answer as a table entry.

A word has one path through the automaton that spells it.  The search for it
tries long tokens first and never enters a state twice at the same letter.  Arcs
are labelled with tokens, so decoding emits the labels of the path's arcs.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romcat.llm.texts import Memo, map_texts
from romcat.llm.word_bpe import WordBpe, shared_spec, tokenizer_spec


class BpeAutomaton:
    """The automaton of one tokenizer file; reads and writes whole words."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self.follows = Memo(self._follows, 2_000_000)
        self._size = max(bpe.ids.values()) + 1
        self._labels = {i: token for token, i in bpe.ids.items()}
        #: The same answers by number: the first token's id times ``_size``, plus the second's.
        self._arcs = Memo(lambda arc: self._follows(tuple(self._labels[i] for i in divmod(arc, self._size))), 500_000)
        inner = [x for x in bpe.ids if not x.endswith(bpe.end)]
        lengths: dict[str, set[int]] = {}
        for token in filter(lambda x: len(x) > 2, inner):
            lengths.setdefault(token[:3], set()).add(len(token))
        #: How long the tokens are that begin with three letters, the longest first.
        self._lengths = {x: (*sorted(n, reverse=True), 2, 1) for x, n in lengths.items()}

    def _follows(self, pair: tuple[str, str]) -> bool:
        """May the second token follow the first?  Undoes the later of the two
        copies until a merge forbids the pair or only letters are left."""
        left, right = pair
        rank, made, letter = self.bpe.rank, self.bpe.made, (-1, "", "")
        before = len(rank)
        while True:
            if rank.get((left, right), before) < before:
                return False
            (a, _, left_end), (b, right_start, _) = made.get(left, letter), made.get(right, letter)
            if a < 0 and b < 0:
                return True
            if a >= b:
                before, left = a, left_end
            if b >= a:
                # Of two overlapping places for the same merge, the first one wins.
                before, right = b + (b > a), right_start

    def encode(self, word: str) -> list[int]:
        """The token ids of one word that is not a special string."""
        letters, ids, arcs, many = self.bpe.spell(word), self.bpe.ids, self._arcs, self._size
        size, tokens, starts, dead = len(letters), [], [], set()
        at, stop = 0, size
        while at < size:
            arc = tokens[-1] * many if tokens else -1
            for end in (size, *[at + n for n in self._lengths.get(letters[at : at + 3], (2, 1)) if at + n < size]):
                if end > stop:
                    continue
                token = ids.get(letters[at:end] if end < size else letters[at:] + self.bpe.end)
                if token is not None and (arc < 0 or arcs[arc + token]) and (end, token) not in dead:
                    tokens.append(token)
                    starts.append(at)
                    at, stop = end, size
                    break
            else:  # no path from here: leave the last token for a shorter one
                dead.add((at, tokens.pop()))
                at, stop = starts.pop(), at - 1
        return tokens


class WordEncoder:
    """Encodes texts, remembering the ids of words and of what stands between blanks."""

    def __init__(self, spec: str):
        self.bpe = bpe = WordBpe(spec)
        automaton = BpeAutomaton(bpe)
        self._words = Memo(lambda word: array("i", automaton.encode(word)).tobytes(), 200_000)
        special = {x: array("i", [i]).tobytes() for x, i in bpe.special.items()}
        self._pieces = Memo(lambda piece: b"".join([special.get(w) or self._words[w] for w in bpe.words(piece)]), 300_000)
        self._labels = np.array([""] * (max(*bpe.ids.values(), *bpe.special.values()) + 1), object)
        for token, i in (bpe.ids | bpe.special).items():
            self._labels[i] = token

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self.bpe.pieces(text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self._labels[ids].tolist())


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    """Kept by a Python worker from one task to the next, with all it remembers."""
    return WordEncoder(spec)


def encode_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", spec: str | None = None, with_text: bool = True
) -> DataFrame:
    """Token ids of every document, and the text they decode to.

    Columns: ``key``, ``n_tokens``, ``ids`` and ``ids_sha256`` (of the decimal ids
    joined by one space); ``with_text`` adds ``decoded`` (the arc labels, joined by
    one space) and ``decoded_sha256``.  The digests are computed only where they are
    read.  A null or empty text has no tokens.  Repeated rows give repeated results;
    other columns are ignored.
    """
    spec = shared_spec(docs.sparkSession, spec or tokenizer_spec("word_bpe_49k.json"))

    def start():
        encoder = _encoder(spec.value)

        def work(content: str) -> tuple:
            ids = encoder.encode(content)
            return (len(ids), ids, encoder.decode(ids)) if with_text else (len(ids), ids)

        return work

    fields = "n_tokens long, ids array<int>" + ", decoded string" * with_text
    coded = map_texts(docs, [key], text, fields, start)
    digests = {"ids_sha256": F.sha2(_spaced("ids"), 256)}
    return coded.withColumns(digests | ({"decoded_sha256": F.sha2("decoded", 256)} if with_text else {}))


def _spaced(ids: str) -> Column:
    return F.array_join(F.col(ids).cast("array<string>"), " ")


def decode_documents(coded: DataFrame, key: str = "doc_id", ids: str = "ids", spec: str | None = None) -> DataFrame:
    """``key`` and ``decoded``, the text that given token ids stand for, as
    ``encode_documents`` gives it.  Ids that no token has are left out."""
    spec = shared_spec(coded.sparkSession, spec or tokenizer_spec("word_bpe_49k.json"))

    def start():
        bpe = WordBpe(spec.value)
        labels = {str(i): token for token, i in (bpe.ids | bpe.special).items()}
        return lambda content: (" ".join([labels[x] for x in content.split() if x in labels]),)

    return map_texts(coded.select(key, _spaced(ids).alias("_ids")), [key], "_ids", "decoded string", start)
