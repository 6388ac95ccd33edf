"""Token counts from a tokenizer compiled to a finite-state transducer.

The transducer reads the letters of a word.  A state holds what the tokens yet
to come depend on: each place where a token may still be open, the token before
that place, and how many tokens it stands above the least.  A transition is
annotated with the tokens that are certain once its letter is read.  States are
built when a text first leads to them, since all possible ones would not fit.

White space sets the transducer back to its first state.  The map of a chunk of
text is therefore the count between its first and last white space, with the
letters before and after; two such maps compose into one, so the chunks of a
long text are joined by a scan in any grouping.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from romcat.llm.bpe_automaton import BpeAutomaton
from romcat.llm.texts import Memo, map_texts
from romcat.llm.word_bpe import WordBpe, shared_spec, tokenizer_spec

#: Letters of a chunk; only speed and memory depend on it.
CHUNK = 1 << 16
_SPACE = re.compile(r"[ \t\n\r]")


class CountTransducer:
    """Counts tokens letter by letter; forgets its states when they grow many."""

    def __init__(self, bpe: WordBpe, limit: int = 200_000):
        self.bpe, self.limit = bpe, limit
        self._follows = BpeAutomaton(bpe).follows
        self._open = {x[:n] for x in bpe.ids for n in range(1, len(x))}
        self._forget()
        self._words = Memo(self.count_word, 300_000)
        self._pieces = Memo(lambda piece: sum(self._words[w] for w in bpe.words(piece)))

    def _forget(self) -> None:
        self._states = [(("", None, 0),)]
        self._number = {self._states[0]: 0}
        self._next: dict[tuple[int, str], tuple[int, int]] = {}

    def _token(self, state: int, letters: str) -> tuple[str, int]:
        """The token that ends with ``letters``, and its place in the count."""
        for begun, before, count in self._states[state]:
            token = begun + letters
            if token in self.bpe.ids and (before is None or self._follows[before, token]):
                return token, count + 1
        raise ValueError(f"no token ends with {letters!r}")

    def _build(self, state: int, letter: str) -> tuple[int, int]:
        token, sure = self._token(state, letter)
        places = [("", token, sure)]
        for begun, before, count in self._states[state]:
            if begun + letter in self._open:
                places.append((begun + letter, before, count))
                sure = min(sure, count)
        new = tuple([(b, t, n - sure) for b, t, n in places] if sure else places)
        number = self._number.setdefault(new, len(self._states))
        if number == len(self._states):
            self._states.append(new)
        arc = self._next[state, letter] = number, sure
        return arc

    def count_word(self, word: str) -> int:
        if word in self.bpe.special:
            return 1
        if len(self._states) > self.limit:
            self._forget()
        state = total = 0
        letters = self.bpe.spell(word)
        for letter in letters[:-1]:
            state, sure = self._next.get((state, letter)) or self._build(state, letter)
            total += sure
        return total + self._token(state, letters[-1] + self.bpe.end)[1]

    def count(self, text: str) -> int:
        return sum(map(self._pieces.__getitem__, self.bpe.pieces(text)))

    def chunk_map(self, chunk: str) -> tuple[str, int, str] | str:
        """Letters up to the first white space, tokens between it and the last
        one, letters from there; the chunk itself if it has no white space."""
        first = _SPACE.search(chunk)
        if not first:
            return chunk
        last = max(map(chunk.rfind, " \t\n\r"))
        return chunk[: first.start()], self.count(chunk[first.start() : last]), chunk[last + 1 :]

    def compose(self, left, right):
        if isinstance(left, str):
            return left + right if isinstance(right, str) else (left + right[0], *right[1:])
        if isinstance(right, str):
            return *left[:2], left[2] + right
        return left[0], left[1] + self.count(left[2] + right[0]) + right[1], right[2]

    def count_text(self, text: str, size: int = CHUNK) -> int:
        """The count of a text of any length, from the maps of its chunks."""
        maps = [self.chunk_map(text[at : at + size]) for at in range(0, len(text), size)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(maps) & ~1 :]
        whole = maps[0] if maps else ""
        return self.count(whole) if isinstance(whole, str) else self.count(whole[0]) + whole[1] + self.count(whole[2])


def count_tokens(
    docs: DataFrame, key: str = "doc_id", text: str = "text", spec: str | None = None, limit: int = 2048
) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    A null or empty text has no bytes and no tokens.  Repeated rows give
    repeated results; other columns are ignored.
    """
    spec = shared_spec(docs.sparkSession, spec or tokenizer_spec("word_bpe_49k.json"))

    def start():
        transducer = CountTransducer(WordBpe(spec.value))
        return lambda content: (len(content.encode()), transducer.count_text(content))

    counted = map_texts(docs, [key], text, "n_bytes long, n_tokens long", start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
