"""A word-level BPE tokenizer file: its merges and how it splits a text.

Covers files whose tokenizer normalises to NFC and lower case, splits with a
pattern, spells words in byte letters and marks the end of a word.  Special
strings inside a text are single tokens, as in the library these files are for.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import regex
from pyspark.sql import SparkSession


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable Latin-1 bytes stand for
    themselves, the others take the letters from U+0100 on in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


class WordBpe:
    """Vocabulary, merges and splitting rules of one tokenizer file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        #: Place of each merge, and the merge that made each token.
        self.rank = {pair: k for k, pair in enumerate(pairs)}
        self.made = {a + b: (k, a, b) for k, (a, b) in enumerate(pairs)}
        if len(self.made) < len(pairs):
            raise ValueError("two merges make the same token")
        split = next(x for x in data["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self._split = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._letters = byte_letters()
        self._space = regex.compile(r"\p{White_Space}+")

    def pieces(self, text: str) -> list[str]:
        """The text cut at white space.  No word, special string or composed
        letter crosses it, so each piece has the same words wherever it stands."""
        # Python also cuts at four control characters that are not white space here.
        if any(x in text for x in "\x1c\x1d\x1e\x1f"):
            return self._space.split(text)
        return text.split()

    def words(self, text: str) -> list[str]:
        """The words of a text in order, special strings among them."""
        if self._special.search(text):
            parts = self._special.split(text)
            return [w for p in parts for w in ([p] if p in self.special else self._plain(p))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        # Lower case letter by letter: a sigma that ends a word stays a plain one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._split.findall(text)

    def spell(self, word: str) -> str:
        """The word in byte letters."""
        if word.isascii() and word.isprintable():
            return word
        return "".join(self._letters[b] for b in word.encode())


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default $TOKENIZER_DIR.
    Read where the job starts: executors need not see the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def shared_spec(spark: SparkSession, spec: str):
    """The file's text as a broadcast value; vocabularies are a few megabytes."""
    if len(spec) > 64 << 20:
        raise ValueError("a tokenizer file over 64 MiB is not one to broadcast")
    return spark.sparkContext.broadcast(spec)
