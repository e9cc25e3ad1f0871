"""What the token operators share: reading a tokenizer definition and cutting texts into words.

The tokenizers here drop white space and never join characters across it, so a
text's ids are those of its words one after the other. Most words are frequent,
so each worker remembers the ids of the words it met last.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

PART = 1 << 18
#: Python's split() also cuts at these, which are not Unicode white space.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = re.compile(r"[^\S\x1c-\x1f]+")
_PART_END = re.compile(r"[^\S\x1c-\x1f]")


class Memory:
    """Values of the keys used last: at most ``most``, in two halves, of which the older one is dropped at once."""

    def __init__(self, most: int):
        self.half = most // 2
        self.recent: dict = {}
        self.older: dict = {}

    def find(self, key):
        """The value of a key that is not in ``recent``, or None; a found key becomes recent."""
        found = self.older.get(key)
        if found is not None:
            self.keep(key, found)
        return found

    def keep(self, key, value) -> None:
        if len(self.recent) >= self.half:
            self.older, self.recent = self.recent, {}
        self.recent[key] = value


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def parts(text: str) -> Iterator[str]:
    """The text in parts of about ``PART`` characters that end at white space."""
    start = 0
    while len(text) - start > PART and (end := _PART_END.search(text, start + PART)):
        yield text[start : end.start()]
        start = end.end()
    yield text[start:] if start else text


def lowered(text: str) -> str:
    """The text in lower case if a lower-casing tokenizer gives it the same ids, else the text itself.

    That needs composed characters before and after, no letter whose lower case
    depends on its neighbours or has two characters, and no special token.
    """
    if "<|" in text or "İ" in text or "Σ" in text or not unicodedata.is_normalized("NFC", text):
        return text
    lower = text.lower()
    return lower if unicodedata.is_normalized("NFC", lower) else text


def split_words(text: str) -> list[str]:
    """Runs of characters other than Unicode white space."""
    if _SEPARATORS.search(text):
        return [word for word in _WHITE.split(text) if word]
    return text.split()
