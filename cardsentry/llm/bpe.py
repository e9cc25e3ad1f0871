"""Byte-pair encoding and decoding as streams.

Encoding cuts a text into words and words into pieces (letters, single digits,
other signs), which are merged on their own. Each piece goes through a transducer
that never holds the whole piece: no token is longer than the longest one of the
merge list, so the encoding of any longer text passes through one of the last
positions within that length. Tokens on which the encodings of all those prefixes
agree are stable and leave at once. The merge list itself is applied only to learn
whether two tokens can be neighbours. Ids of recent pieces of usual length are
remembered.

Decoding is a state machine too: ids give bytes, and characters leave when their
last byte has come.

Defined results: a null or empty text has no tokens. Letters that a Unicode
version newer than the tokenizers library's has added count as letters.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.tokenizer_text import Memory, lowered, parts, split_words
from cardsentry.llm.words import portions, strings

END = "</w>"
LONG = 64
REMEMBERED = 1 << 18
NEVER = 1 << 62
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte) if byte in printable else chr(256 + others.index(byte)) for byte in range(256)]


class Merges:
    """The vocabulary and merge list of a tokenizer with word ends."""

    def __init__(self, definition: str):
        model, added = json.loads(definition)["model"], json.loads(definition)["added_tokens"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {number: name for name, number in self.ids.items()}
        self.special = {token["content"]: token["id"] for token in added}
        self.names |= {number: name for name, number in self.special.items()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        #: For a pair of ids, its rank and the merged id in one number.
        self.merged = {self.ids[a] << 20 | self.ids[b]: rank << 20 | self.ids[a + b] for rank, (a, b) in enumerate(pairs)}
        letters = byte_letters()
        self.inner = [self.ids[letter] for letter in letters]
        self.last = [self.ids[letter + END] for letter in letters]
        code = {letter: byte for byte, letter in enumerate(letters)}
        self.inner_tokens: dict[bytes, int] = {}
        self.last_tokens: dict[bytes, int] = {}
        for name, number in self.ids.items():
            ends = name.endswith(END) and name != END
            (self.last_tokens if ends else self.inner_tokens)[bytes(code[c] for c in name.removesuffix(END if ends else ""))] = number
        self.lookahead = max(map(len, [*self.inner_tokens, *self.last_tokens]))
        size = max(self.names) + 1
        self.same, self.decimals = list(range(size)), [str(i) for i in range(size)]
        self.name_bytes = [b" " + self.names.get(i, "").encode() for i in range(size)]
        self.text_bytes = [b""] * size
        for text, number in self.special.items():
            self.text_bytes[number] = text.encode()
        for tokens, after in ((self.inner_tokens, b""), (self.last_tokens, b" ")):
            for data, number in tokens.items():
                self.text_bytes[number] = data + after
        self.words, self.pieces = Memory(REMEMBERED), Memory(REMEMBERED)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges in order of rank, each from left to right."""
        merged = self.merged.get
        while len(ids) > 1:
            found = [merged(a << 20 | b, NEVER) for a, b in zip(ids, ids[1:])]
            best = min(found)
            if best == NEVER:
                break
            new, out, place = best & 0xFFFFF, [], 0
            while place < len(ids):
                if place < len(found) and found[place] == best:
                    out.append(new)
                    place += 2
                else:
                    out.append(ids[place])
                    place += 1
            ids = out
        return ids

    @functools.lru_cache(1 << 18)
    def _adjacent(self, left: bytes, right: bytes, ends: bool) -> bool:
        """Whether two tokens stay as they are when they meet."""
        symbols = [self.inner[byte] for byte in left + right]
        if ends:
            symbols[-1] = self.last[right[-1]]
        return self.merge(symbols) == [self.inner_tokens[left], (self.last_tokens if ends else self.inner_tokens)[right]]

    def _last_length(self, text: bytearray, lengths: list[int | None], fixed: int, end: int, last: bool = False) -> int:
        """Length of the last token of the text up to ``end``; no token begins before ``fixed``."""
        if not last and (known := lengths[end]) is not None:
            return known
        tokens, low = self.last_tokens if last else self.inner_tokens, max(fixed, end - self.lookahead)
        tail = bytes(text[low:end])
        for place in range(len(tail)):
            right = tail[place:]
            if right in tokens:
                start = low + place
                before = self._last_length(text, lengths, fixed, start)
                if not before or self._adjacent(bytes(text[start - before : start]), right, last):
                    lengths[end] = len(right)
                    return len(right)
        raise ValueError("the merge list does not keep its own tokens")

    def stream(self, piece: Iterable[int]) -> Iterator[int]:
        """Ids of one piece, given as bytes; holds only the last stable token and what follows it.

        ``lengths[p]`` is the length of the last token when the text up to
        position p is encoded, once that was asked for; ``fixed`` is the end of
        the last stable token.
        """
        text, lengths, fixed = bytearray(), [0], 0
        source = iter(piece)
        following = bytes(itertools.islice(source, 2 * self.lookahead))
        while following:
            text += following
            lengths += [None] * len(following)
            following = bytes(itertools.islice(source, 2 * self.lookahead))
            size, ends = len(text), not following
            live = {size} if ends else set(range(size - self.lookahead + 1, size + 1))
            while len(live) > 1:
                newest = max(live)
                live.remove(newest)
                live.add(newest - self._last_length(text, lengths, fixed, newest))
            stable = position = live.pop()
            tokens = []
            while position > fixed:
                last = ends and position == size
                start = position - self._last_length(text, lengths, fixed, position, last)
                tokens.append((self.last_tokens if last else self.inner_tokens)[bytes(text[start:position])])
                position = start
            yield from reversed(tokens)
            if stable > fixed:
                kept = lengths[stable]
                text, lengths, fixed = text[stable - kept :], [0] * kept + lengths[stable:], kept

    def piece_ids(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece; pieces of usual length are remembered."""
        if (known := self.pieces.recent.get(piece) or self.pieces.find(piece)) is not None:
            return known
        data = piece.encode()
        found = tuple(map(self.same.__getitem__, self.stream(data)))
        if len(data) <= LONG:
            self.pieces.keep(piece, found)
        return found

    def word_ids(self, word: str) -> tuple[int, ...]:
        """Ids of a run of characters without white space."""
        if self.special_pattern and (special := self.special_pattern.search(word)):
            before, after = word[: special.start()], word[special.end() :]
            return (*self.word_ids(before), self.special[special[0]], *self.word_ids(after))
        # Each character on its own: a final sigma is not treated differently.
        normal = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        pieces = PIECES.findall(normal)
        return self.piece_ids(pieces[0]) if len(pieces) == 1 else tuple(i for piece in pieces for i in self.piece_ids(piece))

    def encode(self, text: str) -> Iterator[list[int]]:
        """Ids of a text, part by part."""
        for part in parts(text):
            ids: list[int] = []
            recent = self.words.recent
            for word in split_words(lowered(part)):
                found = recent.get(word)
                if found is None:
                    found = self.words.find(word)
                    if found is None:
                        found = self.word_ids(word)
                        if len(word) <= LONG:
                            self.words.keep(word, found)
                    recent = self.words.recent
                ids += found
            yield ids


class Decoder:
    """Turns ids into text as they come.

    With ``names``, the text is what a tokenizer without a decoder returns: the
    tokens' printable names with spaces between them. Otherwise it is the encoded
    text, where each end of a word is a space.
    """

    def __init__(self, merges: Merges, names: bool = False):
        self.table = merges.name_bytes if names else merges.text_bytes
        self.skip = int(names)
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        data = b"".join(map(self.table.__getitem__, ids))
        if self.skip and data:
            data, self.skip = data[1:], 0
        return self.characters.decode(data, final)


@functools.lru_cache(2)
def merges_of(definition: str) -> Merges:
    return Merges(definition)


def round_trip_digests(text: Column, definition: str) -> Column:
    """Encode and decode: struct ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (of the tokens' names)."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merges = merges_of(definition)
        for texts in batches:
            rows = []
            for value in texts:
                count, ids_hash, text_hash, decoder = 0, hashlib.sha256(), hashlib.sha256(), Decoder(merges, names=True)
                for ids in merges.encode(value or ""):
                    if ids:
                        ids_hash.update(((" " if count else "") + " ".join(map(merges.decimals.__getitem__, ids))).encode())
                        text_hash.update(decoder.feed(ids).encode())
                        count += len(ids)
                text_hash.update(decoder.feed([], final=True).encode())
                rows.append((count, ids_hash.hexdigest(), text_hash.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def with_token_ids(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with ``token_ids`` (array of int) instead of ``text``; a null text has no ids."""
    kept = [name for name in documents.columns if name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = merges_of(definition)
        for batch in batches:
            texts, others = batch["text"], batch.select(kept)
            for start, end in portions(strings(texts)):
                rows = texts[start:end].to_pylist()
                ids = [np.concatenate([np.array(part, np.int32) for part in merges.encode(text or "")]) for text in rows]
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*others.slice(start, end - start).columns, column], [*kept, "token_ids"])

    schema = documents.select(*kept, F.array().cast("array<int>").alias("token_ids")).schema
    return documents.mapInArrow(encode, schema)
