"""Token ids of all documents in compressed files, in ascending order of ``doc_id``.

The archive is a Parquet dataset, so writes are atomic and work on any store. A
row is a segment: some consecutive documents, their lengths, one frequency table
and the blocks that it encodes (see ``rans``). Part numbers and segment numbers
give the order. Each segment can be read on its own.

Defined results: a null text is empty and has only the end id; rows with a null
``doc_id`` come first; repeated rows are separate documents.
"""

from __future__ import annotations

import functools
import string
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsentry.llm.bpe import byte_letters
from cardsentry.llm.rans import FrequencyTable, decode_block, encode_block
from cardsentry.llm.tokenizer_text import lowered, parts, split_words

SEGMENT = 1 << 22
BLOCK = 1 << 20
REMEMBERED = 1 << 20
LETTERS = byte_letters()
#: Below this, letters are composed and their lower case does not depend on others.
FIRST_COMBINING = "\u0300"
ARCHIVE = "part int, segment int, n_ids long, doc_ids binary, no_id long, lengths binary, frequencies binary, blocks array<binary>"


class KnownWords(dict):
    """Ids of the words met last, as little-endian 32-bit numbers; words that are missing are encoded when asked for."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]):
        super().__init__()
        self.encode, self.older = encode, older

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.encode(word)
        if len(word) <= 64:
            self[word] = found
        return found


class WordTokenizer:
    """The library's ids of whole texts, as little-endian 32-bit numbers; each word is encoded once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.packed = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.known = KnownWords(self._encode, {})

    def _encode(self, word: str) -> bytes:
        # Signs after letters are a piece of their own, if they are letters in lower case too.
        letters = word.rstrip(string.punctuation)
        if len(letters) < len(word) and letters.lower().isalpha():
            return self.known[letters] + self.known[word[len(letters) :]]
        lower = word.lower()
        if lower.isalpha() and (lower.isascii() or max(lower) < FIRST_COMBINING):
            # One piece that needs no normalising: only the merges are left to do.
            tokens = self.merge(lower if lower.isascii() else "".join(map(LETTERS.__getitem__, lower.encode())))
            return b"".join([self.packed[token.id] for token in tokens])
        return b"".join(map(self.packed.__getitem__, self.tokenizer.encode(word, add_special_tokens=False).ids))

    def encode(self, text: str) -> bytes:
        out = []
        for part in parts(text):
            if len(self.known) >= REMEMBERED // 2:
                self.known = KnownWords(self._encode, dict(self.known))
            out += map(self.known.__getitem__, split_words(lowered(part)))
        return b"".join(out)


@functools.lru_cache(1)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_archive(documents: DataFrame, path: str, definition: str, end_id: int = 2) -> None:
    """Encode ``text`` of every document, append ``end_id``, and write the archive to ``path``."""

    def segment(number: int, doc_ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        table = FrequencyTable.of(ids)
        without = sum(doc_id is None for doc_id in doc_ids)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "segment": pa.array([number], pa.int32()),
            "n_ids": [len(ids)],
            "doc_ids": [np.array(doc_ids[without:], "<i8").tobytes()],
            "no_id": [without],
            "lengths": [np.array([len(text) // 4 for text in texts], "<i8").tobytes()],
            "frequencies": [table.to_bytes()],
            "blocks": [[encode_block(ids[i : i + BLOCK], table) for i in range(0, len(ids), BLOCK)]],
        })

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(definition), np.array([end_id], "<u4").tobytes()
        number, doc_ids, texts, size = 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(tokenizer.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment(number, doc_ids, texts)
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield segment(number, doc_ids, texts)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, ARCHIVE).write.parquet(path)


def read_archive(archive: DataFrame, with_ids: bool = False) -> DataFrame:
    """Per document, from the archive alone: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before it.
    """
    columns = "part int, segment int, doc_id long, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                value = lambda name: batch[name][row].as_py()
                table = FrequencyTable.from_bytes(value("frequencies"))
                ids = np.concatenate([decode_block(block.as_py(), table) for block in batch["blocks"][row]])
                lengths = np.frombuffer(value("lengths"), "<i8")
                ends = np.cumsum(lengths)
                data = memoryview(ids.astype("<u4").tobytes())
                doc_ids = [None] * value("no_id") + np.frombuffer(value("doc_ids"), "<i8").tolist()
                out = {
                    "part": pa.array([value("part")] * len(ends), pa.int32()),
                    "segment": pa.array([value("segment")] * len(ends), pa.int32()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "offset": ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends, lengths, strict=True)], pa.int64()),
                }
                if with_ids:
                    bounds = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                    out["ids"] = pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(out)

    documents = archive.select("part", "segment", "doc_ids", "no_id", "lengths", "frequencies", "blocks").mapInArrow(decode, columns)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = before(Window.orderBy("part"))  # one row per part file
    earlier_segments = before(Window.partitionBy("part").orderBy("segment"))
    parts_start = archive.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("part_start")
    )
    starts = archive.join(parts_start, "part").select(
        "part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(earlier_segments), F.lit(0))).alias("segment_start")
    )
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
