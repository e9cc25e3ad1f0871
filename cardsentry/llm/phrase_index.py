"""Phrases of a benchmark in training documents, found with a positional inverted index.

The index is dealt over shards of whole documents. A shard has a sorted list of its
words and, for each word, the positions where it stands. A phrase is looked up from
its rarest word in the shard: each position of that word proposes a place for the
phrase, and the lists of its other words, rarest first, confirm or reject it. Near
matches need every word of the phrase around a position of the rarest one, in any
order.

Phrases are taken in blocks of bounded size, each compared with all shards.

A word is a run of characters other than ASCII signs and white space; A to Z count as
a to z. Words are compared by hashes of 64 bits. Defined results: a null text has no
words; an item without words has no phrases; items with equal ids are one item, and
those without an id mark words but are not listed.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.vectors import unpacked
from cardsentry.llm.words import Words, cut, pieces, portions
from cardsentry.session import work_folder

WINDOW = 10
SHARD_BYTES = 1 << 22
ITEMS_AT_ONCE = 10_000
PLACES_AT_ONCE = 1 << 20
SHARD = "rows array<long>, ids array<{}>, bounds binary, terms binary, starts binary, positions binary"
#: What each byte counts as: itself, its lower case, or a space between words.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def cut_plain(column: pa.Array) -> Words:
    """Words of texts in lower case, cut at every ASCII sign."""
    _, offsets, data = column.buffers()
    plain = pa.py_buffer(_PLAIN[np.frombuffer(data or b"", np.uint8)])
    return cut(pa.Array.from_buffers(pa.large_string(), len(column), [None, offsets, plain], offset=column.offset))


def index_documents(documents: DataFrame) -> DataFrame:
    """The index of ``documents`` (``row``, ``doc_id``, ``text``), one row for each shard."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch["text"]):
                for start, end in portions(texts, SHARD_BYTES):
                    words = cut_plain(texts[start:end])
                    hashes = words.hashes()
                    order = np.argsort(hashes, kind="stable")
                    terms, starts = np.unique(hashes[order], return_index=True)
                    shard = words.bounds.astype(np.int64), terms, np.append(starts, len(order)).astype(np.int64), order.astype(np.uint32)
                    kept = [pa.ListArray.from_arrays([0, end - start], batch[name].slice(first + start, end - start)) for name in ("row", "doc_id")]
                    yield pa.RecordBatch.from_arrays([*kept, *[pa.array([part.tobytes()]) for part in shard]], names)

    schema = SHARD.format(documents.schema["doc_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]
    return documents.select("row", "doc_id", "text").mapInArrow(index, schema)


@dataclass
class Phrases:
    """Different phrases, shorter ones filled up with 0, and the items that hold each."""

    words: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    names: list[str | None]

    def owners(self, pairs: np.ndarray, numbers: np.ndarray) -> list[list[str]]:
        """Names of the items that hold a document's phrases, for (document, phrase) pairs in order and the documents asked for."""
        bounds = np.searchsorted(pairs[:, 0], [numbers, numbers + 1]).T
        found = []
        for start, end in bounds:
            items = {i for phrase in pairs[start:end, 1] for i in self.items[self.item_bounds[phrase] : self.item_bounds[phrase + 1]].tolist()}
            found.append([self.names[i] for i in items if self.names[i] is not None])
        return found


def phrases_of(items: list[tuple[str | None, str]], window: int) -> Phrases:
    """Every run of ``window`` words of each item, or all words of an item with fewer."""
    words = cut_plain(pa.array([text for _, text in items], pa.large_string()))
    hashes, counts = np.append(words.hashes(), np.zeros(window, np.uint64)), np.diff(words.bounds)
    runs = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(items)), runs)
    place = np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs) + words.bounds[:-1][item]
    lengths = np.minimum(counts, window)[item]
    inside = np.arange(window) < lengths[:, None]
    table = np.column_stack([np.where(inside, hashes[place[:, None] + np.arange(window)], 0), lengths.astype(np.uint64)])
    different, which = np.unique(table, axis=0, return_inverse=True)
    owners = np.unique(np.column_stack([which.ravel(), item]), axis=0)
    bounds = np.searchsorted(owners[:, 0], np.arange(len(different) + 1))
    return Phrases(different[:, :-1], different[:, -1].astype(int), bounds, owners[:, 1], [name for name, _ in items])


@dataclass
class Shard:
    """One shard of the index, ready for look-ups."""

    bounds: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    positions: np.ndarray

    def __post_init__(self):
        #: Word and position in one number; sorted, so that a posting is found by bisection.
        self.postings = np.repeat(np.arange(len(self.terms)) << 32, np.diff(self.starts)) | self.positions

    def places(self, phrases: Phrases, near: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase, position) of all matches, in portions.

        The position is that of the first word or, with ``near``, of the rarest word;
        all others stand at most ``near`` words from it in the same document.
        """
        if not len(self.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, phrases.words), len(self.terms) - 1)
        used = np.arange(phrases.words.shape[1]) < phrases.lengths[:, None]
        known = (self.terms[term] == phrases.words) | ~used
        found = np.flatnonzero(known.all(axis=1))
        sizes = np.where(used, self.starts[term + 1] - self.starts[term], 1 << 62)[found]
        rarest_first = np.argsort(sizes, axis=1, kind="stable")
        proposed = np.cumsum(np.take_along_axis(sizes, rarest_first[:, :1], 1)[:, 0])
        start = 0
        while start < len(found):
            end = max(start + 1, int(np.searchsorted(proposed, (proposed[start - 1] if start else 0) + PLACES_AT_ONCE, "right")))
            yield self._confirmed(phrases, found[start:end], rarest_first[start:end], term, near)
            start = end

    def _confirmed(self, phrases: Phrases, chosen: np.ndarray, order: np.ndarray, term: np.ndarray, near: int | None) -> tuple[np.ndarray, np.ndarray]:
        rarest = term[chosen, order[:, 0]]
        counts = self.starts[rarest + 1] - self.starts[rarest]
        line = np.repeat(np.arange(len(chosen)), counts)
        posting = np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts) + self.starts[rarest][line]
        place = self.positions[posting].astype(np.int64)
        if near is None:
            place -= order[line, 0]
            line, place = line[place >= 0], place[place >= 0]
        document = np.searchsorted(self.bounds, place, "right") - 1
        first, last = self.bounds[document], self.bounds[document + 1] - 1
        if near is None:
            fits = place + phrases.lengths[chosen[line]] - 1 <= last
            line, place, first, last = line[fits], place[fits], first[fits], last[fits]
        for rank in range(1, phrases.words.shape[1]):
            offset = order[line, rank]
            low, high = (place + offset,) * 2 if near is None else (np.maximum(place - near, first), np.minimum(place + near, last))
            word = term[chosen[line], offset] << 32
            posting = np.minimum(np.searchsorted(self.postings, word | low), len(self.postings) - 1)
            hit = (self.postings[posting] >= word | low) & (self.postings[posting] <= word | high)
            hit |= rank >= phrases.lengths[chosen[line]]
            line, place, first, last = line[hit], place[hit], first[hit], last[hit]
        return chosen[line], place

    def matches(self, phrases: Phrases, near: int) -> dict[str, list]:
        """Documents with a match, by number: covered stretches, items matched exactly, and items matched nearly."""
        change, held = np.zeros(self.bounds[-1] + 1, np.int64), []
        for distance in (None, near):
            seen = [np.zeros((0, 2), np.int64)]
            for phrase, place in self.places(phrases, distance):
                if distance is None:
                    np.add.at(change, place, 1)
                    np.add.at(change, place + phrases.lengths[phrase], -1)
                seen.append(np.unique(np.column_stack([np.searchsorted(self.bounds, place, "right") - 1, phrase]), axis=0))
            held.append(np.unique(np.concatenate(seen), axis=0))
        covered = np.append(np.cumsum(change)[:-1] > 0, False)
        begins = np.isin(np.arange(len(covered)), self.bounds)  # a stretch ends with its document
        starts = np.flatnonzero(covered & (begins | ~np.roll(covered, 1)))
        ends = np.flatnonzero(covered[:-1] & (begins | ~covered)[1:]) + 1
        numbers = np.unique(held[1][:, 0])  # an exact match is a near one too
        first, last = np.searchsorted(starts, self.bounds[numbers]), np.searchsorted(starts, self.bounds[numbers + 1])
        spans = [[*zip(starts[a:b].tolist(), ends[a:b].tolist())] for a, b in zip(first, last)]
        return {"number": numbers.tolist(), "spans": spans, "items": phrases.owners(held[0], numbers), "near_items": phrases.owners(held[1], numbers)}


def search_block(index: DataFrame, phrases: Phrases, near: int) -> DataFrame:
    """``row``, ``spans``, ``items`` and ``near_items`` of all documents with a match."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                kinds = {"bounds": np.int64, "terms": np.uint64, "starts": np.int64, "positions": np.uint32}
                found = Shard(**{name: unpacked(batch[name][i], kind) for name, kind in kinds.items()}).matches(phrases, near)
                rows = batch["rows"][i].values.take(pa.array(found.pop("number"), pa.int64()))
                types = (pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string()), pa.list_(pa.string()))
                spans = [[{"start": a, "end": b} for a, b in row] for row in found.pop("spans")]
                columns = [pa.array(values, kind) for values, kind in zip([spans, *found.values()], types)]
                yield pa.RecordBatch.from_arrays([rows, *columns], ["row", "spans", "items", "near_items"])

    schema = "row long, spans array<struct<start: long, end: long>>, items array<string>, near_items array<string>"
    return index.select("rows", "bounds", "terms", "starts", "positions").mapInArrow(search, schema)


def item_blocks(items: DataFrame, window: int) -> Iterator[Phrases]:
    """The phrases of ``items`` (``item_id``, ``text``), block by block; the caller holds one block at a time."""
    rows = items.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").toLocalIterator()
    while block := [*itertools.islice(rows, ITEMS_AT_ONCE)]:
        yield phrases_of([(row.item_id, row.text) for row in block], window)


def find_phrases(documents: DataFrame, items: DataFrame, window: int = WINDOW, near: int = 2 * WINDOW) -> DataFrame:
    """Every document with the words and items that it shares with ``items``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a matched phrase),
    ``items`` and ``near_items`` (sorted ids, as text).
    """
    spark = documents.sparkSession
    path = f"{work_folder(spark, 'phrase-index')}/index"
    index_documents(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")).write.parquet(path)
    index = spark.read.parquet(path)
    blocks = [search_block(index, phrases, near) for phrases in item_blocks(items, window)]
    listed = index.mapInArrow(list_documents, f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long")
    if not blocks:
        nothing = F.array().cast("array<string>")
        return listed.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), nothing.alias("items"), nothing.alias("near_items"))
    together = lambda name: F.flatten(F.collect_list(name))
    found = functools.reduce(DataFrame.union, blocks).groupBy(F.col("row").alias("of")).agg(
        F.array_sort(together("spans")).alias("spans"),
        *[F.array_sort(F.array_distinct(together(name))).alias(name) for name in ("items", "near_items")],
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["start"]), F.lit(0))).alias("n"),
        ),
    )["n"]
    none = F.array().cast("array<string>")
    return listed.join(found, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"), *[F.coalesce(name, none).alias(name) for name in ("items", "near_items")]
    )


def list_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of the index with their numbers of words."""
    for batch in batches:
        for rows, ids, bounds in zip(batch["rows"], batch["ids"], batch["bounds"]):
            yield pa.RecordBatch.from_arrays([rows.values, ids.values, pa.array(np.diff(unpacked(bounds, np.int64)))], ["row", "doc_id", "n_words"])
