"""Similarity join of texts on their word n-grams, with MinHash banding.

1. Every text is reduced to the hashes of its n-grams (five lower-cased words)
   and to MinHash values, grouped in bands. Texts with equal words become one
   class before anything else, however many copies there are.
2. Classes that agree in a whole band share a bucket. Buckets with the same
   members in several bands are kept once.
3. Inside a bucket, full n-gram sets are compared. A large bucket is cut into
   blocks, and each pair of blocks is a task of its own. A task returns one row
   per text: how many documents it is linked to, and the smallest text it can
   reach. A pair counts only in its first common band.
4. Linked texts are united to classes.

No pairs leave a task and no bucket is capped, so results are whole. Work in a
bucket grows with the square of its *different* texts.

Defined results: texts without words (or null) link with nothing; texts shorter
than the n-gram are one n-gram; rows with a null ``doc_id`` stay on their own,
with a null class; repeated rows are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm import words
from cardsentry.llm.components import connected_components
from cardsentry.session import cut_lineage

BLOCK = 512
CELLS_AT_ONCE = 1 << 24


@dataclass(frozen=True)
class Bands:
    """``count`` bands of ``rows`` MinHash values each."""

    count: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float = 0.999, most_hashes: int = 128) -> Bands:
        """The most selective bands that find a pair of this similarity with this probability."""
        fitting = [
            cls(count, rows)
            for rows in range(1, most_hashes + 1)
            if (count := math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))) * rows <= most_hashes
        ]
        return fitting[-1]


def text_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two 64-bit sums over (word, position) for each text that has words."""
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return np.zeros((0, 2), np.uint64)
    place = (np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    sums = [
        np.add.reduceat(words.mix(hashes ^ words.mix(place * np.uint64(2) + np.uint64(salt))), bounds[filled])
        for salt in (0, 1)
    ]
    return np.stack(sums, 1)


def binary(rows: np.ndarray) -> pa.Array:
    """An array of 16-byte values from two 64-bit columns."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * 16
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def signatures(documents: DataFrame, size: int, bands: Bands) -> DataFrame:
    """``doc_id``, ``text_id`` and ``bands`` (a key per band) of each text that has words."""
    factors = np.random.default_rng(5).integers(0, 1 << 63, (bands.count, bands.rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign_texts(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        found = words.cut(texts)
        hashes = found.hashes()
        filled = np.flatnonzero(np.diff(found.bounds))
        if not len(filled):
            return
        grams, bounds = words.shingles(hashes, found.bounds, size)
        keys = np.zeros((len(filled), bands.count), np.uint64)
        for band in range(bands.count):
            for factor in factors[band]:
                least = np.minimum.reduceat(grams * factor, bounds[filled])
                keys[:, band] = words.mix(keys[:, band] + least + np.uint64(band))
        ends = np.arange(len(filled) + 1, dtype=np.int32) * bands.count
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(filled)),
                binary(text_ids(hashes, found.bounds)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel())),
            ],
            ["doc_id", "text_id", "bands"],
        )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.pieces(batch["text"]):
                texts = pc.utf8_lower(texts)
                for start, end in words.portions(texts):
                    yield from sign_texts(batch["doc_id"].slice(first + start, end - start), texts[start:end])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, text_id binary, bands array<long>")


def common_grams(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts given by their n-gram hashes: sizes of the sets, and of all intersections."""
    count = len(bounds) - 1
    row = np.repeat(np.arange(count), np.diff(bounds))
    order = np.argsort(grams, kind="stable")
    grams, row = grams[order], row[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    grams, row = grams[fresh], row[fresh]
    sizes = np.bincount(row, minlength=count)
    number = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]])) if len(grams) else row
    shared = np.bincount(number)[number] > 1 if len(grams) else np.zeros(0, bool)
    row, number = row[shared], number[shared]
    column = np.cumsum(np.concatenate([[0], number[1:] != number[:-1]])) if len(number) else number
    common = np.zeros((count, count), np.float32)
    step = max(1, CELLS_AT_ONCE // count)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [start, start + step])
        has = np.zeros((count, min(step, int(column[high - 1]) - start + 1)), np.float32)
        has[row[low:high], column[low:high] - start] = 1
        common += has @ has.T
    return sizes, common


def reach(links: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric link matrix can reach."""
    label = np.arange(len(links))
    while True:
        near = np.minimum(label, np.where(links, label[None, :], len(links)).min(1))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def _compare(similarity: float, size: int):
    """The task for one pair of blocks of a bucket."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        texts = pc.utf8_lower(words.strings(table["text"]))
        parts, lengths, ids = [], [], []
        for start, end in words.portions(texts):
            found = words.cut(texts[start:end])
            hashes = found.hashes()
            grams, bounds = words.shingles(hashes, found.bounds, size)
            parts.append(grams)
            lengths.append(np.diff(bounds))
            own = np.zeros((end - start, 2), np.uint64)
            own[np.diff(found.bounds) > 0] = text_ids(hashes, found.bounds)
            ids.append(own)
        doc = table["doc"].to_numpy()
        # A repeated doc_id brings rows of other texts, or the same text again.
        wanted = np.frombuffer(b"".join(table["text_id"].to_pylist()), np.uint64).reshape(-1, 2)
        right = (np.concatenate(ids) == wanted).all(1)
        right[np.flatnonzero(right)[1:]] &= np.diff(doc[right]) != 0
        sizes, common = common_grams(np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]))
        links = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        links &= right[:, None] & right[None, :]
        np.fill_diagonal(links, False)
        block = table["block"].to_numpy()
        if table["low"][0].as_py() != table["high"][0].as_py():
            links &= block[:, None] != block[None, :]
        keys = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(doc), -1)
        for band in range(table["band"][0].as_py()):
            links &= keys[:, band][:, None] != keys[:, band][None, :]
        linked = np.flatnonzero(links.any(1))
        copies = table["copies"].to_numpy()
        return pa.table({
            "doc": doc[linked],
            "links": (links[linked] * copies).sum(1).astype(np.int64),
            "root": doc[reach(links)[linked]],
        })

    return compare


def similar_texts(documents: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """A row per document: ``doc_id``, ``class_id`` (smallest ``doc_id`` of its class), ``n_links``.

    ``n_links`` counts the other documents whose n-gram sets have at least the
    given Jaccard similarity with this one's, copies included.
    """
    signed = cut_lineage(signatures(documents.where(F.col("doc_id").isNotNull()), size, Bands.for_recall(similarity, recall)))
    texts = cut_lineage(
        signed.groupBy("text_id").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    )
    members = texts.select("doc", F.posexplode("bands").alias("band", "key"))
    buckets = (
        members.groupBy("band", "key")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc")).alias("who"), F.min("doc").alias("least"))
        .where("n > 1")
        .groupBy("n", "who", "least")
        .agg(F.min(F.struct("band", "key")).alias("first"))
        .select("first.band", "first.key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    of_text = members.join(buckets, ["band", "key"]).groupBy("doc").agg(F.collect_list(F.struct("band", "key", "blocks")).alias("buckets"))
    bodies = documents.select(F.col("doc_id").alias("doc"), "text")
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    placed = (
        texts.join(of_text, "doc").join(bodies, "doc")
        .select("doc", "text_id", "copies", "bands", "text", F.inline("buckets"))
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    found = cut_lineage(
        placed.groupBy("band", "key", "low", "high").applyInArrow(_compare(similarity, size), "doc long, links long, root long")
    )
    classes = connected_components(found.select(F.col("doc").alias("a"), F.col("root").alias("b")))
    by_text = (
        texts.join(found.groupBy("doc").agg(F.sum("links").alias("links")), "doc", "left")
        .join(classes.withColumnRenamed("node", "doc"), "doc", "left")
        .select(
            "text_id",
            F.coalesce("component", "doc").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    wordless = documents.where(F.col("doc_id").isNull() | ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return signed.join(by_text, "text_id").select("doc_id", "class_id", "n_links").union(
        wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"))
    )
