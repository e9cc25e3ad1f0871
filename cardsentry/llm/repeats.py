"""Removal of word passages that occur more than once in a corpus.

Every window of 35 words whose sequence also starts elsewhere is found, and all
words that such windows cover are removed.

1. Of the 8-word runs in a window, the one with the smallest hash is its anchor;
   equal windows have equal anchors. Neighbouring windows with one anchor form a
   stretch. Stretches whose anchor is found once in the corpus are unique.
2. Equal stretches of one anchor become one, with a count. Their words are sent
   to the shard of the anchor, where they are indexed (``word_index``) and then
   streamed through the index. Each window gets the number of its occurrences.
3. Findings go back to all texts that hold the stretch.

Results do not depend on the sharding, because all windows with the same words
meet in one shard. Defined results: a null text has no words; repeated rows
repeat each other, so texts of 35 words or more lose all words of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm import words as w
from cardsentry.llm.rows import unpack_row, with_row
from cardsentry.llm.word_index import WordIndex

WINDOW = 35
ANCHOR = 8
RUNS = WINDOW - ANCHOR + 1
SHARD_WORDS = 1 << 20


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value among ``width`` values from each place on."""
    best, place, span = values, np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        later = best[step:] < best[: len(best) - step]
        place = np.where(later, place[step:], place[: len(place) - step])
        best = np.where(later, best[step:], best[: len(best) - step])
        span += step
    return place


def stretches(hashes: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: text, first word, number of windows, hash of the anchor and of all words."""
    total = len(hashes) - WINDOW + 1
    if total <= 0:
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "windows", "anchor", "content")}
    runs = np.zeros(len(hashes) - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        runs = runs * w._BASE + hashes[k : k + len(runs)]
    runs = w.mix(runs)
    anchor = first_smallest(runs, RUNS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:total] == text[WINDOW - 1 :]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:total] != text[: total - 1])
    start = np.flatnonzero(first)
    windows = np.diff(np.append(np.cumsum(inside)[start] - 1, inside.sum()))
    running = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * w.powers(w._BASE, len(hashes)), out=running[1:])
    content = (running[start + windows + WINDOW - 1] - running[start]) * w.powers(w._INVERSE, len(hashes))[start]
    return {
        "text": text[start], "start": start - bounds[text[start]], "windows": windows,
        "anchor": runs[anchor[start]].view(np.int64), "content": w.mix(content + windows.astype(np.uint64)).view(np.int64),
    }


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = w.strings(batch["text"])
        for low, high in w.portions(texts):
            cut = w.cut(texts[low:high])
            found = stretches(cut.hashes(), cut.bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found["anchor"]), pa.array(found["content"]), batch["ref"].take(pa.array(found["text"] + low)),
                    pa.array(found["start"].astype(np.int32)), pa.array(found["windows"].astype(np.int32)),
                ],
                ["anchor", "content", "ref", "start", "windows"],
            )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted stretches."""
    for batch in batches:
        rows = []
        for text, wanted in zip(pc.struct_field(batch["row"], "text"), batch["wanted"].to_pylist(), strict=True):
            own = text.as_py().encode().split()
            rows += [
                (s["anchor"], s["content"], s["copies"], b" ".join(own[s["start"] : s["start"] + s["windows"] + WINDOW - 1]))
                for s in wanted
            ]
        anchor, content, copies, passage = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(copies, pa.int64()), pa.array(passage, pa.binary()).cast(pa.string())],
            ["anchor", "content", "copies", "passage"],
        )


def _search_shard(table: pa.Table) -> pa.Table:
    """A bit for each window of each stretch: whether it occurs more than once."""
    anchor, content = table["anchor"].to_numpy(), table["content"].to_numpy()
    order = np.lexsort([content, anchor])
    repeated = (np.diff(anchor[order], prepend=anchor[order[0]] - 1) == 0) & (np.diff(content[order], prepend=0) == 0)
    table = table.take(pa.array(order[~repeated]))  # a repeated row of documents brings its stretches again
    texts = w.strings(table["passage"])
    hashes, bounds = [], [np.zeros(1, np.int64)]
    for low, high in w.portions(texts):
        cut = w.cut(texts[low:high])
        hashes.append(cut.hashes())
        bounds.append(cut.bounds[1:] + bounds[-1][-1])
    bounds = np.concatenate(bounds)
    numbers = np.unique(np.concatenate(hashes), return_inverse=True)[1] + 1
    index = WordIndex(numbers, bounds, table["copies"].to_numpy(), WINDOW)
    again = index.occurrences(numbers, bounds) > 1
    place = np.arange(len(numbers)) - np.repeat(bounds[:-1], np.diff(bounds))
    bits = np.where(again, np.int64(1) << np.minimum(place, RUNS), 0)
    return pa.table({"anchor": table["anchor"], "content": table["content"], "repeats": np.add.reduceat(bits, bounds[:-1])})


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather sorted anchors to shards of about ``SHARD_WORDS`` words; an anchor is never split."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["passage"].nbytes // 6
        if size >= SHARD_WORDS:
            table = pa.Table.from_batches(held)
            anchors = table["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[-1]))
            if end:
                yield from _search_shard(table.slice(0, end)).to_batches()
                held = table.slice(end).combine_chunks().to_batches()
                size = sum(b["passage"].nbytes for b in held) // 6
    if held and sum(map(len, held)):
        yield from _search_shard(pa.Table.from_batches(held)).to_batches()


def _kept(text: str | None, found: list[dict] | None) -> tuple[str, int, int]:
    own = (text or "").encode().split()
    if found is None or not len(found):
        return b" ".join(own).decode(), len(own), 0
    edge = np.zeros(len(own) + 1, np.int64)
    for stretch in found:
        starts = stretch["start"] + np.flatnonzero(stretch["repeats"] >> np.arange(RUNS) & 1)
        edge[starts] += 1
        edge[starts + WINDOW] -= 1
    covered = np.cumsum(edge[:-1]) > 0
    return b" ".join([own[i] for i in np.flatnonzero(~covered)]).decode(), len(own), int(covered.sum())


def _remove(text: pd.Series, found: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_kept(t, f) for t, f in zip(text, found, strict=True)], columns=["text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any others) with their unique words.

    ``text`` has the words kept, joined by single spaces; ``n_words`` and
    ``n_removed`` are added.
    """
    # Both joins with texts shuffle the same columns by the same key, and so do
    # both uses of the candidates: Spark then writes each of these shuffles once.
    addressed = with_row(documents, F.xxhash64("doc_id", "text").alias("own"))
    found = addressed.where(F.col("row.text").isNotNull()).select(F.col("own").alias("ref"), "row.text").mapInArrow(
        _find_stretches, "anchor long, content long, ref long, start int, windows int"
    )
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    candidates = found.join(shared, "anchor")
    wanted = (
        candidates.groupBy("anchor", "content")
        .agg(F.count("*").alias("copies"), F.min(F.struct("ref", "start", "windows")).alias("one"))
        .groupBy(F.col("one.ref").alias("ref"))
        .agg(F.collect_list(F.struct("anchor", "content", "copies", "one.start", "one.windows")).alias("wanted"))
    )
    passages = addressed.join(wanted, F.col("own") == F.col("ref")).drop("ref").mapInArrow(
        _cut_out, "anchor long, content long, copies long, passage string"
    )
    searched = passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _search, "anchor long, content long, repeats long"
    )
    findings = (
        candidates.join(searched.where("repeats <> 0"), ["anchor", "content"])
        .groupBy("ref").agg(F.collect_set(F.struct("start", "windows", "repeats")).alias("found"))
    )
    remove = F.pandas_udf(_remove, "text string, n_words long, n_removed long")
    joined = addressed.join(findings, F.col("own") == F.col("ref"), "left").withColumn("kept", remove("row.text", "found"))
    return unpack_row(joined.select("row", "kept.*"), documents.columns, "text", "n_words", "n_removed")
