"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both tokenizers encode a text behind one space. Wherever a token of each ends at
the same byte, a group ends; tokens of one group are linked. Most groups hold one
token of each side with the same bytes. A map from the ids of the first tokenizer
to those of the second tells these apart: they are counted in vectors as long as
the vocabulary. Only the pairs of other groups are shuffled.

Defined results: a text that is null, empty or not restored by both tokenizers has
no tokens, groups or links. Repeated rows count as documents of their own.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.bpe import byte_letters
from cardsentry.llm.words import portions, strings
from cardsentry.session import cut_lineage, work_folder

#: How the first tokenizer cuts a text into pieces before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs that hold over a share of 1 in this many of all pairs are frequent; there can't be more of them than this.
FREQUENT = 100_000
SHIFT = 20
REMEMBERED = 1 << 18
#: The second tokenizer's sign for a space, which it does not restore where a text holds it.
MARK = "▁"
#: A word begins with a space that follows a character other than white space; the last one has all white space after it.
WORDS = regex.compile(r"\s*+\S++(?:[^\S ]\s*+\S++)*+(?:\s++\Z)?+|\s++")
LISTS = ("same", "same_links", "other", "other_links")
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, " + ", ".join(f"{name} array<long>" for name in LISTS)


@dataclass
class Stretches:
    """Aligned stretches of text: ids, groups and links of each, in flat arrays."""

    counts: np.ndarray
    printed: list[str]
    bounds: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


def joined(parts: list[Stretches]) -> Stretches:
    """One after the other."""
    shifts = np.cumsum([0, *(len(part.pairs) for part in parts)])
    bounds = [part.bounds[1:] + shift for part, shift in zip(parts, shifts)]
    flat = (np.concatenate([getattr(part, name) for part in parts]) for name in ("pairs", "links"))
    printed = [text for part in parts for text in part.printed]
    return Stretches(np.concatenate([part.counts for part in parts]), printed, np.concatenate([[0], *bounds]), *flat)


NO_STRETCHES = Stretches(np.zeros((0, 4), np.int64), [], np.zeros(1, np.int64), *np.zeros((2, 0), np.int64))


class Aligner:
    """Two tokenizers, the bytes of their tokens, and the id map between equal tokens.

    Neither joins characters across the start of a space that follows a word, so
    texts are cut there. Words that a worker has met are remembered.
    """

    def __init__(self, first: tiktoken.Encoding, second: sentencepiece.SentencePieceProcessor, first_bytes: list[bytes], second_bytes: list[bytes]):
        if any(b" " in data.lstrip(b" ") for data in second_bytes):
            raise ValueError("tokens of the second tokenizer must not go on after a space")
        self.first, self.second, self.first_bytes, self.second_bytes = first, second, first_bytes, second_bytes
        self.first_lengths = np.array([*map(len, first_bytes)])
        self.second_lengths = np.array([*map(len, second_bytes)])
        ids = {data: number for number, data in reversed([*enumerate(second_bytes)]) if not second.is_byte(number)}
        self.same = np.array([ids.get(data, -1) for data in first_bytes])
        ends = [*(f"{i}{end}" for end in ",|" for i in range(len(first_bytes)))]
        self.printed = [*ends, *(f"{i}{end}" for end in ",;" for i in range(len(second_bytes)))]
        self.numbers: dict[str, int] = {}
        self.known = NO_STRETCHES

    def restored(self, text: str) -> bool:
        """Whether the second tokenizer restores a text with a space before it; the first one always does."""
        return b"".join(map(self.second_bytes.__getitem__, self.second.encode(text))) == b" " + text.encode()

    def align(self, words: list[str]) -> Stretches:
        """Align words, each with the space before it."""
        text = "".join(words)
        a, b = np.array(self.first.encode_ordinary(text), np.int64), np.array(self.second.encode(text[1:]), np.int64)
        a_ends, b_ends = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_sizes, b_sizes = np.bincount(a_group), np.bincount(b_group)
        word = np.searchsorted(np.cumsum([len(word.encode()) for word in words]), cuts)
        counts = np.array([np.bincount(word, sizes, len(words)) for sizes in (a_sizes, b_sizes, np.ones(len(cuts)), a_sizes * b_sizes)])

        plain = (a_sizes == 1) & (b_sizes == 1)
        regular = a[plain[a_group]] << SHIFT | b[plain[b_group]]
        group, pairs, links = grouped_pairs(a, b, a_group, b_group, ~plain)
        owner = np.concatenate([word[plain], word[group]])
        order = np.argsort(owner, kind="stable")
        pairs, links = np.concatenate([regular, pairs])[order], np.concatenate([np.ones(len(regular), np.int64), links])[order]
        bounds = np.searchsorted(owner[order], np.arange(len(words) + 1))
        return Stretches(counts.T.astype(np.int64), self.print_groups(a, b, a_group, b_group, word), bounds, pairs, links)

    def print_groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, word: np.ndarray) -> list[str]:
        """All groups of each word: ids of the first side, a bar, ids of the second side, a semicolon."""
        codes = np.empty(len(a) + len(b), np.int64)
        a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        codes[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + a_last * len(self.first_bytes)
        b_places = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        codes[b_places] = b + 2 * len(self.first_bytes) + b_last * len(self.second_bytes)
        parts = [*map(self.printed.__getitem__, codes.tolist())]
        ends = (b_places[b_last][np.diff(word, append=-1) != 0] + 1).tolist()
        return ["".join(parts[start:end]) for start, end in zip([0, *ends], ends)]

    def learn(self, texts: list[list[str]]) -> None:
        """Align and remember the words that are not known yet."""
        if len(self.numbers) > REMEMBERED or len(self.known.pairs) > 8 * REMEMBERED:
            self.numbers, self.known = {}, NO_STRETCHES
        new = {word for words in texts for word in words}.difference(self.numbers)
        last = {word for word in new if word[-1].isspace()}  # would join the space of a word after it
        groups = [words for words in ([*(new - last)], *([word] for word in last)) if words]
        self.known = joined([self.known, *map(self.align, groups)])
        self.numbers |= {word: number for number, word in enumerate(itertools.chain(*groups), len(self.numbers))}

    def rows(self, texts: list[str | None]) -> Iterator[tuple]:
        """The values of ``ALIGNED`` for each text."""
        cut = [WORDS.findall(" " + text) if text and (MARK not in text or self.restored(text)) else [] for text in texts]
        self.learn(cut)
        for words in cut:
            if not words:
                yield 0, 0, 0, 0, "", *[np.zeros(0, np.int64)] * 4
                continue
            numbers = [*map(self.numbers.__getitem__, words)]
            digest = hashlib.sha256("".join(map(self.known.printed.__getitem__, numbers))[:-1].encode()).hexdigest()
            used, times = np.unique(numbers, return_counts=True)
            starts, sizes = self.known.bounds[used], np.diff(self.known.bounds)[used]
            place = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            pairs, which = np.unique(self.known.pairs[place], return_inverse=True)
            links = np.bincount(which, self.known.links[place] * np.repeat(times, sizes)).astype(np.int64)
            same = self.same[pairs >> SHIFT] == pairs & ((1 << SHIFT) - 1)
            yield *(times @ self.known.counts[used]).tolist(), digest, pairs[same] >> SHIFT, links[same], pairs[~same], links[~same]


def grouped_pairs(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every pair of different ids within the chosen groups: the group, the pair, and how many links it stands for."""
    sides = []
    for ids, group in ((a, a_group), (b, b_group)):
        inside = chosen[group]
        keys, times = np.unique(group[inside] << SHIFT | ids[inside], return_counts=True)
        sides.append((keys >> SHIFT, keys & ((1 << SHIFT) - 1), times))
    (left, a_ids, a_times), (right, b_ids, b_times) = sides
    starts = np.searchsorted(right, left)
    counts = np.searchsorted(right, left, "right") - starts
    row = np.repeat(np.arange(len(left)), counts)
    partner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[row]
    return left[row], a_ids[row] << SHIFT | b_ids[partner], a_times[row] * b_times[partner]


@functools.lru_cache(1)
def aligner_of(definition: str, model: bytes) -> Aligner:
    """``definition`` is the JSON text of a byte-level tokenizer, ``model`` a sentence-piece model."""
    codes = {letter: byte for byte, letter in enumerate(byte_letters())}
    known = json.loads(definition)["model"]["vocab"]
    special = {token["content"] for token in json.loads(definition)["added_tokens"]}
    ranks = {bytes(map(codes.__getitem__, name)): number for name, number in known.items() if name not in special}
    first_bytes = [b""] * (max(ranks.values()) + 1)
    for data, number in ranks.items():
        first_bytes[number] = data
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [(i, second.id_to_piece(i)) for i in range(second.get_piece_size())]
    second_bytes = [bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace(MARK, " ").encode() for i, name in pieces]
    return Aligner(tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), second, first_bytes, second_bytes)


def align_texts(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``documents`` with the columns ``ALIGNED`` instead of ``text``.

    ``same`` has the ids of the first tokenizer that are linked to their equal,
    ``other`` the remaining pairs in one number each; both list a pair once and,
    beside it, its links.
    """
    kept = [name for name in documents.columns if name != "text"]
    added = documents.sparkSession.createDataFrame([], ALIGNED).schema

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(definition, model)
        for batch in batches:
            texts, others = batch["text"], batch.select(kept)
            for start, end in portions(strings(texts)):
                found = [*zip(*aligner.rows(texts[start:end].to_pylist()))]
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows), pa.int64()))
                    for rows in found[-len(LISTS) :]
                ]
                columns = [*others.slice(start, end - start).columns, *map(pa.array, found[: -len(LISTS)]), *lists]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *added.names])

    schema = documents.select(kept).schema
    return documents.mapInArrow(align, type(schema)([*schema.fields, *added.fields]))


def pair_counts(aligned: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """How many documents hold each pair: those of equal tokens by the first one's id, and the others.

    ``size`` is the length of the first vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["same"].flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    equal = aligned.select("same").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    other = aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return equal, other


def score_links(aligned: DataFrame, definition: str) -> DataFrame:
    """``aligned``, with a unique ``row``, and how common its links are in all documents.

    ``count_sum`` adds, over all links, the number of documents that hold the same
    pair; ``n_best`` counts links whose pair is the most common one of its first id.
    Counts of equal tokens and of frequent pairs reach every task as short arrays.
    Only rare pairs meet theirs in a shuffle, where none of them is hot.
    """
    vocabulary = json.loads(definition)["model"]["vocab"]
    equal, other = (cut_lineage(counts) for counts in pair_counts(aligned, max(vocabulary.values()) + 1))
    total = other.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    by_id = equal.union(other.select(F.shiftright("pair", SHIFT), "n")).groupBy("id").agg(F.max("n").alias("best"))
    judged = other.join(F.broadcast(by_id), F.shiftright("pair", SHIFT) == F.col("id"))
    judged = judged.select("pair", "n", (F.col("n") == F.col("best")).alias("is_best"), (F.col("n") * FREQUENT > total).alias("frequent"))

    equal_counts, best = np.zeros((2, max(vocabulary.values()) + 1), np.int64)
    for target, rows in ((equal_counts, equal.collect()), (best, by_id.collect())):  # at most one row for each id
        for number, count in rows:
            target[number] = count
    frequent = np.array(judged.where("frequent").select("pair", "n").orderBy("pair").collect(), np.int64).reshape(-1, 2)  # at most FREQUENT

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, count_sum = np.zeros((2, len(batch)), np.int64)
            for ids, links in (("same", "same_links"), ("other", "other_links")):
                keys, times = batch[ids].flatten().to_numpy(), batch[links].flatten().to_numpy()
                row = np.repeat(np.arange(len(batch)), batch[ids].value_lengths().to_numpy())
                if ids == "same":
                    counts, first = equal_counts[keys], keys
                else:
                    place = np.searchsorted(frequent[:, 0], keys)
                    counts, first = np.append(frequent, [[-1, 0]], 0)[place, 1], keys >> SHIFT
                    counts[np.append(frequent[:, 0], -1)[place] != keys] = 0
                np.add.at(count_sum, row, counts * times)
                np.add.at(n_best, row, (counts == best[first]) * times)
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(n_best), pa.array(count_sum)], [*names, "n_best", "count_sum"])

    names = [name for name in aligned.columns if name not in LISTS]
    schema = aligned.select(*names, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    common = aligned.mapInArrow(score, schema)

    links = aligned.select("row", F.inline(F.arrays_zip(F.col("other").alias("pair"), F.col("other_links").alias("links"))))
    rare = links.join(F.broadcast(judged.where("frequent")), "pair", "left_anti").join(judged.where("NOT frequent"), "pair")
    rare = rare.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("is_best"), F.col("links"))).alias("rare_best"), F.sum(F.col("n") * F.col("links")).alias("rare_sum")
    )
    return common.join(rare, F.col("row") == F.col("of"), "left").select(
        *names,
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )


def aligned_documents(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row for each document: its ``doc_id``, the counts of ``ALIGNED``, ``n_best`` and ``count_sum``."""
    path = f"{work_folder(documents.sparkSession, 'token-alignment')}/aligned"
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    align_texts(numbered, definition, model).write.parquet(path)
    return score_links(documents.sparkSession.read.parquet(path), definition).drop("row")
