"""Phrase matches against a plain search through all positions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cardsentry.llm import phrase_index
from tests.llm.frames import documents, edited, odd_rows, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def windows(text, size):
    found = words(text)
    return {tuple(found[i : i + size]) for i in range(max(len(found) - size, 0) + 1)} - {()}




def plain(rows, items, size):
    phrases = [(name, window) for name, text in items for window in windows(text, size)]
    out = []
    for doc_id, text in rows:
        found, hit, names = words(text), set(), set()
        for name, phrase in phrases:
            for i in range(len(found) - len(phrase) + 1):
                if tuple(found[i : i + len(phrase)]) == phrase:
                    hit |= {*range(i, i + len(phrase))}
                    names.add(name)
        out.append((doc_id, len(found), len(hit), sorted(str(name) for name in names if name is not None)))
    return sorted(out, key=str)


def sample():
    """Made-up texts over few words, so that phrases meet often."""
    pick = random.Random(4)
    text = lambda count: " ".join(pick.choices(["re", "La", "ñu", "x9", "the", "THE", "o-o", "it."], [5, 3, 1, 1, 3, 1, 1, 1], k=count))
    items = [(i, text(pick.randint(0, 9))) for i in range(12)] + [(5, text(6)), (None, text(5)), (70, None), (71, "..."), (72, prose(3, 14))]
    return [(i, text(pick.randint(0, 60))) for i in range(60)], items


@pytest.mark.parametrize("at_once", [(1 << 22, 10_000, 1 << 20), (40, 4, 8)])
def test_phrases_equal_plain_search(spark, monkeypatch, at_once):
    for name, value in zip(("SHARD_BYTES", "ITEMS_AT_ONCE", "PLACES_AT_ONCE"), at_once):
        monkeypatch.setattr(phrase_index, name, value)
    rows, items = sample()
    rows += [(100, prose(3, 14)), (100, edited(prose(3, 14), 6)), (None, "zz " + prose(3, 14).upper()), *odd_rows()[:5]]
    table = documents(spark, rows).withColumn("row", F.lit(1)).withColumn("items", F.lit("clash"))
    found = phrase_index.find_phrases(table, spark.createDataFrame(items, "item_id int, text string"), window=4)
    assert sorted((tuple(row)[:4] for row in found.collect()), key=str) == plain(rows, items, 4)


def test_near_matches(spark):
    item = "one two three four"
    rows = [(1, "four x three two one"), (2, "one two x x x x three four"), (3, item), (4, "one two three")]
    found = phrase_index.find_phrases(documents(spark, rows), spark.createDataFrame([(7, item)], "item_id int, text string"), 4, near=4)
    assert {row.doc_id: (row.n_hit, row.near_items) for row in found.collect()} == {1: (0, ["7"]), 2: (0, []), 3: (4, ["7"]), 4: (0, [])}


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert phrase_index.find_phrases(documents(spark, []), items).count() == 0
    assert phrase_index.find_phrases(documents(spark, [(1, "a b")]), items.where("false")).first().n_hit == 0
