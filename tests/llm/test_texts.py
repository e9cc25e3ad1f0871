"""N-gram joins, repeated passages and language identification, against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.llm import language, ngram_join, repeats, words
from tests.llm.frames import documents, edited, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab é \n\t𝄞"), max_size=8))
def test_words_are_cut_and_hashed_alike(texts):
    cut = words.cut(words.strings(pa.array(texts, pa.string())))
    expected = [WORD.findall(text) for text in texts]
    assert np.diff(cut.bounds).tolist() == [len(own) for own in expected]
    flat = [word for own in expected for word in own]
    hashes = cut.hashes().tolist()
    assert len(set(zip(flat, hashes, strict=True))) == len(set(flat)) == len(set(hashes))


def grams(text):
    own = WORD.findall((text or "").lower())
    return frozenset(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()


def linked(rows):
    """Per row: number of rows it is linked to, and the smallest id it can reach."""
    sets = [grams(text) for _, text in rows]
    near = [
        [j for j, b in enumerate(sets) if j != i and a and b and 10 * len(a & b) >= 8 * len(a | b)] for i, a in enumerate(sets)
    ]
    out = []
    for start, (doc_id, _) in enumerate(rows):
        seen, todo = {start}, [start]
        while todo:
            fresh = set(near[todo.pop()]) - seen
            seen |= fresh
            todo += fresh
        out.append((doc_id, min(rows[i][0] for i in seen), len(near[start])))
    return out


def near_rows():
    base = prose("base", 120)
    return [
        (10, base), (11, base), (12, edited(base, 60)), (13, edited(base, 20, 60)), (14, edited(base, 20, 60, 100)),
        (15, edited(base, 5, 30, 50, 70, 90, 110)), (16, prose("else", 120)), (17, base.upper()),
    ]


@pytest.mark.parametrize("block", [512, 2])
def test_similar_texts_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rows = near_rows() + [(doc_id, text) for doc_id, text in odd_rows() if doc_id is not None]
    found = [tuple(row) for row in ngram_join.similar_texts(documents(spark, rows)).collect()]
    assert Counter(found) == Counter(linked(rows))


def test_similar_texts_keep_rows_without_an_id_and_take_empty_tables(spark):
    found = ngram_join.similar_texts(documents(spark, [(None, prose(1, 9)), (1, prose(1, 9))])).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 0), (None, None, 0)]
    assert ngram_join.similar_texts(documents(spark, [])).count() == 0


def test_bands_reach_the_wanted_recall():
    bands = ngram_join.Bands.for_recall(0.8, 0.999)
    assert 1 - (1 - 0.8**bands.rows) ** bands.count >= 0.999
    assert bands.rows * bands.count <= 128


def unrepeated(rows):
    own = [WORD.findall(text or "") for _, text in rows]
    windows = Counter(tuple(w[i : i + 35]) for w in own for i in range(len(w) - 34))
    out = []
    for (doc_id, _), w in zip(rows, own, strict=True):
        gone = {k for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        out.append((doc_id, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return out


@pytest.mark.parametrize("shard", [1 << 20, 50])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_WORDS", shard)
    passage, short = prose("passage", 50), prose("short", 34)
    rows = odd_rows() + near_rows() + [
        (20, f"{prose(20, 40)} {passage} {prose(21, 9)}"), (21, f"{passage}\n{prose(22, 50)}"), (22, prose(23, 3) + " " + passage[:-1]),
        (23, f"{short} x {short}"), (24, "la " * 80), (25, f"{passage} {passage}"),
    ]
    table = documents(spark, rows).selectExpr("doc_id", "text", "doc_id as own", "source as row", "lang as found")
    found = repeats.remove_repeats(table)
    assert found.columns == ["doc_id", "text", "own", "row", "found", "n_words", "n_removed"]
    assert Counter(map(tuple, found.select("doc_id", "text", "n_words", "n_removed").collect())) == Counter(unrepeated(rows))
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    learned = documents(spark, [(i, prose(i, 80, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 20)])
    model = language.fit_language_model(learned)
    held_out = [(i, prose(i, 12, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 30, 1000)]
    found = documents(spark, held_out).select("lang", language.predict_language(F.col("text"), model).alias("p")).select("lang", "p.*").collect()
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.97
    assert all(0 <= row.score <= 1 for row in found)


def test_texts_without_letters_have_no_language(spark):
    model = language.LanguageModel.fit([prose(1, 30), prose(2, 30, "de")], ["en", "de"])
    assert model.predict([None, "", "12 %", "\U0001f600", "wher"])[0] == ["und"] * 4 + ["en"]
    nothing = language.fit_language_model(documents(spark, odd_rows()))
    assert nothing.predict(["the"]) == (["und"], np.zeros(1))


def test_language_sample_is_bounded_whatever_the_ids_and_columns(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(language.LanguageModel, "fit", lambda texts, labels: fitted.append((texts, labels)))
    rows = [(None, prose("same", 20), "en") for _ in range(900)] + [(1, prose(i, 20, "de"), "de") for i in range(900)]
    table = documents(spark, rows).withColumn("count", F.lit(1)).withColumn("texts", F.lit("x")).withColumn("lang_pred", F.lit(0))
    language.fit_language_model(table, per_language=50)
    language.fit_language_model(documents(spark, []))
    counts = Counter(fitted[0][1])
    assert counts.keys() == {"en", "de"} and all(20 < n <= 100 for n in counts.values())
    assert fitted[1] == ([], [])
