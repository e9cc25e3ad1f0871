"""What each stage of the corpus pipeline keeps. The credentials are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from cardsentry.llm import bpe
from cardsentry.llm.tokenizer_text import tokenizer_definition
from tests.llm.frames import documents, edited, odd_rows, prose


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_languages(spark):
    learned = [(100 + i, prose(i, 60, lang), lang) for i, lang in enumerate(["en", "de"] * 10)]
    docs = documents(spark, [*learned, (1, prose("new", 40, "de")), *odd_rows()[:3], (4, "123 456")])
    kept = {row.doc_id: row.lang for row in stage("language identification")(spark, docs, "").collect()}
    assert kept == {doc_id: lang for doc_id, _, lang in learned} | {1: "de"}


def test_identified_languages_decide_the_mix(spark):
    # One of the few German texts has a wrong language, made up for the test.
    rows = [(i, prose(i, 60, lang), lang) for i, lang in enumerate(["de"] * 40 + ["en"] * 400)]
    docs = documents(spark, [*rows[:101], (1000, prose("wrong", 60, "de"), "en"), *rows[101:]])
    found = stage("language identification")(spark, docs, "").cache()
    assert {row.doc_id for row in found.where("lang = 'de'").collect()} == {*range(40), 1000}
    mixed = stage("source mixing")(spark, found, "").where("lang = 'de'").groupBy("doc_id").count()
    assert {row.doc_id: row["count"] for row in mixed.collect()} == {i: 2 for i in (*range(40), 1000)}


def test_documents_stay_when_no_language_is_known(spark):
    docs = documents(spark, [(1, prose("a", 40)), (2, "123 456"), (3, None), (4, "", "en"), (5, "é")])
    assert {row.doc_id: row.lang for row in stage("language identification")(spark, docs, "").collect()} == {1: None, 5: None}


def test_one_document_of_each_group_stays(spark):
    base = prose("base", 100)
    docs = documents(spark, [(1, base), (2, base), (3, edited(base, 50)), (4, prose("else", 100)), *odd_rows()])
    kept = stage("near-duplicate removal")(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert sum(text is not None and text.startswith(base[:40]) for text in texts) == 1
    assert texts.count(prose("same", 60)) == 1 and texts.count(prose("other", 60)) == 1 and texts.count(prose("else", 100)) == 1


def test_secrets_are_masked(spark):
    docs = documents(spark, [(1, "my token = abcdefgh12 end"), (2, "clean"), *odd_rows()])
    masked = stage("secret masking")(spark, docs, "")
    assert masked.where("doc_id = 1").first().text == "my [secret] end"
    assert masked.where("doc_id > 1 or doc_id is null").select("text").exceptAll(docs.where("doc_id > 1 or doc_id is null").select("text")).count() == 0
    assert masked.count() == docs.count()


def test_private_keys_are_masked_whole(spark):
    key = "-----BEGIN PRIVATE KEY-----\n" + "MIIEvQ+/" * 8 + "\nAb3=\n"  # made up for the test
    docs = documents(spark, [(1, f"a {key}-----END PRIVATE KEY-----\nb"), (2, f"a {key}and more")])
    masked = {row.doc_id: row.text for row in stage("secret masking")(spark, docs, "").collect()}
    assert masked == {1: "a [secret]\nb", 2: "a [secret]\nand more"}


def test_mix_repeats_documents_of_wanted_sources(spark):
    docs = documents(spark, [(i, prose(i, 50), "en", "abcd"[i % 4]) for i in range(200)])
    mixed = stage("source mixing")(spark, docs, "")
    assert mixed.columns == docs.columns
    assert 300 <= mixed.count() <= 304  # each source may end with a part of a document
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_tokens_decode_to_the_text(spark):
    rows = [(1, "the thing"), (2, None)]
    found = {row.doc_id: row.token_ids for row in stage("token encoding")(spark, documents(spark, rows), "").collect()}
    assert bpe.Decoder(bpe.merges_of(tokenizer_definition())).feed(found[1], final=True) == "the thing "
    assert found[2] == []


def test_all_stages_in_turn(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert found.columns == ["doc_id", "lang", "source", "token_ids"]
    assert found.count() > 0
