"""Jobs that run the operators of this package over stored tables.

Each takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import (
    bpe,
    html_text,
    language,
    mixing,
    nearest,
    ngram_join,
    phrase_index,
    repeats,
    secret_scan,
    token_alignment,
    token_archive,
    vector_links,
    whitening,
)
from cardsentry.llm.tokenizer_text import tokenizer_definition
from cardsentry.session import cut_lineage, work_folder
from cardsentry.sources.tables import read_table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_language_model(documents.where(~held_out))
    return documents.withColumn("found", language.predict_language(F.col("text"), model)).select(
        "doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, in training order."""
    documents = read_table(spark, tables_dir, "documents")
    sized = cut_lineage(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    mixed = mixing.mix_sources(sized).withColumn("position", F.try_element_at("positions", F.lit(1)))
    return mixing.in_training_order(mixed).select(
        "doc_id", "size", "source_size", "target", "taken", "position", "source"
    )


def leaked_secrets(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts, a digest of the base rules' spans, and all spans.

    Name the ledger of earlier runs to scan only texts and rule versions that it
    lacks; without a name, a new one is begun and everything is scanned.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = secret_scan.update_ledger(documents, ledger_path or f"{work_folder(spark, 'secret-scan')}/ledger")
    found = secret_scan.spans_of_paths(documents, ledger).select("doc_id", "spans")
    count = lambda rule: F.size(F.filter("spans", lambda s: s["rule"] == rule.name)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    return found.select(
        "doc_id",
        count(secret_scan.ASSIGN).alias("n_assign"),
        count(secret_scan.ACCESS).alias("n_access"),
        count(secret_scan.HEX).alias("n_hex"),
        F.sha2(secret_scan.render(base), 256).alias("base_sha256"),
        secret_scan.render(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, by five-word shingles at a similarity of 0.8."""
    return ngram_join.similar_texts(read_table(spark, tables_dir, "documents"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings: same label and a cosine of 0.93 or more."""
    return vector_links.linked_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of each whose id is divisible by 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(embeddings.where("vec_id % 20 = 0"), embeddings)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to byte-pair tokens and back; digests of the ids and of the decoded text."""
    documents = read_table(spark, tables_dir, "documents")
    digests = bpe.round_trip_digests(F.col("text"), tokenizer_definition())
    return documents.select("doc_id", digests.alias("found")).select("doc_id", "found.*")


def archived_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and list, from those, where each document lies."""
    path = f"{work_folder(spark, 'token-archive')}/tokens"
    token_archive.write_archive(read_table(spark, tables_dir, "documents"), path, tokenizer_definition())
    return token_archive.read_archive(spark.read.parquet(path))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its number of characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = html_text.extract_main_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that remain without the passages of 35 words or more that occur again."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    documents = read_table(spark, tables_dir, "documents")
    definition = tokenizer_definition(os.path.join(folder, "byte_bpe_50k.json"))
    return token_alignment.aligned_documents(documents, definition, model)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted on each different one in steps of 1/64."""
    steps = whitening.on_steps(F.col("embedding"), steps=64, shift=1_000_000)
    embeddings = read_table(spark, tables_dir, "embeddings")
    return whitening.whiten(embeddings.select(F.col("vec_id").alias("id"), steps.alias("x"))).withColumnRenamed("id", "vec_id")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark item, and the items concerned."""
    found = phrase_index.find_phrases(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
