"""The corpus pipeline: from raw documents to token ids, one written table per stage.

Every stage takes the documents that the stage before it kept and, but for the
last, returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm import bpe, language, mixing, ngram_join, secret_scan
from cardsentry.llm.rows import unpack_row, with_row
from cardsentry.llm.tokenizer_text import tokenizer_definition
from cardsentry.session import cut_lineage, work_folder
from cardsentry.sources.tables import read_table


#: Score from which the language found in a text outweighs the given one.
CLEAR = 0.5


def row_id() -> Column:
    """Tells rows apart that share a ``doc_id``, or have none, but not repeated rows."""
    return F.xxhash64("doc_id", "text")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; the others get the language of their text, if there was one to learn from.

    Given languages are what is learned from. Single ones may be wrong or missing; one stays
    if the text is not clear enough to tell better.
    """
    model = language.fit_language_model(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_row(lettered, language.predict_language(F.col("text"), model).alias("found"))
    learned = F.nullif("found.lang_pred", F.lit(language.UNDETERMINED))
    return unpack_row(found.select("row", F.coalesce(F.when(F.col("found.score") >= CLEAR, learned), "row.lang", learned).alias("lang")), docs.columns, "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with similar word n-grams."""
    classes = ngram_join.similar_texts(docs.select(row_id().alias("doc_id"), "text"))
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias("id"))
    repeated = Window.partitionBy("id").orderBy("id")
    return (
        with_row(docs, row_id().alias("id")).join(kept, "id", "left_semi")
        .withColumn("copy", F.row_number().over(repeated)).where("copy = 1")
        .select("row.*")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    masked = secret_scan.mask_secrets(docs, secret_scan.scan_unseen(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each language of each source to its target, in training order: some documents come twice, some not at all."""
    source = F.struct("source", "lang").alias("source")
    sized = cut_lineage(docs.select(row_id().alias("doc_id"), source, mixing.word_count(F.col("text")).alias("size")))
    taken = mixing.mix_sources(sized).groupBy(F.col("doc_id").alias("id")).agg(F.max("positions").alias("positions"))
    mixed = with_row(docs, row_id().alias("id")).join(taken, "id").withColumn("position", F.explode("positions"))
    return mixing.in_training_order(mixed, "id").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.with_token_ids(docs.select("doc_id", "lang", "source", "text"), tokenizer_definition())


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
