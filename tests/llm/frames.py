"""Small tables for the tests of the corpus operators. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ("th", "ing", "wh", "er", "ou"), "de": ("sch", "ung", "ei", "ä", "pf"), "fr": ("eau", "é", "qu", "oi", "ç")}


def prose(seed: object, words: int, lang: str = "en") -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(repr(seed))
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


def edited(text: str, *places: int) -> str:
    """The text with other words at some places."""
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text), (…, lang) or (…, lang, source) as a table of documents."""
    full = [(*row, *(None,) * (4 - len(row)), len(row[1]) if row[1] is not None else None) for row in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, ties and repeated rows."""
    long = prose("long", 30_000)
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, long), (7, long), (8, "." * 5000),
        (9, prose("same", 60)), (9, prose("same", 60)), (9, prose("other", 60)), (None, prose("same", 60)), (None, None),
    ]
