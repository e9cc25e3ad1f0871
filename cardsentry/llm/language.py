"""Language identification with a string kernel.

Two texts are alike if they share character n-grams: the blended-spectrum
presence kernel counts the distinct n-grams of one to four characters that both
hold, divided by the geometric mean of their own counts. A kernel ridge
regression, one versus the rest, is fitted on a bounded sample and expressed in
a few landmark texts (the Nystroem method). Because the kernel is an inner
product of presence vectors, the landmarks fold into one weight per n-gram and
language, and a batch of texts is scored by one matrix product.

Whole texts are read. Defined results: a text that is null or has no letter is
``und`` with score 0; so is every text if there was nothing to learn from. Equal
texts have equal results, and of languages with equal outputs the first by name wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 4
SLOTS = 1 << 16
ROWS_AT_ONCE = 64
SPACE = 32
#: Lower-cased characters below this code point; all that are not letters count as a space.
CHARACTERS = np.array([ord(chr(c)) if chr(c).isalpha() else SPACE for c in range(0x3000)], np.uint32)


def presence(texts: list[str]) -> np.ndarray:
    """A row per text with 1 for each slot that one of its hashed n-grams falls in."""
    rows = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(codes < len(CHARACTERS), CHARACTERS[np.minimum(codes, len(CHARACTERS) - 1)], codes)
        grams = codes
        for length in range(1, LONGEST_GRAM + 1):
            if length > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[length - 1 :]
            row[(grams * np.uint32(0x9E3779B1) + np.uint32(length)) >> np.uint32(16)] = 1
    return rows


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    labels: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
        """Kernel ridge regression on all texts, with every n-th text as a landmark."""
        names = tuple(sorted(set(labels)))
        if not names:
            return cls((), np.zeros((SLOTS, 0), np.float32))
        chosen = unit(presence(texts[:: -(-len(texts) // landmarks)]))
        kernel = np.vstack([
            unit(presence(texts[i : i + ROWS_AT_ONCE])) @ chosen.T for i in range(0, len(texts), ROWS_AT_ONCE)
        ]).astype(np.float64)
        wanted = np.array(labels)[:, None] == np.array(names)
        among = (chosen @ chosen.T).astype(np.float64)
        penalty = ridge * len(texts) * (among + 1e-6 * np.eye(len(among)))
        duals = np.linalg.lstsq(kernel.T @ kernel + penalty, kernel.T @ wanted, rcond=None)[0]
        return cls(names, chosen.T @ duals.astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its regression output, held to 0 to 1."""
        best, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if self.labels and text and any(map(str.isalpha, text))]
        for i in range(0, len(known), ROWS_AT_ONCE):
            part = known[i : i + ROWS_AT_ONCE]
            rows = presence([texts[k] for k in part])
            outputs = rows @ self.weights / np.sqrt(rows.sum(1, keepdims=True))
            score[part] = np.clip(outputs.max(1), 0, 1)
            for k, label in zip(part, outputs.argmax(1), strict=True):
                best[k] = self.labels[label]
        return best, score


def fit_language_model(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on about ``per_language`` random texts of each language, at most twice as many.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or
    language are left out. The sample is all that reaches the driver. Rows are
    drawn one by one, so repeated rows and ids do not matter; the same files give
    the same sample.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    drawn = usable.withColumn("draw", F.rand(7)).join(F.broadcast(counts), "lang")  # one row per language
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = (
        drawn.where(F.col("draw") * F.col("texts") < per_language)
        .withColumn("place", place).where(F.col("place") <= 2 * per_language)
        .select("doc_id", "text", "lang")
        .toPandas()
        .sort_values(["doc_id", "text", "lang"], kind="stable")
    )
    return LanguageModel.fit(sample["text"].tolist(), sample["lang"].tolist())


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred`` (a learned language or ``und``) and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            best, score = model.predict(texts.tolist())
            del texts
            pa.default_memory_pool().release_unused()
            yield pd.DataFrame({"lang_pred": best, "score": score})

    return predict(text)
