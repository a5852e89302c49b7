"""Tell a text's language with a string kernel.

Two texts are alike as far as they contain the same character n-grams of length one to
`LONGEST` (a blended-spectrum presence kernel).  The kernel is approximated from a few
landmark texts (Nyström), and one ridge regression per language is fitted on it.  As the kernel is
an inner product of presence vectors, landmarks and coefficients fold into one matrix of n-gram
weights, and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 3
COLUMNS = 2**16
TRAINING_ROWS = 1200
LANDMARKS = 300
RIDGE = 1e-2
BATCH = 128
UNKNOWN = "und"


def present_ngrams(text: str) -> np.ndarray:
    """Which of the hashed n-grams the text contains."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    present = np.zeros(COLUMNS, bool)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(1, min(LONGEST, len(codes)) + 1):
        grams = grams[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1)
        present[mixed >> np.uint32(16)] = True
    return present


@dataclass
class LanguageModel:
    """N-gram weights for each of `languages`; without any, every text is unknown."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and a score from 0 to 1, 0.5 being the border of its class."""
        known = np.array([bool(self.languages) and any(map(str.isalpha, t)) for t in texts], bool)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            present = np.stack([present_ngrams(t) for t, k in zip(texts, known) if k]).astype(np.float32)
            margins = present @ self.weights / np.sqrt(present.sum(axis=1))[:, None]
            names[known] = np.array(self.languages, object)[margins.argmax(axis=1)]
            scores[known] = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
        return list(names), scores


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of normalised presence vectors, a block of columns at a time."""
    out = np.zeros((len(left), len(right)))
    for at in range(0, COLUMNS, 4096):
        out += left[:, at:at + 4096].astype(np.float32) @ right[:, at:at + 4096].astype(np.float32).T
    return out / np.sqrt(np.outer(left.sum(axis=1), right.sum(axis=1)))


def fit(present: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on presence vectors (rows) and their languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32))
    landmarks = present[:: max(1, -(-len(present) // LANDMARKS))]
    values, vectors = np.linalg.eigh(_products(landmarks, landmarks))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = _products(present, landmarks) @ whiten
    wanted = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    ridge = mapped.T @ mapped + RIDGE * len(mapped) / len(languages) * np.eye(mapped.shape[1])
    expansion = whiten @ np.linalg.solve(ridge, mapped.T @ wanted)
    scaled = expansion / np.sqrt(landmarks.sum(axis=1))[:, None]
    return LanguageModel(languages, (landmarks.T.astype(np.float32) @ scaled).astype(np.float32))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a model on `doc_id`, `text` and `lang`.

    A seeded draw of at most `TRAINING_ROWS` rows, as many of each language, is used; what
    reaches the driver are their presence bits, 8 KB each.  Rows without a language or without a letter
    are left out, of rows that share an id one is used, and of more languages than that the first drawn.  The draw ranks ids within salted parts of a language first, so
    no task sees all rows of a frequent one.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = labelled.select("doc_id", "lang", F.xxhash64("doc_id", F.lit(1)).alias("draw"))
    number = ids.agg(F.approx_count_distinct("lang")).first()[0]
    quota = max(1, TRAINING_ROWS // max(1, number))
    for part in (["lang", F.pmod("draw", F.lit(64))], ["lang"]):
        order = Window.partitionBy(*part).orderBy("draw", "doc_id")
        ids = ids.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= quota).drop("place")
    ids = ids.orderBy("draw", "doc_id").limit(TRAINING_ROWS)
    chosen = labelled.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi")

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [np.packbits(present_ngrams(t)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "bits": packed})

    chosen = chosen.mapInPandas(bits, "doc_id long, lang string, bits binary")
    rows = sorted(chosen.groupBy("doc_id").agg(F.min(F.struct("lang", "bits")).alias("own")).select("doc_id", "own.*").collect())
    present = np.array([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in rows], bool).reshape(-1, COLUMNS)
    return fit(present, [r.lang for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` of every row; `und` and 0 for a null text or one without a letter."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), BATCH):
                part = rows.iloc[at:at + BATCH]
                names, scores = sent.value.predict(list(part["text"]))
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": names, "score": scores})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never used for learning."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
