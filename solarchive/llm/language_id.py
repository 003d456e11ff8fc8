"""Language identification with a string kernel.

Two texts are alike when they contain the same n-grams: the kernel counts the byte
n-grams of 1 to 4 bytes that both contain (presence, not frequency), blended over the
lengths and normalised by each text's own count. A bounded sample of labelled texts is
projected onto Nyström landmarks, and one ridge regression per language is fitted in
that space. The kernel is linear in the n-grams, so landmarks and coefficients fold into
one weight matrix, and whole texts are scored by batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarchive.llm.arrays import text_slices

#: n-grams are hashed into this many features.
FEATURES = 1 << 15
#: Texts scored by one matrix product.
ROWS = 64
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages in order and the weights of each n-gram feature for each language."""

    languages: list[str]
    weights: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of rows, the first row and a 0/1 matrix of the n-grams that each row contains."""
    codes, size = [], np.diff(offsets)
    gram = data.astype(np.uint32)
    for n in range(1, 5):
        if n > 1:
            gram = gram[:-1] | data[n - 1 :].astype(np.uint32) << np.uint32(8 * (n - 1)) if len(gram) > 1 else gram[:0]
        codes.append(((gram + np.uint32(n)) * np.uint32(2654435761) ^ gram >> np.uint32(15)) % np.uint32(FEATURES))
    for first in range(0, len(size), ROWS):
        block = np.zeros((min(ROWS, len(size) - first), FEATURES), np.float32)
        for i in range(len(block)):
            start, end = offsets[first + i], offsets[first + i + 1]
            for n, code in enumerate(codes):
                block[i, code[start : max(start, end - n)]] = 1
        yield first, block


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About `per_language` labelled rows of each language, picked by a hash of the row, and never over twice that in all."""
    counts = docs.groupBy("lang").count()
    shares = {r.lang: min(1.0, per_language / r["count"]) for r in counts.collect()}
    if not shares:
        return docs.limit(0)
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    picked = docs.withColumn("key", key).where(F.col("key") < share * (1 << 30))
    return picked.orderBy("key").limit(2 * per_language * len(shares))


def fit(labelled: DataFrame, per_language: int = 300, landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Learns from rows of `doc_id`, `text` and `lang`; rows without a language or a letter are skipped.

    At most about `per_language` texts of each language are used. Only their n-gram
    presence, a few kilobytes each, reaches the driver. Without labelled rows, the model
    knows no language. The number of languages is taken to be small.
    """

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                for at, block in _grams(data, offsets):
                    langs = batch.column("lang").slice(first + at, len(block))
                    bits = np.packbits(block.astype(bool), axis=1)
                    yield pa.RecordBatch.from_arrays([langs, pa.array([x.tobytes() for x in bits], pa.binary())], names=["lang", "bits"])

    usable = labelled.where("lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    picked = _sample(usable, per_language).where(F.col("text").rlike(r"\p{L}"))
    rows = sorted((r.lang, bytes(r.bits)) for r in picked.select("lang", "text").mapInArrow(presence, "lang string, bits binary").collect())
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))

    def matrix(chosen: list[bytes]) -> np.ndarray:
        found = np.unpackbits(np.frombuffer(b"".join(chosen), np.uint8).reshape(len(chosen), -1), axis=1).astype(np.float32)
        return found / np.sqrt(found.sum(axis=1, keepdims=True))

    marks = matrix([rows[i][1] for i in np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))])
    kernel = np.concatenate([matrix([b for _, b in rows[i : i + ROWS]]) @ marks.T for i in range(0, len(rows), ROWS)]).astype(float)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    mapped = kernel @ whiten
    truth = np.array([[lang == x for x in languages] for lang, _ in rows], float)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(rows) * np.eye(mapped.shape[1]) / 100, mapped.T @ truth)
    return LanguageModel(languages, (marks.T @ (whiten @ solved)).astype(np.float32))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds `lang_pred` and `score` (0 to 1) to the rows, from `text` alone.

    A text that is null, empty or without a letter is `und` with score 0, as is every
    text when the model knows no language. Repeated rows get equal results, and the other
    columns stay; columns that already have the added names are replaced.
    """
    languages, weights = model
    table = np.concatenate([weights, np.ones((FEATURES, 1), np.float32)], axis=1)
    own = docs.drop("lang_pred", "score")
    # The other columns travel in one struct, so that none can clash with a name used here.
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters")
    rows = own.select(F.struct("*").dropFields("text").alias("rest"), "text", has_letters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, value = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            for first, data, offsets in text_slices(batch.column("text")):
                for at, block in _grams(data, offsets):
                    found = block @ table
                    rows = slice(first + at, first + at + len(block))
                    found = found[:, :-1] / np.sqrt(np.maximum(found[:, -1:], 1))
                    if languages:
                        best[rows], value[rows] = found.argmax(axis=1), np.clip(found.max(axis=1), 0, 1)
            best[~batch.column("has_letters").to_numpy(zero_copy_only=False)] = -1
            value[best < 0] = 0
            names = pa.array([languages[i] if i >= 0 else UNDETERMINED for i in best], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("rest"), batch.column("text"), names, pa.array(value)], names=["rest", "text", "lang_pred", "score"])

    schema = rows.select("rest", "text", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    columns = [(F.col("text") if c == "text" else F.col("rest").getField(c)).alias(c) for c in own.columns]
    return rows.mapInArrow(score, schema).select(*columns, "lang_pred", "score")
