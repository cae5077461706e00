"""Text quality from compression with dictionaries of good and bad texts.

A text that resembles good texts compresses better with a dictionary of good
texts than with one of bad texts.  The difference of the two compressed sizes,
relative to their larger one, is calibrated into a score together with how far
the text compresses at all and how long it is."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import text_of
from estatelens.session import ship_package

LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights that turn sizes into a score."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def _compressors(*texts: bytes) -> list[zstandard.ZstdCompressor]:
    how = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    made = []
    for text in texts:
        words = zstandard.ZstdCompressionDict(text or b"\n", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=how)
        made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=how))
    return made


def _features(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """For each text: 1, the normalised size difference, the compressed share,
    the length, and the products of these."""
    good, bad = (np.array([len(c.compress(t)) for t in texts], float) for c in compressors)
    length = np.array([len(t) + 1 for t in texts], float)
    plain = [(bad - good) / np.maximum(good, bad), good / length, np.log(length) / 10, (bad - good) / length]
    pairs = [a * b for a, b in combinations_with_replacement(plain[:3], 2)]
    return np.stack([np.ones(len(texts)), *plain, *pairs], axis=1)


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = _probability(features, weights)
        slope = features.T @ (labels - p) - penalty * weights
        bend = (features * (p * (1 - p) + 1e-6)[:, None]).T @ features + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def learn_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, dictionary_bytes: int = 1 << 19, piece_bytes: int = 2000
) -> QualityModel:
    """A model from a bounded sample of labelled texts.

    docs needs doc_id and text, labels doc_id and quality (1 good, 0 bad).  Of
    the labelled ids, the `sample_rows` with the smallest hashes are used: one
    half fills the dictionaries, with pieces of `piece_bytes` from all parts of the
    texts in random order, the other calibrates the score.  Rows without an id, text or label teach
    nothing; without any labelled text every score is 0.5."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    texts = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(sample_rows)
    sample = rows.select("text", "quality").toPandas()
    sample["text"] = sample["text"].map(bytes)
    shown, held = sample.iloc[::2], sample.iloc[1::2]

    def joined(quality: int) -> bytes:
        texts = shown.loc[shown["quality"] == quality, "text"]
        pieces = [t[at : at + piece_bytes] for t in texts for at in range(0, len(t), piece_bytes)]
        order = np.random.default_rng(0).permutation(len(pieces))
        return b"\n".join(pieces[i] for i in order)[:dictionary_bytes]

    good, bad = joined(1), joined(0)
    if not len(held):
        return QualityModel(good, bad, np.zeros(11))
    features = _features(list(held["text"]), _compressors(good, bad))
    return QualityModel(good, bad, _fit(features, held["quality"].to_numpy(float)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is good.  The whole text counts; a
    null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = _compressors(model.good, model.bad)
        for texts in batches:
            yield pd.Series(_probability(_features([bytes(t) for t in texts], compressors), model.weights))

    return score(text_of(text).cast("binary"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row of docs; other columns are ignored."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
