"""Text quality classifier: a linear support vector machine on Naive Bayes features.

Features say which n-grams a text contains: its pieces (words, numbers and runs
of signs) and pairs of neighbours. Each feature is scaled by the ratio of its
smoothed frequencies in the two classes, as Naive Bayes would weigh it. On top, a
linear model with hinge loss is fitted by dual coordinate descent, and its margin
is turned into a probability on a part of the sample that it hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tidewater.llm import textscan as scan
from tidewater.llm.language_id import held_out
from tidewater.llm.token_counts import piece_starts

#: Bound of the training sample, in labelled documents.
TRAINING_DOCS = 8000
FEATURE_BITS = 20
PASSES = 12
COST = 1.0
GOOD = 0.7


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every distinct n-gram of the chunk's rows, in row order.

    Two equal pieces next to each other, or with one between, are the same
    feature whatever they say: a repetition.
    """
    points, rows = scan.code_points(data, offsets)
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(piece_starts(points, rows))
    single = scan.span_hashes(scan.point_values(points), starts, np.append(starts[1:], len(points)))
    row = np.searchsorted(rows, starts, "right") - 1
    pair = scan.mix64(single[:-1] * np.uint64(3) + single[1:])
    pair[single[:-1] == single[1:]] = 1
    inside = row[:-1] == row[1:]
    again = (single[:-2] == single[2:]) & (row[:-2] == row[2:])
    hashes = np.concatenate([single, pair[inside], np.full(again.sum(), 2, np.uint64)])
    numbers = (scan.mix64(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    distinct = np.unique(np.concatenate([row, row[:-1][inside], row[:-2][again]]) << FEATURE_BITS | numbers)
    return distinct >> FEATURE_BITS, distinct & ((1 << FEATURE_BITS) - 1)


@dataclass
class QualityModel:
    """``weights`` already hold the class ratios; ``norms`` are the ratios squared."""

    weights: np.ndarray
    norms: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, row: np.ndarray, feature: np.ndarray, rows: int) -> np.ndarray:
        size = np.sqrt(np.bincount(row, self.norms[feature], rows))
        return np.bincount(row, self.weights[feature], rows) / np.maximum(size, 1e-9) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for data, offsets in scan.text_chunks(texts):
            margin = self.margins(*features(data, offsets), len(offsets) - 1)
            out.append(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))
        return np.concatenate(out)


@F.arrow_udf(ArrayType(IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    out = []
    for data, offsets in scan.text_chunks(texts):
        row, feature = features(data, offsets)
        out += np.split(feature.astype(np.int32), np.searchsorted(row, np.arange(1, len(offsets) - 1)))
    return pa.array(out, pa.list_(pa.int32()))


def _fit_hinge(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for an L2-regularised linear model with hinge loss."""
    weights, bias = np.zeros(len(scale)), 0.0
    alphas = np.zeros(len(rows))
    values = [scale[r] / max(1e-9, float(np.sqrt((scale[r] ** 2).sum()))) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            gap = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            alpha = min(max(alphas[i] - gap / 2, 0.0), COST)  # a row and its bias have norm 1 each
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                alphas[i] = alpha
    return weights, bias


def _fit_chance(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, with targets softened by the class sizes."""
    n = good.sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x = np.stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        step = np.linalg.solve((x * p * (1 - p)) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        curve = curve + np.clip(step, -5, 5)
    return max(1e-3, float(curve[0])), float(curve[1])


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``doc_id, text`` and ``doc_id, quality``; of more than ``TRAINING_DOCS`` labelled documents, those with the smallest hashes.

    The sample is chosen by ids alone, so no text is shuffled. From labels of one
    class, or none, there is nothing to tell texts apart by: all get one score.
    """
    labelled = labels.where("quality IN (0, 1)").select("doc_id", "quality").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", _features("text").alias("features")).toArrow()
    good = sample["quality"].to_numpy() == 1
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    rows = [np.asarray(r.values) for r in sample["features"]]
    unseen = scan.mix64(sample["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(5) == 0
    if len(set(good[unseen])) < 2 or len(set(good[~unseen])) < 2:  # too few rows to set some aside
        unseen = np.zeros(len(good), bool)
    fitted = np.flatnonzero(~unseen)

    sums = []
    for kind in (good, ~good):
        held = [rows[i] for i in fitted if kind[i]]
        counts = np.bincount(np.concatenate(held), minlength=1 << FEATURE_BITS) + 1.0
        sums.append(np.log(counts / counts.sum()))
    scale = sums[0] - sums[1]
    seen = np.bincount(np.concatenate([rows[i] for i in fitted]), minlength=1 << FEATURE_BITS) > 0
    scale[~seen] = 0
    weights, bias = _fit_hinge([rows[i] for i in fitted], scale, np.where(good[fitted], 1.0, -1.0))
    model = QualityModel(weights * scale, scale**2, bias, 1.0, 0.0)
    judged = np.flatnonzero(unseen) if unseen.any() else fitted
    row = np.repeat(np.arange(len(judged)), [len(rows[i]) for i in judged])
    margins = model.margins(row, np.concatenate([rows[i] for i in judged]).astype(np.int64), len(judged))
    model.slope, model.shift = _fit_chance(margins, good[judged])
    return model


def quality_score(text: Column | str, model: QualityModel, spark: SparkSession) -> Column:
    """Probability that a text is of good quality; null counts as empty and has a score too."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(texts), pa.float64())

    return score(text)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_quality(docs, labels.where(~held_out(4, 2)))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), quality_score("text", model, spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )
