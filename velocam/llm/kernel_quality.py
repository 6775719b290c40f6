"""Text quality from document statistics through a Gaussian kernel.

A text becomes a short row of statistics: lengths, repetition, and shares of
kinds of characters. Random Fourier features stand in for a Gaussian kernel over
these rows, so kernel ridge regression is a linear fit: each task sums the normal
equations of its rows, the sums add up, and the driver solves one small system.
An isotonic fit on rows that the regression did not see turns its values into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.llm.tables import stored
from velocam.llm.words import hash_words, text_blocks, text_buffer

# Random features, width of the kernel (in standard deviations of a statistic)
# and weight of the ridge penalty for each row of the fit.
N_WAVES = 256
WIDTH = 3.0
PENALTY = 1e-4

STATISTICS = [
    "log_bytes", "log_words", "word_length", "distinct_words", "repeated_next",
    "capitals", "digits", "sentence_marks", "symbols", "line_ends", "other_scripts",
]

_CAPITAL, _DIGIT, _MARK, _SYMBOL, _LINE, _OTHER = range(1, 7)
_KINDS = np.zeros(256, np.uint8)
_KINDS[65:91] = _CAPITAL
_KINDS[48:58] = _DIGIT
_KINDS[list(b"#$%&*|+<=>@[]\\^_`{}~/")] = _SYMBOL
_KINDS[list(b".,;:?!\"'()-")] = _MARK
_KINDS[10] = _LINE
_KINDS[128:] = _OTHER


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each whole text; a null text is empty."""
    data, offsets = text_buffer(column)
    found = [np.zeros((0, len(STATISTICS)))]
    for at, to in text_blocks(offsets):
        here = offsets[at : to + 1]
        words, first, _, _ = hash_words(data, here)
        n_bytes, n_words = np.diff(here), np.diff(first)
        owner = np.repeat(np.arange(to - at), n_words)
        order = np.lexsort((words, owner))
        same_text = owner[1:] == owner[:-1]
        repeats = same_text & (words[order][1:] == words[order][:-1])
        doubled = same_text & (words[1:] == words[:-1])
        kinds = _KINDS[data[here[0] : here[-1]]]
        spans = here - here[0]
        shares = []
        for kind in range(_CAPITAL, _OTHER + 1):
            places = np.flatnonzero(kinds == kind)
            shares.append(np.diff(np.searchsorted(places, spans)) / np.maximum(n_bytes, 1))
        some = np.maximum(n_words, 1)
        found.append(
            np.stack(
                [
                    np.log1p(n_bytes),
                    np.log1p(n_words),
                    np.minimum(n_bytes / some, 50),
                    1 - np.bincount(owner[1:][repeats], minlength=to - at) / some,
                    np.bincount(owner[1:][doubled], minlength=to - at) / some,
                    *shares,
                ],
                axis=1,
            )
        )
    return np.concatenate(found)


def add_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`doc_id` and `stats` for every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column(1))
            ends = pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], names=["doc_id", "stats"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(describe, "doc_id long, stats array<double>")


@dataclass(frozen=True)
class Waves:
    """Random cosine features of standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        rows = np.clip((stats - self.centre) / self.scale, -10, 10)
        waves = np.cos(rows @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(rows), 1))], axis=1)


@dataclass(frozen=True)
class QualityModel:
    waves: Waves | None
    weights: np.ndarray
    steps: np.ndarray  # regression values and the probabilities they stand for
    chances: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        if self.waves is None:
            return np.full(len(stats), self.chances[0])
        return np.clip(np.interp(self.waves.features(stats) @ self.weights, self.steps, self.chances), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def draw_waves(rows: DataFrame, n_waves: int, width: float, seed: int) -> Waves:
    """Random features fitted to the mean and spread of the rows' `stats`."""
    moments = [f(F.col("stats")[i]) for i in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]
    found = np.array(rows.agg(*moments).first(), float).reshape(-1, 2)
    random = np.random.default_rng(seed)
    directions = random.normal(size=(len(STATISTICS), n_waves)) / width
    return Waves(found[:, 0], np.maximum(found[:, 1], 1e-6), directions, random.uniform(0, 2 * np.pi, n_waves))


def solve_ridge(rows: DataFrame, waves: Waves, penalty: float) -> np.ndarray:
    """Weights of the ridge regression of `label` on the rows' features. Each
    task sends one row of sums for each feature, whatever the rows it read."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                features = waves.features(_matrix(batch.column(0)))
                labels = batch.column(1).to_numpy(zero_copy_only=False)
                total = total + features.T @ np.column_stack([features, labels])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["feature", "sums"])

    def combine(key, group):
        return group.iloc[:1].assign(sums=[np.sum(np.stack(group["sums"]), axis=0)])

    schema = "feature long, sums array<double>"
    sums = rows.select("stats", "label").mapInArrow(add_up, schema).groupBy("feature").applyInPandas(combine, schema)
    equations = np.array([r["sums"] for r in sorted(sums.collect())])
    gram, target = equations[:, :-1], equations[:, -1]
    return np.linalg.solve(gram + penalty * gram[-1, -1] * np.eye(len(gram)), target)


def calibrate(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from regression values to probabilities. Values count in
    thousandths, so the isotonic fit sees a few thousand rows at most."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.clip(model.waves.features(_matrix(batch.column(0))) @ model.weights, -1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(values, 3)), batch.column(1)], names=["value", "label"])

    ranked = rows.select("stats", "label").mapInArrow(rank, "value double, label int")
    binned = ranked.groupBy("value").agg(F.avg("label").alias("rate"), F.count("*").cast("double").alias("rows"))
    fitted = IsotonicRegression(featuresCol="value", labelCol="rate", weightCol="rows").fit(binned)
    return fitted.boundaries.toArray(), fitted.predictions.toArray()


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(parts))


def fit_quality(labelled: DataFrame, n_waves: int = N_WAVES, width: float = WIDTH, penalty: float = PENALTY, seed: int = 11) -> QualityModel:
    """Fit on all rows of `doc_id`, `stats` and a 0/1 `label`; others are left out.

    Three rows in ten serve for calibration only. Without rows of both labels in
    each part, the model gives every text the smoothed rate of label 1."""
    known = stored(labelled.where("label in (0, 1)").select("doc_id", "stats", F.col("label").cast("int")), "quality-training")
    kinds = {(r[0], r[1]): r[2] for r in known.groupBy(_part(10) < 3, "label").count().collect()}
    if len(kinds) < 4:
        good = sum(n for (_, label), n in kinds.items() if label)
        return QualityModel(None, np.zeros(0), np.zeros(1), np.array([(good + 0.5) / (sum(kinds.values()) + 1)]))
    fitting = known.where(_part(10) >= 3)
    waves = draw_waves(fitting, n_waves, width, seed)
    fitted = QualityModel(waves, solve_ridge(fitting, waves, penalty), np.zeros(1), np.zeros(1))
    return QualityModel(waves, fitted.weights, *calibrate(known.where(_part(10) < 3), fitted))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score`, the probability of label 1, for rows of `stats`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(_matrix(batch.column(1))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())], names=["doc_id", "score"])

    return statistics.select("doc_id", "stats").mapInArrow(score, "doc_id long, score double")


def rate_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones for which
    `learn_from` (a condition on `doc_id`) holds.

    One row (`doc_id`, `score`) for each input row. Null and empty texts have
    statistics of zero and a score like others. Rows that repeat an id are scored
    each; each label row of an id counts. Other columns are ignored. Texts are
    read once, for their statistics."""
    statistics = stored(add_statistics(docs, id_col, text_col), "text-statistics")
    marks = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("label"))
    return score_quality(statistics, fit_quality(statistics.where(learn_from).join(marks, "doc_id")))
