"""Quality of documents, learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: only the texts marked good are trusted, the rest of
the corpus is unlabelled.  The share of good texts (the class prior) is estimated
first; then a logistic model minimises the non-negative unbiased risk, which
takes the good texts' part out of the unlabelled texts' risk and never lets what
remains fall below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.rows import add_columns, by_row, sampled

#: Byte groups whose share of a text describes its shape.
BYTE_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#*$%&<>{}[]\\^~=_", b".,;:", b"'\"()-", b"@/+", b"\n", b" \t")
#: The prior's estimate never reaches a corpus without any bad or good text.
PRIOR_RANGE = (0.05, 0.98)
#: Unlabelled texts that one task fits a model on.
ROWS_PER_PART = 20_000
#: Texts that score less are bad.
GOOD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of a text's shape; ``prior`` is the estimated share of good texts."""

    weights: np.ndarray
    bias: float
    middle: np.ndarray
    spread: np.ndarray
    prior: float


def shape(text: str | None) -> list[float]:
    """What a text looks like: shares of byte groups, repeated words and lines, word length, size."""
    raw = (text or "").encode()
    words = raw.split()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    groups = [np.sqrt(counts[list(group)].sum() / (len(raw) + 1)) for group in BYTE_GROUPS]
    size = len(words) + 1
    twins = sum(map(bytes.__eq__, words, words[1:])) / size
    lines = [line for line in raw.split(b"\n") if line.strip()]
    longest = max(map(len, words), default=0)
    return [*groups, np.sqrt(twins), (len(words) - len(set(words))) / size / np.log1p(size),
            (len(lines) - len(set(lines))) / (len(lines) + 1), np.log1p(len(raw) / size),
            np.log1p(longest), np.log1p(size), float(not words)]


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))


def descend(slope, width: int, rounds: int, rate: float = 0.05) -> np.ndarray:
    """Adam from zero along ``slope(weights)``."""
    weights, step, size = np.zeros(width), np.zeros(width), np.zeros(width)
    for turn in range(1, rounds + 1):
        found = slope(weights)
        step, size = 0.9 * step + 0.1 * found, 0.99 * size + 0.01 * found ** 2
        weights = weights - rate * (step / (1 - 0.9 ** turn)) / (np.sqrt(size / (1 - 0.99 ** turn)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, mixed: np.ndarray, rounds: int = 300) -> float:
    """The share of good texts among the mixed ones.

    A classifier of good against mixed texts ranks both.  Above any score lies
    at least the prior's part of the good texts' share, so the smallest ratio of
    the two shares, with a margin for small samples, bounds the prior; half of
    the texts train the classifier and the other half are counted.
    """
    def slope(weights):
        a, b = good[::2], mixed[::2]
        return (a.T @ (logistic(a @ weights) - 1) / len(a) + b.T @ logistic(b @ weights) / len(b)) / 2 + 1e-3 * weights

    weights = descend(slope, good.shape[1], rounds)
    a, b = np.sort(good[1::2] @ weights), np.sort(mixed[1::2] @ weights)
    cuts = np.quantile(a, np.linspace(0, 0.95, 96))
    share_a = 1 - np.searchsorted(a, cuts) / max(1, len(a))
    share_b = 1 - np.searchsorted(b, cuts) / max(1, len(b))
    margin = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(max(1, len(a))) + 1 / np.sqrt(max(1, len(b))))
    best = np.argmin((share_b + margin) / np.maximum(share_a, 1e-9))
    return float(np.clip(share_b[best] / share_a[best], *PRIOR_RANGE))


def scaled(shapes: np.ndarray, middle: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.c_[np.clip((shapes - middle) / spread, -8, 8), np.ones(len(shapes))]


def fit(good: np.ndarray, mixed: np.ndarray, rounds: int = 600, keep_small: float = 1e-4) -> np.ndarray:
    """Weights for scaled shapes, and the prior, from good and unlabelled texts; ``keep_small`` is an L2 penalty."""
    prior = estimate_prior(good, mixed)

    def slope(weights):
        score_good, score_mixed = good @ weights, mixed @ weights
        as_bad = np.logaddexp(0, score_mixed).mean() - prior * np.logaddexp(0, score_good).mean()
        bad_slope = mixed.T @ logistic(score_mixed) / len(mixed) - prior * good.T @ logistic(score_good) / len(good)
        if as_bad < 0:
            return -bad_slope
        return prior * good.T @ (logistic(score_good) - 1) / len(good) + bad_slope + keep_small * weights

    return np.append(descend(slope, good.shape[1], rounds), prior)


def scorer(model: QualityModel):
    """A function from a text to its chance of being good."""
    def score(text: str | None) -> tuple[float]:
        values = np.clip((np.array(shape(text)) - model.middle) / model.spread, -8, 8)
        return (float(logistic(values @ model.weights + model.bias)),)

    return score


def train(documents: DataFrame, labels: DataFrame, learn: Column, sample: int = 6000) -> QualityModel:
    """Fit on texts marked good and on every unlabelled text that ``learn`` admits, each whole.

    About ``sample`` of the documents marked good are trusted, chosen by a hash of their
    id.  The shapes of all unlabelled texts are dealt into parts of about
    ROWS_PER_PART; a model is fitted on each part and the mean by rows is taken.
    Repeated rows count once.  Without good or without unlabelled texts every text
    scores 1.
    """
    marks = labels.where((F.col("quality") == 1) & learn).select("doc_id").distinct()
    chosen = sampled(marks, "doc_id", sample / max(1, marks.count()))
    shapes = lambda rows: add_columns(rows, lambda: by_row(lambda text: (shape(text),)), "shape array<double>").distinct()
    trusted = shapes(documents.join(F.broadcast(chosen), "doc_id", "left_semi")).toArrow()["shape"].to_pylist()
    web = documents.where(learn)
    parts = -(-web.select("doc_id").count() // ROWS_PER_PART)
    if not trusted or not parts:
        width = len(shape(""))
        return QualityModel(np.zeros(width), 40.0, np.zeros(width), np.ones(width), 1.0)
    good = np.array(sorted(trusted))
    good = good[np.random.default_rng(1).permutation(len(good))]
    middle, spread = good.mean(0), good.std(0) + 0.02

    def fit_part(rows: pa.Table) -> pa.Table:
        shapes = np.array(rows["shape"].to_pylist())
        found = fit(scaled(good, middle, spread), scaled(shapes[np.lexsort(shapes.T)], middle, spread))
        return pa.table({"place": np.arange(len(found)), "value": found * len(shapes), "rows": np.full(len(found), len(shapes))})

    found = (shapes(web).withColumn("part", F.pmod(F.xxhash64("doc_id", "shape"), F.lit(parts))).groupBy("part")
             .applyInArrow(fit_part, "place long, value double, rows long")
             .groupBy("place").agg((F.sum("value") / F.sum("rows")).alias("value")).toArrow().sort_by("place"))
    *weights, bias, prior = found["value"].to_pylist()
    return QualityModel(np.array(weights), bias, middle, spread, prior)


def score_documents(documents: DataFrame, model: QualityModel, keep=("doc_id",), name: str = "score") -> DataFrame:
    """The columns ``keep`` and the quality score (0 to 1) of every row's whole text.

    Null counts as an empty text, which has a score like any other; repeated rows stay.
    """
    return add_columns(documents, lambda: by_row(scorer(model)), f"`{name}` double", keep=keep)
