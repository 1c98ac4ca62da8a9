"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own features and those of its neighbours
speak for either label, and the chain rewards neighbours that agree.  Forward
and backward sums give the probability that a line is good, and a document's
quality is the mean over its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratarates.llm.words import row_bounds, split_words, text_bytes

_UPPER, _DIGIT, _MARK = (np.zeros(256, dtype=np.uint8) for _ in range(3))
_UPPER[65:91] = _DIGIT[48:58] = 1
_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'"]] = 1


class QualityModel(NamedTuple):
    """Weights of a line's features, and the reward for agreeing neighbours."""

    weights: np.ndarray
    agree: float


class Lines(NamedTuple):
    """Lines of a column of texts: features, length, and first line of each text."""

    features: np.ndarray
    length: np.ndarray
    bounds: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Features of every line, with those of the line before and after.

    A null or empty text is one empty line.
    """
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, bounds = parts.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(parts).to_numpy(False))))
    data, offsets = text_bytes(lines)
    length = np.diff(offsets)
    words = split_words(lines)
    n_words = np.diff(row_bounds(words.row, len(lines)))
    again = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    repeats = np.bincount(words.row[1:][again], minlength=len(lines))

    def share(kind: np.ndarray) -> np.ndarray:
        flags = np.append(kind[data], np.uint8(0))
        return np.where(length > 0, np.add.reduceat(flags, offsets[:-1], dtype=np.int64), 0) / np.maximum(length, 1)

    own = np.stack(
        [share(_UPPER), share(_DIGIT), share(_MARK), repeats / np.maximum(n_words, 1), length / np.maximum(n_words, 1) / 50], axis=1
    )
    own = np.sqrt(np.minimum(own, 1.0))  # a few marks in a line already tell much
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = after[bounds[1:] - 1] = 0
    size = np.log1p(n_words)[:, None] / 10
    return Lines(np.concatenate([own, before, after, size, np.ones_like(size)], axis=1), length, bounds)


def _running_products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Products of each chain's 2 x 2 matrices up to every place, scaled.

    The last axis runs over lines.  Doubling the reach of every product
    handles chains of any length with a few passes over all lines.
    """
    total, reach = steps.copy(), 1
    longest = int(place.max(initial=0))
    while reach <= longest:
        far = np.flatnonzero(place >= reach)
        first, second = total[:, :, far - reach], total[:, :, far]
        merged = first[:, :1] * second[:1] + first[:, 1:] * second[1:]
        total[:, :, far] = merged / merged.sum(axis=(0, 1))
        reach *= 2
    return total


def marginals(lines: Lines, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """For every line the probability that it is good, and that it agrees
    with the line before (0 for a first line)."""
    lean = np.clip(lines.features @ model.weights, -30, 30)
    good = np.stack([np.exp(-lean / 2), np.exp(lean / 2)])
    good /= good.sum(axis=0)
    chain = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
    place = np.arange(len(lean)) - lines.bounds[chain]
    left = lines.bounds[1:][chain] - 1 - np.arange(len(lean))  # lines that follow
    bond = np.array([[np.exp(model.agree), 1.0], [1.0, np.exp(model.agree)]])[:, :, None]
    steps = bond * good[None]
    forward = _running_products(steps, place).sum(axis=0)
    back = _running_products(steps.transpose(1, 0, 2)[:, :, ::-1], left[::-1])[:, :, ::-1].sum(axis=0)
    backward = np.ones_like(forward)
    more = np.flatnonzero(left > 0)
    backward[:, more] = back[:, more + 1]
    both = forward * backward
    later = np.flatnonzero(place > 0)
    pairs = forward[:, None, later - 1] * bond * (good * backward)[None, :, later]
    agree = np.zeros(len(lean))
    agree[later] = (pairs[0, 0] + pairs[1, 1]) / pairs.sum(axis=(0, 1))
    return both[1] / both.sum(axis=0), agree


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Length-weighted mean probability of good lines, 0 to 1."""
    if not len(texts):
        return np.zeros(0)
    lines = line_features(texts)
    weight = lines.length + 1.0
    good, _ = marginals(lines, model)
    first = lines.bounds[:-1]
    return np.clip(np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first), 0, 1)


def fit(lines: Lines, label: np.ndarray, steps: int = 150, rate: float = 0.3, decay: float = 1e-4) -> QualityModel:
    """Maximise the likelihood of the lines' labels by adaptive gradient steps."""
    chain = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))
    wanted = label[chain]
    later = np.arange(len(wanted)) != lines.bounds[chain]
    theta = np.zeros(lines.features.shape[1] + 1)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, agree = marginals(lines, QualityModel(theta[:-1], theta[-1]))
        slope = np.append(lines.features.T @ (wanted - good), (later - agree).sum()) / len(wanted) - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(theta[:-1], float(theta[-1]))


def learn_quality(docs: DataFrame, max_docs: int = 5_000, max_chars: int = 20_000) -> QualityModel:
    """Fit the field from the columns text and quality (1 good, 0 bad).

    Lines take the label of their document.  About ``max_docs`` distinct texts of
    at most ``max_chars`` characters, chosen by a hash, are used; both bound
    what reaches the driver.  Copies of a text count once, with the mean of
    their labels.  With no labelled text every score is 0.5.  Where docs is a
    join, a column ``text_hash`` made before it spares moving texts to count them.
    """
    known = docs.where(F.col("quality").isin(0, 1) & (F.char_length("text") <= max_chars))
    if "text_hash" not in docs.columns:
        known = known.withColumn("text_hash", F.xxhash64("text"))
    share = min(1.0, max_docs / max(known.agg(F.approx_count_distinct("text_hash")).first()[0], 1))
    drawn = known.where(F.pmod("text_hash", F.lit(1 << 40)) < int(share * (1 << 40)))
    sample = drawn.groupBy("text").agg(F.avg("quality").alias("quality")).toPandas()
    if sample.empty:
        return QualityModel(np.zeros(17), 0.0)
    return fit(line_features(pa.array(sample["text"], pa.string())), sample["quality"].to_numpy(float))


def quality_column(text: Column | str, model: QualityModel) -> Column:
    """Quality of a text from 0 to 1; a null or empty text is one empty line."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string())
        parts = [score_texts(column.slice(at, 1000), model) for at in range(0, len(column), 1000)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
