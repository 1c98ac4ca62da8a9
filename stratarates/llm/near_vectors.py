"""Near-duplicate embeddings by cross-polytope hashing.

Sign flips and fast Hadamard transforms rotate a vector at random.  The
coordinate that is then largest in size, with its sign, names the closest corner
of the cross-polytope.  Two such corners make a bucket.  Every vector also
enters the buckets of its runner-up corners, so close vectors that a border
separates still meet.  Most members of a bucket are there by chance; the signs of
the rotated coordinates, one bit each, rule them out before any vector moves.  Pairs
that remain are verified by their cosine in double precision.

Equal vectors are one member with a weight.  A large bucket is cut into blocks,
and every pair of blocks is a unit of work of its own.  Only counts and one
label per vector leave it, never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratarates.llm.components import components
from stratarates.llm.tables import stored
from stratarates.llm.words import mix

TABLES = 6
PROBES = 3
BLOCK = 256
SKETCH_TURNS, SKETCH_SIGNS = 4, 64  # rotations that a sketch takes signs from, and how many of each


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Rows of x, their width a power of two, under a pseudo-random rotation."""
    signs = np.random.default_rng(seed).choice((-1.0, 1.0), size=(3, x.shape[1]))
    for flips in signs:
        x, half = x * flips, 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
            half *= 2
        x /= np.sqrt(x.shape[1])
    return x


def _corners(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest corner of the cross-polytope for every row, and the next."""
    order = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :2]
    if order.shape[1] == 1:
        order = np.repeat(order, 2, axis=1)
    signs = np.take_along_axis(x, order, axis=1) < 0
    first, second = (2 * order + signs).T.astype(np.uint64)
    return first, second


def buckets(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TABLES x PROBES bucket keys for every row, and its sketch."""
    width = 1 << max(0, unit.shape[1] - 1).bit_length()
    padded = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    keys, sketch = [], []
    for table in range(TABLES):
        turned = [rotate(padded, 2 * table + k) for k in (0, 1)]
        (a, a2), (b, b2) = map(_corners, turned)
        for p, q in ((a, b), (a2, b), (a, b2)):
            keys.append(mix(mix(p + np.uint64(table << 32)) + mix(q + np.uint64(unit.shape[1] << 32))))
        sketch += [np.packbits(np.pad(x[:, :SKETCH_SIGNS] < 0, ((0, 0), (0, max(0, SKETCH_SIGNS - width)))), axis=1) for x in turned]
    return np.stack(keys, axis=1).view(np.int64), np.concatenate(sketch[:SKETCH_TURNS], axis=1).view(np.int64)


def _may_link(least: float) -> Column:
    """Whether the sketches of x and y allow the cosine.

    A sign differs with the chance angle / pi.  The bound lies six deviations
    above the mean, which one such pair in 100 million exceeds.
    """
    n, chance = SKETCH_TURNS * SKETCH_SIGNS, math.acos(least) / math.pi
    unequal = [F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(n // 64)]
    return sum(unequal[1:], unequal[0]) <= n * chance + 6 * math.sqrt(n * chance * (1 - chance))


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = [None if v is None else np.asarray(v, dtype=np.float64) for v in batch["embedding"]]
        sizes = np.array([0 if v is None or not np.isfinite(v).all() or not v.any() else len(v) for v in vectors])
        out = pd.DataFrame({"vec_id": batch["vec_id"], "content": None, "unit": None, "buckets": None, "sketch": None}, dtype=object)
        for size in set(sizes.tolist()) - {0}:
            rows = np.flatnonzero(sizes == size)
            x = np.stack([vectors[i] for i in rows])
            x /= np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for i, unit, keys, sketch in zip(rows, x, *buckets(x)):
                content = hashlib.blake2b((unit + 0.0).tobytes(), digest_size=16).digest()
                out.iloc[i, 1:] = pd.Series([content, unit.tobytes(), keys.tolist(), sketch.tolist()], dtype=object)
        yield out


def _comparison(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the members of every cell in a group of cells."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, weights = group["vec"].to_numpy(), group["weight"].to_numpy()
        blocks, homes = group["block"].to_numpy(), group["bucket"].to_numpy()
        order = np.argsort(group["cell"].to_numpy(), kind="stable")
        sorted_cells = group["cell"].to_numpy()[order]
        out = []
        for rows in np.split(order, np.flatnonzero(sorted_cells[1:] != sorted_cells[:-1]) + 1):
            if len(rows) < 2:
                continue
            x = np.stack([np.frombuffer(u) for u in group["unit"].iloc[rows]])
            near = x @ x.T >= least
            np.fill_diagonal(near, False)
            own = blocks[rows]
            if own.min() != own.max():
                near &= own[:, None] != own
            if not near.any():
                continue
            labels = ids[rows]
            while True:  # the smallest id that links of this cell reach
                lower = np.minimum(labels, np.where(near, labels, np.iinfo(np.int64).max).min(axis=1))
                if (lower == labels).all():
                    break
                labels = lower
            # A pair that shares several buckets counts in the lowest of them.
            i, j = np.nonzero(near)
            keys = np.stack(group["buckets"].iloc[rows])
            lower_shared = np.zeros(len(i), dtype=bool)
            for k in range(keys.shape[1]):
                table = k // PROBES * PROBES
                mine = keys[i, k]
                for m in range(table, table + PROBES):
                    lower_shared |= (mine == keys[j, m]) & (mine < homes[rows[0]])
            counts = np.bincount(i, weights=weights[rows][j] * ~lower_shared, minlength=len(rows))
            out.append(pd.DataFrame({"vec": ids[rows], "n": counts.astype(np.int64), "label": labels}))
        return pd.concat(out) if out else pd.DataFrame({"vec": [], "n": [], "label": []}, dtype=np.int64)

    return compare


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more.

    Returns per row vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach) and kept (whether that is its own).
    Vectors that are null, empty, zero or hold a null or a value that is not
    finite link with nothing, and neither do vectors of different length.  Rows
    without a vec_id are left out; a vec_id must not repeat.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    hashed = stored(rows.mapInPandas(_hashed, "vec_id long, content binary, unit binary, buckets array<long>, sketch array<long>"))
    valid = hashed.where(F.col("content").isNotNull())
    classes = stored(valid.groupBy("content").agg(F.min("vec_id").alias("vec"), F.count("*").alias("weight")))
    members = valid.join(classes, "content").where(F.col("vec_id") == F.col("vec")).dropDuplicates(["content"])
    members = stored(members.select("vec", "weight", "unit", "buckets", "sketch"))

    met = members.select("vec", "sketch", F.explode(F.array_distinct("buckets")).alias("bucket"))
    partner = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.vec") != F.col("y.vec")) & _may_link(least)
    entries = stored(met.alias("x").join(met.alias("y"), partner, "left_semi").select("vec", "bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    placed = entries.join(sizes, "bucket").select("vec", "bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    cells = placed.select("*", other).select(
        "vec", "bucket", "block", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell")
    )
    cells = stored(cells)
    n_tasks = max(1, cells.count() // (8 * BLOCK))
    work = cells.join(members.drop("sketch"), "vec").withColumn("_bin", F.pmod("cell", F.lit(n_tasks)))
    found = stored(work.groupBy("_bin").applyInPandas(_comparison(least), "vec long, n long, label long"))

    linked = components(found.select(F.col("vec").alias("a"), F.col("label").alias("b")))
    counts = found.groupBy("vec").agg(F.sum("n").alias("n"))
    classes = classes.join(counts, "vec", "left").join(linked, F.col("vec") == F.col("node"), "left").select(
        "content",
        (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "vec").alias("component_id"),
    )
    result = hashed.select("vec_id", "content").join(classes, "content", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
