"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree splits a sample of the vectors into ``BRANCHES`` clusters, each of them
again, and so on.  Every vector is filed under one leaf.  A query walks the tree
best bin first: a priority queue holds all branches seen but not taken, and the
closest one is opened next, so leaves come up in order of promise.

How many leaves to visit is calibrated.  For some sample queries all vectors are
compared, which tells how far down each one's list the leaves of its true
neighbours stand.  Visits are widened until enough of them are covered.

Leaves lie side by side in the order of the tree, cut into bins of equal size, so
neighbouring leaves mostly share a bin and a crowded leaf fills several.  A query
goes once to every bin that holds leaves it visits, and only its best few rows
leave the bin.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratarates.llm.tables import stored

BRANCHES = 8
LEAF_ROWS = 500  # rows that a leaf is meant to hold
LEAST_SAMPLE = 8  # sampled vectors that a leaf is cut down to
MOST_SAMPLED = 20_000  # vectors that the tree is fitted on
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.95
BIN_VALUES = 1 << 22  # numbers in the vectors of one bin
MOST_ASKED = 4096  # queries that meet a bin in one task
SLICE = 64  # queries compared at once
ROUNDING = 1e-12  # cosines this close may change places when computed exactly


@dataclass
class Tree:
    """Of every node its children, their centres, and its number if it is a leaf."""

    centres: list[np.ndarray | None] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    n_leaves: int = 0


def _clusters(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """k-means on directions: the centres and each row's cluster."""
    centres = x[rng.choice(len(x), size=min(k, len(x)), replace=False)]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[own == c].sum(axis=0) for c in range(len(centres))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centres)
    return centres, (x @ centres.T).argmax(axis=1)


def grow_tree(sample: np.ndarray, leaf_sample: int, seed: int = 1) -> Tree:
    """Split a sample of directions until leaves hold ``leaf_sample`` of it or less."""
    tree, rng = Tree(), np.random.default_rng(seed)

    def add(rows: np.ndarray) -> int:
        node = len(tree.centres)
        tree.centres.append(None)
        tree.children.append([])
        tree.leaf.append(-1)
        if len(rows) > leaf_sample:
            centres, own = _clusters(rows, BRANCHES, rng)
            held = np.unique(own)
            if len(held) > 1:
                tree.centres[node] = centres[held]
                tree.children[node] = [add(rows[own == c]) for c in held]
                return node
        tree.leaf[node] = tree.n_leaves
        tree.n_leaves += 1
        return node

    add(sample)
    return tree


def file_under(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf of every row: the closest cluster at each level."""
    out, todo = np.zeros(len(x), dtype=np.int64), [(0, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        below = tree.children[node]
        if not below:
            out[rows] = tree.leaf[node]
            continue
        own = (x[rows] @ tree.centres[node].T).argmax(axis=1)
        todo += [(child, rows[own == i]) for i, child in enumerate(below) if (own == i).any()]
    return out


def best_leaves(tree: Tree, query: np.ndarray, visits: int, sizes: dict[int, int], least_rows: int) -> list[int]:
    """The first ``visits`` leaves of a best-bin-first walk, and more where
    those hold fewer than ``least_rows`` rows."""
    queue, found, held = [(0.0, 0)], [], 0
    while queue and (len(found) < visits or held < least_rows):
        _, node = heapq.heappop(queue)
        below = tree.children[node]
        if not below:
            found.append(tree.leaf[node])
            held += sizes.get(tree.leaf[node], 0)
            continue
        for child, near in zip(below, (tree.centres[node] @ query).tolist()):
            heapq.heappush(queue, (-near, child))
    return found


def _by_length(column: pd.Series) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each vector length, the rows of usable vectors and the vectors.

    Each is scaled by a power of two, which changes no cosine and keeps the
    squares of extreme values finite.
    """
    vectors = [None if v is None else np.asarray(v, dtype=np.float64) for v in column]
    lengths = np.array([0 if v is None or not np.isfinite(v).all() or not v.any() else len(v) for v in vectors])
    out = {}
    for length in set(lengths.tolist()) - {0}:
        rows = np.flatnonzero(lengths == length)
        x = np.stack([vectors[i] for i in rows])
        out[length] = rows, np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])
    return out


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _ranked(near: np.ndarray, queries: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query, rows, cosines) of the k best rows of every query.

    ``near`` holds cosines from a matrix product, -inf where a row doesn't count.
    It picks the rows; their cosines are then computed one by one, so that equal
    vectors get equal ones wherever they stand.
    """
    out = []
    for i, (q, row) in enumerate(zip(queries, near)):
        least = np.partition(row, -k)[-k] - ROUNDING if len(row) > k else -2.0
        at = np.flatnonzero(row >= max(least, -2.0))
        cosine = (x[at] * q).sum(axis=1) / (np.sqrt((x[at] * x[at]).sum(axis=1)) * np.sqrt((q * q).sum()))
        best = np.lexsort((ids[at], -cosine))[:k]
        out.append((i, at[best], cosine[best]))
    return out


def _search_bin(ids: np.ndarray, x: np.ndarray, leaf: np.ndarray, asked: np.ndarray, queries: np.ndarray, leaves: list, k: int) -> pd.DataFrame:
    """The k best rows of a bin for every query, in the leaves it visits."""
    order = np.argsort(leaf, kind="stable")
    ids, x, leaf = ids[order], x[order], leaf[order]
    held, begins = np.unique(leaf, return_index=True)
    ends, unit, out = np.append(begins[1:], len(leaf)), _directions(x), []
    for at in range(0, len(asked), SLICE):
        own, q = asked[at : at + SLICE], queries[at : at + SLICE]
        visits = np.stack([np.isin(held, mine) for mine in leaves[at : at + SLICE]])
        near, heading = np.full((len(q), len(x)), -np.inf), _directions(q)
        for n, (begin, end) in enumerate(zip(begins, ends)):
            who = np.flatnonzero(visits[:, n])
            near[who, begin:end] = heading[who] @ unit[begin:end].T
        near[own[:, None] == ids] = -np.inf  # nothing is its own neighbour
        for i, rows, cosine in _ranked(near, q, x, ids, k):
            out.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[rows], "score": cosine}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


class _Index:
    """A tree for every vector length of a sample.  Vectors of a length that the
    sample lacks share one leaf."""

    def __init__(self, sample: pd.Series, n_rows: int):
        leaf_sample = max(LEAST_SAMPLE, LEAF_ROWS * len(sample) // max(n_rows, 1))
        self.trees = {length: grow_tree(_directions(x), leaf_sample) for length, (_, x) in _by_length(sample).items()}
        self.sizes: dict[int, dict[int, int]] = {}

    def lay_out(self, sizes: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
        """Lay the leaves side by side: (leaf, first place, rows, rows of a bin)."""
        laid, begin = [], {}
        for key, n in sorted(sizes):
            length = key >> 32
            laid.append((key, begin.get(length, 0), n, max(1, BIN_VALUES // length)))
            begin[length] = begin.get(length, 0) + n
            self.sizes.setdefault(length, {})[key & 0xFFFFFFFF] = n
        return laid

    def leaf(self, vectors: pd.Series) -> pd.Series:
        """The leaf of every vector, with its length in the upper half."""
        out = pd.Series([None] * len(vectors), dtype="Int64")
        for length, (rows, x) in _by_length(vectors).items():
            tree = self.trees.get(length)
            out.iloc[rows] = (length << 32) + (file_under(tree, _directions(x)) if tree else 0)
        return out

    def walk(self, vectors: pd.Series, visits: int, least_rows: int) -> pd.Series:
        """The leaves to visit for every vector, most promising first."""
        out = pd.Series([[]] * len(vectors), dtype=object)
        for length, (rows, x) in _by_length(vectors).items():
            tree, sizes = self.trees.get(length), self.sizes.get(length, {})
            for i, q in zip(rows, _directions(x)):
                leaves = best_leaves(tree, q, visits, sizes, least_rows) if tree else [0]
                out.iloc[i] = [(length << 32) + leaf for leaf in leaves]
        return out


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best rows, with their ``rank``."""
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _needed_visits(index: _Index, candidates: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """How many leaves to visit for a recall, from true neighbours of some queries."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toArrow().to_pandas()
    asked = _by_length(sample["embedding"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, (rows, x) in _by_length(batch["embedding"]).items():
                own, q = asked.get(length, (np.zeros(0, dtype=int), None))
                if len(own):
                    ids = batch["vec_id"].to_numpy()[rows]
                    near = _directions(q) @ _directions(x).T
                    near[sample["vec_id"].to_numpy()[own][:, None] == ids] = -np.inf
                    for i, at, cosine in _ranked(near, q, x, ids, k):
                        yield pd.DataFrame({"query_id": own[i], "vec_id": ids[at], "leaf": batch["leaf"].to_numpy()[rows[at]], "score": cosine})

    true = _best(candidates.mapInPandas(compare, "query_id long, vec_id long, leaf long, score double"), k).toPandas()
    walks = index.walk(sample["embedding"], 1 << 31, 0)
    places = np.sort([walks[q].index(leaf) for q, leaf in zip(true["query_id"], true["leaf"])])
    visits = 1
    while len(places) and np.searchsorted(places, visits) < recall * len(places):
        visits += 1
    return visits


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = TARGET_RECALL) -> DataFrame:
    """The k vectors of largest cosine for every query, itself left out.

    Both tables have vec_id and embedding.  Returns query_id, rank from 1, vec_id and
    score, the cosine in double precision; ties go to the smaller vec_id.  At least
    ``recall`` of the true neighbours of the calibration queries lie in the leaves
    visited.  A query gets fewer than k rows only if there are no more vectors of its
    length.  Vectors that are null, empty or zero, or hold a null or a value that is
    not finite, take no part, and neither do rows without a vec_id.

    Of equal vectors only the k + 1 smallest vec_ids are candidates: no query can
    return another one, so large groups of copies cost nothing more.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding"]
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(*columns)
    n_rows = rows.count()
    share = min(1.0, MOST_SAMPLED / max(n_rows, 1))
    drawn = rows.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = drawn.select("embedding").distinct().toArrow().to_pandas()["embedding"]
    index = _Index(sample, n_rows)

    leaf = F.pandas_udf(lambda v: index.leaf(v), "long")
    same = W.partitionBy("embedding").orderBy("vec_id")
    filed = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place")
    candidates = stored(filed.withColumn("leaf", leaf("embedding"))).where(F.col("leaf").isNotNull())
    laid = index.lay_out([tuple(r) for r in candidates.groupBy("leaf").count().collect()])  # one row per leaf
    asked = queries.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(*columns)
    visits = _needed_visits(index, candidates, asked, k, recall)
    bins_of = {key: range(begin // size, (begin + n - 1) // size + 1) for key, begin, n, size in laid}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, v, leaves in zip(batch["vec_id"], batch["embedding"], index.walk(batch["embedding"], visits, k + 1)):
                by_bin: dict[tuple[int, int], list[int]] = {}
                for leaf in leaves:
                    for part in bins_of.get(leaf, ()):
                        by_bin.setdefault((leaf >> 32, part), []).append(leaf)
                rows += [(vec_id, v, *where, own) for where, own in by_bin.items()]
            yield pd.DataFrame(rows, columns=["vec_id", "embedding", "length", "bin", "leaves"])

    kind = dict(rows.dtypes)["embedding"]
    visiting = stored(asked.mapInPandas(visit, f"vec_id long, embedding {kind}, length long, bin long, leaves array<long>"))
    # Of a bin that many queries visit, every part of them gets a copy.
    parts = visiting.groupBy("length", "bin").agg(F.ceil(F.count("*") / MOST_ASKED).alias("parts"))
    places = rows.sparkSession.createDataFrame(laid, "leaf long, begin long, n long, size long")
    place = F.floor((F.col("begin") + F.pmod(F.xxhash64("vec_id"), F.col("n"))) / F.col("size"))
    filled = candidates.join(F.broadcast(places), "leaf").withColumn("bin", place).withColumn("length", F.shiftright("leaf", 32))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    common = ["length", "bin", "part", "vec_id", "embedding"]
    held = filled.join(F.broadcast(parts), ["length", "bin"]).select("*", every).select(*common, "leaf", F.lit(None).cast("array<long>").alias("leaves"))
    dealt = visiting.join(F.broadcast(parts), ["length", "bin"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ((_, x),) = _by_length(group["embedding"]).values()  # a bin holds one length
        row, ids = group["leaves"].isna().to_numpy(), group["vec_id"].to_numpy()
        leaf = group["leaf"].to_numpy()[row].astype(np.int64)
        return _search_bin(ids[row], x[row], leaf, ids[~row], x[~row], group["leaves"][~row].tolist(), k)

    work = held.union(dealt.select(*common, F.lit(None).cast("long"), "leaves"))
    found = work.groupBy("length", "bin", "part").applyInPandas(search, "query_id long, vec_id long, score double")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
