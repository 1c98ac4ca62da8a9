"""How quality filters interact, over every order of applying them.

A document is described by its mask: which of the n filters it fails.  Under an
order, it goes at the first step whose filter is in the mask.  Orders are
numbered by their Lehmer rank, that is, lexicographically, so all orders that
begin alike are one interval of ranks.  A mask's removals by a given step
are thus a few intervals.  Its count is added where an interval begins and
taken off where it ends, and a running sum over the ranks gives the removals of
all n! orders at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratarates.llm.tables import stored

MEASURES = ["removed", "good_lost", "toxic_lost"]


def removal_intervals(n: int) -> np.ndarray:
    """Rows (mask, step, first rank, rank after the last) of every removal.

    The i-th arrangement of k filters begins the orders i (n-k)! to
    (i+1) (n-k)! - 1.  It removes a mask at step k if its last filter is in the
    mask and no earlier one is.
    """
    found = []
    for k in range(1, n + 1):
        width = factorial(n - k)
        for i, begin in enumerate(permutations(range(n), k)):
            passed = sum(1 << f for f in begin[:-1])
            hit = 1 << begin[-1]
            found += [(mask, k - 1, i * width, (i + 1) * width) for mask in range(1 << n) if mask & hit and not mask & passed]
    return np.array(found)


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    ``counts`` has one row per ``part`` and ``mask`` (bit i for the i-th letter of
    ``names``) with the number of documents, ``good`` and ``toxic`` ones.  Returns a
    row per part, ``filter_order`` and ``step`` with kept, removed, redundant (failing
    the step's filter but removed earlier), unique_fails (failing this filter
    only), good_lost, toxic_lost and shapley (what the filter removes, added up
    over all orders).  A part has at most 2^n rows here, whatever its size.
    """
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    labels = ["".join(names[f] for f in order) for order in orders]
    intervals = removal_intervals(n)

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros((1 << n, len(MEASURES)), dtype=np.int64)
        own[group["mask"]] = group[["documents", "good", "toxic"]]
        mask, step, first, end = intervals.T
        changes = np.zeros((n, len(orders) + 1, len(MEASURES)), dtype=np.int64)
        np.add.at(changes, (step, first), own[mask])
        np.subtract.at(changes, (step, end), own[mask])
        lost = changes.cumsum(axis=1)[:, :-1].transpose(1, 0, 2)  # order, step, measure
        removed = lost[:, :, 0]
        fails = np.array([own[[m for m in range(1 << n) if m >> f & 1], 0].sum() for f in range(n)])
        shapley = np.bincount(orders.ravel(), weights=removed.ravel(), minlength=n).astype(np.int64)
        table = {
            "filter_order": np.repeat(labels, n),
            "step": np.tile(np.arange(1, n + 1), len(orders)),
            "kept": (own[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": own[1 << orders, 0].ravel(),
            "good_lost": lost[:, :, 1].ravel(),
            "toxic_lost": lost[:, :, 2].ravel(),
            "shapley": shapley[orders].ravel(),
        }
        out = pd.DataFrame(table)
        out.insert(0, "part", group["part"].iloc[0])
        return out

    columns = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {columns}")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each rule that it decides alone: fewer than 200
    words, under half of them distinct, over 2 percent capitals A-Z, any of the
    characters #$%&*|.  Words are runs without space and control characters 9
    to 13, compared exactly."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 2 * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five text filters over the documents of every source.

    A to D are the rules of ``text_failures``; E fails every copy of a text but
    the one with the smallest doc_id.  A null text counts as empty and a null
    source as an empty one.  Rows without a doc_id come after all others, and of
    rows that repeat both doc_id and text one counts as the original.
    ``labels`` (doc_id, quality, toxic) may cover some documents; repeated labels
    count as good or toxic if one of them is.  An empty table gives no rows.

    Copies share their failures of A to D, so every row is first counted as a
    copy, and one original per text is then moved to where E holds.  The text
    with the most copies is combined before it moves.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text))]
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        sum(bits[1:], bits[0]).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("content"),
    )
    rows = stored(rows.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"]))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "mask", "good", "toxic")
    originals = rows.groupBy("content").agg(F.min(order).alias("o")).select("o.*")

    def tally(df: DataFrame, sign: int) -> DataFrame:
        sums = [F.count("*"), F.sum("good"), F.sum("toxic")]
        return df.groupBy("part", "mask").agg(*(sign * s.cast("long") for s in sums)).toDF("part", "mask", "documents", "good", "toxic")

    copied = F.col("mask") + 16
    moved = tally(originals, 1).union(tally(originals, -1).withColumn("mask", copied)).union(tally(rows, 1).withColumn("mask", copied))
    totals = [F.sum(c).alias(c) for c in ("documents", "good", "toxic")]
    return audit_orders(moved.groupBy("part", "mask").agg(*totals), "ABCDE")
