"""How far ranks of regions could differ by chance alone.

Counts of rare events vary as Poisson counts do.  Every count is drawn anew many
times with its value as the mean, and the regions are ranked in every draw.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratarates.functions.periods import assign_period
from stratarates.operators.ranking import average_rank
from stratarates.plans.harmonized import harmonized_table
from stratarates.plans.panel import EXCESS
from stratarates.plans.reports import WAVE_BREAKS
from stratarates.plans.workspace import Workspace

DRAWS = 2000  # the error of a probability is then about half a percent
QUANTILES = (0.05, 0.95)
GROUP = ["measure", "wave", "region_code"]


def drawn_totals(rated: DataFrame, draws: int, seed: int) -> DataFrame:
    """Totals of rate x weight per group, for ``draws`` sets of Poisson counts.

    A group is one region's wave, so it has one row per week, sex and age.  Its
    random numbers depend on the seed and its name only.
    """

    def draw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values(["week_start", "sex", "age"])
        rng = np.random.default_rng([seed, crc32(repr(key).encode())])
        scale = (rows["w_national"].astype(float).fillna(0.0) / rows["person_years"]).to_numpy()
        total = np.zeros(draws)
        for value, weight in zip(rows["value"].to_numpy(), scale):
            total += rng.poisson(max(value, 0.0), draws) * weight
        return pd.DataFrame(dict(zip(GROUP, key)) | {"draw": np.arange(draws), "drawn": total})

    return rated.groupBy(*GROUP).applyInPandas(draw, "measure string, wave string, region_code string, draw int, drawn double")


def uncertain_ranks(rated: DataFrame, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """Rank of each region per measure and wave, with its mean and its range
    over the draws."""
    totals = rated.groupBy(*GROUP).agg(F.sum(F.col("rate") * F.col("w_national")).alias("total"))
    ranked = totals.withColumn("rank", average_rank("total", ["measure", "wave"]))
    chance = drawn_totals(rated, draws, seed).withColumn("_rank", average_rank("drawn", ["measure", "wave", "draw"]))
    spread = chance.groupBy(*(F.col(c).alias(f"_{c}") for c in GROUP)).agg(
        F.avg("_rank").alias("mean_rank"), F.percentile_approx("_rank", list(QUANTILES), 10 * draws).alias("_range")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    return ranked.join(spread, same).select(
        *GROUP, "total", "rank", "mean_rank", F.col("_range")[0].alias("rank_low"), F.col("_range")[1].alias("rank_high")
    )


def rank_uncertainty(
    spark: SparkSession, source_dir: str, seed: int = 1, breaks: list[dt.date] = WAVE_BREAKS
) -> DataFrame:
    """Ranks of regions per measure and wave, and how far chance could move them."""
    panel = harmonized_table(Workspace.of(spark, source_dir))
    wave = assign_period("week_start", breaks, [f"W{i}" for i in range(1, len(breaks))])
    rated = panel.filter((F.col("measure") != EXCESS) & F.col("rate").isNotNull()).withColumn("wave", wave)
    return uncertain_ranks(rated, seed=seed)
