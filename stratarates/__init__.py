"""Spark jobs for regional surveillance counts stratified by area, sex and age.

The library turns raw daily counts, population exports and weekly death
exports into a long weekly panel of per-capita values, and derives
standardized rates, rankings, ratios and correlations from it.  Every job is
a composition of DataFrame operations, so Catalyst plans it and the work is
spread over the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
