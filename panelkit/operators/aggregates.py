"""Roll-ups and approximate aggregates of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def country_monthly_totals(keyed: DataFrame) -> DataFrame:
    """Monthly totals per country code, rolled up from its places.

    Partial aggregation runs before the shuffle, so the hot country code costs
    one pre-aggregated row per task and month rather than all its rows.
    """
    return keyed.groupBy("iso_code", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("location").alias("n_locations"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.sum("new_vaccinations").alias("new_vaccinations"),
    )


def approx_measure_quantiles(
    clean: DataFrame, measure: str = "new_cases_per_million", group: str = "continent", accuracy: int = 10000
) -> DataFrame:
    """Exact row count and approximate median and 90th percentile per group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (rank
    error about 1 / accuracy) and always returns one of the values.
    """
    q = F.percentile_approx(measure, [0.5, 0.9], accuracy)
    return clean.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        group, "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_distinct_places(raw: DataFrame, entity: str = "location", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct locations per calendar month (HyperLogLog++)."""
    return raw.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.approx_count_distinct(entity, rsd).alias("approx_locations")
    )


def sum_null_as_zero(c: str):
    """Sum in which NULL counts as 0, so an all-NULL group gives 0.0."""
    return F.sum(F.coalesce(F.col(c), F.lit(0.0)))


def attach_scalar(df: DataFrame, agg_expr, name: str) -> DataFrame:
    """Attach a global aggregate of ``df`` to every row without leaving the plan.

    The aggregate is a one-row frame joined by broadcast, so no value makes a
    round trip through the driver.
    """
    one = df.agg(agg_expr.alias(name))
    return df.crossJoin(F.broadcast(one))
