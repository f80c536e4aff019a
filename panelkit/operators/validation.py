"""Data-quality rules of the raw panel and their row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.schema import DOUBLE_COLUMNS

FLOW_COLUMNS = ("new_cases", "new_deaths", "new_tests", "new_vaccinations")

RULES = (
    "exact_repeat",
    "key_conflict",
    "negative_flow",
    "cumulative_decrease",
    "rate_out_of_range",
    "nan_value",
    "missing_continent",
    "missing_population",
)


def _any(conds):
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else (out | c)
    return out


def validation_counts(raw: DataFrame, entity: str = "location", time: str = "date") -> DataFrame:
    """One row per rule with the number of raw rows breaking it (0 included).

    Row rules are one conditional aggregate. Repeat and conflict counts come
    from the distinct rows clustered by (entity, time); the cumulative rule is
    a per-location running maximum over strictly earlier dates. NULL values
    break no comparison rule.
    """
    doubles = [c for c in DOUBLE_COLUMNS if c in raw.columns]
    row_rules = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_any([F.col(c) < 0 for c in FLOW_COLUMNS])).alias("negative_flow"),
        F.count_if(_any([F.col("positive_rate") < 0, F.col("positive_rate") > 1])).alias("rate_out_of_range"),
        F.count_if(_any([F.isnan(c) for c in doubles])).alias("nan_value"),
        F.count_if(F.col("continent").isNull()).alias("missing_continent"),
        F.count_if(F.col("population").isNull()).alias("missing_population"),
    )
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(entity, time).agg(F.count(F.lit(1)).alias("_versions"))
    dup_rules = per_key.agg(
        F.sum("_versions").alias("_distinct"),
        F.coalesce(F.sum(F.when(F.col("_versions") > 1, F.col("_versions"))), F.lit(0)).alias("key_conflict"),
    )
    # The running maximum runs over distinct (location, day, total_cases)
    # values carrying their row counts, so repeated rows collapse in partial
    # aggregation before the per-location window and still count each time.
    day = F.unix_date(F.col(time))
    w = Window.partitionBy(entity).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    distinct_values = raw.groupBy(entity, day.alias("_day"), "total_cases").agg(F.count(F.lit(1)).alias("_rows"))
    earlier_max = F.max("total_cases").over(w)
    cumulative = distinct_values.select(
        "_rows", F.coalesce(F.col("total_cases") < earlier_max, F.lit(False)).alias("_dec")
    ).agg(F.coalesce(F.sum(F.when(F.col("_dec"), F.col("_rows"))), F.lit(0)).alias("cumulative_decrease"))
    joined = row_rules.crossJoin(dup_rules).crossJoin(cumulative)
    counts = {
        "exact_repeat": F.col("_rows") - F.col("_distinct"),
        "key_conflict": F.col("key_conflict"),
        "negative_flow": F.col("negative_flow"),
        "cumulative_decrease": F.col("cumulative_decrease"),
        "rate_out_of_range": F.col("rate_out_of_range"),
        "nan_value": F.col("nan_value"),
        "missing_continent": F.col("missing_continent"),
        "missing_population": F.col("missing_population"),
    }
    return joined.select(
        F.inline(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(counts[r], F.lit(0)).cast("bigint").alias("n_rows")) for r in RULES])
        )
    )
