"""Per-location time-series operators: lags, moving averages, gaps, day counts.

Windows partition by the entity and order by date. The span of days is fixed
(the panel grows by adding places, not days), so one location's series is a
bounded group however large the panel gets; all window columns of one call
share a single window node, hence a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.aggregates import attach_scalar
from panelkit.operators.dedup import undisputed_rows
from panelkit.schema import DEFAULT_SPEC, PanelSpec


def _series(spec: PanelSpec):
    return Window.partitionBy(spec.entity).orderBy(spec.time)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def lag_features(
    df: DataFrame, cols: Sequence[str] | None = None, n: int = 1, suffix: str = "_prev_day", spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Value ``n`` rows earlier in the same location, for every listed column.

    After a reporting gap the previous row is not the previous day. Output:
    entity, time, then each column followed by its lagged column.
    """
    cols = list(cols) if cols is not None else double_columns(df)
    w = _series(spec)
    out = [F.col(spec.entity), F.col(spec.time)]
    for c in cols:
        out += [F.col(c), F.lag(c, n).over(w).alias(f"{c}{suffix}")]
    return df.select(*out)


MOVING_AVERAGE_COLUMNS = ("total_cases", "new_cases", "total_deaths", "new_deaths")


def moving_average(
    df: DataFrame,
    cols: Sequence[str] = MOVING_AVERAGE_COLUMNS,
    frame: tuple[int, int] = (-2, 0),
    suffix: str = "_3day_avg",
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Mean over a row frame of each location; shorter frames at the start.

    The default frame is the current and the two previous rows. A frame that
    ends before the current row, such as (-3, -1), keeps the day being
    predicted out of its own feature.
    """
    w = _series(spec).rowsBetween(frame[0], frame[1])
    return df.select(
        spec.entity,
        spec.time,
        *cols,
        *[F.avg(c).over(w).alias(f"{c}{suffix}") for c in cols],
    )


def days_since_start(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, name: str = "days_since_start") -> DataFrame:
    """Days from the earliest date of the whole input to each row's date.

    The minimum is a one-row aggregate joined back by broadcast, so it stays in
    the plan instead of making a round trip through the driver.
    """
    return (
        attach_scalar(df, F.min(spec.time), "_start")
        .withColumn(name, F.datediff(F.col(spec.time), F.col("_start")).cast("int"))
        .drop("_start")
    )


def reporting_gaps(df: DataFrame, min_gap: int = 2, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Consecutive rows of a location whose dates are at least ``min_gap`` days apart."""
    prev = F.lag(spec.time).over(_series(spec))
    return (
        df.select(spec.entity, prev.alias("prev_date"), F.col(spec.time))
        .withColumn("gap_days", F.datediff(F.col(spec.time), F.col("prev_date")).cast("int"))
        .where(F.col("gap_days") >= min_gap)
        .select(spec.entity, "prev_date", spec.time, "gap_days")
    )


def series_completeness(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per location: first and last day, rows, days spanned, share of spanned
    days that have a row, and the longest gap between consecutive rows.

    The lag runs on the panel's location partitioning and the summary is one
    partial + final aggregate per location.
    """
    prev = F.lag(spec.time).over(_series(spec))
    steps = df.select(spec.entity, spec.time, F.datediff(F.col(spec.time), prev).alias("_step"))
    out = steps.groupBy(spec.entity).agg(
        F.min(spec.time).alias("first_date"),
        F.max(spec.time).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("_step").cast("int").alias("longest_gap_days"),
    )
    span = (F.datediff(F.col("last_date"), F.col("first_date")) + 1).cast("int")
    return out.select(
        spec.entity,
        "first_date",
        "last_date",
        "n_rows",
        span.alias("span_days"),
        (F.col("n_rows") / span).alias("completeness"),
        "longest_gap_days",
    )


DAILY_COUNTS = ("new_cases", "new_deaths", "new_tests", "new_vaccinations")
RUNNING_TOTALS = (
    "total_cases", "total_deaths", "total_tests", "total_vaccinations",
    "people_vaccinated", "people_fully_vaccinated", "total_boosters",
)


def continuous_series(
    raw: DataFrame,
    counts: Sequence[str] = DAILY_COUNTS,
    totals: Sequence[str] = RUNNING_TOTALS,
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One row per location and calendar day between its first and last report.

    Days without a report, or with several different ones, count nothing new and keep the running
    totals of the day before. A total that was never reported is 0; one that falls is kept. Each
    reported row brings the unreported days after it, so one partitioning by location does all.
    """
    single = undisputed_rows(raw, spec.entity, spec.time)
    known = lambda c: F.nanvl(c, F.lit(None).cast("double"))
    so_far = _series(spec).rowsBetween(Window.unboundedPreceding, 0)
    following = F.date_sub(F.lead(spec.time).over(_series(spec)), 1)
    days = single.select(
        spec.entity,
        F.col(spec.time).alias("_reported"),
        F.sequence(F.col(spec.time), F.coalesce(following, F.col(spec.time))).alias("_days"),
        *[F.coalesce(known(c), F.lit(0.0)).alias(c) for c in counts],
        *[F.coalesce(F.last(known(c), ignorenulls=True).over(so_far), F.lit(0.0)).alias(c) for c in totals],
    ).withColumn(spec.time, F.explode("_days"))
    reported = F.col(spec.time) == F.col("_reported")
    return days.select(
        spec.entity, spec.time, reported.alias("is_reported"),
        *[F.when(reported, F.col(c)).otherwise(0.0).alias(c) for c in counts], *totals,
    )


def suspect_counts(
    raw: DataFrame, measures: Sequence[str] = ("new_cases", "new_deaths"), reach: int = 7, factor: float = 10.0, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Daily counts that stand far out from up to ``reach`` known values before them and after them.

    ``typical`` is the neighbours' median and ``spread`` the median of their distances from it, at
    least 1. A value further from typical than ``factor`` spreads is suspect; one with fewer than
    ``reach`` neighbours isn't judged. Location-days with several different rows are left out.
    """
    single = undisputed_rows(raw, spec.entity, spec.time)
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    values = single.select(spec.entity, spec.time, cells.alias("_c")).select(spec.entity, spec.time, "_c.measure", "_c.value")
    series = Window.partitionBy(spec.entity, "measure").orderBy(spec.time)
    around = F.concat(
        F.collect_list("value").over(series.rowsBetween(-reach, -1)), F.collect_list("value").over(series.rowsBetween(1, reach))
    )
    median = lambda c: F.expr(f"(sort_array({c})[(size({c}) - 1) div 2] + sort_array({c})[size({c}) div 2]) / 2")
    # repeated, so that the median is taken once for a row and not once for each neighbour
    typical = F.array_repeat("typical", F.size("_around"))
    return (
        values.where(F.col("value").isNotNull() & ~F.isnan("value"))
        .withColumn("_around", around)
        .where(F.size("_around") >= reach)
        .withColumn("typical", median("_around"))
        .withColumn("_away", F.zip_with("_around", typical, lambda x, y: F.abs(x - y)))
        .withColumn("spread", F.greatest(median("_away"), F.lit(1.0)))
        .where(F.abs(F.col("value") - F.col("typical")) > factor * F.col("spread"))
        .select(spec.entity, spec.time, "measure", "value", "typical", "spread")
    )


def reproduction_estimate(
    keyed: DataFrame, days: int = 7, generation: int = 4, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reproduction rate of each location and day: the delivered one or, where there is none, an estimate.

    The estimate is the cases of the last ``days`` calendar days over those of as many days ending one
    ``generation`` of infections earlier. There is none while the earlier days reach back before the
    location's first report, where they had no cases, or where corrections make the later sum negative.
    """
    place = Window.partitionBy(spec.entity)
    series = place.orderBy("_day")
    cases = lambda end: F.coalesce(F.sum("new_cases").over(series.rangeBetween(end - days + 1, end)), F.lit(0.0))
    summed = keyed.withColumn("_day", F.unix_date(spec.time)).select(
        spec.entity, spec.time,
        cases(0).alias(f"cases_{days}d"),
        cases(-generation).alias(f"earlier_cases_{days}d"),
        (F.col("_day") - F.min("_day").over(place)).alias("_age"),
        F.when(F.col("reproduction_rate") != 0, F.col("reproduction_rate")).alias("delivered_rate"),
    )
    later, earlier = F.col(f"cases_{days}d"), F.col(f"earlier_cases_{days}d")
    known = (F.col("_age") >= days + generation - 1) & (later >= 0) & (earlier > 0)
    return (
        summed.withColumn("estimated_rate", F.when(known, F.try_divide(later, earlier)))
        .withColumn("reproduction_rate", F.coalesce("delivered_rate", "estimated_rate"))
        .select(spec.entity, spec.time, later, earlier, "estimated_rate", "delivered_rate", "reproduction_rate")
    )
