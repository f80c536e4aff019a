"""Grouped and calendar reports over the daily panel.

Each report is one declarative plan: filters on raw columns reach the Parquet
scan, each report is a single partial + final hash aggregate, and sorting (if
any) is left to the caller. Reports keep their established arithmetic, including
summing cumulative columns over days, so figures stay comparable from run to
run; corrected forms are separate functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.expressions import (
    date_label,
    guarded_ratio,
    percent_of,
    threshold_band,
)
from panelkit.operators.aggregates import sum_null_as_zero
from panelkit.operators.filters import (
    exclude_value,
    filter_entity,
    filter_nonzero,
    filter_not_null,
    filter_period,
    filter_snapshot,
)
from panelkit.operators.ranking import busiest_entities
from panelkit.schema import RISK_FACTORS

POSITIVITY_CUTS = (0.05, 0.1)
POSITIVITY_LABELS = ("Low Positivity", "Medium Positivity", "High Positivity")
VACCINATION_CUTS = (10.0, 30.0)
VACCINATION_LABELS = ("Low Vaccination", "Medium Vaccination", "High Vaccination")

# Default periods and snapshot day of the standard reports.
SUMMER_PERIODS = (("2020-05-28", "2020-08-28"), ("2021-05-28", "2021-08-28"))
REPRODUCTION_PERIOD = ("2020-07-03", "2022-08-05")
VACCINATION_PERIOD = ("2021-01-05", "2024-01-05")
SNAPSHOT_DAY = "2021-02-28"


def _year_month(time: str = "date"):
    return [F.year(time).alias("year"), F.month(time).alias("month")]


def yearly_peak(raw: DataFrame, k: int = 1) -> DataFrame:
    """Per year, the location(s) with the highest daily new cases per million.

    ``total_population_in_millions`` sums population over the group's daily rows
    and divides by 1000; the column keeps that established definition although
    it is no population. Ties for the lead are all kept. With ``k == 1`` the leader is
    found by joining each group to its year's maximum, which avoids funnelling a
    whole year into one window task.
    """
    groups = raw.groupBy("location", F.year("date").alias("year")).agg(
        F.max("new_cases_per_million").alias("max_new_cases_per_million"),
        (F.sum("population") / F.lit(1000.0)).alias("total_population_in_millions"),
    )
    groups = groups.withColumn(
        "max_new_cases_percentage",
        F.try_divide(F.col("max_new_cases_per_million"), F.col("total_population_in_millions")) * F.lit(100.0),
    )
    if k == 1:
        # One row per calendar year: bounded by the span of days, not the data size.
        year_max = groups.groupBy("year").agg(F.max("max_new_cases_per_million").alias("_year_max"))
        out = groups.join(F.broadcast(year_max), "year").where(
            F.col("max_new_cases_per_million").eqNullSafe(F.col("_year_max"))
        )
        out = out.withColumn("rank", F.lit(1).cast("int"))
    else:
        from pyspark.sql import Window

        w = Window.partitionBy("year").orderBy(F.col("max_new_cases_per_million").desc_nulls_last())
        out = groups.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    return out.select(
        "location",
        "year",
        "max_new_cases_per_million",
        "total_population_in_millions",
        "max_new_cases_percentage",
        "rank",
    )


def deaths_by_group_year(raw: DataFrame) -> DataFrame:
    """Sum of total_deaths per continent and year, NULL counted as 0.

    Rows without continent or location are left out. This adds cumulative
    values over days (the established report); see
    ``deaths_by_group_year_last`` for a death count.
    """
    return (
        filter_not_null(raw, ["continent", "location"])
        .groupBy("continent", F.year("date").alias("year"))
        .agg(sum_null_as_zero("total_deaths").alias("total_deaths"))
    )


def deaths_by_group_year_last(raw: DataFrame) -> DataFrame:
    """Deaths per continent and year from each location's last reported cumulative value.

    The last value of a location in a year is total_deaths on the latest date
    with a non-NULL, non-NaN value (the largest on that date). Two aggregations:
    the first reduces each (continent, year, location) to one struct, the second
    sums those; both are partial + final, so a hot location costs no skew.
    """
    valid = F.col("total_deaths").isNotNull() & ~F.isnan("total_deaths")
    per_location = (
        filter_not_null(raw, ["continent", "location"])
        .groupBy("continent", F.year("date").alias("year"), "location")
        .agg(F.max(F.when(valid, F.struct("date", "total_deaths"))).alias("_last"))
    )
    return per_location.groupBy("continent", "year").agg(
        F.coalesce(F.sum("_last.total_deaths"), F.lit(0.0)).alias("total_deaths"),
        F.count("_last").alias("n_locations"),
    )


def monthly_fatality_rate(clean: DataFrame) -> DataFrame:
    """Mean of daily total_deaths / total_cases per continent, location and month.

    A mean of ratios and a fraction, not a percentage. Rows with no cases give
    no ratio; groups without any ratio are left out.
    """
    cfr = guarded_ratio("total_deaths", "total_cases")
    return (
        clean.where(F.col("continent").isNotNull() & F.col("location").isNotNull())
        .groupBy("continent", "location", *_year_month())
        .agg(F.avg(cfr).alias("avg_cfr"))
        .where(F.col("avg_cfr").isNotNull())
        .select("continent", "location", "month", "year", "avg_cfr")
    )


def testing_vaccination_aggs():
    return [
        F.sum("total_tests").alias("total_tests"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_vaccinations").alias("total_vaccinations"),
        F.avg("positive_rate").alias("avg_positive_rate"),
        F.avg("total_vaccinations_per_hundred").alias("avg_vaccinations_per_hundred"),
    ]


def add_status_bands(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "test_positivity_status": threshold_band("avg_positive_rate", POSITIVITY_CUTS, POSITIVITY_LABELS),
            "vaccination_status": threshold_band(
                "avg_vaccinations_per_hundred", VACCINATION_CUTS, VACCINATION_LABELS
            ),
        }
    )


def testing_vaccination_status(clean: DataFrame) -> DataFrame:
    """Monthly testing and vaccination sums and means per continent, with bands.

    All measures come from one aggregate (not two aggregates joined on the
    group keys), which scans once and shuffles once.
    """
    grouped = clean.groupBy("continent", *_year_month()).agg(*testing_vaccination_aggs())
    return add_status_bands(grouped)


def _entity_rows(clean: DataFrame, entity, raw: DataFrame | None) -> DataFrame:
    if entity is None:
        if raw is None:
            raise ValueError("pass the raw panel to find the busiest location")
        top = busiest_entities(raw, 1)
        return clean.join(F.broadcast(top), "location", "left_semi")
    return filter_entity(clean, entity)


def entity_testing_vaccination(clean: DataFrame, entity: str | None = None, raw: DataFrame | None = None) -> DataFrame:
    """The monthly testing and vaccination report for one location.

    ``entity=None`` picks the location with the most raw rows (ties to the
    smallest name in byte order).
    """
    rows = _entity_rows(clean, entity, raw)
    grouped = rows.groupBy(*_year_month()).agg(*testing_vaccination_aggs())
    return add_status_bands(grouped)


def _mortality_hospital_aggs():
    return [
        F.sum("excess_mortality").alias("total_excess_mortality"),
        F.avg("excess_mortality_cumulative_per_million").alias("avg_excess_mortality_per_million"),
        F.avg("icu_patients").alias("avg_icu_patients"),
        F.avg("hosp_patients").alias("avg_hosp_patients"),
    ]


def mortality_hospital_monthly(clean: DataFrame) -> DataFrame:
    """Monthly excess mortality and hospital occupancy over all locations."""
    return clean.groupBy(*_year_month()).agg(*_mortality_hospital_aggs())


def entity_mortality_hospital(clean: DataFrame, entity: str | None = None, raw: DataFrame | None = None) -> DataFrame:
    """The monthly excess mortality and hospital report for one location."""
    return _entity_rows(clean, entity, raw).groupBy(*_year_month()).agg(*_mortality_hospital_aggs())


def _in_periods(periods: Sequence[tuple[str, str]], time: str = "date"):
    cond = None
    for start, end in periods:
        c = F.col(time).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        cond = c if cond is None else (cond | c)
    return cond


def daily_hospital_load(clean: DataFrame, periods: Sequence[tuple[str, str]] = SUMMER_PERIODS) -> DataFrame:
    """Daily totals of hospital and ICU patients over all locations, per period day.

    Both ends of each period are included. The date filter is on the raw date
    column and reaches the Parquet scan.
    """
    return (
        clean.where(_in_periods(periods))
        .groupBy("date")
        .agg(F.sum("hosp_patients").alias("hosp_patients"), F.sum("icu_patients").alias("icu_patients"))
        .select("date", date_label("date").alias("date_label"), "hosp_patients", "icu_patients")
    )


def hospital_load_by_period(clean: DataFrame, periods: Sequence[tuple[str, str]] = SUMMER_PERIODS) -> DataFrame:
    """``daily_hospital_load`` with ``period``, the year the period starts in."""
    period = None
    for start, end in periods:
        cond = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        value = F.lit(int(start[:4]))
        period = F.when(cond, value) if period is None else period.when(cond, value)
    return daily_hospital_load(clean, periods).select(
        period.cast("int").alias("period"), "date", "date_label", "hosp_patients", "icu_patients"
    )


def reproduction_by_group(
    clean: DataFrame, start: str = REPRODUCTION_PERIOD[0], end: str = REPRODUCTION_PERIOD[1], exclude: str = "OWID"
) -> DataFrame:
    """Mean reproduction rate per continent over a period, cleaned zeros included."""
    return (
        exclude_value(filter_period(clean, start, end), "continent", exclude)
        .groupBy("continent")
        .agg(F.avg("reproduction_rate").alias("avg_reproduction_rate"))
    )


def vaccination_coverage(
    clean: DataFrame,
    entities: Sequence[str] | DataFrame | None = None,
    start: str = VACCINATION_PERIOD[0],
    end: str = VACCINATION_PERIOD[1],
    populations: dict | None = None,
) -> DataFrame:
    """Per location over a period: cases, most people vaccinated, and shares.

    ``entities`` is a list of names, a one-column DataFrame of names, or None
    for every location. ``populations`` optionally maps a name to a population;
    by default the largest population on the entity's rows in the period is used.
    """
    rows = filter_period(clean, start, end)
    if isinstance(entities, DataFrame):
        rows = rows.join(F.broadcast(entities.select("location")), "location", "left_semi")
    elif entities is not None:
        rows = rows.where(F.col("location").isin(list(entities)))
    out = rows.groupBy("location").agg(
        F.sum("new_cases").alias("total_new_cases"),
        F.max("people_vaccinated").alias("max_people_vaccinated"),
        F.max("population").alias("population_used"),
    )
    if populations:
        mapping = F.create_map(*[x for k, v in populations.items() for x in (F.lit(k), F.lit(float(v)))])
        out = out.withColumn(
            "population_used", F.coalesce(F.element_at(mapping, F.col("location")), F.col("population_used"))
        )
    pct = F.when(F.col("population_used") != 0, percent_of("max_people_vaccinated", "population_used"))
    return out.withColumn("vaccinated_pct", pct).withColumn(
        "unvaccinated_pct", F.lit(100.0) - F.col("vaccinated_pct")
    )


def vaccination_share(clean: DataFrame, raw: DataFrame, n: int = 2, **kwargs) -> DataFrame:
    """``vaccination_coverage`` for the ``n`` locations with the most raw rows."""
    return vaccination_coverage(clean, busiest_entities(raw, n), **kwargs)


def nonzero_mean(c: str):
    """Mean skipping zeros (0 stands for unknown); NULL if there is none."""
    return F.avg(F.when(F.col(c) != 0, F.col(c)))


def risk_factor_means(clean: DataFrame, day: str = SNAPSHOT_DAY, factors: Sequence[str] = RISK_FACTORS) -> DataFrame:
    """Non-zero means of the static risk factors over all rows of one day."""
    return filter_snapshot(clean, day).agg(
        *[nonzero_mean(c).alias(f"mean_{c}") for c in factors]
    )


def _excess_mortality_rank(clean, day, k, ascending, measure, factors):
    rows = filter_nonzero(filter_snapshot(clean, day), factors)
    m = F.col(measure).asc() if ascending else F.col(measure).desc()
    order = [m, F.col("location").asc()] + [F.col(c).asc() for c in factors]
    # TakeOrderedAndProject keeps k rows per partition, so only k * partitions
    # rows ever reach the final merge; the rank is then numbered over k rows.
    top = rows.select("location", measure, *factors).orderBy(*order).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "location", measure, *factors)


def highest_excess_mortality(
    clean: DataFrame,
    day: str = SNAPSHOT_DAY,
    k: int = 5,
    measure: str = "excess_mortality_cumulative_per_million",
    factors: Sequence[str] = RISK_FACTORS,
) -> DataFrame:
    """The k rows of one day with the highest measure among rows with all factors known."""
    return _excess_mortality_rank(clean, day, k, False, measure, factors)


def lowest_excess_mortality(
    clean: DataFrame,
    day: str = SNAPSHOT_DAY,
    k: int = 5,
    measure: str = "excess_mortality_cumulative_per_million",
    factors: Sequence[str] = RISK_FACTORS,
) -> DataFrame:
    """The k rows of one day with the lowest measure; a cleaned-away value competes as 0."""
    return _excess_mortality_rank(clean, day, k, True, measure, factors)


def excess_mortality_sides(clean: DataFrame, day: str = SNAPSHOT_DAY, k: int = 5) -> DataFrame:
    """Highest and lowest rows of one day, tagged by side."""
    hi = highest_excess_mortality(clean, day, k).select(F.lit("highest").alias("side"), "*")
    lo = lowest_excess_mortality(clean, day, k).select(F.lit("lowest").alias("side"), "*")
    return hi.unionByName(lo)
