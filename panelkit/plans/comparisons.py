"""Reports that compare locations and countries: delays, risk factors, spread and vaccination speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.dedup import undisputed_rows
from panelkit.operators.ranking import mean_ranks
from panelkit.schema import CATEGORY_FILLS, RISK_FACTORS

COUNTRY_FACTORS = ("median_age", "hospital_beds_per_thousand")
MILESTONES = (10, 40, 70)


def known(c: str) -> Column:
    """A measure with NaN as NULL."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def _correlation(x: str, y: str, least: int) -> Column:
    """Pearson correlation, NULL for fewer than ``least`` pairs or where a side is constant."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count(x) >= least)
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def cases_to_deaths_lag(keyed: DataFrame, max_lag: int = 35, min_pairs: int = 30) -> DataFrame:
    """Per country code and lag in days: how closely deaths follow the cases of ``lag_days`` before.

    Each day's deaths meet the cases of the days before it in one range window over the country's
    daily sums, so there is one pass for all lags. ``is_best`` marks the smallest lag within a
    billionth of the highest correlation.
    """
    daily = keyed.groupBy("iso_code", "date").agg(
        F.sum("new_cases_smoothed").alias("c"), F.sum("new_deaths_smoothed").alias("d")
    )
    daily = daily.withColumn("day", F.unix_date("date"))
    recent = Window.partitionBy("iso_code").orderBy("day").rangeBetween(-max_lag, 0)
    pairs = (
        daily.withColumn("earlier", F.collect_list(F.struct("day", "c")).over(recent))
        .select("iso_code", "day", "d", F.explode("earlier").alias("e"))
        .select("iso_code", (F.col("day") - F.col("e.day")).alias("lag_days"), F.col("e.c").alias("c"), "d")
    )
    # a row without values for every lag, so that each code has them all
    lags = keyed.select("iso_code").distinct().select("iso_code", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"))
    fits = (
        pairs.unionByName(lags, allowMissingColumns=True).groupBy("iso_code", "lag_days")
        .agg(F.count("c").alias("n_pairs"), _correlation("c", "d", min_pairs).alias("correlation"))
    )
    code = Window.partitionBy("iso_code")
    close = F.col("correlation") >= F.max("correlation").over(code) - 1e-9
    return fits.withColumn("_close", F.when(close, F.col("lag_days"))).select(
        "iso_code", F.col("lag_days").cast("int").alias("lag_days"), "n_pairs", "correlation",
        F.coalesce(F.col("lag_days") == F.min("_close").over(code), F.lit(False)).alias("is_best"),
    )


def excess_mortality_risk_factors(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Per risk factor: linear and rank correlation with cumulative excess mortality across locations.

    A location counts with its latest excess mortality and its largest value of each factor; a factor
    of 0 is unknown. Repeated rows change nothing.
    """
    y = known("excess_mortality_cumulative_per_million")
    place = raw.groupBy("location").agg(
        F.min("iso_code").alias("iso_code"),
        F.max(F.when(y.isNotNull(), F.struct("date", y.alias("y"))))["y"].alias("y"),
        *[F.max(F.when(F.col(f) != 0, known(f))).alias(f) for f in RISK_FACTORS],
    )
    traits = countries.select("iso_code", *[F.when(F.col(f) != 0, known(f)).alias(f) for f in COUNTRY_FACTORS])
    factors = [*RISK_FACTORS, *COUNTRY_FACTORS]
    points = (
        place.join(traits, "iso_code", "left")
        .select("y", F.explode(F.array([F.struct(F.lit(f).alias("factor"), F.col(f).alias("x")) for f in factors])).alias("f"))
        .select("f.factor", "f.x", "y")
        .where("x is not null and y is not null")
    )
    ranked = points.join(mean_ranks(points, "factor", "x", "x_rank"), ["factor", "x"]).join(
        mean_ranks(points, "factor", "y", "y_rank"), ["factor", "y"]
    )
    all_factors = raw.sparkSession.createDataFrame([(f,) for f in factors], "factor string")
    return (
        ranked.unionByName(all_factors, allowMissingColumns=True).groupBy("factor")
        .agg(
            F.count("x").alias("n_locations"),
            _correlation("x", "y", 2).alias("pearson"),
            _correlation("x_rank", "y_rank", 2).alias("spearman"),
        )
    )


def geographic_spread(keyed: DataFrame) -> DataFrame:
    """Per continent and month: locations that cases and deaths had reached, totals and shares of all.

    A location's state at a month's end is its latest total other than 0. Months with such a total are
    found by aggregation; each state then lasts until the next one, so months without rows have it too.
    """
    month = F.trunc("date", "month")
    other = F.when(F.col("continent") != CATEGORY_FILLS["continent"], F.col("continent"))
    located = keyed.groupBy("location").agg(F.min(other).alias("continent")).where("continent is not null")
    span = keyed.agg(F.min(month).alias("first"), F.max(month).alias("last"))  # one row
    latest = lambda c: F.max(F.when(F.col(c) != 0, F.struct("date", F.col(c).alias("total"))))["total"]
    changes = keyed.groupBy("location", month.alias("month")).agg(latest("total_cases").alias("cases"), latest("total_deaths").alias("deaths"))
    series = Window.partitionBy("location").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(series), -1), F.col("last"))
    carried = lambda c: F.coalesce(F.last(c, ignorenulls=True).over(series), F.lit(0.0))
    states = (
        changes.join(F.broadcast(span), how="cross")
        .select("location", F.sequence("month", until, F.expr("interval 1 month")).alias("months"), carried("cases").alias("cases"), carried("deaths").alias("deaths"))
        .join(located, "location")
        .select("continent", F.explode("months").alias("month"), "cases", "deaths")
    )
    every_month = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    grid = located.select("continent").distinct().join(F.broadcast(span), how="cross").select("continent", every_month)
    sums = states.unionByName(grid, allowMissingColumns=True).groupBy("continent", "month").agg(
        F.count_if(F.col("cases") > 0).alias("n_locations_with_cases"),
        F.count_if(F.col("deaths") > 0).alias("n_locations_with_deaths"),
        F.coalesce(F.sum("cases"), F.lit(0.0)).alias("total_cases"),
        F.coalesce(F.sum("deaths"), F.lit(0.0)).alias("total_deaths"),
    )
    share = lambda c: F.try_divide(F.col(c), F.sum(c).over(Window.partitionBy("month")))
    return sums.select(
        "continent", F.year("month").alias("year"), F.month("month").alias("month"),
        "n_locations_with_cases", "n_locations_with_deaths", "total_cases", "total_deaths",
        share("total_cases").alias("case_share"), share("total_deaths").alias("death_share"),
    )


def vaccination_rollout(raw: DataFrame, countries: DataFrame, milestones: Sequence[int] = MILESTONES) -> DataFrame:
    """Per income group and milestone: locations that got there and median days from their first doses.

    Rows of one location and day are reduced to their maxima before anything is shuffled, so repeated
    rows change nothing. The medians are exact; days are counted by value.
    """
    daily = raw.groupBy("location", "date").agg(
        F.max(known("people_vaccinated")).alias("people"), F.max(known("population")).alias("population"), F.min("iso_code").alias("iso_code")
    )
    whole = Window.partitionBy("location")
    sized = daily.select("location", "date", "people", F.max("population").over(whole).alias("population"), F.min("iso_code").over(whole).alias("iso_code"))
    reached = [F.min(F.when(F.col("people") * 100 >= p * F.col("population"), F.col("date"))) for p in milestones]
    started = (
        sized.where("population > 0").groupBy("location")
        .agg(F.min("iso_code").alias("iso_code"), F.min(F.when(F.col("people") > 0, F.col("date"))).alias("start"), F.array(*reached).alias("reached"))
        .where("start is not null")
    )
    grouped = started.join(countries.select("iso_code", "income_group"), "iso_code", "left")
    days = grouped.select(
        F.coalesce("income_group", F.lit("unknown")).alias("income_group"), "start",
        F.explode(F.arrays_zip(F.lit(list(milestones)).alias("pct"), F.col("reached").alias("day"))).alias("m"),
    ).select("income_group", F.col("m.pct").alias("milestone_pct"), F.datediff("m.day", "start").alias("days"))
    return days.groupBy("income_group", "milestone_pct").agg(
        F.count(F.lit(1)).alias("n_locations"), F.count("days").alias("n_reached"), F.median("days").alias("median_days")
    )


def vaccination_fatality(raw: DataFrame, delay: int = 14, band: int = 20) -> DataFrame:
    """Per continent and share of people vaccinated: cases, deaths ``delay`` days later, and their ratio.

    A location's day counts in the band of its latest known share of people vaccinated. Cases and the
    later deaths meet in one range window per location. Days with several different rows are left out.
    """
    place = Window.partitionBy("location")
    so_far = place.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    later = place.orderBy("day").rangeBetween(delay, delay)
    days = undisputed_rows(raw).withColumn("day", F.unix_date("date")).select(
        F.min("continent").over(place).alias("continent"),
        F.max(known("population")).over(place).alias("population"),
        F.coalesce(F.last(known("people_vaccinated"), ignorenulls=True).over(so_far), F.lit(0.0)).alias("people"),
        known("new_cases").alias("cases"),
        F.max(known("new_deaths")).over(later).alias("deaths"),  # one row at most
    )
    pairs = days.where("continent is not null and population > 0 and cases is not null and deaths is not null")
    share = F.col("people") * 100 / F.col("population")
    step = F.greatest(F.lit(0), F.least(F.lit(100 // band - 1), F.floor(share / band))) * band
    return (
        pairs.groupBy("continent", step.cast("int").alias("coverage_from"))
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
        .withColumn("fatality", F.when(F.col("cases") > 0, F.col("deaths") / F.col("cases")))
    )


def outbreak_waves(keyed: DataFrame, per_100k: float = 50.0) -> DataFrame:
    """Every wave of cases: an unbroken run of weeks, Monday to Sunday, with at least ``per_100k`` cases.

    A week without rows has no cases and ends a wave. Locations of unknown population are left out.
    Weekly sums, populations and runs all use the keyed panel's partitioning by location.
    """
    place = Window.partitionBy("location")
    weekly = keyed.groupBy("location", F.trunc("date", "week").alias("monday")).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"), F.max("population").alias("population")
    )
    high = weekly.withColumn("population", F.max("population").over(place)).where(
        (F.col("population") > 0) & (F.col("cases") * 100_000 >= per_100k * F.col("population"))
    )
    # in an unbroken run the Monday moves on by a week with each row, so this day stays the same
    run = F.date_sub("monday", 7 * F.row_number().over(place.orderBy("monday")))
    peak = F.max(F.struct("cases", (-F.unix_date("monday")).alias("early"), "monday"))
    return (
        high.withColumn("run", run).groupBy("location", "run")
        .agg(
            F.min("monday").alias("start_date"), F.date_add(F.max("monday"), 6).alias("end_date"), F.count(F.lit(1)).alias("n_weeks"),
            F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"), peak.alias("peak"), F.max("population").alias("population"),
        )
        .select(
            "location", "start_date", "end_date", "n_weeks", "cases", "deaths", F.col("peak.monday").alias("peak_week"),
            (F.col("peak.cases") * 100_000 / F.col("population")).alias("peak_per_100k"),
        )
    )
