"""Ready-made queries over a folder of panel tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their declared schemas and returns a lazy DataFrame; nothing
is collected. They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import aggregates as A
from panelkit.operators import dedup as D
from panelkit.operators import features as FE
from panelkit.operators import places as PL
from panelkit.operators import profile as P
from panelkit.operators import sampling as S
from panelkit.operators import timeseries as TS
from panelkit.operators import updates as U
from panelkit.operators.cleaning import clean_panel as _clean
from panelkit.operators.dedup import keyed_panel as keyed_panel_of
from panelkit.plans import comparisons as C
from panelkit.plans import experiments as E
from panelkit.plans import models as M
from panelkit.plans import reports as R
from panelkit.plans import jobs as J
from panelkit.session import work_path
from panelkit.sources.tables import read_countries, read_panel, read_place_names, read_places, read_updates
from panelkit.streaming import jobs as ST


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, data_dir)


def _clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(read_panel(spark, data_dir))


# ---------------------------------------------------------------- reports


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw panel with missing continents, test units and measures filled."""
    return _clean_panel(spark, data_dir)


def yearly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations leading each year in daily new cases per million, ties kept."""
    return R.yearly_peak(_raw(spark, data_dir))


def deaths_by_group_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative deaths summed over the days of each continent and year."""
    return R.deaths_by_group_year(_raw(spark, data_dir))


def deaths_by_group_year_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per continent and year from each location's last reported total."""
    return R.deaths_by_group_year_last(_raw(spark, data_dir))


def monthly_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily deaths-to-cases ratio per continent, location and month."""
    return R.monthly_fatality_rate(_clean_panel(spark, data_dir))


def testing_vaccination_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly testing and vaccination figures per continent with status bands."""
    return R.testing_vaccination_status(_clean_panel(spark, data_dir))


def entity_testing_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly testing and vaccination figures of the location with the most rows."""
    raw = _raw(spark, data_dir)
    return R.entity_testing_vaccination(_clean(raw), None, raw)


def mortality_hospital_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly excess mortality and hospital occupancy over all locations."""
    return R.mortality_hospital_monthly(_clean_panel(spark, data_dir))


def entity_mortality_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly excess mortality and hospital occupancy of the busiest location."""
    raw = _raw(spark, data_dir)
    return R.entity_mortality_hospital(_clean(raw), None, raw)


def daily_hospital_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hospital and intensive-care totals over the two summer periods."""
    return R.daily_hospital_load(_clean_panel(spark, data_dir))


def reproduction_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reproduction rate per continent over the standard period."""
    return R.reproduction_by_group(_clean_panel(spark, data_dir))


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: cases, most people vaccinated and vaccinated share of population."""
    return R.vaccination_coverage(_clean_panel(spark, data_dir))


def risk_factor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero means of the four static risk factors on the snapshot day."""
    return R.risk_factor_means(_clean_panel(spark, data_dir))


def highest_excess_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the snapshot day with the highest cumulative excess mortality."""
    return R.highest_excess_mortality(_clean_panel(spark, data_dir))


def lowest_excess_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the snapshot day with the lowest cumulative excess mortality."""
    return R.lowest_excess_mortality(_clean_panel(spark, data_dir))


# ---------------------------------------------------- duplicates and keys


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_panel_of(read_panel(spark, data_dir))


def keyed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel unique on location and date, conflicting keys set aside in a table."""
    return J.keyed(spark, data_dir, work_path(spark, "keyed_panel"))


def panel_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw panel without exact repeated rows."""
    return D.exact_dedup(_raw(spark, data_dir))


def panel_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location-days of the raw panel that hold more than one distinct row."""
    return D.key_conflicts(_raw(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty clean rows in key order."""
    clean = _clean_panel(spark, data_dir)
    rest = [c for c in clean.columns if c not in ("location", "date")]
    return clean.orderBy("location", "date", *rest).limit(20)


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw rows breaking each data-quality rule, written as a report."""
    return J.validation(spark, data_dir, work_path(spark, "validation"))


# --------------------------------------------------------------- profile


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw panel."""
    return P.table_shape(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and present-value count of every column."""
    return P.column_profile(_raw(spark, data_dir))


def type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of columns of each data type."""
    return P.type_census(_raw(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every measure."""
    return P.describe_columns(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column."""
    return P.null_counts(_raw(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the category columns with their row counts."""
    return P.distinct_values(_raw(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the scatter-matrix measures."""
    return P.histogram(_raw(spark, data_dir))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional bin counts of every pair of scatter-matrix measures."""
    return P.pair_density(_raw(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of cases per million per continent."""
    return A.approx_measure_quantiles(_clean_panel(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of reporting locations per month."""
    return A.approx_distinct_places(_raw(spark, data_dir))


def country_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly case, death and dose totals per country code."""
    return A.country_monthly_totals(_keyed(spark, data_dir))


# ----------------------------------------------------------- time series


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-row value of every measure within each location."""
    return TS.lag_features(_keyed(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-row moving averages of cases and deaths within each location."""
    return TS.moving_average(_keyed(spark, data_dir))


def days_since_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the panel's first date to each row."""
    return TS.days_since_start(_keyed(spark, data_dir)).select("location", "date", "days_since_start")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive rows of a location more than one day apart."""
    return TS.reporting_gaps(_keyed(spark, data_dir))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: reporting span, share of days reported and longest gap."""
    return TS.series_completeness(_keyed(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and month: share of panel location-days that received a correction."""
    return U.feed_coverage(_keyed(spark, data_dir), read_updates(spark, data_dir), read_places(spark, data_dir))


def continuous_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each location, running totals carried over days without a report."""
    return TS.continuous_series(_raw(spark, data_dir))


def suspect_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily case and death counts that stand far out from the reports around them."""
    return TS.suspect_counts(_raw(spark, data_dir))


def reproduction_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reproduction rate of each location, estimated from cases where none was delivered."""
    return TS.reproduction_estimate(_keyed(spark, data_dir))


# ----------------------------------------------------------- comparisons


def cases_to_deaths_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country code: how closely deaths follow cases after 0 to 35 days."""
    return C.cases_to_deaths_lag(_keyed(spark, data_dir))


def excess_mortality_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of population traits with cumulative excess mortality across locations."""
    return C.excess_mortality_risk_factors(_raw(spark, data_dir), read_countries(spark, data_dir))


# ------------------------------------------------ sampling and features


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable key-hash split of the keyed panel into training and test rows."""
    return S.with_split(_keyed(spark, data_dir), 0.7, 42).select("location", "date", "u", "split")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable key-hash sample of a tenth of the keyed panel."""
    return S.sample_rows(_keyed(spark, data_dir), 0.1, 42).select("location", "date", "u")


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index and one-hot slot of every location."""
    return FE.category_encoding(_keyed(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures."""
    return FE.correlation_matrix(_keyed(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every measure with cumulative deaths."""
    return FE.target_correlations(_keyed(spark, data_dir), "total_deaths")


def select_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features correlated with cumulative deaths above 0.4 on training rows."""
    return FE.select_correlated(FE.correlation_frame(_keyed(spark, data_dir)), "total_deaths", 0.4)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error measures of the smoothed series used as a stand-in prediction of new cases."""
    split = S.with_split(_keyed(spark, data_dir), 0.7, 42)
    return M.regression_metrics(split, "new_cases", "new_cases_smoothed")


# ------------------------------------------------------ correction feed


def latest_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest feed value of every place, day and indicator."""
    return U.latest_values(read_updates(spark, data_dir))


def indicator_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each corrected value with the time it was in force."""
    return U.value_history(read_updates(spark, data_dir))


def orphan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages naming a place the place table lacks."""
    return U.orphan_updates(read_updates(spark, data_dir), read_places(spark, data_dir))


def update_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late feed messages arrive, per source and indicator."""
    return U.lateness_report(read_updates(spark, data_dir))


def panel_from_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest feed values pivoted to one row per place and day."""
    latest = U.latest_values(read_updates(spark, data_dir))
    return U.wide_feed(latest, read_places(spark, data_dir))


def apply_indicator_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed panel table after merging the feed into it in place."""
    return J.apply_feed(spark, data_dir, work_path(spark, "keyed_panel_table"))


def place_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place id of every panel location name, matched through names and aliases."""
    return PL.resolve_place_names(_raw(spark, data_dir), read_places(spark, data_dir))


def place_alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel names that more than one place answers to, with the candidate places."""
    return PL.alias_conflicts(_raw(spark, data_dir), read_places(spark, data_dir), read_place_names(spark, data_dir))


def panel_with_place_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw panel rows with place and country attributes."""
    return PL.with_place_attributes(_raw(spark, data_dir), read_places(spark, data_dir), read_countries(spark, data_dir))


# ----------------------------------------------------------- experiments


def deaths_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of cumulative deaths: error per split."""
    return E.deaths_linear(_keyed(spark, data_dir)).metrics


def deaths_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree of cumulative deaths: error per split."""
    return E.deaths_tree(_keyed(spark, data_dir)).metrics


def deaths_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-tree forest of cumulative deaths: error per split."""
    return E.deaths_forest(_keyed(spark, data_dir)).metrics


def deaths_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge model of cumulative deaths: error per split, with a table of its coefficients."""
    return J.deaths_ridge(spark, data_dir, work_path(spark, "deaths_ridge"))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and intercept of the least-squares deaths model."""
    return M.coefficients(E.deaths_linear(_keyed(spark, data_dir)).fitted)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the deaths forest."""
    return M.feature_importances(E.deaths_forest(_keyed(spark, data_dir)).fitted)


def tree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, prediction and mean label of every leaf of the deaths tree."""
    exp = E.deaths_tree(_keyed(spark, data_dir))
    return M.tree_leaves(exp.fitted, exp.train)


def score_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed row scored by the least-squares deaths model, with its split."""
    return E.score_panel(E.deaths_linear(_keyed(spark, data_dir)))


def next_day_cases_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of new cases on previous-row values, day count and location slots."""
    from panelkit.plans.models import linear

    return E.next_day_cases(_keyed(spark, data_dir), linear(), "next_day_cases_linear").metrics


def next_day_cases_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree of new cases on previous-row values, day count and location slots."""
    from panelkit.plans.models import tree

    return E.next_day_cases(_keyed(spark, data_dir), tree(), "next_day_cases_tree").metrics


def smoothed_cases_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of new cases on three-row moving averages: test error."""
    return E.smoothed_cases_forest(_keyed(spark, data_dir)).metrics


def same_day_cases_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of new cases on every same-day measure, label included."""
    return E.same_day_cases_linear(_keyed(spark, data_dir)).metrics


def same_day_cases_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """256-bin regression tree on the same-day measures, label included."""
    return E.same_day_cases_tree(_keyed(spark, data_dir)).metrics


def same_day_cases_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest of new cases on the other same-day measures: test error."""
    return E.same_day_cases_forest(_keyed(spark, data_dir)).metrics


def same_day_cases_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test fit of boosted trees after 5, 20 and 50 rounds, best marked."""
    return E.same_day_cases_boosted(_keyed(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen sampled test predictions of the vaccinations model, as formatted text."""
    from panelkit.plans.models import linear

    return E.prediction_sample(E.vaccinations(_keyed(spark, data_dir), linear(), "vaccinations_linear"))


# ----------------------------------------------- files, tables and jobs
#
# These queries write tables. Their output folders live under the shared
# folder named by ``spark.checkpoint.dir`` (a fresh folder per call).


def _delivered(data_dir: str, table: str) -> str:
    """A pattern for the table's path, which a stream reads whether it is one file or a folder of parts."""
    return f"{data_dir}/{{{table}}}.parquet"


def panel_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel files read with the declared schema, unparseable rows set aside and counted."""
    return J.load_files(spark, f"{data_dir}/daily_panel.parquet", work_path(spark, "panel_files"), fmt="parquet")


def clean_panel_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean panel written partitioned by year and month, read back."""
    return J.write_clean_panel(read_panel(spark, data_dir), work_path(spark, "clean_panel"))


def incremental_panel_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel files appended once each to the raw table by a stream, read back."""
    base = work_path(spark, "raw_panel")
    ST.append_panel_files(spark, _delivered(data_dir, "daily_panel"), f"{base}/table", f"{base}/checkpoint")
    return ST.read_appended(spark, f"{base}/table")


def streaming_monthly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly status report kept current by a stream over panel files."""
    base = work_path(spark, "monthly_status")
    ST.run_monthly_status(spark, _delivered(data_dir, "daily_panel"), f"{base}/table", f"{base}/checkpoint")
    cols = ["continent", "year", "month", "total_tests", "total_cases", "total_vaccinations",
            "avg_positive_rate", "avg_vaccinations_per_hundred", "test_positivity_status", "vaccination_status"]
    return ST.read_monthly_status(spark, f"{base}/table").select(*cols)


def updates_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest feed values kept current by a stream upserting a state table."""
    base = work_path(spark, "latest_values")
    ST.run_updates_upsert(spark, _delivered(data_dir, "indicator_updates"), f"{base}/table", f"{base}/checkpoint")
    return ST.read_state_table(spark, f"{base}/table")


def streaming_daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-indicator feed counts kept by a stream."""
    base = work_path(spark, "daily_update_counts")
    ST.run_daily_update_counts(spark, _delivered(data_dir, "indicator_updates"), f"{base}/table", f"{base}/checkpoint")
    return ST.daily_update_counts(ST.read_daily_update_counts(spark, f"{base}/table"))


def late_update_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed totals from a stream that drops messages far behind the newest day."""
    base = work_path(spark, "late_update_totals")
    ST.run_late_drop(spark, _delivered(data_dir, "indicator_updates"), f"{base}/table", f"{base}/checkpoint")
    return ST.late_drop_totals(spark, f"{base}/table")


def preprocessing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preprocessing run; returns the missing-value audit."""
    return J.preprocessing(spark, data_dir, work_path(spark, "preprocessing"))


def excess_mortality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole excess-mortality run; returns the highest and lowest rows."""
    return J.excess_mortality(spark, data_dir, work_path(spark, "excess_mortality"))


def hospital_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hospital run; returns the daily totals of both summers."""
    return J.hospital_load(spark, data_dir, work_path(spark, "hospital_load"))


def reproduction_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole reproduction-rate run; returns the means per continent."""
    return J.reproduction_rate(spark, data_dir, work_path(spark, "reproduction_rate"))


def vaccination_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole vaccination-share run for the two busiest locations."""
    return J.vaccination_share(spark, data_dir, work_path(spark, "vaccination_share"))


def vaccinations_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole least-squares vaccinations run; returns error per split."""
    return J.vaccinations_linear(spark, data_dir, work_path(spark, "vaccinations_linear"))


def vaccinations_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole regression-tree vaccinations run; returns error per split."""
    return J.vaccinations_tree(spark, data_dir, work_path(spark, "vaccinations_tree"))


def vaccinations_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forest vaccinations run; returns error per split."""
    return J.vaccinations_forest(spark, data_dir, work_path(spark, "vaccinations_forest"))


def deaths_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, tree, forest and ridge deaths models on one split, as one table."""
    return J.deaths_models(spark, data_dir, work_path(spark, "deaths_models"))


def new_cases_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All new-case experiments as one table."""
    return J.new_cases_models(spark, data_dir, work_path(spark, "new_cases_models"))


def corrected_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel with the corrections merged and all dependent columns recomputed."""
    return J.corrected_panel(spark, data_dir, work_path(spark, "corrected_panel"))


def case_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of weekly case forecasts made at the start of each quarter."""
    return J.case_forecast_backtest(spark, data_dir, work_path(spark, "case_forecasts"))


def geographic_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations reached by cases and deaths per continent and month."""
    return J.geographic_spread(spark, data_dir, work_path(spark, "geographic_spread"))


def vaccination_rollout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first doses to 10, 40 and 70 percent vaccinated, per income group."""
    return J.vaccination_rollout(spark, data_dir, work_path(spark, "vaccination_rollout"))


def correction_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that corrections made to each country's monthly cases and deaths."""
    return J.correction_impact(spark, data_dir, work_path(spark, "correction_impact"))


def vaccination_fatality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cases that end in death as more people were vaccinated, by continent."""
    return J.vaccination_fatality(spark, data_dir, work_path(spark, "vaccination_fatality"))


def outbreak_waves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wave of cases in every location, with its start, peak, end, size and deaths."""
    return J.outbreak_waves(spark, data_dir, work_path(spark, "outbreak_waves"))


def risk_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations sorted into five groups of alike population health, with their excess mortality."""
    return J.risk_groups(spark, data_dir, work_path(spark, "risk_groups"))
