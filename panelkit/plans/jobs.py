"""Whole analysis runs, each one command given input and output locations.

A job reads the raw panel with the declared schema, cleans it, writes its
side outputs as Parquet tables under the output folder and returns its main
result. Run from the command line:

    python -m panelkit.plans.jobs preprocessing --input DIR --output DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import dedup as D
from panelkit.operators import profile as P
from panelkit.operators.cleaning import clean_panel
from panelkit.plans import comparisons as C
from panelkit.plans import experiments as E
from panelkit.plans import models as M
from panelkit.plans import reports as R
from panelkit.sources.sinks import with_year_month, write_partitioned
from panelkit.sources.tables import read_panel


def _out(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}"


def _save(df: DataFrame, output_dir: str, name: str) -> None:
    df.write.mode("overwrite").parquet(_out(output_dir, name))


def write_clean_panel(raw: DataFrame, table_path: str) -> DataFrame:
    """Write the clean panel partitioned by year and month; return the table read back.

    Only the months present in the input are replaced, so reruns and runs
    after a crash part way leave no duplicate or partial partition.
    """
    write_partitioned(with_year_month(clean_panel(raw)), table_path, order=("date", "location"))
    spark = raw.sparkSession
    back = spark.read.parquet(table_path)
    return back.select(*raw.columns, F.col("year").cast("int"), F.col("month").cast("int"))


def preprocessing(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Profile, audit, clean and write the panel; return the missing-value audit."""
    raw = read_panel(spark, input_dir)
    clean = clean_panel(raw)
    _save(P.table_shape(raw), output_dir, "table_shape")
    _save(P.describe_columns(raw), output_dir, "describe_columns")
    _save(P.pair_density(raw), output_dir, "pair_density")
    _save(P.histogram(raw), output_dir, "histogram")
    _save(P.distinct_values(raw).withColumn("stage", F.lit("raw")), output_dir, "distinct_values_raw")
    _save(P.distinct_values(clean).withColumn("stage", F.lit("clean")), output_dir, "distinct_values_clean")
    write_clean_panel(raw, _out(output_dir, "clean_panel"))
    audit = null_audit(raw, clean)
    _save(audit, output_dir, "null_audit")
    return spark.read.parquet(_out(output_dir, "null_audit"))


def null_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """NULLs per column before and after cleaning, from one scan of the raw panel."""
    before = P.null_counts(raw).withColumnRenamed("n_null", "n_null_raw")
    after = P.null_counts(clean).withColumnRenamed("n_null", "n_null_clean")
    return before.join(after, "column_name").select("column_name", "n_null_raw", "n_null_clean")


def excess_mortality(spark: SparkSession, input_dir: str, output_dir: str, day: str = R.SNAPSHOT_DAY) -> DataFrame:
    clean = clean_panel(read_panel(spark, input_dir))
    _save(R.risk_factor_means(clean, day), output_dir, "risk_factor_means")
    _save(R.excess_mortality_sides(clean, day), output_dir, "excess_mortality")
    return spark.read.parquet(_out(output_dir, "excess_mortality"))


def hospital_load(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    clean = clean_panel(read_panel(spark, input_dir))
    _save(R.hospital_load_by_period(clean), output_dir, "hospital_load")
    return spark.read.parquet(_out(output_dir, "hospital_load"))


def reproduction_rate(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    clean = clean_panel(read_panel(spark, input_dir))
    _save(R.reproduction_by_group(clean), output_dir, "reproduction_by_group")
    return spark.read.parquet(_out(output_dir, "reproduction_by_group"))


def vaccination_share(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    raw = read_panel(spark, input_dir)
    _save(R.vaccination_share(clean_panel(raw), raw), output_dir, "vaccination_share")
    return spark.read.parquet(_out(output_dir, "vaccination_share"))


def _vaccinations(spark, input_dir, output_dir, estimator, name) -> DataFrame:
    keyed = D.keyed_panel(read_panel(spark, input_dir))
    exp = E.vaccinations(keyed, estimator, name)
    _save(exp.metrics, output_dir, "metrics")
    _save(E.prediction_sample(exp), output_dir, "prediction_sample")
    if isinstance(exp.fitted.model, M.LeastSquaresModel):
        _save(M.coefficients(exp.fitted), output_dir, "coefficients")
    return spark.read.parquet(_out(output_dir, "metrics"))


def vaccinations_linear(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _vaccinations(spark, input_dir, output_dir, M.linear(), "vaccinations_linear")


def vaccinations_tree(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _vaccinations(spark, input_dir, output_dir, M.tree(), "vaccinations_tree")


def vaccinations_forest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    return _vaccinations(spark, input_dir, output_dir, M.forest(20, 5), "vaccinations_forest")


def _persisted_keyed(spark: SparkSession, input_dir: str) -> DataFrame:
    """The keyed panel kept (memory, then disk) while a job fits several models on it.

    Lost blocks are recomputed from the Parquet input, so a lost executor only
    costs time.
    """
    return D.keyed_panel(read_panel(spark, input_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def deaths_models(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Linear, tree, forest and ridge models of deaths on one split, as one table."""
    keyed = _persisted_keyed(spark, input_dir)
    try:
        return _deaths_models(spark, keyed, output_dir)
    finally:
        keyed.unpersist()


def _deaths_models(spark: SparkSession, keyed: DataFrame, output_dir: str) -> DataFrame:
    exps = E.deaths_models(keyed)
    try:
        _save(M.tree_leaves(exps["tree"].fitted, exps["tree"].train), output_dir, "tree_leaves")
    finally:
        exps["tree"].frame.unpersist()
    _save(M.coefficients(exps["linear"].fitted), output_dir, "linear_coefficients")
    _save(M.coefficients(exps["ridge"].fitted), output_dir, "ridge_coefficients")
    _save(M.feature_importances(exps["forest"].fitted), output_dir, "feature_importances")
    table = None
    for name, exp in exps.items():
        part = exp.metrics.select(F.lit(name).alias("model"), "split", "metric", "value")
        table = part if table is None else table.unionByName(part)
    _save(table, output_dir, "metrics")
    return spark.read.parquet(_out(output_dir, "metrics"))


def new_cases_models(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """All new-case experiments in one table: (experiment, split, metric, value)."""
    keyed = _persisted_keyed(spark, input_dir)
    try:
        return _new_cases_models(spark, keyed, output_dir)
    finally:
        keyed.unpersist()


def _new_cases_models(spark: SparkSession, keyed: DataFrame, output_dir: str) -> DataFrame:
    runs = {
        "next_day_cases_linear": E.next_day_cases(keyed, M.linear(), "next_day_cases_linear").metrics,
        "next_day_cases_tree": E.next_day_cases(keyed, M.tree(), "next_day_cases_tree").metrics,
        "smoothed_cases_forest": E.smoothed_cases_forest(keyed).metrics,
        "same_day_cases_linear": E.same_day_cases_linear(keyed).metrics,
        "same_day_cases_forest": E.same_day_cases_forest(keyed).metrics,
        "same_day_cases_tree": E.same_day_cases_tree(keyed).metrics,
    }
    boosted = E.same_day_cases_boosted(keyed).select(
        F.lit("test").alias("split"), F.concat(F.lit("r2_"), F.col("max_iter").cast("string")).alias("metric"), F.col("r2").alias("value")
    )
    runs["same_day_cases_boosted"] = boosted
    table = None
    for name, m in runs.items():
        part = m.select(F.lit(name).alias("experiment"), "split", "metric", "value")
        table = part if table is None else table.unionByName(part)
    _save(table, output_dir, "metrics")
    return spark.read.parquet(_out(output_dir, "metrics"))


def apply_feed(spark: SparkSession, input_dir: str, table_path: str) -> DataFrame:
    """Merge the latest correction-feed values into the keyed panel table in place.

    The table is created from the keyed panel when missing, and later takes in the
    location-days that the panel has gained since. The (location, date)
    rows the feed updates or inserts are added as a batch of new versions, so no
    stop can lose a row; orphan messages are written beside the table. Rerunning
    with the same feed gives the same rows. Returns the newest version of each.
    """
    # The panel's versions are shuffled once, for its rows and for the quarantine.
    versions = D.clean_versions(read_panel(spark, input_dir), layout="key").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _apply_feed(spark, versions, input_dir, table_path)
    finally:
        versions.unpersist()


def _apply_feed(spark: SparkSession, versions: DataFrame, input_dir: str, table_path: str) -> DataFrame:
    from panelkit.operators.updates import feed_rows, latest_values, merge_feed, orphan_updates
    from panelkit.schema import PANEL_COLUMNS
    from panelkit.sources.sinks import read_if_exists, read_newest, write_batch
    from panelkit.sources.tables import read_places, read_updates

    keyed, quarantine = D.split_versions(versions)
    panel_table = f"{table_path.rstrip('/')}/panel"
    taken_path = f"{table_path.rstrip('/')}/panel_days"  # written after the rows, so a write that stopped is done again
    taken = read_if_exists(spark, taken_path)
    if taken is None:
        gained, number = keyed, 0
    else:
        gained = keyed.join(taken.select("location", "date"), ["location", "date"], "left_anti").select(*PANEL_COLUMNS)
        number = spark.read.parquet(panel_table).agg(F.max("batch_id")).first()[0] + 1
    write_batch(gained, panel_table, number)
    # A new table holds just the keyed rows, which are at hand; only an older one is read back.
    added = keyed if taken is None else spark.read.parquet(panel_table).where(F.col("batch_id") == number)
    write_batch(added.select("location", "date"), taken_path, number)
    updates, places = read_updates(spark, input_dir), read_places(spark, input_dir)
    wide = feed_rows(latest_values(updates), places, quarantine).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Only the keys the feed touches are merged; a rerun starts from the values in place.
        current = keyed if taken is None else read_newest(spark, panel_table, ["location", "date"]).select(*PANEL_COLUMNS)
        touched = current.join(wide.select("location", "date"), ["location", "date"], "left_semi").select(*PANEL_COLUMNS)
        write_batch(merge_feed(touched, wide), panel_table, number + 1)
    finally:
        wide.unpersist()
    orphan_updates(updates, places).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/orphan_updates")
    quarantine.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/quarantine")
    return read_newest(spark, panel_table, ["location", "date"]).select(*PANEL_COLUMNS)


def corrected_panel(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge the correction feed into the keyed panel, recompute what depends on it and write the whole table.

    The table is replaced in one step, so a stop at any point leaves the one before, and a rerun gives
    the same rows. Corrections for unknown places are written beside it.
    """
    from panelkit.operators.derived import recompute_derived
    from panelkit.operators.updates import apply_updates, latest_values, orphan_updates
    from panelkit.sources.sinks import read_version, write_version
    from panelkit.sources.tables import read_places, read_updates

    raw = read_panel(spark, input_dir)
    updates, places = read_updates(spark, input_dir), read_places(spark, input_dir)
    _save(orphan_updates(updates, places), output_dir, "orphan_updates")
    # The merge needs the keyed rows and the quarantine: both come from these versions, made once.
    versions = D.clean_versions(raw, layout="key").persist(StorageLevel.DISK_ONLY)
    try:
        keyed_rows, quarantine = D.keyed_with_quarantine(raw, layout="key")
        corrected = recompute_derived(apply_updates(keyed_rows, quarantine, latest_values(updates), places))
        # A version is one folder, so the series are written as they are, without another shuffle.
        write_version(corrected, _out(output_dir, "panel"))
    finally:
        versions.unpersist()
    return read_version(spark, _out(output_dir, "panel"))


def correction_impact(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """How corrections changed each country's monthly cases and deaths."""
    from panelkit.operators.updates import apply_updates, correction_impact as impact, latest_values
    from panelkit.sources.tables import read_places, read_updates

    keyed_rows, quarantine = D.keyed_with_quarantine(read_panel(spark, input_dir))
    corrected = apply_updates(keyed_rows, quarantine, latest_values(read_updates(spark, input_dir)), read_places(spark, input_dir))
    _save(impact(keyed_rows, corrected), output_dir, "correction_impact")
    return spark.read.parquet(_out(output_dir, "correction_impact"))


def case_forecast_backtest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Errors of weekly case forecasts at each quarter's start; the weekly samples are written too."""
    from panelkit.plans.forecasts import backtest, weekly_samples

    _save(weekly_samples(D.keyed_panel(read_panel(spark, input_dir))), output_dir, "weekly_samples")
    _save(backtest(spark.read.parquet(_out(output_dir, "weekly_samples"))), output_dir, "forecast_errors")
    return spark.read.parquet(_out(output_dir, "forecast_errors"))


def geographic_spread(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """How many locations cases and deaths had reached by each month's end, per continent."""
    _save(C.geographic_spread(D.keyed_panel(read_panel(spark, input_dir))), output_dir, "geographic_spread")
    return spark.read.parquet(_out(output_dir, "geographic_spread"))


def vaccination_fatality(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Share of cases that end in death by share of people vaccinated, per continent."""
    _save(C.vaccination_fatality(read_panel(spark, input_dir)), output_dir, "vaccination_fatality")
    return spark.read.parquet(_out(output_dir, "vaccination_fatality"))


def vaccination_rollout(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Days from first doses to each share of people vaccinated, per income group."""
    from panelkit.sources.tables import read_countries

    _save(C.vaccination_rollout(read_panel(spark, input_dir), read_countries(spark, input_dir)), output_dir, "vaccination_rollout")
    return spark.read.parquet(_out(output_dir, "vaccination_rollout"))


def outbreak_waves(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Every wave of cases in every location, with its size, deaths and peak."""
    _save(C.outbreak_waves(D.keyed_panel(read_panel(spark, input_dir))), output_dir, "outbreak_waves")
    return spark.read.parquet(_out(output_dir, "outbreak_waves"))


def risk_groups(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Locations in five groups of alike population health, with each group's excess mortality."""
    from panelkit.plans.risk_groups import location_traits, risk_groups as grouped

    _save(location_traits(read_panel(spark, input_dir)), output_dir, "location_traits")
    _save(grouped(spark.read.parquet(_out(output_dir, "location_traits"))), output_dir, "risk_groups")
    return spark.read.parquet(_out(output_dir, "risk_groups"))


def validation(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count raw panel rows breaking each data-quality rule; write the report."""
    from panelkit.operators.validation import validation_counts

    _save(validation_counts(read_panel(spark, input_dir)), output_dir, "validation_report")
    return spark.read.parquet(_out(output_dir, "validation_report"))


def keyed(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the keyed panel (partitioned by year and month) and its quarantine of
    location-days with conflicting versions; return the panel read back."""
    raw = read_panel(spark, input_dir)
    # Both tables come from these versions, made once and already in the order of the table's months.
    versions = D.clean_versions(raw, layout="days").persist(StorageLevel.DISK_ONLY)
    try:
        keyed_rows, quarantine = D.keyed_with_quarantine(raw, layout="days")
        write_partitioned(with_year_month(keyed_rows), _out(output_dir, "keyed_panel"))
        _save(quarantine, output_dir, "quarantine")
    finally:
        versions.unpersist()
    return spark.read.parquet(_out(output_dir, "keyed_panel")).select(*raw.columns)


def load_files(spark: SparkSession, input_dir: str, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Load delivered panel files with the declared schema; write the loaded rows,
    the quarantined lines with their reason, and the read/loaded/quarantined counts.
    Returns the loaded rows."""
    from panelkit.sources.panel_files import load_panel_files

    result = load_panel_files(spark, input_dir, fmt=fmt)
    _save(result.loaded, output_dir, "loaded")
    _save(result.quarantine, output_dir, "quarantine")
    _save(result.report(), output_dir, "load_report")
    return spark.read.parquet(_out(output_dir, "loaded"))


def deaths_ridge(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ridge model of cumulative deaths: error per split; the coefficients are written too."""
    exp = E.deaths_ridge(D.keyed_panel(read_panel(spark, input_dir)))
    _save(M.coefficients(exp.fitted), output_dir, "coefficients")
    _save(exp.metrics, output_dir, "metrics")
    return spark.read.parquet(_out(output_dir, "metrics"))


JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "validation": validation,
    "keyed_panel": keyed,
    "load_files": load_files,
    "apply_feed": apply_feed,
    "preprocessing": preprocessing,
    "excess_mortality": excess_mortality,
    "hospital_load": hospital_load,
    "reproduction_rate": reproduction_rate,
    "vaccination_share": vaccination_share,
    "vaccinations_linear": vaccinations_linear,
    "vaccinations_tree": vaccinations_tree,
    "vaccinations_forest": vaccinations_forest,
    "deaths_ridge": deaths_ridge,
    "deaths_models": deaths_models,
    "new_cases_models": new_cases_models,
    "corrected_panel": corrected_panel,
    "correction_impact": correction_impact,
    "case_forecast_backtest": case_forecast_backtest,
    "geographic_spread": geographic_spread,
    "vaccination_rollout": vaccination_rollout,
    "vaccination_fatality": vaccination_fatality,
    "outbreak_waves": outbreak_waves,
    "risk_groups": risk_groups,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Run one panel analysis job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding daily_panel.parquet")
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    args = parser.parse_args(argv)
    from panelkit.session import configure

    spark = configure(SparkSession.builder.appName(f"panelkit-{args.job}").getOrCreate())
    JOBS[args.job](spark, args.input, args.output)


if __name__ == "__main__":
    main()
