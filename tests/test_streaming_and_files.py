"""Streams over files delivered in steps, restarts, reruns and file loading.

Input files are cut from the sf0.001 tables by date, so each delivery holds
real rows; a restart is a new query on the same checkpoint.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, norm_rows
from panelkit import queries
from panelkit.operators.cleaning import clean_panel
from panelkit.operators.updates import latest_values
from panelkit.plans import reports as R
from panelkit.plans.jobs import write_clean_panel
from panelkit.sources.panel_files import load_panel_files, write_panel_csv
from panelkit.sources.tables import read_panel, read_updates
from panelkit.streaming import jobs as ST

SMALL = data_dir("sf0.001")


def deliver(df, folder, name, cond):
    """Write the rows matching ``cond`` as one more delivered file set."""
    df.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_monthly_status_survives_restart_and_late_rows(spark, scratch):
    raw = read_panel(spark, SMALL)
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/status", f"{scratch}/ckpt"
    os.makedirs(inbox)
    deliver(raw, inbox, "part1", F.col("date") < "2022-01-01")
    ST.run_monthly_status(spark, f"{inbox}/*", table, ckpt)
    deliver(raw, inbox, "part2", F.col("date") >= "2022-06-01")
    ST.run_monthly_status(spark, f"{inbox}/*", table, ckpt)
    # Late rows for months already reported arrive last.
    deliver(raw, inbox, "part3", (F.col("date") >= "2022-01-01") & (F.col("date") < "2022-06-01"))
    ST.run_monthly_status(spark, f"{inbox}/*", table, ckpt)
    ST.run_monthly_status(spark, f"{inbox}/*", table, ckpt)  # a rerun with nothing new
    got = ST.read_monthly_status(spark, table).select(*R.testing_vaccination_status(clean_panel(raw)).columns)
    want = R.testing_vaccination_status(clean_panel(raw))
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_updates_upsert_matches_batch_after_restarts(spark, scratch):
    updates = read_updates(spark, SMALL)
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/state", f"{scratch}/ckpt"
    os.makedirs(inbox)
    cut = updates.agg(F.expr("percentile_approx(update_id, 0.5)")).first()[0]
    deliver(updates, inbox, "a", F.col("update_id") <= cut)
    ST.run_updates_upsert(spark, f"{inbox}/*", table, ckpt)
    deliver(updates, inbox, "b", F.col("update_id") > cut)
    # Redelivery of messages already taken must not change anything.
    deliver(updates, inbox, "c", F.col("update_id") <= cut)
    ST.run_updates_upsert(spark, f"{inbox}/*", table, ckpt)
    got = ST.read_state_table(spark, table)
    assert norm_rows(got.collect()) == norm_rows(latest_values(updates).collect())


def test_daily_update_counts_count_each_message_once(spark, scratch):
    updates = read_updates(spark, SMALL)
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/counts", f"{scratch}/ckpt"
    os.makedirs(inbox)
    deliver(updates, inbox, "a", F.col("date") < "2022-01-01")
    ST.run_daily_update_counts(spark, f"{inbox}/*", table, ckpt)
    deliver(updates, inbox, "b", F.col("date") >= "2022-01-01")
    deliver(updates, inbox, "c", F.col("date") < "2021-01-01")
    ST.run_daily_update_counts(spark, f"{inbox}/*", table, ckpt)
    got = ST.daily_update_counts(ST.read_daily_update_counts(spark, table))
    msgs = updates.dropDuplicates(["update_id"]).withColumn("indicator", F.lower(F.trim("indicator")))
    want = msgs.groupBy("date", "indicator").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("place_id").alias("n_places"),
        F.sum("value").alias("sum_value"),
    )
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_late_messages_are_dropped_behind_the_watermark(spark, scratch):
    updates = read_updates(spark, SMALL)
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/late", f"{scratch}/ckpt"
    os.makedirs(inbox)
    last = updates.agg(F.max("date")).first()[0]
    recent = F.col("date") >= F.date_sub(F.lit(last), 60)
    deliver(updates, inbox, "a", recent)
    deliver(updates, inbox, "b", ~recent)
    # One file per micro-batch: the watermark set by the first batch applies to the second.
    ST.run_late_drop(spark, f"{inbox}/*", table, ckpt, lateness_days=30, max_files=1)
    got = ST.late_drop_totals(spark, table)
    oldest = got.agg(F.min("date")).first()[0]
    assert (last - oldest).days <= 60
    messages = updates.where(recent).dropDuplicates(["update_id"]).withColumn("arrived", F.to_date("received_at")).toPandas()
    days = messages.groupby("arrived")["date"].max().cummax().shift()
    behind = [day is not None and day == day and (day - date).days > 30 for day, date in zip(messages["arrived"].map(days), messages["date"])]
    assert got.agg(F.sum("n_messages")).first()[0] == len(messages) - sum(behind)


def test_the_registered_stream_drops_late_messages_and_copies(spark):
    kept = queries.late_update_drop_stream(spark, SMALL).agg(F.sum("n_messages")).first()[0]
    assert 0 < kept < read_updates(spark, SMALL).select("update_id").distinct().count()


def test_incremental_append_takes_each_file_once(spark, scratch):
    raw = read_panel(spark, SMALL)
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/raw", f"{scratch}/ckpt"
    os.makedirs(inbox)
    deliver(raw, inbox, "a", F.col("date") < "2022-01-01")
    ST.append_panel_files(spark, f"{inbox}/*", table, ckpt)
    ST.append_panel_files(spark, f"{inbox}/*", table, ckpt)
    deliver(raw, inbox, "b", F.col("date") >= "2022-01-01")
    ST.append_panel_files(spark, f"{inbox}/*", table, ckpt)
    got = ST.read_appended(spark, table)
    assert got.count() == raw.count()
    assert norm_rows(got.collect()) == norm_rows(raw.collect())


def test_clean_write_replaces_only_written_partitions(spark, scratch):
    raw = read_panel(spark, SMALL)
    table = f"{scratch}/clean"
    write_clean_panel(raw, table)
    first = spark.read.parquet(table).count()
    # Rerun over one month only: that month is replaced, others stay, no duplicates.
    back = write_clean_panel(raw.where((F.col("date") >= "2021-03-01") & (F.col("date") < "2021-04-01")), table)
    assert back.count() == first == raw.count()


def test_csv_load_quarantines_bad_rows(spark, scratch):
    raw = read_panel(spark, SMALL)
    folder = f"{scratch}/csv"
    write_panel_csv(raw, f"{folder}/good")
    header = ",".join(raw.columns)
    width = len(raw.columns)
    # Made-up bad lines: a bad date, a bad number, too few fields, no location.
    bad = [
        "ABC,Estoria,Place,2021-13-45" + ",1" * (width - 4),
        "ABC,Estoria,Place,2021-01-05,many" + ",1" * (width - 5),
        "ABC,Estoria,Place",
        "ABC,Estoria,,2021-01-05" + ",1" * (width - 4),
    ]
    os.makedirs(f"{folder}/bad")
    with open(f"{folder}/bad/rows.csv", "w") as fh:
        fh.write(header + "\n" + "\n".join(bad) + "\n")
    result = load_panel_files(spark, f"{folder}/*")
    report = result.report().first()
    assert report.rows_loaded == raw.count()
    assert report.rows_quarantined == len(bad)
    assert report.rows_read == report.rows_loaded + report.rows_quarantined
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons.count("unparseable row") == 3 and "missing location" in reasons
    assert sorted(r.raw_line for r in result.quarantine.collect()) == sorted(bad)  # as delivered
    assert norm_rows(result.loaded.collect()) == norm_rows(raw.collect())


@pytest.mark.parametrize("fmt", ["parquet"])
def test_parquet_load_equals_the_table(spark, fmt):
    loaded = load_panel_files(spark, SMALL, fmt=fmt, name_filter="daily_panel.parquet")
    assert loaded.quarantine.count() == 0
    assert loaded.loaded.count() == read_panel(spark, SMALL).count()


def test_feed_merge_in_place_is_idempotent(spark, scratch):
    from panelkit.operators.dedup import keyed_with_quarantine
    from panelkit.operators.updates import apply_updates
    from panelkit.plans.jobs import apply_feed
    from panelkit.sources.tables import read_places

    folder = data_dir("odd")
    first = norm_rows(apply_feed(spark, folder, f"{scratch}/t").collect())
    second = norm_rows(apply_feed(spark, folder, f"{scratch}/t").collect())
    assert first == second
    keyed, quarantine = keyed_with_quarantine(read_panel(spark, folder))
    updates = read_updates(spark, folder)
    want = apply_updates(keyed, quarantine, latest_values(updates), read_places(spark, folder))
    assert first == norm_rows(want.collect())
    keys = [(r[2], r[3]) for r in first]
    assert len(keys) == len(set(keys))


def test_feed_merge_keeps_the_panel_for_rows_and_quarantine(spark, scratch, monkeypatch):
    from panelkit.plans import jobs

    seen, merge = [], jobs._apply_feed

    def watched(session, versions, *rest):
        seen.append((versions, versions.is_cached))
        return merge(session, versions, *rest)

    monkeypatch.setattr(jobs, "_apply_feed", watched)
    assert jobs.apply_feed(spark, data_dir("odd"), f"{scratch}/t").count()
    ((versions, kept),) = seen
    assert kept and not versions.is_cached


@pytest.mark.parametrize(
    "query, side_tables",
    [
        ("panel_file_load", {"panel_files": ["quarantine", "load_report"]}),
        ("keyed_panel", {"keyed_panel": ["quarantine"]}),
        ("panel_validation", {"validation": ["validation_report"]}),
        ("deaths_ridge", {"deaths_ridge": ["coefficients"]}),
    ],
)
def test_queries_write_their_side_tables(spark, scratch, monkeypatch, query, side_tables):
    monkeypatch.setattr(queries, "work_path", lambda session, name: f"{scratch}/{name}")
    rows = getattr(queries, query)(spark, data_dir("odd")).count()
    ((folder, tables),) = side_tables.items()
    written = {t: spark.read.parquet(f"{scratch}/{folder}/{t}") for t in tables}
    assert rows and all(t.columns for t in written.values())
    if query == "panel_file_load":
        assert written["load_report"].first().rows_loaded == rows
    if query == "keyed_panel":
        loaded = spark.read.parquet(f"{scratch}/{folder}/keyed_panel")
        assert written["quarantine"].count() > 0
        assert written["quarantine"].join(loaded, ["location", "date"]).count() == 0
    if query == "deaths_ridge":
        chosen = queries.select_correlated(spark, data_dir("odd")).select("feature").collect()
        assert {r.term for r in written["coefficients"].collect()} == {r.feature for r in chosen} | {"intercept"}


def test_job_command_line_writes_its_tables(spark, scratch):
    from panelkit.plans.jobs import main

    out = f"{scratch}/validation"
    main(["validation", "--input", SMALL, "--output", out])
    report = {r.rule: r.n_rows for r in spark.read.parquet(f"{out}/validation_report").collect()}
    assert len(report) == 8 and report["missing_continent"] >= 0
    main(["excess_mortality", "--input", SMALL, "--output", f"{scratch}/excess"])
    assert spark.read.parquet(f"{scratch}/excess/risk_factor_means").count() == 1


def test_a_table_in_parts_with_an_old_file_is_read_whole(spark, scratch):
    """Part files, one of them with an old modification time, all reach loads and streams."""
    import glob
    import shutil

    from panelkit import queries

    spark.read.parquet(f"{SMALL}/daily_panel.parquet").repartition(4).write.parquet(f"{scratch}/daily_panel.parquet")
    old = sorted(glob.glob(f"{scratch}/daily_panel.parquet/part-*"))[0]
    os.utime(old, (1_000_000_000, 1_000_000_000))
    shutil.copy(f"{SMALL}/indicator_updates.parquet", scratch)
    rows = spark.read.parquet(f"{SMALL}/daily_panel.parquet").count()
    assert queries.panel_file_load(spark, scratch).count() == rows
    assert queries.incremental_panel_append(spark, scratch).count() == rows


def test_a_first_write_that_stopped_is_completed(spark, scratch):
    """The keyed panel table is filled although a part of it is there already."""
    from panelkit.plans.jobs import apply_feed

    whole = apply_feed(spark, SMALL, f"{scratch}/whole").count()
    half = spark.read.parquet(f"{scratch}/whole/panel").where("batch_id = 0 AND year(date) = 2020")
    half.write.partitionBy("batch_id").parquet(f"{scratch}/half/panel")
    assert apply_feed(spark, SMALL, f"{scratch}/half").count() == whole


def test_a_batch_replaces_only_itself(spark, scratch):
    """Small batches add files and leave earlier ones; writing one again changes nothing."""
    import glob

    from panelkit.sources.sinks import read_newest, write_batch

    table = f"{scratch}/table"
    write_batch(spark.createDataFrame([(1, "a"), (2, "b"), (None, None)], "k int, v string"), table, 0)
    before = set(glob.glob(f"{table}/batch_id=0/*"))
    for _ in range(2):
        write_batch(spark.createDataFrame([(2, None), (3, "c")], "k int, v string"), table, 1)
    assert before == set(glob.glob(f"{table}/batch_id=0/*"))
    got = {tuple(r) for r in read_newest(spark, table, ["k"]).collect()}
    assert got == {(1, "a"), (2, None), (3, "c"), (None, None)}


def test_location_days_delivered_later_enter_the_feed_table(spark, scratch):
    from panelkit.plans.jobs import apply_feed

    folder = f"{scratch}/delivered"
    for table in ("indicator_updates", "places"):
        spark.read.parquet(f"{SMALL}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    panel = spark.read.parquet(f"{SMALL}/daily_panel.parquet")
    panel.where("date < '2021-03-01'").write.parquet(f"{folder}/daily_panel.parquet")
    before = apply_feed(spark, folder, f"{scratch}/t").count()
    panel.where("date >= '2021-03-01'").write.mode("append").parquet(f"{folder}/daily_panel.parquet")
    after = apply_feed(spark, folder, f"{scratch}/t")
    whole = apply_feed(spark, SMALL, f"{scratch}/whole")
    days = lambda df: {(r.location, r.date): norm_rows([r]) for r in df.collect()}
    got, want = days(after), days(whole)
    assert before < len(got) and got == want


def test_a_message_delivered_over_and_over_counts_once(spark, scratch):
    """Made-up deliveries: most rows are copies of one message."""
    updates = read_updates(spark, SMALL)
    one = updates.limit(1)
    inbox, table, ckpt = f"{scratch}/inbox", f"{scratch}/state", f"{scratch}/ckpt"
    os.makedirs(inbox)
    deliver(updates.union(one.crossJoin(spark.range(5000)).drop("id")), inbox, "a", F.lit(True))
    ST.run_updates_upsert(spark, f"{inbox}/*", table, ckpt)
    assert norm_rows(ST.read_state_table(spark, table).collect()) == norm_rows(latest_values(updates).collect())
    assert ST.each_message_once(updates).count() == updates.select("update_id").distinct().count()
