"""Rules of merging the correction feed into the keyed panel, on made-up rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from panelkit.operators.dedup import keyed_with_quarantine
from panelkit.operators.updates import apply_updates, latest_values
from panelkit.schema import PANEL_COLUMNS, PANEL_SCHEMA, PLACES_SCHEMA, UPDATES_SCHEMA

D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)
T0 = dt.datetime(2021, 2, 1, 12, 0, 0)


def panel_row(location, date, **values):
    base = {"iso_code": "AAA", "continent": "North", "location": location, "date": date, "tests_units": "units"}
    base.update(values)
    return tuple(base.get(c, 1.0 if c not in ("iso_code", "continent", "location", "date", "tests_units") else None) for c in PANEL_COLUMNS)


def test_merge_rules(spark):
    # Made-up panel: Alder has two days; Birch's D1 has two conflicting versions.
    raw = spark.createDataFrame(
        [
            panel_row("Alder", D1, new_cases=5.0),
            panel_row("Alder", D2, new_cases=6.0),
            panel_row("Birch", D1, new_cases=7.0),
            panel_row("Birch", D1, new_cases=8.0),
        ],
        PANEL_SCHEMA,
    )
    places = spark.createDataFrame(
        [
            (1, "AAA", "Alder", "region", "North", 10.0, None, None),
            (2, "BBB", "Birch", "city", None, 20.0, None, None),
            (3, "CCC", "Cedar", "city", None, 30.0, None, None),
        ],
        PLACES_SCHEMA,
    )
    # Made-up feed messages: an update, a later retraction, an insert, a
    # quarantined key, an orphan place and a redelivered copy.
    feed = spark.createDataFrame(
        [
            (10, 1, D1, "new_cases", 50.0, T0, "s", None),
            (11, 1, D2, " NEW_CASES ", 60.0, T0, "s", None),
            (12, 1, D2, "new_cases", None, T0 + dt.timedelta(hours=1), "s", None),
            (13, 3, D3, "hosp_patients", 9.0, T0, "s", None),
            (14, 2, D1, "new_cases", 99.0, T0, "s", None),
            (15, 404, D1, "new_cases", 1.0, T0, "s", None),
            (13, 3, D3, "hosp_patients", 9.0, T0, "s", None),
        ],
        UPDATES_SCHEMA,
    )
    keyed, quarantine = keyed_with_quarantine(raw)
    merged = apply_updates(keyed, quarantine, latest_values(feed), places)
    rows = {(r.location, r.date): r for r in merged.collect()}
    assert set(rows) == {("Alder", D1), ("Alder", D2), ("Cedar", D3)}
    assert rows[("Alder", D1)].new_cases == 50.0
    assert rows[("Alder", D1)].hosp_patients == 1.0  # not updated, kept
    assert rows[("Alder", D2)].new_cases == 0.0  # retracted by the later message
    cedar = rows[("Cedar", D3)]
    assert (cedar.iso_code, cedar.continent, cedar.tests_units) == ("CCC", "OWID", "no_info")
    assert cedar.hosp_patients == 9.0 and cedar.new_cases == 0.0 and cedar.population == 0.0
    again = apply_updates(merged, quarantine, latest_values(feed), places)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_latest_value_counts_each_message_once(spark):
    # Made-up messages: a copy and a tie on arrival time broken by update id.
    feed = spark.createDataFrame(
        [
            (1, 7, D1, "new_cases", 1.0, T0, "s", None),
            (1, 7, D1, "new_cases", 1.0, T0, "s", None),
            (2, 7, D1, "new_cases", 2.0, T0, "s", None),
            (3, 7, D1, "new_recoveries", 3.0, T0, "s", None),
        ],
        UPDATES_SCHEMA,
    )
    (row,) = latest_values(feed).collect()
    assert (row.value, row.update_id, row.n_messages) == (2.0, 2, 2)


def plan_text(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def write_odd_tables(spark, folder):
    # Made-up panel: a copy, a row without a date and a day with two versions.
    panel = [
        panel_row("Alder", D1, new_cases=5.0),
        panel_row("Alder", D1, new_cases=5.0),
        panel_row("Alder", None, new_cases=6.0),
        panel_row("Birch", D1, new_cases=7.0),
        panel_row("Birch", D1, new_cases=8.0),
        panel_row("Birch", D2, new_cases=None),
    ]
    places = [(1, "AAA", "Alder", "region", "North", 10.0, None, None), (2, "BBB", "Birch", "city", None, 20.0, None, None)]
    feed = [
        (10, 1, D1, "new_cases", 50.0, T0, "s", None),
        (11, 1, D3, "new_cases", 9.0, T0, "s", None),
        (12, 2, D1, "new_cases", 99.0, T0, "s", None),
    ]
    for name, rows, schema in (
        ("daily_panel", panel, PANEL_SCHEMA),
        ("places", places, PLACES_SCHEMA),
        ("indicator_updates", feed, UPDATES_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_a_new_table_is_read_back_only_for_its_result(spark, scratch, monkeypatch):
    from panelkit.plans.jobs import apply_feed
    from panelkit.sources import sinks

    write_odd_tables(spark, f"{scratch}/in")
    reads, read_newest = [], sinks.read_newest
    monkeypatch.setattr(sinks, "read_newest", lambda *args: reads.append(args) or read_newest(*args))
    first = apply_feed(spark, f"{scratch}/in", f"{scratch}/t").collect()
    assert len(reads) == 1
    want = {("Alder", D1): 50.0, ("Alder", None): 6.0, ("Alder", D3): 9.0, ("Birch", D2): 0.0}
    assert {(r.location, r.date): r.new_cases for r in first} == want and len(first) == len(want)
    again = apply_feed(spark, f"{scratch}/in", f"{scratch}/t").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first))


def test_corrected_panel_makes_its_versions_once(spark, scratch, monkeypatch):
    from panelkit.plans.jobs import corrected_panel
    from panelkit.sources import sinks

    write_odd_tables(spark, f"{scratch}/in")
    plans, write = [], sinks.write_partitioned

    def watched(rows, *args):
        plans.append(plan_text(rows))
        return write(rows, *args)

    monkeypatch.setattr(sinks, "write_partitioned", watched)
    rows = corrected_panel(spark, f"{scratch}/in", f"{scratch}/out").collect()
    # The keyed rows and the quarantine both read the stored versions.
    (plan,) = plans
    assert plan.count("InMemoryTableScan") == 2
    got = {(r.location, r.date): (r.new_cases, r.new_cases_smoothed) for r in rows}
    alder = {("Alder", None): (6.0, 6.0), ("Alder", D1): (50.0, 28.0), ("Alder", D3): (9.0, 65.0 / 3)}
    assert got == alder | {("Birch", D2): (0.0, 0.0)} and len(rows) == len(got)


def test_keyed_panel_and_quarantine_share_one_shuffle_by_day(spark, scratch, monkeypatch):
    from panelkit.plans import jobs

    write_odd_tables(spark, f"{scratch}/in")
    plans, write, save = [], jobs.write_partitioned, jobs._save
    monkeypatch.setattr(jobs, "write_partitioned", lambda rows, *args, **named: plans.append(plan_text(rows)) or write(rows, *args, **named))
    monkeypatch.setattr(jobs, "_save", lambda rows, *args: plans.append(plan_text(rows)) or save(rows, *args))
    rows = jobs.keyed(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert len(plans) == 2 and all("InMemoryTableScan" in p and "rangepartitioning(date" in p for p in plans)
    got = {(r.location, r.date): r.new_cases for r in rows}
    assert got == {("Alder", D1): 5.0, ("Alder", None): 6.0, ("Birch", D2): 0.0} and len(rows) == len(got)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [("Birch", D1, 2)]
