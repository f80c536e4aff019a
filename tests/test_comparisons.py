"""Histories, continuous series, corrections, forecasts and comparisons on hand-worked rows, all made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import data_dir
from panelkit import queries as q
from panelkit.operators.derived import recompute_derived
from panelkit.operators.places import alias_conflicts
from panelkit.operators.timeseries import DAILY_COUNTS, continuous_series, reproduction_estimate, suspect_counts
from panelkit.operators.updates import latest_values, value_history
from panelkit.plans import jobs
from panelkit.plans.comparisons import (
    cases_to_deaths_lag,
    excess_mortality_risk_factors,
    geographic_spread,
    outbreak_waves,
    vaccination_rollout,
)
from panelkit.plans.forecasts import FEATURES, backtest, weekly_samples
from panelkit.plans.risk_groups import location_traits, risk_groups
from panelkit.schema import COUNTRIES_SCHEMA, PANEL_SCHEMA, PLACE_NAMES_SCHEMA, PLACES_SCHEMA, RISK_FACTORS, UPDATES_SCHEMA
from panelkit.sources.sinks import read_version, write_version

NAN = float("nan")
DAY = dt.date(2021, 1, 1)
T0 = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def panel(spark, rows, missing=None):
    """Rows of (location, day number, values); other measures are ``missing``."""
    measures = {f.name: missing for f in PANEL_SCHEMA if f.dataType.typeName() == "double"}
    texts = {"iso_code": "AAA", "continent": "North", "tests_units": "u"}
    made = [{**measures, **texts, "location": place, "date": day(n), **values} for place, n, values in rows]
    return spark.createDataFrame([tuple(r[c] for c in PANEL_SCHEMA.names) for r in made], PANEL_SCHEMA)


def test_value_history(spark):
    message = lambda i, hours, value, name="new_cases": (i, 1, DAY, name, value, T0 + dt.timedelta(hours=hours), "s", None)
    rows = [
        message(1, 0, 5.0), message(2, 1, 5.0, " NEW_CASES"), message(3, 2, None), message(4, 3, None),
        message(5, 4, NAN), message(6, 5, NAN), message(7, 6, 5.0), message(9, 7, 8.0), message(8, 7, 7.0),
        message(7, 6, 5.0), message(10, 0, 1.0, "unheard_of"),
    ]
    feed = spark.createDataFrame(rows, UPDATES_SCHEMA)
    got = value_history(feed).orderBy("valid_from").collect()
    assert [repr(r.value) for r in got] == ["5.0", "None", "nan", "5.0", "8.0"]
    hour = lambda t: None if t is None else int((t.astimezone(dt.timezone.utc) - T0).total_seconds() / 3600)
    assert [(hour(r.valid_from), hour(r.valid_to), r.is_current) for r in got] == [
        (0, 2, False), (2, 4, False), (4, 6, False), (6, 7, False), (7, None, True),
    ]


def test_one_version_is_in_force_at_any_moment(spark):
    history = q.indicator_value_history(spark, data_dir("sf0.001"))
    versions = {}
    for r in history.orderBy("valid_from").collect():
        versions.setdefault((r.place_id, r.date, r.indicator), []).append(r)
    assert any(len(own) > 1 for own in versions.values())
    for own in versions.values():
        assert [r.valid_to for r in own] == [*(r.valid_from for r in own[1:]), None]
    latest = latest_values(spark.read.parquet(f"{data_dir('sf0.001')}/indicator_updates.parquet")).collect()
    assert {(r.place_id, r.date, r.indicator): r.value for r in latest} == {k: own[-1].value for k, own in versions.items()}


def test_continuous_series(spark):
    rows = [
        ("A", 0, {"new_cases": 2.0, "total_cases": 2.0}), ("A", 0, {"new_cases": 2.0, "total_cases": 2.0}),
        ("A", 2, {"new_cases": 1.0}), ("A", 2, {"new_cases": 9.0}),  # two versions: not reported
        ("A", 3, {"new_cases": NAN, "total_cases": NAN}), ("A", 5, {"new_cases": -1.0, "total_cases": 0.0}),
        ("B", 1, {"new_cases": 4.0}), ("B", 1, {"new_cases": 5.0}),
    ]
    got = continuous_series(panel(spark, rows)).orderBy("date").collect()
    assert [(r.location, r.date, r.is_reported, r.new_cases, r.total_cases, r.total_deaths) for r in got] == [
        ("A", day(n), n in (0, 3, 5), {0: 2.0, 5: -1.0}.get(n, 0.0), 0.0 if n == 5 else 2.0, 0.0) for n in range(6)
    ]


def test_filling_days_changes_no_sum(spark):
    got = q.continuous_daily_panel(spark, data_dir("odd"))
    reported = got.where("is_reported")
    for c in DAILY_COUNTS:
        assert got.agg({c: "sum"}).first()[0] == pytest.approx(reported.agg({c: "sum"}).first()[0])


def test_derived_columns_are_computed_anew(spark):
    rows = [("A", 3 * n, {"new_cases": float(n), "population": 100.0 * (n == 4), "new_cases_smoothed": 99.0}) for n in range(9)]
    rows += [("B", 0, {"new_cases": 5.0, "new_cases_per_million": 7.0})]
    got = {(r.location, r.date): r for r in recompute_derived(panel(spark, rows, missing=0.0)).collect()}
    assert [got["A", day(3 * n)].new_cases_smoothed for n in range(9)] == [np.mean(range(max(0, n - 6), n + 1)) for n in range(9)]
    assert got["A", day(6)].new_cases_per_million == 2 / 100 * 1e6
    assert (got["B", DAY].new_cases_per_million, got["B", DAY].stringency_index) == (0.0, 0.0)


def test_a_stopped_run_leaves_the_corrected_table_and_a_rerun_gives_the_same(spark, scratch, monkeypatch):
    first = jobs.corrected_panel(spark, data_dir("odd"), scratch)
    rows = sorted(map(repr, first.collect()))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped while writing")

    with monkeypatch.context() as patch:
        patch.setattr("panelkit.sources.sinks.write_partitioned", stop)
        with pytest.raises(RuntimeError):
            jobs.corrected_panel(spark, data_dir("odd"), scratch)
    assert sorted(map(repr, read_version(spark, f"{scratch}/panel").collect())) == rows
    assert sorted(map(repr, jobs.corrected_panel(spark, data_dir("odd"), scratch).collect())) == rows
    assert spark.read.parquet(f"{scratch}/orphan_updates").count() > 0


def test_a_version_replaces_the_whole_table(spark, scratch):
    write_version(spark.range(5), f"{scratch}/t")
    write_version(spark.range(2), f"{scratch}/t", order=("id",))
    assert sorted(r.id for r in read_version(spark, f"{scratch}/t").collect()) == [0, 1]


def test_weekly_samples_fill_missing_weeks(spark):
    rows = [("A", 3 + 7 * w + d, {"new_cases": float(w + 1)}) for w in (0, 1, 2, 5, 6) for d in (0, 6)]  # day 3 is a Monday
    got = weekly_samples(panel(spark, rows, missing=0.0)).orderBy("monday").collect()
    y = [2.0, 4.0, 6.0, 0.0, 0.0, 12.0, 14.0]
    assert [(r.monday, r.y, *(r[f] for f in FEATURES)) for r in got] == [
        (day(3 + 7 * w), y[w], *(y[w - k] for k in range(1, 5))) for w in range(4, 7)
    ]


def test_every_backtest_fit_equals_numpy_on_the_earlier_weeks(spark):
    samples = weekly_samples(q.keyed_panel(spark, data_dir("sf0.01"))).cache()
    table = samples.toPandas()
    got = {(str(r.origin), r.model): r for r in backtest(samples).collect()}
    monday = table.monday.to_numpy().astype("datetime64[D]")
    x, y = np.column_stack([np.ones(len(table)), table[list(FEATURES)]]), table.y.to_numpy()
    assert len(got) > 20
    for origin in {o for o, _ in got}:
        start = np.datetime64(origin)
        train, test = monday + 6 < start, (monday >= start) & (monday < start.astype("datetime64[M]") + 3)
        fit = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        for model, error in (("linear", x[test] @ fit - y[test]), ("naive", x[test, 1] - y[test])):
            r = got[origin, model]
            assert (r.n_train, r.n_test) == (train.sum(), test.sum())
            assert (r.rmse, r.mae) == pytest.approx((np.sqrt((error**2).mean()), np.abs(error).mean()), rel=1e-8)


def test_a_planted_lag_is_found(spark):
    draw = np.random.RandomState(2)
    cases = draw.randint(0, 1000, 90).astype(float).tolist()
    rows = [("A", n, {"new_cases_smoothed": cases[n], "new_deaths_smoothed": cases[n - 9] / 50 if n >= 9 else 0.0}) for n in range(90)]
    rows += [("B", n, {"iso_code": "BBB", "new_cases_smoothed": 1.0, "new_deaths_smoothed": float(n)}) for n in range(40)]
    got = {(r.iso_code, r.lag_days): r for r in cases_to_deaths_lag(panel(spark, rows, missing=0.0)).collect()}
    assert len(got) == 72
    assert [lag for (code, lag), r in got.items() if r.is_best] == [9]
    assert got["AAA", 9].n_pairs == 81 and got["AAA", 9].correlation == pytest.approx(1.0)
    assert got["BBB", 0].n_pairs == 40 and got["BBB", 0].correlation is None  # constant cases


def country(code, group, age=None):
    return code, code, "North", group, 1.0, age, None


def test_rank_correlation_shares_tied_ranks(spark):
    # smokers 1 2 2 4, excess mortality 10 30 20 40: ranks 1 2.5 2.5 4 against 1 3 2 4
    smokers, excess = [1.0, 2.0, 2.0, 4.0, 0.0], [10.0, 30.0, 20.0, 40.0, 50.0]
    rows = [(f"L{i}", 0, {"female_smokers": s, "excess_mortality_cumulative_per_million": e}) for i, (s, e) in enumerate(zip(smokers, excess))]
    rows += [("L0", 5, {"excess_mortality_cumulative_per_million": NAN}), ("L1", -5, {"excess_mortality_cumulative_per_million": 99.0})]
    table = panel(spark, rows + rows[:2])
    got = {r.factor: r for r in excess_mortality_risk_factors(table, spark.createDataFrame([country("AAA", "high", 40.0)], COUNTRIES_SCHEMA)).collect()}
    assert len(got) == 6
    one = got["female_smokers"]
    assert one.n_locations == 4
    assert one.pearson == pytest.approx(np.corrcoef(smokers[:4], excess[:4])[0, 1])
    assert one.spearman == pytest.approx(np.corrcoef([1, 2.5, 2.5, 4], [1, 3, 2, 4])[0, 1])
    assert (got["median_age"].n_locations, got["median_age"].pearson, got["median_age"].spearman) == (5, None, None)
    assert (got["male_smokers"].n_locations, got["male_smokers"].pearson) == (0, None)


def test_geographic_spread(spark):
    rows = [
        ("A", 0, {"total_cases": 6.0}), ("A", 70, {"total_cases": 0.0}),  # a missing total keeps the one before
        ("B", 40, {"total_cases": 2.0, "total_deaths": 1.0, "continent": "South"}), ("B", 95, {"continent": "OWID"}),
        ("C", 0, {"total_cases": 50.0, "continent": "OWID"}),
    ]
    got = geographic_spread(panel(spark, rows, missing=0.0)).orderBy("month", "continent").collect()
    assert [(r.continent, r.month, r.n_locations_with_cases, r.total_cases, r.case_share, r.death_share) for r in got] == [
        ("North", 1, 1, 6.0, 1.0, None), ("South", 1, 0, 0.0, 0.0, None),
        ("North", 2, 1, 6.0, 0.75, 0.0), ("South", 2, 1, 2.0, 0.25, 1.0),
        ("North", 3, 1, 6.0, 0.75, 0.0), ("South", 3, 1, 2.0, 0.25, 1.0),
        ("North", 4, 1, 6.0, 0.75, 0.0), ("South", 4, 1, 2.0, 0.25, 1.0),
    ]


def test_vaccination_rollout(spark):
    people = lambda place, n, count, **more: (place, n, {"people_vaccinated": count, "population": 100.0, **more})
    rows = [
        people("A", 0, 0.0), people("A", 1, 1.0), people("A", 11, 10.0), people("A", 21, 45.0), people("A", 30, 30.0),
        people("B", 5, 40.0), people("B", 5, 40.0), people("C", 0, NAN), ("D", 0, {"people_vaccinated": 5.0}),
        people("E", 2, 9.0, iso_code="ZZZ"),
    ]
    countries = spark.createDataFrame([country("AAA", "high")], COUNTRIES_SCHEMA)
    got = vaccination_rollout(panel(spark, rows), countries).orderBy("income_group", "milestone_pct").collect()
    assert [tuple(r) for r in got] == [
        ("high", 10, 2, 2, 5.0), ("high", 40, 2, 2, 10.0), ("high", 70, 2, 0, None),
        ("unknown", 10, 1, 0, None), ("unknown", 40, 1, 0, None), ("unknown", 70, 1, 0, None),
    ]


def test_suspect_counts(spark):
    counts = [10.0, 12.0, 11.0, NAN, 500.0, 9.0, 10.0, 12.0, 13.0, 12.0]
    rows = [("A", 2 * n, {"new_cases": c}) for n, c in enumerate(counts)]
    rows += [("B", n, {"new_cases": 900.0 * (n == 2)}) for n in range(7)]  # six neighbours: not judged
    (got,) = suspect_counts(panel(spark, rows)).collect()
    assert tuple(got) == ("A", day(8), "new_cases", 500.0, 11.5, 1.0)


def test_alias_conflicts(spark):
    places = [(1, "AAA", "Elm", "city", None, 1.0, ["Oak "], None), (2, "AAA", "oak", "city", None, 1.0, None, None), (3, "AAA", "Fir", "city", None, 1.0, [], None)]
    names = [(1, 2, "ELM", "s", T0), (2, 2, " elm", "s", T0), (3, 9, "Fir", "s", T0), (4, 3, None, "s", T0)]
    table = panel(spark, [("Elm", 0, {}), ("OAK", 0, {}), ("Fir", 0, {})])
    got = alias_conflicts(table, spark.createDataFrame(places, PLACES_SCHEMA), spark.createDataFrame(names, PLACE_NAMES_SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Elm", 1, "Elm", "location", 0), ("Elm", 2, "oak", "report", 2), ("OAK", 1, "Elm", "alias", 0), ("OAK", 2, "oak", "location", 0),
    ]


def test_outbreak_waves(spark):
    # day 3 is a Monday; 1,000 people, so half a case a week is enough
    week = lambda place, w, cases, **more: (place, 3 + 7 * w + w % 7, {"new_cases": cases, "new_deaths": 1.0, "population": 1000.0, **more})
    rows = [week("A", w, c) for w, c in enumerate([0.4, 0.5, 3.0, 3.0, 0.0, 2.0])] + [week("A", 8, 1.0), week("A", 9, 7.0, population=0.0)]
    rows += [week("B", 0, 9.0, population=0.0), week("C", 0, 0.1)]
    got = outbreak_waves(panel(spark, rows, missing=0.0)).orderBy("start_date").collect()
    monday = lambda w: day(3 + 7 * w)
    assert [tuple(r) for r in got] == [
        ("A", monday(1), monday(4) - dt.timedelta(1), 3, 6.5, 3.0, monday(2), 300.0),
        ("A", monday(5), monday(6) - dt.timedelta(1), 1, 2.0, 1.0, monday(5), 200.0),
        ("A", monday(8), monday(10) - dt.timedelta(1), 2, 8.0, 2.0, monday(9), 700.0),
    ]


def test_reproduction_estimate(spark):
    rows = [("A", n, {"new_cases": 2.0**n}) for n in range(13) if n != 11]
    rows += [("A", 20, {"new_cases": -9999.0}), ("A", 23, {"new_cases": 5.0, "reproduction_rate": 1.5}), ("A", 40, {"new_cases": 1.0})]
    got = {(r.date - DAY).days: r for r in reproduction_estimate(panel(spark, rows, missing=0.0)).collect()}
    assert len(got) == len(rows)
    assert (got[10].cases_7d, got[10].earlier_cases_7d, got[10].estimated_rate) == (2032.0, 127.0, 16.0)
    assert got[12].cases_7d == sum(2.0**n for n in (6, 7, 8, 9, 10, 12))
    assert [got[n].estimated_rate for n in (0, 9, 20, 23, 40)] == [None] * 5
    assert (got[23].delivered_rate, got[23].reproduction_rate, got[10].reproduction_rate) == (1.5, 1.5, 16.0)


def test_every_location_is_nearest_to_its_own_group(spark):
    table = q.risk_groups_job(spark, data_dir("sf0.01")).toPandas()
    points = table[list(RISK_FACTORS)].to_numpy()
    points = points / points.std(axis=0)
    ids = sorted(set(table.group_id))
    centres = np.array([points[table.group_id == g].mean(axis=0) for g in ids])
    away = np.linalg.norm(points[:, None] - centres, axis=2)
    own = away[np.arange(len(points)), np.searchsorted(ids, table.group_id)]
    assert len(ids) == 5 and (own <= away.min(axis=1) + 1e-9).all()
    for g in ids:
        members = table[table.group_id == g]
        assert members.group_excess_mortality.to_numpy() == pytest.approx(members.excess_mortality.mean(), nan_ok=True)


def test_few_distinct_locations_make_a_group_each(spark):
    place = lambda name, x, n=0, **more: (name, n, {**{f: 2.0 for f in RISK_FACTORS}, "female_smokers": x, **more})
    excess = lambda y: {"excess_mortality_cumulative_per_million": y}
    rows = [place("A", 1.0, **excess(4.0)), place("A", 1.0, n=1, **excess(NAN)), place("B", 1.0, **excess(8.0)), place("C", 1.001), place("D", 900.0)]
    rows += [place("E", 0.0), place("F", NAN)]  # a factor is unknown
    traits = location_traits(panel(spark, rows + rows))
    got = {r.location: r for r in risk_groups(traits).collect()}
    assert sorted(got) == ["A", "B", "C", "D"]
    assert got["A"].group_id == got["B"].group_id and len({r.group_id for r in got.values()}) == 3
    assert [(got[x].excess_mortality, got[x].group_excess_mortality) for x in "ABD"] == [(4.0, 6.0), (8.0, 6.0), (None, None)]
    assert risk_groups(traits.where("location = 'D'")).count() == 1
    assert risk_groups(traits.where("false")).count() == 0
