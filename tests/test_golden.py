"""Hand-worked cases on a seven-row panel with a tie, a date gap, a zero
denominator, values on band edges and a row without continent.

The rows are made up for the test; columns not shown are NULL.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.operators import timeseries as TS
from panelkit.operators.cleaning import clean_panel
from panelkit.operators.features import category_encoding
from panelkit.operators.profile import null_counts
from panelkit.plans import reports as R
from panelkit.schema import PANEL_COLUMNS, PANEL_SCHEMA

SHOWN = (
    "continent",
    "location",
    "date",
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_cases_per_million",
    "positive_rate",
    "hosp_patients",
    "people_vaccinated",
    "population",
)
ROWS = [
    ("North", "Alder", "2020-12-30", 0.0, 0.0, None, 0.0, None, None, None, 1000.0),
    ("North", "Alder", "2020-12-31", 10.0, 10.0, 1.0, 10000.0, 0.125, 4.0, None, 1000.0),
    ("North", "Alder", "2021-01-05", 40.0, 30.0, 2.0, 30000.0, 0.05, 6.0, 100.0, 1000.0),
    ("North", "Alder", "2021-01-06", 60.0, 20.0, None, 20000.0, 0.05, None, 250.0, 1000.0),
    ("South", "Birch", "2020-12-31", 20.0, 20.0, 4.0, 10000.0, 0.1, 3.0, None, 2000.0),
    ("South", "Birch", "2021-01-05", 20.0, None, 5.0, None, None, 2.0, 800.0, 2000.0),
    (None, "World", "2020-12-31", 30.0, 30.0, 5.0, 7500.0, None, 7.0, None, 4000.0),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for r in ROWS:
        shown = dict(zip(SHOWN, r))
        shown["date"] = dt.date.fromisoformat(shown["date"])
        rows.append(tuple(shown.get(c) for c in PANEL_COLUMNS))
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_null_counts_raw(raw):
    got = {r.column_name: r.n_null for r in null_counts(raw).collect()}
    assert got["continent"] == 1 and got["new_cases"] == 1 and got["total_deaths"] == 2
    assert got["new_cases_per_million"] == 1 and got["positive_rate"] == 3
    assert got["hosp_patients"] == 2 and got["people_vaccinated"] == 4
    assert got["location"] == 0 and got["date"] == 0 and got["population"] == 0


def test_yearly_peak_keeps_ties(raw):
    got = by(R.yearly_peak(raw), "location", "year")
    assert set(got) == {("Alder", 2020), ("Birch", 2020), ("Alder", 2021)}
    a20, b20, a21 = got[("Alder", 2020)], got[("Birch", 2020)], got[("Alder", 2021)]
    assert a20.max_new_cases_per_million == b20.max_new_cases_per_million == 10000.0
    assert a20.total_population_in_millions == 2.0 and b20.total_population_in_millions == 2.0
    assert a20.max_new_cases_percentage == pytest.approx(500000.0)
    assert a21.max_new_cases_per_million == 30000.0 and a21.max_new_cases_percentage == pytest.approx(1500000.0)
    assert {r.rank for r in got.values()} == {1}


def test_yearly_peak_general_rank_agrees(raw):
    fast = sorted(tuple(r) for r in R.yearly_peak(raw).collect())
    windowed = sorted(tuple(r) for r in R.yearly_peak(raw, k=2).where("rank = 1").collect())
    assert fast == windowed


def test_deaths_by_group_year(raw):
    got = {(r.continent, r.year): r.total_deaths for r in R.deaths_by_group_year(raw).collect()}
    assert got == {("North", 2020): 1.0, ("North", 2021): 2.0, ("South", 2020): 4.0, ("South", 2021): 5.0}


def test_monthly_fatality_rate_clean_and_raw(raw):
    got = {(r.location, r.year, r.month): r.avg_cfr for r in R.monthly_fatality_rate(clean_panel(raw)).collect()}
    assert got[("Alder", 2020, 12)] == pytest.approx(0.1)
    assert got[("Alder", 2021, 1)] == pytest.approx(0.025)
    assert got[("Birch", 2020, 12)] == pytest.approx(0.2)
    assert got[("Birch", 2021, 1)] == pytest.approx(0.25)
    assert got[("World", 2020, 12)] == pytest.approx(1 / 6)
    on_raw = {(r.location, r.year, r.month): r.avg_cfr for r in R.monthly_fatality_rate(raw).collect()}
    assert on_raw[("Alder", 2021, 1)] == pytest.approx(0.05)
    assert not any(k[0] == "World" for k in on_raw)


def test_positivity_bands(raw):
    got = by(R.testing_vaccination_status(clean_panel(raw)), "continent", "year", "month")
    north20, north21 = got[("North", 2020, 12)], got[("North", 2021, 1)]
    assert north20.avg_positive_rate == pytest.approx(0.0625) and north20.test_positivity_status == "Medium Positivity"
    assert north21.avg_positive_rate == pytest.approx(0.05) and north21.test_positivity_status == "Medium Positivity"
    assert got[("South", 2020, 12)].test_positivity_status == "High Positivity"
    assert got[("South", 2021, 1)].test_positivity_status == "Low Positivity"
    assert got[("OWID", 2020, 12)].test_positivity_status == "Low Positivity"
    on_raw = by(R.testing_vaccination_status(raw), "continent", "year", "month")
    south = on_raw[("South", 2021, 1)]
    assert south.avg_positive_rate is None and south.test_positivity_status == "High Positivity"


def test_daily_hospital_load_all_dates(raw):
    periods = (("2020-01-01", "2021-12-31"),)
    got = {r.date.isoformat(): r.hosp_patients for r in R.daily_hospital_load(clean_panel(raw), periods).collect()}
    assert got == {"2020-12-30": 0.0, "2020-12-31": 14.0, "2021-01-05": 8.0, "2021-01-06": 0.0}


def test_vaccination_coverage(raw):
    got = by(R.vaccination_coverage(clean_panel(raw), ["Alder", "Birch"], "2020-01-01", "2021-12-31"), "location")
    alder, birch = got[("Alder",)], got[("Birch",)]
    assert alder.total_new_cases == 60.0 and alder.max_people_vaccinated == 250.0
    assert alder.vaccinated_pct == pytest.approx(25.0) and alder.unvaccinated_pct == pytest.approx(75.0)
    assert birch.total_new_cases == 20.0 and birch.max_people_vaccinated == 800.0
    assert birch.vaccinated_pct == pytest.approx(40.0) and birch.unvaccinated_pct == pytest.approx(60.0)


def test_lag_crosses_the_gap(raw):
    lagged = TS.lag_features(clean_panel(raw), ["new_cases"]).where(F.col("location") == "Alder").orderBy("date")
    assert [r.new_cases_prev_day for r in lagged.collect()] == [None, 0.0, 10.0, 30.0]
    assert lagged.dropna().count() + 0 == 3


def test_moving_average(raw):
    ma = TS.moving_average(clean_panel(raw), ["new_cases"]).where(F.col("location") == "Alder").orderBy("date")
    assert [r.new_cases_3day_avg for r in ma.collect()] == pytest.approx([0.0, 5.0, 40 / 3, 20.0])


def test_days_since_start(raw):
    got = TS.days_since_start(raw).where(F.col("location") == "Alder").orderBy("date")
    assert [r.days_since_start for r in got.collect()] == [0, 1, 6, 7]


def test_category_encoding(raw):
    got = by(category_encoding(raw), "location")
    assert got[("Alder",)].location_index == 0.0 and got[("Alder",)].one_hot_slot == 0
    assert got[("Birch",)].location_index == 1.0 and got[("Birch",)].one_hot_slot == 1
    assert got[("World",)].location_index == 2.0 and got[("World",)].one_hot_slot is None


def test_cleaning_is_idempotent(raw):
    once = clean_panel(raw)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, clean_panel(once).collect()))
