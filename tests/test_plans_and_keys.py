"""Plan shape, key-hash splits and place-name matching."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import unicodedata

from pyspark.sql import functions as F

from conftest import data_dir
from panelkit import queries as q
from panelkit.functions.names import normal_name
from panelkit.operators.places import resolve_place_names
from panelkit.operators.sampling import sample_rows, with_split
from panelkit.schema import PANEL_COLUMNS, PANEL_SCHEMA, PLACES_SCHEMA
from panelkit.sources.tables import read_panel

SMALL = data_dir("sf0.001")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(text: str, name: str) -> int:
    """Number of plan nodes called ``name`` (detail headers such as '(4) Exchange')."""
    return sum(1 for line in text.splitlines() if line.startswith("(") and line.split(") ", 1)[-1].startswith(name))


def test_reports_scan_once_without_python(spark):
    for query in (q.testing_vaccination_status, q.mortality_hospital_monthly, q.null_counts, q.daily_hospital_load):
        text = plan_text(query(spark, SMALL))
        assert nodes(text, "Scan parquet") == 1, query.__name__
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_report_reads_only_its_columns_and_pushes_dates(spark):
    text = plan_text(q.daily_hospital_load(spark, SMALL))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert schema_line.split("struct<", 1)[1].count(":") == 3  # date, icu_patients, hosp_patients
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "2020-05-28" in pushed and "2021-08-28" in pushed


def test_keyed_windows_share_one_shuffle(spark):
    text = plan_text(q.lag_features(spark, SMALL))
    # One exchange for the DISTINCT (after a map-side partial aggregate, so
    # copies collapse before shuffling) and one by location shared by both windows.
    assert nodes(text, "Exchange") == 2
    order = [line.split(") ", 1)[-1] for line in text.splitlines() if line.startswith("(")]
    assert order.index("HashAggregate") < order.index("Exchange")
    assert nodes(text, "Window") == 2


def test_split_does_not_depend_on_partitioning(spark):
    keyed = q.keyed_panel(spark, SMALL)
    one = with_split(keyed.coalesce(1), 0.7).select("location", "date", "split")
    many = with_split(keyed.repartition(7), 0.7).select("location", "date", "split")
    assert sorted(one.collect()) == sorted(many.collect())
    counts = {r.split: r["count"] for r in one.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == keyed.count()
    assert 0.6 < counts["train"] / keyed.count() < 0.8


def test_sample_is_salted_apart_from_the_split(spark):
    split = with_split(q.keyed_panel(spark, SMALL), 0.7)
    test_rows = split.where("split = 'test'").drop("u")
    sampled = sample_rows(test_rows, 0.1)
    assert sampled.count() > 0


def test_name_normal_form():
    decomposed = unicodedata.normalize("NFD", "Vármo County")
    assert normal_name(decomposed) == normal_name("  VÁRMO   county ") == "vármo county"


def test_name_resolution_matches_aliases_and_accents(spark):
    # Made-up places and names for the test.
    places = spark.createDataFrame(
        [
            (1, "AAA", "Vármo County", "region", "North", 10.0, ["Varmo Old"], None),
            (2, "BBB", "Stadel City", "city", "South", 20.0, None, None),
            (3, "BBB", "Stadel Town", "city", "South", 5.0, ["stadel city"], None),
        ],
        PLACES_SCHEMA,
    )
    names = ["Vármo County", unicodedata.normalize("NFD", "vármo county "), "VARMO OLD", "Stadel  City", "Nowhere"]
    rows = [tuple({"location": n, "iso_code": "X", "date": dt.date(2021, 1, 1)}.get(c) for c in PANEL_COLUMNS) for n in names]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    got = {r.location: (r.place_id, r.n_matches) for r in resolve_place_names(panel, places).collect()}
    assert got["Vármo County"] == (1, 1)
    assert got[unicodedata.normalize("NFD", "vármo county ")] == (1, 1)
    assert got["VARMO OLD"] == (1, 1)
    assert got["Stadel  City"] == (2, 2)
    assert got["Nowhere"] == (None, 0)


def test_busiest_location_reports_follow_the_row_counts(spark):
    raw = read_panel(spark, SMALL)
    top = raw.groupBy("location").count().orderBy(F.desc("count"), "location").first().location
    months = q.entity_testing_vaccination(spark, SMALL).count()
    want = raw.where(F.col("location") == top).select(F.year("date"), F.month("date")).distinct().count()
    assert months == want
