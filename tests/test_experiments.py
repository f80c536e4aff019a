"""Whole experiments on the given panel: least squares against NumPy, errors against the predictions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from panelkit import queries
from panelkit.operators.sampling import with_split
from panelkit.plans import experiments as E
from panelkit.plans import models as M
from panelkit.schema import PANEL_SCHEMA

SMALL = data_dir("sf0.001")


def errors(label: pd.Series, prediction: np.ndarray) -> dict[str, float]:
    off = label - prediction
    return {
        "rmse": np.sqrt((off**2).mean()),
        "mse": (off**2).mean(),
        "mae": off.abs().mean(),
        "r2": 1 - (off**2).sum() / ((label - label.mean()) ** 2).sum(),
    }


def test_vaccinations_linear_matches_numpy(spark):
    rows = with_split(queries.keyed_panel(spark, SMALL), 0.75, 42).where("date BETWEEN '2020-01-05' AND '2024-01-05'").toPandas()
    day = pd.to_datetime(rows["date"])
    measures = ["total_cases", "new_cases_smoothed", "total_deaths", "people_vaccinated", "total_boosters"]
    measures += ["new_vaccinations_smoothed", "people_fully_vaccinated", "population", "new_vaccinations"]
    x = np.column_stack([day.dt.year, day.dt.month, day.dt.day, rows[measures]]).astype(float)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / (x.std(axis=0) + 1e-300)])
    label, train = rows["total_vaccinations"], (rows["split"] == "train").to_numpy()
    fit = np.linalg.lstsq(x[train], label[train], rcond=None)[0]
    want = {"train": errors(label[train], x[train] @ fit), "test": errors(label[~train], x[~train] @ fit)}
    got = queries.vaccinations_linear_job(spark, SMALL).collect()
    assert len(got) == 8
    for row in got:
        assert row.value == pytest.approx(want[row.split][row.metric], rel=1e-6), row


def test_a_leaked_label_is_found_exactly(spark):
    got = {(r.split, r.metric): r.value for r in queries.same_day_cases_linear(spark, SMALL).collect()}
    assert got["test", "r2"] == pytest.approx(1) and got["test", "rmse"] < 1e-6


@pytest.mark.parametrize(
    "label, experiment",
    [
        ("total_deaths", E.deaths_linear),
        ("total_deaths", E.deaths_ridge),
        ("total_deaths", E.deaths_tree),
        ("new_cases", lambda keyed: E.next_day_cases(keyed, M.linear(), "linear")),
        ("new_cases", lambda keyed: E.next_day_cases(keyed, M.tree(), "tree")),
        ("new_cases", E.smoothed_cases_forest),
        ("new_cases", E.same_day_cases_forest),
        ("new_cases", E.same_day_cases_tree),
    ],
)
def test_errors_follow_from_the_predictions(spark, label, experiment):
    done = experiment(queries.keyed_panel(spark, SMALL))
    scored = done.scored.select("split", label, "prediction").toPandas()
    metrics = done.metrics.collect()
    assert {r.metric for r in metrics} == {"rmse", "r2"}
    for row in metrics:
        part = scored[scored["split"] == row.split]
        assert row.value == pytest.approx(errors(part[label], part["prediction"])[row.metric], rel=1e-6, abs=1e-6), row


def test_approximate_counts_and_quantiles(spark):
    panel = spark.read.parquet(f"{SMALL}/daily_panel.parquet")
    exact = panel.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(F.count_distinct("location").alias("n"))
    want = {(r.year, r.month): r.n for r in exact.collect()}
    got = {(r.year, r.month): r.approx_locations for r in queries.approx_distinct_places(spark, SMALL).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] + 1 for k in want)
    clean = queries.clean_panel(spark, SMALL).select("continent", "new_cases_per_million").toPandas()
    for row in queries.approx_measure_quantiles(spark, SMALL).collect():
        values = clean.loc[clean["continent"] == row.continent, "new_cases_per_million"]
        assert row.n_rows == len(values)
        for share, value in ((0.5, row.p50), (0.9, row.p90)):
            slack = len(values) / 10000 + 1
            assert (values < value).sum() - slack <= share * len(values) <= (values <= value).sum() + slack


# ---- features, label and split of every experiment, stated here a second time

MEASURES = [f.name for f in PANEL_SCHEMA if f.dataType.typeName() == "double"]
DOSES = ["year", "month", "day", "total_cases", "new_cases_smoothed", "total_deaths", "people_vaccinated", "total_boosters"]
DOSES += ["new_vaccinations_smoothed", "people_fully_vaccinated", "population", "new_vaccinations"]
AVERAGES = [f"{c}_3day_avg" for c in ("total_cases", "new_cases", "total_deaths", "new_deaths")]
BEFORE = [*(f"{c}_prev_day" for c in MEASURES), "days_since_start"]


@pytest.fixture(scope="module")
def keyed(spark):
    return queries.keyed_panel(spark, SMALL).cache()


@pytest.fixture(scope="module")
def deaths_frame(spark, keyed):
    """Rows, split and selected features of the deaths models, from the queries that state them."""
    chosen = [r.feature for r in queries.select_correlated(spark, SMALL).orderBy("position").collect()]
    split = queries.train_test_split(spark, SMALL).select("location", "date", "split")
    return keyed.join(split, ["location", "date"]).orderBy("location", "date").toPandas(), chosen


@pytest.mark.parametrize(
    "make, label, features, fraction",
    [
        (lambda k: E.vaccinations(k, M.tree(), "tree"), "total_vaccinations", DOSES, 0.75),
        (lambda k: E.vaccinations(k, M.forest(20, 5), "forest"), "total_vaccinations", DOSES, 0.75),
        (E.smoothed_cases_forest, "new_cases", AVERAGES, 0.7),
        (E.same_day_cases_tree, "new_cases", [*MEASURES, "new_cases_copy"], 0.7),
        (E.same_day_cases_forest, "new_cases", [c for c in MEASURES if c != "new_cases"], 0.8),
        (lambda k: E.next_day_cases(k, M.linear(), "linear"), "new_cases", BEFORE, 0.8),
        (lambda k: E.next_day_cases(k, M.tree(), "tree"), "new_cases", [*BEFORE, "location_encoded"], 0.8),
    ],
)
def test_features_label_and_split(spark, keyed, make, label, features, fraction):
    done = make(keyed)
    assert (done.fitted.label, list(done.fitted.features)) == (label, features)
    rows = done.frame.select("location", "date", "split")
    want = with_split(rows.drop("split"), fraction, 42).select("location", "date", "split")
    assert rows.exceptAll(want).count() == 0


def test_deaths_forest_uses_the_selected_features(spark, keyed, deaths_frame):
    rows, chosen = deaths_frame
    done = E.deaths_forest(keyed)
    assert (done.fitted.label, list(done.fitted.features)) == ("total_deaths", chosen)
    got = {(r.location, r.date): r.split for r in done.frame.select("location", "date", "split").collect()}
    assert got == {(p, d): s for p, d, s in zip(rows["location"], rows["date"], rows["split"])}


def test_coefficients_and_scores_match_numpy(spark, deaths_frame):
    rows, chosen = deaths_frame
    train = (rows["split"] == "train").to_numpy()
    x = rows[chosen].to_numpy()
    centre, width = x[train].mean(axis=0), x[train].std(axis=0)
    scaled = np.column_stack([np.ones(len(x)), (x - centre) / width])
    fit = np.linalg.lstsq(scaled[train], rows["total_deaths"][train], rcond=None)[0]
    scored = queries.score_panel(spark, SMALL).orderBy("location", "date").toPandas()
    assert (scored["split"] == rows["split"]).all() and (scored["label"] == rows["total_deaths"]).all()
    assert np.allclose(scored["prediction"], scaled @ fit, rtol=1e-6, atol=1e-6 * rows["total_deaths"].max())
    terms = {r.term: r.value for r in queries.linear_coefficients(spark, SMALL).collect()}
    assert set(terms) == {*chosen, "intercept"}
    assert np.allclose(x @ [terms[c] for c in chosen] + terms["intercept"], scaled @ fit, rtol=1e-6, atol=1e-6 * rows["total_deaths"].max())


def test_prediction_sample(spark, keyed):
    scored = E.vaccinations(keyed, M.linear(), "linear").scored.where("split = 'test' AND total_vaccinations <> 0")
    sampled = queries.sample_rows(spark, SMALL).select("location", "date")
    want = scored.join(sampled, ["location", "date"]).orderBy("location", "date").limit(15).collect()
    got = queries.prediction_sample(spark, SMALL).orderBy("location", "date").collect()
    assert len(got) == 15
    for r, w in zip(got, want):
        assert (r.location, r.date, r.total_vaccinations) == (w.location, w.date, f"{w.total_vaccinations:,.2f}")
        assert float(r.prediction.replace(",", "")) == pytest.approx(w.prediction, abs=0.01)


def test_boosted_rounds(spark, keyed):
    frame = with_split(keyed.withColumn("new_cases_copy", F.col("new_cases")), 0.7, 42)
    short = M.fit(frame.where("split = 'train'"), [*MEASURES, "new_cases_copy"], "new_cases", M.boosted(5))
    test = short.score(frame.where("split = 'test'")).select("new_cases", "prediction").toPandas()
    got = {r.max_iter: r for r in queries.same_day_cases_boosted(spark, SMALL).collect()}
    assert got[5].r2 == pytest.approx(errors(test["new_cases"], test["prediction"])["r2"], rel=1e-6)
    assert [n for n, r in got.items() if r.is_best] == [max(got, key=lambda n: (got[n].r2, -n))]


@pytest.mark.parametrize("job, parts", [(queries.deaths_models_job, 4), (queries.new_cases_models_job, 7)])
def test_comparison_jobs_hold_the_errors_of_every_model(spark, job, parts):
    alone = {
        "linear": queries.deaths_linear, "tree": queries.deaths_tree, "ridge": queries.deaths_ridge,
        "next_day_cases_linear": queries.next_day_cases_linear, "same_day_cases_tree": queries.same_day_cases_tree,
    }
    table = {}
    for name, split, metric, value in job(spark, SMALL).collect():
        table.setdefault(name, {})[split, metric] = value
    assert len(table) == parts
    for name in alone.keys() & table.keys():
        want = {(r.split, r.metric): r.value for r in alone[name](spark, SMALL).collect()}
        assert table[name] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_leaves_are_read_from_the_persisted_features(spark, monkeypatch):
    cached = []
    leaves = M.tree_leaves

    def noted(fitted, train):
        plan = train._jdf.queryExecution().optimizedPlan().toString()
        cached.append(plan[: plan.index("InMemoryRelation")].count("Join"))
        return leaves(fitted, train)

    monkeypatch.setattr(M, "tree_leaves", noted)
    monkeypatch.setattr(E, "DEATHS_MODELS", [(name, M.tree if name == "forest" else make) for name, make in E.DEATHS_MODELS])
    monkeypatch.setattr(M, "feature_importances", lambda fitted: spark.range(1))
    queries.deaths_models_job(spark, SMALL)
    assert cached == [0]
