"""End-to-end regression experiments on the keyed panel.

Each experiment builds its feature frame with DataFrame operators, splits it
with the repeatable key-hash split, fits an MLlib pipeline on the training
rows and reports error measures per split from one aggregate. The feature
frame is persisted until the model is fitted and its errors are measured.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.expressions import format_measure
from panelkit.operators.features import correlation_frame, select_correlated
from panelkit.operators.sampling import sample_rows, with_split
from panelkit.operators.timeseries import days_since_start, double_columns, lag_features, moving_average
from panelkit.plans import models as M

TRAIN_TEST = ("train", "test")


@dataclass
class Experiment:
    """A fitted experiment: its model, scored rows and metric rows."""

    name: str
    fitted: M.FittedModel
    frame: DataFrame
    scored: DataFrame
    metrics: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.frame.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.where(F.col("split") == "test")


def run(
    name: str,
    frame: DataFrame,
    features: Sequence[str],
    label: str,
    estimator,
    metrics: Sequence[str] = ("rmse", "r2"),
    splits: Sequence[str] = TRAIN_TEST,
    keep_cached: bool = False,
    group: str | None = None,
    sizes: DataFrame | None = None,
) -> Experiment:
    """Fit ``estimator`` on the frame's training rows and score every row."""
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = M.fit(frame.where(F.col("split") == "train"), features, label, estimator, group, sizes)
        scored = fitted.score(frame)
        lazy = M.metrics_long(scored, label, metrics, splits)
        errors = frame.sparkSession.createDataFrame(lazy.collect(), lazy.schema)  # a few rows, while the features are cached
    finally:
        if not keep_cached:
            frame.unpersist()
    return Experiment(name, fitted, frame, scored, errors)


# ------------------------------------------------------------ feature frames


def deaths_features(frame: DataFrame, label: str = "total_deaths", threshold: float = 0.4) -> list[str]:
    """Names of the correlation-selected features, in candidate order.

    The list is as long as the candidate list (a few dozen names), so it is
    the only thing that comes back to the driver before fitting.
    """
    chosen = select_correlated(frame, label, threshold).orderBy("position").select("feature").collect()
    return [r.feature for r in chosen]


def lagged_frame(keyed: DataFrame, fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """Previous-row values of every double column and the day count.

    Each location's first row (no previous row) is dropped; days_since_start
    is counted on the remaining rows.
    """
    cols = double_columns(keyed)
    lagged = lag_features(keyed, cols)
    prev = [f"{c}_prev_day" for c in cols]
    lagged = lagged.dropna(subset=prev)
    lagged = days_since_start(lagged).withColumn("days_since_start", F.col("days_since_start").cast("double"))
    return with_split(lagged, fraction, seed), prev + ["days_since_start"]


def smoothed_frame(keyed: DataFrame, frame_rows=(-2, 0), fraction: float = 0.7, seed: int = 42):
    """Three-row moving averages of cases and deaths; the label is new_cases."""
    ma = moving_average(keyed, frame=frame_rows)
    feats = [c for c in ma.columns if c.endswith("_3day_avg")]
    return with_split(ma, fraction, seed), feats


def same_day_frame(keyed: DataFrame, label: str = "new_cases", leak: bool = True, fraction: float = 0.7, seed: int = 42):
    """Every same-day double column as a feature.

    With ``leak=True`` the label and a copy of it are features, as in the
    established experiment (it shows the leak as a perfect fit); otherwise the
    label is left out.
    """
    cols = double_columns(keyed)
    if leak:
        frame = keyed.withColumn(f"{label}_copy", F.col(label))
        feats = cols + [f"{label}_copy"]
    else:
        frame = keyed
        feats = [c for c in cols if c != label]
    return with_split(frame, fraction, seed), feats


VACCINATION_PERIOD = ("2020-01-05", "2024-01-05")
VACCINATION_COLUMNS = (
    "total_cases",
    "new_cases_smoothed",
    "total_deaths",
    "people_vaccinated",
    "total_boosters",
    "new_vaccinations_smoothed",
    "people_fully_vaccinated",
    "population",
    "new_vaccinations",
)


def vaccination_frame(keyed: DataFrame, fraction: float = 0.75, seed: int = 42):
    """Date parts and case, death and vaccination columns; label total_vaccinations."""
    rows = keyed.where(
        F.col("date").between(F.lit(VACCINATION_PERIOD[0]).cast("date"), F.lit(VACCINATION_PERIOD[1]).cast("date"))
    )
    rows = rows.withColumns(
        {
            "year": F.year("date").cast("double"),
            "month": F.month("date").cast("double"),
            "day": F.dayofmonth("date").cast("double"),
        }
    )
    return with_split(rows, fraction, seed), ["year", "month", "day", *VACCINATION_COLUMNS]


# -------------------------------------------------------------- experiments


def deaths_experiment(keyed: DataFrame, estimator, name: str, label: str = "total_deaths", threshold: float = 0.4) -> Experiment:
    frame = correlation_frame(keyed, 0.7, 42)
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feats = deaths_features(frame, label, threshold)
        return run(name, frame, feats, label, estimator)
    finally:
        frame.unpersist()


def deaths_linear(keyed: DataFrame) -> Experiment:
    return deaths_experiment(keyed, M.linear(), "deaths_linear")


def deaths_ridge(keyed: DataFrame) -> Experiment:
    return deaths_experiment(keyed, M.linear(0.1), "deaths_ridge")


def deaths_tree(keyed: DataFrame) -> Experiment:
    return deaths_experiment(keyed, M.tree(), "deaths_tree")


def deaths_forest(keyed: DataFrame) -> Experiment:
    return deaths_experiment(keyed, M.forest(50, 10), "deaths_forest")


DEATHS_MODELS = (("linear", lambda: M.linear()), ("tree", lambda: M.tree()), ("forest", lambda: M.forest(50, 10)), ("ridge", lambda: M.linear(0.1)))


def deaths_models(keyed: DataFrame, label: str = "total_deaths", threshold: float = 0.4) -> dict[str, Experiment]:
    """Linear, tree, forest and ridge models of deaths on one shared split.

    Their shared frame stays persisted; the caller releases it when done with the models' rows.
    """
    frame = correlation_frame(keyed, 0.7, 42).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        feats = deaths_features(frame, label, threshold)
        return {name: run(name, frame, feats, label, make(), keep_cached=True) for name, make in DEATHS_MODELS}
    except BaseException:
        frame.unpersist()
        raise


def next_day_cases(keyed: DataFrame, estimator, name: str) -> Experiment:
    """New cases from the previous row's values, the day count and the location.

    The location counts as a one-hot slot for each but the rarest. Neither least squares nor a tree
    needs a column per location for that (see ``models.fit``).
    """
    frame, feats = lagged_frame(keyed)
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = frame.groupBy("location").count()
        return run(name, frame, feats, "new_cases", estimator, keep_cached=True, group="location", sizes=sizes)
    finally:
        frame.unpersist()


def smoothed_cases_forest(keyed: DataFrame) -> Experiment:
    frame, feats = smoothed_frame(keyed)
    return run("smoothed_cases_forest", frame, feats, "new_cases", M.forest(20, 5), splits=("test",))


def same_day_cases_linear(keyed: DataFrame) -> Experiment:
    frame, feats = same_day_frame(keyed, leak=True, fraction=0.7)
    return run("same_day_cases_linear", frame, feats, "new_cases", M.linear())


def same_day_cases_tree(keyed: DataFrame) -> Experiment:
    frame, feats = same_day_frame(keyed, leak=True, fraction=0.7)
    return run("same_day_cases_tree", frame, feats, "new_cases", M.tree(max_bins=256))


def same_day_cases_forest(keyed: DataFrame) -> Experiment:
    frame, feats = same_day_frame(keyed, leak=False, fraction=0.8)
    return run("same_day_cases_forest", frame, feats, "new_cases", M.forest(20, 5), splits=("test",))


BOOSTING_ROUNDS = (5, 20, 50)


def same_day_cases_boosted(keyed: DataFrame, rounds: Sequence[int] = BOOSTING_ROUNDS) -> DataFrame:
    """Test r2 of gradient-boosted trees after each round count; best marked.

    The trees of a boosted model do not depend on the total round count (no
    subsampling), so the longest model is fitted once and every shorter one is
    read off its prefix with ``evaluateEachIteration``.
    """
    frame, feats = same_day_frame(keyed, leak=True, fraction=0.7)
    label = "new_cases"
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = M.fit(frame.where(F.col("split") == "train"), feats, label, M.boosted(max(rounds)))
        test = fitted.pipeline.stages[0].transform(frame.where(F.col("split") == "test"))
        errors = fitted.model.evaluateEachIteration(test, "squared")
        var = test.agg(F.var_pop(label)).first()[0]
    finally:
        frame.unpersist()
    r2 = [(n, (1.0 - errors[n - 1] / var) if var else None) for n in rounds]
    best = max((v for _, v in r2 if v is not None), default=None)
    best_n = min((n for n, v in r2 if v is not None and v == best), default=None)
    spark = keyed.sparkSession
    schema = T.StructType(
        [
            T.StructField("max_iter", T.IntegerType(), False),
            T.StructField("r2", T.DoubleType(), True),
            T.StructField("is_best", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame([(n, v, n == best_n) for n, v in r2], schema)


def vaccinations(keyed: DataFrame, estimator, name: str) -> Experiment:
    frame, feats = vaccination_frame(keyed)
    return run(name, frame, feats, "total_vaccinations", estimator, metrics=("rmse", "mse", "mae", "r2"))


def prediction_sample(exp: Experiment, fraction: float = 0.1, seed: int = 42, n: int = 15) -> DataFrame:
    """Test rows with a non-zero label, a repeatable 10% sample, the first n by key,
    label and prediction as text with thousands separators and 2 decimals."""
    label = exp.fitted.label
    test = exp.scored.where((F.col("split") == "test") & (F.col(label) != 0)).drop("u")
    sampled = sample_rows(test, fraction, seed)
    first = sampled.orderBy("location", "date").limit(n)
    return first.select(
        "location",
        "date",
        format_measure(label).alias(label),
        format_measure("prediction").alias("prediction"),
    )


def score_panel(exp: Experiment) -> DataFrame:
    """Every row of the experiment's frame with split, label and prediction."""
    label = exp.fitted.label
    return exp.scored.select("location", "date", "split", F.col(label).alias("label"), "prediction")
