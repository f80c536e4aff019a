"""Weekly case forecasts, tried on the past: at every origin a model sees earlier weeks only."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4
FEATURES = tuple(f"y_{k}" for k in range(1, WEEKS + 1))
QUARTERS = tuple(f"{year}-{month:02d}-01" for year in range(2021, 2025) for month in (1, 4, 7, 10))


def weekly_samples(keyed: DataFrame) -> DataFrame:
    """(location, monday, y, y_1 .. y_4): each location's weekly new cases with those of the four weeks before.

    Weeks run Monday to Sunday. Weeks without a report between a location's first and last count 0.
    """
    weekly = keyed.groupBy("location", F.trunc("date", "week").alias("_week")).agg(F.sum("new_cases").alias("_y"))
    series = Window.partitionBy("location")
    following = F.date_sub(F.lead("_week").over(series.orderBy("_week")), 7)
    filled = weekly.withColumn("_until", F.coalesce(following, F.col("_week"))).select(
        "location", "_week", "_y", F.explode(F.sequence("_week", "_until", F.expr("interval 7 days"))).alias("monday")
    )
    y = F.when(F.col("monday") == F.col("_week"), F.col("_y")).otherwise(0.0)
    order = series.orderBy("monday")
    return (
        filled.select("location", "monday", y.alias("y"))
        .select("*", *[F.lag("y", k).over(order).alias(f) for k, f in enumerate(FEATURES, 1)])
        .where(F.col(FEATURES[-1]).isNotNull())
    )


def _moments(samples: DataFrame) -> tuple[np.ndarray, list, np.ndarray]:
    """Weeks in order, their sample counts, and each week's sums of products of (1, features, y) around overall means."""
    columns = [*FEATURES, "y"]
    means = samples.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in columns]).first()
    terms = [F.lit(1.0), *[F.col(c) - F.lit(m) for c, m in zip(columns, means)]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    rows = samples.groupBy("monday").agg(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).orderBy("monday").collect()
    sums = np.zeros((len(rows), len(terms), len(terms)))
    for week, row in enumerate(rows):
        for (i, j), value in zip(pairs, row[1:]):
            sums[week, i, j] = sums[week, j, i] = value
    return np.array(means), [r["monday"] for r in rows], sums


def backtest(samples: DataFrame, origins: Sequence[str] = QUARTERS) -> DataFrame:
    """Errors of two forecasts per origin, the first day of a quarter, over the weeks that begin in it.

    'linear' is least squares over all locations, fitted on weeks that end before the origin; 'naive'
    repeats the week before. The fits come from one aggregate of sums per week: the driver adds them up
    to each origin and solves a system of five equations, whatever the number of samples. Origins
    without training or test samples have no row.
    """
    spark = samples.sparkSession
    means, mondays, sums = _moments(samples)
    fits = []
    for origin in origins:
        day = np.datetime64(origin)
        before = [i for i, monday in enumerate(mondays) if np.datetime64(monday) + 6 < day]
        if before:
            total = sums[before].sum(axis=0)
            scale = np.sqrt(np.where(np.diag(total) > 0, np.diag(total), 1.0))
            scaled = total / np.outer(scale, scale)
            solved = np.linalg.lstsq(scaled[:-1, :-1], scaled[:-1, -1], rcond=None)[0] * scale[-1] / scale[:-1]
            intercept = solved[0] + means[-1] - solved[1:] @ means[:-1]
            fits.append((origin, int(round(total[0, 0])), float(intercept), solved[1:].tolist()))
    models = spark.createDataFrame(fits, "origin string, n_train long, intercept double, slopes array<double>")
    models = models.withColumn("origin", F.col("origin").cast("date"))
    linear = F.col("intercept")
    for k, f in enumerate(FEATURES):
        linear = linear + F.col("slopes")[k] * F.col(f)
    predictions = F.array(
        F.struct(F.lit("linear").alias("model"), (linear - F.col("y")).alias("error")),
        F.struct(F.lit("naive").alias("model"), (F.col(FEATURES[0]) - F.col("y")).alias("error")),
    )
    return (
        samples.withColumn("origin", F.trunc("monday", "quarter"))
        .join(F.broadcast(models), "origin")  # a row per origin
        .select("origin", "n_train", F.explode(predictions).alias("p"))
        .groupBy("origin", "p.model", "n_train")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sqrt(F.avg(F.col("p.error") * F.col("p.error"))).alias("rmse"),
            F.avg(F.abs("p.error")).alias("mae"),
        )
        .select("origin", "model", "n_train", "n_test", "rmse", "mae")
    )
