"""Groups of locations whose people are alike in health, found by k-means over the risk factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.plans.comparisons import known
from panelkit.schema import RISK_FACTORS

#: Centres that move less than this, in standard deviations, have settled.
SETTLED = 1e-7


def location_traits(raw: DataFrame) -> DataFrame:
    """Locations with all risk factors known (0 is unknown), and their latest cumulative excess mortality."""
    excess = known("excess_mortality_cumulative_per_million")
    return (
        raw.groupBy("location")
        .agg(
            *[F.max(F.when(F.col(f) != 0, known(f))).alias(f) for f in RISK_FACTORS],
            F.max(F.when(excess.isNotNull(), F.struct("date", excess.alias("value"))))["value"].alias("excess_mortality"),
        )
        .dropna(subset=list(RISK_FACTORS))
    )


def _nearest(axes: Sequence[Column], centres: Sequence[Sequence[float]]) -> Column:
    """The squared distance to the nearest centre, and that centre's number."""
    square = lambda c: sum(((x - v) * (x - v) for x, v in zip(axes, c)), F.lit(0.0))
    return F.array_min(F.array(*[F.struct(square(c).alias("distance"), F.lit(i).alias("group")) for i, c in enumerate(centres)]))


def settled_centres(points: DataFrame, axes: Sequence[Column], groups: int, seed: int = 42) -> list[list[float]]:
    """Centres that are the means of the points nearest to them: ``groups``, or one per distinct point if those are fewer.

    MLlib's k-means may leave groups without points; each of these starts again at the point furthest
    from its centre. ``points`` must hold a row, and is read once for every step.
    """
    vectors = points.select(array_to_vector(F.array(*axes)).alias("features"))
    centres = [list(map(float, c)) for c in KMeans(k=max(2, groups), seed=seed).fit(vectors).clusterCenters()][:groups]
    while True:
        near = _nearest(axes, centres)
        place = F.array(*axes)
        found = (
            points.groupBy(near["group"].alias("group"))
            .agg(F.array(*[F.avg(x) for x in axes]).alias("mean"), F.max(F.struct(near["distance"].alias("distance"), place.alias("point"))).alias("far"))
            .collect()  # a row for each group
        )
        means = [r["mean"] for r in sorted(found, key=lambda r: r["group"])]
        furthest = max(r["far"] for r in found)
        if len(means) < groups and furthest["distance"] > SETTLED**2:
            centres = [*means, furthest["point"]]
        elif len(means) == len(centres) and all(abs(a - b) <= SETTLED for m, c in zip(means, centres) for a, b in zip(m, c)):
            return means
        else:
            centres = means


def risk_groups(traits: DataFrame, groups: int = 5) -> DataFrame:
    """Each location's group and the group's mean excess mortality.

    Factors count in units of their standard deviation; one that is the same everywhere doesn't count.
    ``traits``, from ``location_traits``, is read many times and should be a stored table.
    """
    spread = traits.agg(
        F.count(F.lit(1)).alias("n"), *[F.when(F.min(f) < F.max(f), F.stddev_pop(f)).alias(f) for f in RISK_FACTORS]
    ).first()
    axes = [F.col(f) / spread[f] for f in RISK_FACTORS if spread[f]] or [F.lit(0.0)]
    centres = settled_centres(traits, axes, groups) if spread["n"] else [[0.0] * len(axes)]
    grouped = traits.withColumn("group_id", _nearest(axes, centres)["group"])
    means = grouped.groupBy("group_id").agg(F.avg("excess_mortality").alias("group_excess_mortality"))
    return grouped.join(F.broadcast(means), "group_id").select(  # a row for each group
        "location", "group_id", *RISK_FACTORS, "excess_mortality", "group_excess_mortality"
    )
