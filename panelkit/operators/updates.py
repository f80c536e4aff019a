"""The correction feed: latest values, orphans, lateness, wide form and merge.

Messages may be delivered more than once (copies share an update_id and are
identical), may arrive late and out of order, and may name unknown places or
measures. Every operator here is order-independent: the winner of a key is the
maximum of (received_at, update_id), so redeliveries and arrival order never
change a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.expressions import utc_day
from panelkit.schema import CATEGORY_FILLS, DOUBLE_COLUMNS, FEED_INDICATORS, PANEL_COLUMNS

KEY = ("place_id", "date", "indicator")


def normalize_indicator(c="indicator"):
    """Indicator name without surrounding spaces, in lower case."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def known_indicators(updates: DataFrame, known: Sequence[str] = DOUBLE_COLUMNS) -> DataFrame:
    """Messages with a normalised indicator that names a panel measure."""
    norm = updates.withColumn("indicator", normalize_indicator())
    return norm.where(F.col("indicator").isin(list(known)))


def latest_values(updates: DataFrame, known: Sequence[str] = DOUBLE_COLUMNS) -> DataFrame:
    """Latest value of each (place_id, date, indicator).

    The winner is the message with the latest received_at, ties to the larger
    update_id; copies of one update_id count once in n_messages. One hash
    aggregate: copies are identical, so the struct maximum needs no prior
    de-duplication, and count(DISTINCT update_id) is planned as a two-level
    aggregate on the same key partitioning.
    """
    msgs = known_indicators(updates, known)
    agg = msgs.groupBy(*KEY).agg(
        F.max(F.struct("received_at", "update_id", "value")).alias("_w"),
        F.count_distinct("update_id").alias("n_messages"),
    )
    return agg.select(
        *KEY,
        F.col("_w.value").alias("value"),
        F.col("_w.received_at").alias("received_at"),
        F.col("_w.update_id").alias("update_id"),
        "n_messages",
    )


def value_history(updates: DataFrame, known: Sequence[str] = DOUBLE_COLUMNS) -> DataFrame:
    """Every version of each (place_id, date, indicator) with the time it was in force.

    ``valid_from`` is the arrival of a version's first message and belongs to it, ``valid_to`` that of
    the next version and doesn't; the last version has none and is current. Messages that repeat the
    value in force (NULL retracts and equals NULL) start no version. Of messages that arrive at the
    same moment the largest update_id counts. Copies collapse before the first shuffle.
    """
    moments = known_indicators(updates, known).groupBy(*KEY, "received_at").agg(
        F.max(F.struct("update_id", "value")).alias("_w")
    )
    values = moments.select(*KEY, F.col("received_at").alias("valid_from"), F.col("_w.value").alias("value"))
    order = Window.partitionBy(*KEY).orderBy("valid_from")
    repeats = F.lag("valid_from").over(order).isNotNull() & F.lag("value").over(order).eqNullSafe(F.col("value"))
    starts = values.withColumn("_repeats", repeats).where(~F.col("_repeats"))
    return starts.withColumn("valid_to", F.lead("valid_from").over(order)).select(
        *KEY, "valid_from", "valid_to", "value", F.col("valid_to").isNull().alias("is_current")
    )


def orphan_updates(updates: DataFrame, places: DataFrame) -> DataFrame:
    """One row per distinct update_id whose place_id has no row in places."""
    ids = places.select("place_id").distinct()
    return (
        updates.join(ids, "place_id", "left_anti")
        .dropDuplicates(["update_id"])
        .select("update_id", "place_id", "date", "indicator", "received_at")
    )


def lateness_report(updates: DataFrame, late_after_days: int = 30) -> DataFrame:
    """How late messages arrive, per source and normalised indicator.

    lateness_days counts whole days from the panel date to the UTC day of
    arrival. Copies are removed first (a shuffle on update_id, balanced
    whatever the skew of sources), then the few (source, indicator) groups are
    aggregated with map-side partial aggregation.
    """
    msgs = updates.dropDuplicates(["update_id"]).select(
        "source",
        normalize_indicator().alias("indicator"),
        F.datediff(utc_day("received_at"), F.col("date")).alias("lateness_days"),
    )
    return msgs.groupBy("source", "indicator").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lateness_days") > late_after_days).alias("n_late"),
        F.max("lateness_days").cast("int").alias("max_lateness_days"),
        F.avg("lateness_days").alias("mean_lateness_days"),
    )


def _pivot(latest: DataFrame, keys: Sequence[str], indicators: Sequence[str], with_flags: bool = False) -> DataFrame:
    aggs = []
    for c in indicators:
        aggs.append(F.max(F.when(F.col("indicator") == c, F.col("value"))).alias(c))
        if with_flags:
            aggs.append(F.max(F.when(F.col("indicator") == c, F.lit(True))).alias(f"_has_{c}"))
    return latest.groupBy(*keys).agg(*aggs)


def wide_feed(latest: DataFrame, places: DataFrame, indicators: Sequence[str] = FEED_INDICATORS) -> DataFrame:
    """One wide row per (place_id, date) of known places with the latest value
    of each feed indicator; NULL if none or retracted."""
    named = latest.join(places.select("place_id", "location"), "place_id")
    return _pivot(named, ["place_id", "location", "date"], indicators).select(
        "place_id", "location", "date", *indicators
    )


def feed_rows(
    latest: DataFrame, places: DataFrame, quarantine: DataFrame, indicators: Sequence[str] = DOUBLE_COLUMNS
) -> DataFrame:
    """Latest feed values pivoted to one row per (location, date) of a known place,
    with a flag per updated indicator; quarantined keys and orphans are left out."""
    place_cols = (
        places.select("place_id", "location", F.col("iso_code").alias("_p_iso"), F.col("continent").alias("_p_cont"))
    )
    named = latest.join(place_cols, "place_id")
    wide = _pivot(named, ["location", "date", "_p_iso", "_p_cont"], indicators, with_flags=True)
    wide = wide.withColumnsRenamed({c: f"_new_{c}" for c in indicators})
    return wide.join(quarantine.select("location", "date"), ["location", "date"], "left_anti")


def merge_feed(keyed: DataFrame, wide: DataFrame, indicators: Sequence[str] = DOUBLE_COLUMNS) -> DataFrame:
    """Full outer merge of panel rows with pivoted feed rows (see ``apply_updates``)."""
    merged = keyed.withColumn("_exists", F.lit(True)).join(wide, ["location", "date"], "full_outer")
    exists = F.col("_exists").isNotNull()
    out = []
    for c in PANEL_COLUMNS:
        if c in ("location", "date"):
            out.append(F.col(c))
        elif c == "iso_code":
            out.append(F.when(exists, F.col(c)).otherwise(F.col("_p_iso")).alias(c))
        elif c == "continent":
            fill = F.coalesce(F.col("_p_cont"), F.lit(CATEGORY_FILLS["continent"]))
            out.append(F.when(exists, F.col(c)).otherwise(fill).alias(c))
        elif c == "tests_units":
            out.append(F.when(exists, F.col(c)).otherwise(F.lit(CATEGORY_FILLS["tests_units"])).alias(c))
        elif c in indicators:
            new = F.nanvl(F.coalesce(F.col(f"_new_{c}"), F.lit(0.0)), F.lit(0.0))
            keep = F.when(exists, F.col(c)).otherwise(F.lit(0.0))
            out.append(F.when(F.col(f"_has_{c}").isNotNull(), new).otherwise(keep).alias(c))
        else:
            out.append(F.when(exists, F.col(c)).otherwise(F.lit(0.0)).alias(c))
    return merged.select(*out)


def apply_updates(
    keyed: DataFrame,
    quarantine: DataFrame,
    latest: DataFrame,
    places: DataFrame,
    indicators: Sequence[str] = DOUBLE_COLUMNS,
) -> DataFrame:
    """Merge the latest feed values into the keyed panel.

    Existing (location, date) keys get the new values of their updated
    indicators (a retraction sets 0.0, as cleaning would); keys the panel lacks
    become new rows built from the place record with every other measure 0.0.
    Quarantined keys are neither updated nor inserted, and unknown place_ids
    are skipped. Derived columns are not recomputed. Applying the same feed
    twice gives the same table.
    """
    return merge_feed(keyed, feed_rows(latest, places, quarantine, indicators), indicators)


def correction_impact(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Per country code and month: location-days that corrections changed or added, and sums before and after.

    Both tables are unique on (location, date), and ``corrected`` has every key of ``published``.
    """
    before = published.select("location", "date", F.col("new_cases").alias("_cases"), F.col("new_deaths").alias("_deaths"))
    both = corrected.select("iso_code", "location", "date", "new_cases", "new_deaths").join(before, ["location", "date"], "left")
    changed = (F.col("new_cases") != F.col("_cases")) | (F.col("new_deaths") != F.col("_deaths"))
    return both.groupBy("iso_code", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count_if(changed).alias("n_changed_days"),
        F.count_if(F.col("_cases").isNull()).alias("n_added_days"),
        F.coalesce(F.sum("_cases"), F.lit(0.0)).alias("published_cases"),
        F.sum("new_cases").alias("corrected_cases"),
        F.coalesce(F.sum("_deaths"), F.lit(0.0)).alias("published_deaths"),
        F.sum("new_deaths").alias("corrected_deaths"),
    )


def feed_coverage(keyed: DataFrame, updates: DataFrame, places: DataFrame) -> DataFrame:
    """Share of each month's panel location-days that received at least one
    correction, per sending system.

    Messages are reduced to distinct (source, place_id, date) triples with
    partial aggregation, mapped to locations through the (broadcast, size
    checked) place table, matched to panel keys by a semi join, and counted
    per (source, year, month) against the month's panel rows.
    """
    touched = updates.select("source", "place_id", "date").distinct()
    named = touched.join(places.select("place_id", "location"), "place_id")
    keys = keyed.select("location", "date")
    corrected = (
        named.join(keys, ["location", "date"], "left_semi")
        .select("source", "location", "date")
        .distinct()
        .groupBy("source", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_corrected_days"))
    )
    month_rows = keys.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_panel_days")
    )
    # One row per calendar month of the fixed span: a bounded broadcast.
    return corrected.join(F.broadcast(month_rows), ["year", "month"]).select(
        "source",
        "year",
        "month",
        "n_panel_days",
        "n_corrected_days",
        (F.col("n_corrected_days") / F.col("n_panel_days")).alias("coverage"),
    )
