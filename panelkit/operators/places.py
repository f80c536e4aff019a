"""Place dimension: name resolution and attribute enrichment of the panel.

The panel is the large side and carries a hot country code, so dimension
joins never shuffle it: places and countries are broadcast when their size is
within bound (checked), otherwise the join falls back to a shuffle join with
adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import name_key


def place_names(places: DataFrame) -> DataFrame:
    """(place_id, key): the normal form of each place's name and of its aliases."""
    names = places.select(
        "place_id",
        F.explode(F.concat(F.array(F.col("location")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))).alias(
            "name"
        ),
    )
    return names.where(F.col("name").isNotNull()).select("place_id", name_key("name").alias("key")).distinct()


def resolve_place_names(panel: DataFrame, places: DataFrame) -> DataFrame:
    """Match each distinct panel location to a place through names and aliases.

    Matching ignores case, surrounding and repeated spaces and composed versus
    decomposed accents. One row per distinct location: place_id (the smallest
    match, NULL if none) and n_matches (distinct matching places).
    """
    locations = panel.select("location").distinct().withColumn("key", name_key("location"))
    matches = locations.join(place_names(places), "key", "left")
    return matches.groupBy("location").agg(
        F.min("place_id").alias("place_id"), F.count_distinct("place_id").alias("n_matches")
    )


def alias_conflicts(panel: DataFrame, places: DataFrame, reports: DataFrame) -> DataFrame:
    """Panel locations that are names of more than one place, with a row for each such place.

    A place answers to its own location, its aliases and the names that senders reported for it, in
    the normal form. ``matched_by`` is the first of these that fits, ``n_reports`` the number of reports.
    """
    own = places.select("place_id", F.col("location").alias("name"), F.lit(0).alias("kind"))
    aliases = places.select("place_id", F.explode("aliases").alias("name"), F.lit(1).alias("kind"))
    sent = reports.groupBy("place_id", "name").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(2))
    names = (
        own.unionByName(aliases).unionByName(sent.join(places.select("place_id"), "place_id", "left_semi"), allowMissingColumns=True)
        .where(F.col("name").isNotNull())
        .withColumn("key", name_key("name"))
        .groupBy("key", "place_id")
        .agg(F.min("kind").alias("kind"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_reports"))
    )
    shared = names.groupBy("key").agg(F.count(F.lit(1)).alias("n_places")).where("n_places > 1")
    locations = panel.select("location").distinct().withColumn("key", name_key("location"))
    matches = locations.join(shared, "key").join(names, "key")
    how = F.element_at(F.array(*map(F.lit, ("location", "alias", "report"))), F.col("kind") + 1)
    return matches.join(places.select("place_id", F.col("location").alias("place_location")), "place_id").select(
        "location", "place_id", "place_location", how.alias("matched_by"), "n_reports"
    )


def with_place_attributes(panel: DataFrame, places: DataFrame, countries: DataFrame) -> DataFrame:
    """Every panel row once, with place and country attributes (NULL if unknown).

    place_id and place_type come from the place with exactly the panel's
    location (the smallest place_id if several); country_name, income_group,
    median_age and country_population from countries by iso_code.
    """
    by_name = places.groupBy("location").agg(F.min(F.struct("place_id", "place_type")).alias("_p")).select(
        "location", F.col("_p.place_id").alias("place_id"), F.col("_p.place_type").alias("place_type")
    )
    by_code = countries.groupBy("iso_code").agg(
        F.first("country_name").alias("country_name"),
        F.first("income_group").alias("income_group"),
        F.first("median_age").alias("median_age"),
        F.first("population").alias("country_population"),
    )
    out = panel.join(by_name, "location", "left").join(by_code, "iso_code", "left")
    return out.select(*panel.columns, "place_id", "place_type", "country_name", "income_group", "median_age", "country_population")
