"""Declared schemas and column groups of the panel tables.

Tables are always read with these schemas, never with type inference: an
inferred schema costs an extra scan and silently changes the column lists
that feature selection derives from the types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Key and category columns of the daily panel, in table order.
TEXT_COLUMNS_HEAD = ("iso_code", "continent", "location")

# The 33 columns of the daily panel in table order: (name, type).
PANEL_FIELDS = (
    ("iso_code", "string"),
    ("continent", "string"),
    ("location", "string"),
    ("date", "date"),
    ("total_cases", "double"),
    ("new_cases", "double"),
    ("new_cases_smoothed", "double"),
    ("total_deaths", "double"),
    ("new_deaths", "double"),
    ("new_deaths_smoothed", "double"),
    ("new_cases_per_million", "double"),
    ("reproduction_rate", "double"),
    ("icu_patients", "double"),
    ("hosp_patients", "double"),
    ("new_tests", "double"),
    ("total_tests", "double"),
    ("positive_rate", "double"),
    ("tests_units", "string"),
    ("total_vaccinations", "double"),
    ("people_vaccinated", "double"),
    ("people_fully_vaccinated", "double"),
    ("total_boosters", "double"),
    ("new_vaccinations", "double"),
    ("new_vaccinations_smoothed", "double"),
    ("total_vaccinations_per_hundred", "double"),
    ("stringency_index", "double"),
    ("population", "double"),
    ("female_smokers", "double"),
    ("male_smokers", "double"),
    ("diabetes_prevalence", "double"),
    ("cardiovasc_death_rate", "double"),
    ("excess_mortality_cumulative_per_million", "double"),
    ("excess_mortality", "double"),
)

_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
}


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


PANEL_SCHEMA = struct_of(PANEL_FIELDS)
PANEL_COLUMNS = tuple(n for n, _ in PANEL_FIELDS)
DOUBLE_COLUMNS = tuple(n for n, t in PANEL_FIELDS if t == "double")
STRING_COLUMNS = tuple(n for n, t in PANEL_FIELDS if t == "string")

# Columns whose NULL the cleaning step replaces with a sentinel text.
CATEGORY_FILLS = {"continent": "OWID", "tests_units": "no_info"}

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("place_id", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("indicator", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType(), True),
        T.StructField("iso_code", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("place_type", T.StringType(), True),
        T.StructField("continent", T.StringType(), True),
        T.StructField("population", T.DoubleType(), True),
        T.StructField("aliases", T.ArrayType(T.StringType(), True), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

COUNTRIES_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType(), True),
        T.StructField("country_name", T.StringType(), True),
        T.StructField("continent", T.StringType(), True),
        T.StructField("income_group", T.StringType(), True),
        T.StructField("population", T.DoubleType(), True),
        T.StructField("median_age", T.DoubleType(), True),
        T.StructField("hospital_beds_per_thousand", T.DoubleType(), True),
    ]
)

PLACE_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("name_id", T.LongType(), True),
        T.StructField("place_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("reported_at", T.TimestampType(), True),
    ]
)

TABLE_SCHEMAS = {
    "daily_panel": PANEL_SCHEMA,
    "indicator_updates": UPDATES_SCHEMA,
    "places": PLACES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "place_names": PLACE_NAMES_SCHEMA,
}

# Measures the correction feed carries, in the order of the wide feed table.
FEED_INDICATORS = (
    "new_cases",
    "new_deaths",
    "total_cases",
    "total_deaths",
    "new_tests",
    "total_tests",
    "hosp_patients",
    "icu_patients",
    "new_vaccinations",
    "people_vaccinated",
    "positive_rate",
    "reproduction_rate",
)

# Fourteen raw measures of the scatter matrix, in plotting order.
SCATTER_COLUMNS = (
    "total_cases",
    "new_cases",
    "total_deaths",
    "new_deaths",
    "reproduction_rate",
    "icu_patients",
    "hosp_patients",
    "total_tests",
    "new_tests",
    "positive_rate",
    "total_vaccinations",
    "people_vaccinated",
    "excess_mortality",
    "population",
)

# Static risk factors, where 0 as well as NULL stands for unknown.
RISK_FACTORS = (
    "female_smokers",
    "male_smokers",
    "diabetes_prevalence",
    "cardiovasc_death_rate",
)


@dataclass(frozen=True)
class PanelSpec:
    """Names the key columns of a panel, so nothing is tied to one dataset."""

    entity: str = "location"
    time: str = "date"
    group: str = "continent"


DEFAULT_SPEC = PanelSpec()
