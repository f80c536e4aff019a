"""Loading delivered panel files with the declared schema, no type guessing.

CSV files are read as lines and parsed in PERMISSIVE mode, so every row keeps the
text it was delivered as. A line with the wrong field count or an unparseable
date or number, and one lacking iso_code, location or date, goes to a quarantine
frame with that text and a reason and never reaches the output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.schema import PANEL_COLUMNS, PANEL_SCHEMA

CORRUPT, LINE = "_corrupt", "_line"
REQUIRED = ("iso_code", "location", "date")


@dataclass
class LoadResult:
    loaded: DataFrame
    quarantine: DataFrame

    def report(self) -> DataFrame:
        """One row: rows read, loaded and quarantined (read = loaded + quarantined)."""
        loaded = self.loaded.agg(F.count(F.lit(1)).alias("rows_loaded"))
        quarantined = self.quarantine.agg(F.count(F.lit(1)).alias("rows_quarantined"))
        both = loaded.crossJoin(quarantined)
        return both.select(
            (F.col("rows_loaded") + F.col("rows_quarantined")).alias("rows_read"), "rows_loaded", "rows_quarantined"
        )


def _reason():
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED]
    # The parser only reports bad fields among the columns a plan reads, so
    # the rule reads every column: each plan (a count, a filter, a full
    # select) then parses whole rows and quarantines the same rows.
    no_value = F.coalesce(*[F.col(c).cast("string") for c in PANEL_COLUMNS]).isNull()
    corrupt = F.when(F.col(CORRUPT).isNotNull() | no_value, F.lit("unparseable row"))
    return F.coalesce(corrupt, *missing)


def load_panel_files(spark: SparkSession, path: str, fmt: str = "csv", name_filter: str | None = None) -> LoadResult:
    """Read panel files (CSV with header, or Parquet) under ``path``.

    Dates are yyyy-MM-dd, an empty field is NULL and 'NaN' is NaN. A record is one line; header lines
    begin with the first column's name. Quarantined Parquet rows are given as comma-separated values.
    """
    reader = spark.read.option("pathGlobFilter", name_filter) if name_filter else spark.read
    if fmt == "csv":
        schema = T.StructType([*PANEL_SCHEMA.fields, T.StructField(CORRUPT, T.StringType(), True)])
        options = {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT,
            "dateFormat": "yyyy-MM-dd",
            "nanValue": "NaN",
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        lines = reader.text(path).where(F.trim("value") != "")
        header = F.lower(F.btrim(F.split_part("value", F.lit(","), F.lit(1)), F.lit(' "\ufeff'))) == PANEL_COLUMNS[0]
        parsed = lines.where(~header).select(F.from_csv("value", schema.toDDL(), options).alias("row"), F.col("value").alias(LINE))
        parsed = parsed.select("row.*", LINE)
    else:
        rows = reader.schema(PANEL_SCHEMA).parquet(path)
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PANEL_COLUMNS]  # empty ones keep their place
        parsed = rows.select("*", F.lit(None).cast("string").alias(CORRUPT), F.concat_ws(",", *fields).alias(LINE))
    tagged = parsed.withColumn("_reason", _reason())
    loaded = tagged.where(F.col("_reason").isNull()).select(*PANEL_COLUMNS)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        F.col(LINE).alias("raw_line"), F.col("_reason").alias("reason")
    )
    return LoadResult(loaded, quarantine)


def write_panel_csv(df: DataFrame, path: str) -> None:
    """Write panel rows as CSV with a header in the format ``load_panel_files`` reads."""
    (
        df.select(*PANEL_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
