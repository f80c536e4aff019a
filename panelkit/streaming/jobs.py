"""Structured Streaming jobs over delivered panel files and the correction feed.

Every job reads a folder of delivered files with a declared schema, keeps its
progress and state in a checkpoint folder (exactly-once across stops and
restarts), and writes its result table through an idempotent sink: either
Spark's file sink, whose commit log makes appends exactly-once, or a
``foreachBatch`` batch of new row versions that a restart writes again in place.
The ``run_*`` functions process everything available and stop, which is how a
scheduler drives them; pass ``available_now=False`` to keep a query running.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.functions.expressions import utc_day
from panelkit.operators.cleaning import clean_panel
from panelkit.operators.updates import known_indicators, normalize_indicator
from panelkit.plans.reports import testing_vaccination_aggs, add_status_bands
from panelkit.schema import PANEL_SCHEMA, UPDATES_SCHEMA
from panelkit.sources.sinks import read_if_exists, read_newest, write_batch, write_partitioned


def file_stream(
    spark: SparkSession, folder: str, schema, name_filter: str | None = None, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """A stream of the files delivered into ``folder`` (optionally filtered by name).

    ``folder`` may also be a pattern that matches a single file. A file counts as new however old its modification
    time is; by default Spark would skip files a week older than the newest one.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", "36500d")
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        reader = reader.option("header", True).option("dateFormat", "yyyy-MM-dd").option("escape", '"')
    return reader.load(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _keep_versions(changes: DataFrame, table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Write the changed rows of each micro-batch under its batch number."""
    writer = changes.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: write_batch(rows, table_path, batch_id))
    return _start(writer, checkpoint, available_now)


# ------------------------------------------------------------ raw panel


def append_panel_files(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    name_filter: str | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Append each newly delivered panel file to the raw panel table exactly once.

    The file source remembers which files it has taken and the file sink
    commits each batch in its metadata log, so a rerun or restart skips taken
    files and never appends a batch twice. Repeated rows inside the data are
    kept: they are data.
    """
    stream = file_stream(spark, source, PANEL_SCHEMA, name_filter, fmt)
    writer = stream.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def read_appended(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw panel table written by ``append_panel_files`` (committed files only)."""
    return spark.read.schema(PANEL_SCHEMA).parquet(table_path)


def monthly_status_stream(stream: DataFrame) -> DataFrame:
    """Streaming form of the monthly testing and vaccination status report."""
    grouped = clean_panel(stream).groupBy(
        "continent", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(*testing_vaccination_aggs())
    return add_status_bands(grouped)


def run_monthly_status(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    name_filter: str | None = None,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the monthly status table current while panel files arrive.

    The state store holds the running sums and counts per (continent, year,
    month); each batch adds the new versions of its changed groups to the report
    table, and ``read_monthly_status`` takes the newest of each.
    """
    report = monthly_status_stream(file_stream(spark, source, PANEL_SCHEMA, name_filter, fmt))

    return _keep_versions(report, table_path, checkpoint, available_now)


def read_monthly_status(spark: SparkSession, table_path: str) -> DataFrame:
    return read_newest(spark, table_path, ["continent", "year", "month"])


# ------------------------------------------------------- correction feed


def each_message_once(stream: DataFrame) -> DataFrame:
    """The messages of a feed stream, each update_id once, without their notes.

    Streaming de-duplication sends every row to the task that keeps its id. Copies that stand near
    each other are dropped before that, so a message delivered over and over doesn't fill one task.
    """

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("update_id").dictionary_encode(null_encoding="encode").indices
            yield batch.take(pa.array(np.unique(ids.to_numpy(), return_index=True)[1]))

    messages = stream.drop("note")
    return messages.mapInArrow(first_copies, messages.schema).dropDuplicates(["update_id"])


def latest_values_stream(stream: DataFrame) -> DataFrame:
    """Streaming latest value per (place_id, date, indicator).

    Redelivered copies are dropped first by a streaming de-duplication on
    update_id (its state is spread over executors by id); the aggregate then
    keeps, per key, only the winning (received_at, update_id, value) and a
    message count, so a key that receives many messages still holds constant
    state and is pre-aggregated before the shuffle. Arrival order never
    changes the winner.
    """
    msgs = known_indicators(each_message_once(stream))
    agg = msgs.groupBy("place_id", "date", "indicator").agg(
        F.max(F.struct("received_at", "update_id", "value")).alias("_w"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    return agg.select(
        "place_id",
        "date",
        "indicator",
        F.col("_w.value").alias("value"),
        F.col("_w.received_at").alias("received_at"),
        F.col("_w.update_id").alias("update_id"),
        F.col("n_messages").cast("bigint").alias("n_messages"),
    )


def run_updates_upsert(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    name_filter: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert the latest feed value of every key into a state table as messages arrive."""
    latest = latest_values_stream(file_stream(spark, source, UPDATES_SCHEMA, name_filter))

    return _keep_versions(latest, table_path, checkpoint, available_now)


def read_state_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_newest(spark, table_path, ["place_id", "date", "indicator"]).select(
        "place_id", "date", "indicator", "value", "received_at", "update_id", "n_messages"
    )


def daily_update_counts_stream(stream: DataFrame) -> DataFrame:
    """Per (date, indicator, place_id) message counts and value sums, each update_id once.

    Streaming de-duplication on update_id comes first (its state is the set
    of ids seen); the count of distinct places is taken when the per-place
    table is rolled up, because streaming aggregates cannot count distinct.
    """
    msgs = each_message_once(stream).withColumn("indicator", normalize_indicator())
    return msgs.groupBy("date", "indicator", "place_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("value").alias("sum_value"),
        F.count("value").alias("n_values"),
    )


def run_daily_update_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    name_filter: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    counts = daily_update_counts_stream(file_stream(spark, source, UPDATES_SCHEMA, name_filter))

    return _keep_versions(counts, table_path, checkpoint, available_now)


def read_daily_update_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_newest(spark, table_path, ["date", "indicator", "place_id"])


def daily_update_counts(per_place: DataFrame) -> DataFrame:
    """Roll the per-place table up to (date, indicator)."""
    return per_place.groupBy("date", "indicator").agg(
        F.sum("n_messages").cast("bigint").alias("n_messages"),
        F.count(F.lit(1)).cast("bigint").alias("n_places"),
        F.when(F.sum("n_values") > 0, F.sum("sum_value")).alias("sum_value"),
    )


def run_late_drop(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    name_filter: str | None = None,
    lateness_days: int = 30,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep corrections unless they arrive too far behind the newest panel day seen.

    A message is dropped when its panel day is more than ``lateness_days`` before the newest one among
    the messages of earlier micro-batches and those of its own that arrived on an earlier UTC day.
    Spark's event-time watermark does not promise to drop late rows, so the rule is explicit. Each
    batch writes the messages it keeps, and the newest day it saw, under its own batch id; replaying
    it after a failure reads the same earlier rows and overwrites its own partition.
    """
    stream = file_stream(spark, source, UPDATES_SCHEMA, name_filter, max_files=max_files)
    newest_path, kept_path = f"{table_path}/newest", f"{table_path}/messages"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_if_exists(session, newest_path)
        newest = None
        if earlier is not None:
            newest = earlier.where(F.col("batch_id") < batch_id).agg(F.max("newest_day")).first()[0]
        messages = batch.dropDuplicates(["update_id"]).withColumn("_arrived", utc_day("received_at"))
        days = messages.groupBy("_arrived").agg(F.max("date").alias("_newest"))  # a row for each day of arrival
        before = F.max("_newest").over(Window.orderBy("_arrived").rowsBetween(Window.unboundedPreceding, -1))
        seen = days.select("_arrived", F.greatest(before, F.lit(newest).cast("date")).alias("_seen"))
        late = F.coalesce(F.col("date") < F.date_sub("_seen", lateness_days), F.lit(False))
        kept = messages.join(F.broadcast(seen), "_arrived").where(~late)
        write_batch(kept.select("update_id", "date", "value"), kept_path, batch_id)
        own = batch.agg(F.max("date")).first()[0]
        day = max((d for d in (newest, own) if d), default=None)
        write_batch(session.createDataFrame([(day,)], "newest_day date"), newest_path, batch_id)

    writer = stream.writeStream.foreachBatch(add_batch)
    return _start(writer, checkpoint, available_now)


def late_drop_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Per-day totals of the messages kept by ``run_late_drop``; a message delivered again counts once."""
    messages = spark.read.parquet(f"{table_path}/messages").groupBy("update_id").agg(F.first("date").alias("date"), F.first("value").alias("value"))
    return messages.groupBy("date").agg(F.count(F.lit(1)).alias("n_messages"), F.sum("value").alias("sum_value"))
