"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` reads ``documents`` and ``labels`` from the folder. Each stage writes its
documents as a Parquet table under the shared checkpoint folder, and the next one reads them from
there, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.packing import pack_stream
from panelkit.llm.quality_classifier import good_documents
from panelkit.llm.queries import vocabulary_path
from panelkit.llm.ranks import stored
from panelkit.llm.repeated_passages import remove_repeated_passages
from panelkit.session import work_path


#: Columns that the stages hand on: a number of each row, which holds where doc_ids repeat or are null,
#: and the row's place in the mixed stream.
ROW, POSITION = "_row", "_position"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored number for each row."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row's number in place of its doc_id, and the other way round."""
    swap = {"doc_id": ROW, ROW: "doc_id"}
    return docs.select([F.col(c).alias(swap.get(c, c)) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, junk and abuse, and number the others."""
    good = good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return good.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, five-word shingles alike by 0.8 or more.

    It is the one with the smallest doc_id.
    """
    docs = _numbered(docs)
    groups = near_duplicate_groups(_by_row(docs), percent=80).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first"))
    return docs.join(kept.select(F.col(f"first.{ROW}")), ROW, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that recur in the corpus; n_chars follows the text."""
    docs = _numbered(docs)
    cut = _by_row(remove_repeated_passages(_by_row(docs), window=35)).select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents places in a stream that mixes the sources by their target weights, and store them in that order."""
    docs = _numbered(docs)
    places = mix_sources(_by_row(docs)).select(F.col("doc_id").alias(ROW), F.col("position").alias(POSITION))
    return docs.join(places, ROW).orderBy(POSITION).select(*docs.columns, POSITION)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens that follow the mixed stream."""
    docs = docs if POSITION in docs.columns else mix(spark, docs, sf_dir)
    return pack_stream(docs, vocabulary_path(), POSITION, length=1024, end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
