"""Ready-made corpus queries: each takes a session and the folder of the text tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.licenses import find_licenses
from panelkit.llm.mixing import mix_sources
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.near_vectors import near_vector_groups
from panelkit.llm.neighbours import nearest_neighbours
from panelkit.llm.packing import pack_documents
from panelkit.llm.page_text import extract_text
from panelkit.llm.quality_classifier import classify_quality
from panelkit.llm.quality_rules import apply_rules
from panelkit.llm.repeated_passages import remove_repeated_passages
from panelkit.llm.sharding import shard_documents
from panelkit.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, failed rules and verdict of every document."""
    return apply_rules(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a stream that flattens the sources' shares."""
    return mix_sources(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document and how many stand in passages of 35 words or more that recur.

    ``kept_sha256`` is the digest of the words that stay, joined by single spaces.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under a shingle similarity of 0.85 or more."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_path(), length=1024, end_id=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, equal texts together.

    ``law`` names what holds: the shards' bytes are near equal. Adding a shard deals all
    documents anew, so ``grown_shard`` is null.
    """
    return shard_documents(_table(spark, data_dir, "documents"), shards=8).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "cast(null AS int) AS grown_shard"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector, searched among all."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or grants."""
    return find_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from the labelled ones."""
    return classify_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's values on the 32 strongest principal components, one row per component."""
    return (
        whiten(_table(spark, data_dir, "embeddings"), components=32)
        .select("*", F.posexplode("whitened").alias("at", "value"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
            F.col("value").alias("whitened"), F.get("explained", "at").alias("explained"), "identity_error",
        )
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every vector under a cosine of 0.9 or more, and its number of links."""
    return near_vector_groups(_table(spark, data_dir, "embeddings"), least=0.9)
