"""Helpers for reading corpus tables and for keying, deduplicating and joining their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Ids are expected to be unique, but the text hash disambiguates rows that share one.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and `text`, replacing null text with an empty string."""
    return docs.select(*document_key(), coalesce("text", lit("")).alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a `row` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def deduplicate_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one `row` struct per `key`, a struct of the document key and `columns`.

    Joining on `key` is null-safe and does not shuffle the rows again.
    """
    key_cols = [*document_key(), *columns]
    # Stored keys have nullable fields. Match that type to avoid a cast and a shuffle in the join.
    key = (
        struct(*key_cols).cast(docs.select(*key_cols).schema.toNullable()).alias("key")
    )
    return docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `join_keys`, treating null keys as equal."""
    key_aliases = {key: f"_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
