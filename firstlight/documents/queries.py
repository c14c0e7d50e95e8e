"""Document store queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from firstlight.documents.store import DocumentStore
from firstlight.sources.datasets import read_table
from firstlight.sources.folders import create_scratch_folder


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the puts in two batches, older half first, and return the stored documents."""
    store = DocumentStore(spark, create_scratch_folder(spark, "documents"))
    puts_df = read_table(spark, data_dir, "doc_puts")
    median_put_id = puts_df.select(percentile_approx("put_id", 0.5)).first()[0]
    store.put(puts_df.filter(col("put_id") <= lit(median_put_id)))
    store.put(puts_df.filter(col("put_id") > lit(median_put_id)))
    return store.documents()
