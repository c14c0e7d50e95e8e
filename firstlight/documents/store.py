"""Document collections without date partitions. An id's latest put replaces the whole document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from firstlight.operators.merge import UpsertReport, upsert
from firstlight.sources.buckets import BucketedTable

DOCUMENT_KEY = ("index_name", "doc_id")
ACCESS_FIELDS_SCHEMA = "ip STRING, http_method STRING"


class DocumentStore:
    """Stores documents with the given `fields`, plus a rejects table for puts without an id.

    Both tables use size-bounded buckets, so the cost of a put does not grow with table size.
    Documents keep their `put_id`, so repeated or overlapping writes are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: str = ACCESS_FIELDS_SCHEMA
    ):
        schema = f"index_name STRING, doc_id STRING, {fields}, put_id BIGINT"
        self._documents = BucketedTable(
            spark, f"{path}/documents", schema, DOCUMENT_KEY
        )
        self._rejects = BucketedTable(spark, f"{path}/rejects", schema, ("put_id",))

    def put(self, puts_df: DataFrame) -> UpsertReport:
        """Upsert rows with `index_name`, `doc_id`, the fields and `put_id` (the write order)."""
        has_id = coalesce("doc_id", lit("")) != ""
        _merge(self._rejects, puts_df.filter(~has_id))
        return _merge(self._documents, puts_df.filter(has_id))

    def documents(self) -> DataFrame:
        return self._documents.read()

    def rejects(self) -> DataFrame:
        return self._rejects.read()


def _merge(target: BucketedTable, puts_df: DataFrame) -> UpsertReport:
    report = upsert(target.table, target.with_bucket(puts_df), target.keys, "put_id")
    target.split_if_full()
    return report
