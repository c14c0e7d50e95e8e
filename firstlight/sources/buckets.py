"""A table without date partitions, hash-partitioned by key into buckets of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from firstlight.sources import folders
from firstlight.sources.table import Table

INITIAL_BUCKETS = 16
MAX_BUCKET_BYTES = 128 * 2**20


class BucketedTable:
    """A table whose bucket count grows with its size, since updating a row rewrites its bucket.

    Bucket names combine the bucket count and index, such as `16-3`. The count is therefore stored
    with the data, and both are updated in a single rewrite.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: tuple[str, ...]
    ):
        self.table = Table(spark, path, f"{schema}, bucket STRING", "bucket", keys)
        self.keys = keys

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` column before a write, first recovering any interrupted rewrite."""
        self.table.recover()
        return df.withColumn("bucket", self._bucket(self._count()))

    def split_if_full(self) -> None:
        """Rebucket once the mean bucket size reaches the limit, doubling the count as needed."""
        old_buckets = self.table.partitions()
        num_buckets = self._count()
        total_bytes = (
            folders.size_in_bytes(self.table.spark, self.table.path)
            if old_buckets
            else 0
        )
        if doublings := (total_bytes // num_buckets // MAX_BUCKET_BYTES).bit_length():
            new_bucket = self._bucket(num_buckets << doublings)
            self.table.rewrite(
                self.read().withColumn("bucket", new_bucket), replaced=old_buckets
            )

    def _count(self) -> int:
        counts = (int(name.partition("-")[0]) for name in self.table.partitions())
        return max(counts, default=INITIAL_BUCKETS)

    def _bucket(self, num_buckets: int) -> Column:
        return concat_ws(
            "-", lit(num_buckets), pmod(xxhash64(*self.keys), lit(num_buckets))
        )
