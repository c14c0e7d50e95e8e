"""Scratch tables for operators that make multiple passes over their data."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from firstlight.plans.settings import fallback_settings
from firstlight.plans.shaping import SizedFrame, measure, stage
from firstlight.sources.folders import ManagedFolder, get_shared_root

# A pass's shuffle files are never read again once its output is written. By default Spark keeps
# them until the next garbage collection, so files from every pass would accumulate on disk.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Scratch tables in shared storage, where they survive executor loss."""

    def __init__(self, folder: str):
        self._paths = (f"{folder}/{index}" for index in count())

    def new_path(self) -> str:
        return next(self._paths)

    def stage(self, df: DataFrame) -> DataFrame:
        return stage(df, self.new_path())

    def measure(self, df: DataFrame) -> SizedFrame:
        return measure(df, self.new_path())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a new workspace that is deleted on exit. Stage final results outside of it."""
    folder = ManagedFolder(spark, get_shared_root(spark), "workspace")
    try:
        with fallback_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            yield Workspace(folder.path)
    finally:
        folder.remove()
