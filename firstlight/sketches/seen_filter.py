"""A persisted Bloom filter of each day's devices, with false positives but no false negatives.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each device maps to one block
of four 64-bit words, and each block is a table row. The filter is built with an aggregation and
probed with a join, so no task needs to hold a whole day's filter in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from firstlight.plans.shaping import broadcast_if_small, stage
from firstlight.sources.table import Table

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
BITS_PER_WORD = 2
# 16 bits per device, for a false positive rate of about 0.15%.
DEVICES_PER_BLOCK = 16


class DeviceBloomFilter:
    def __init__(self, spark: SparkSession, path: str):
        words_ddl = ", ".join(f"{word} BIGINT" for word in WORD_COLUMNS)
        schema = f"dt STRING, blocks BIGINT, block BIGINT, {words_ddl}"
        self.table = Table(spark, path, schema, "dt", ("block",))

    def refresh(self, dau_df: DataFrame) -> None:
        """Rebuild each date's filter, sized by row count. `dau_df` must contain complete days."""
        num_blocks = ceil(count("*") / DEVICES_PER_BLOCK).alias("blocks")
        assigned_df = _assign_blocks(dau_df, dau_df.groupBy("dt").agg(num_blocks))
        word_aggs = (bit_or(_mask(word)).alias(word) for word in WORD_COLUMNS)
        self.table.overwrite(
            assigned_df.groupBy("dt", "blocks", "block").agg(*word_aggs)
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Return each distinct `(dt, mid)` with a `maybe_seen` flag. False means definitely new."""
        keys_df = stage(df.select("dt", "mid").distinct())
        filters_df = self.table.read(self.table.partitions_of(keys_df))
        assigned_df = _assign_blocks(
            keys_df, filters_df.select("dt", "blocks").distinct()
        )
        joined_df = assigned_df.join(filters_df.drop("blocks"), ["dt", "block"], "left")
        all_bits_set = lit(True)
        for word in WORD_COLUMNS:
            all_bits_set &= col(word).bitwiseAND(_mask(word)).eqNullSafe(_mask(word))
        return joined_df.select("dt", "mid", all_bits_set.alias("maybe_seen"))


def _assign_blocks(df: DataFrame, block_counts_df: DataFrame) -> DataFrame:
    """Add each device's `block`. Dates without a filter use the raw hash to avoid join skew."""
    joined_df = df.join(broadcast_if_small(block_counts_df), "dt", "left")
    device_hash = xxhash64("mid")
    return joined_df.withColumn(
        "block", coalesce(pmod(device_hash, "blocks"), device_hash)
    )


def _mask(word: str) -> Column:
    """Build a device's bitmask for one word, salted by date so false positives do not recur."""
    mask = lit(0).cast("bigint")
    for bit in range(BITS_PER_WORD):
        position = pmod(xxhash64("dt", "mid", lit(word), lit(bit)), lit(64)).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    return mask
