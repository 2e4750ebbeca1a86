"""Detect skewed keys that would overload a task, and salt their rows across several buckets."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataweave.operators.sizes import is_small, scanned_bytes
from strataweave.session import create_local_df, get_shuffle_partitions

SLOTS_PER_TASK = 2
SAMPLE_BYTES_PER_SLOT = 64 << 10
MIN_SAMPLE_FRACTION = 1e-4
# A key sampled fewer times than this may appear skewed by chance.
MIN_SAMPLE_OCCURRENCES = 5


@dataclass(frozen=True)
class HotKeys:
    """The salt bucket count (`slots`) for each hot value of the key `columns`. Falsy if empty."""

    columns: Sequence[str]
    slots: dict[tuple, int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling. Each exceeds one bucket, so buckets outnumber hot keys."""
        if is_small(df):
            return cls(columns, {})
        num_buckets = SLOTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        fraction = max(
            num_buckets * SAMPLE_BYTES_PER_SLOT / scanned_bytes(df), MIN_SAMPLE_FRACTION
        )
        sample_df = df.select(F.struct(*columns).alias("key")).sample(
            min(fraction, 1.0), seed=0
        )
        counts = dict(
            sample_df.rollup("key")
            .count()
            .orderBy(F.desc("count"))
            .take(num_buckets + 1)
        )
        sample_size = counts.pop(None, 0)
        buckets_per_key = {
            tuple(key): math.ceil(count * num_buckets / sample_size)
            for key, count in counts.items()
            if count * num_buckets > sample_size and count >= MIN_SAMPLE_OCCURRENCES
        }
        return cls(columns, buckets_per_key)

    def __bool__(self) -> bool:
        return bool(self.slots)

    def deal(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt buckets in `salt_col`. Non-hot keys get 0."""
        if not self:
            return df.withColumn(salt_col, F.lit(0))
        # Unlike a random salt, the partition ID is stable when a lost task is retried.
        # Unlike a row hash, it can spread identical rows across buckets.
        salt = F.spark_partition_id() % F.col("_slots")
        return (
            self._with_slots(df, nulls_too=True)
            .withColumn(salt_col, salt)
            .drop("_slots")
        )

    def copy(self, df: DataFrame, salt_col: str, is_hot_col: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key, flagging hot keys in `is_hot_col`."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_slots") - 1))
        flagged_df = self._with_slots(df, nulls_too=False).withColumn(
            is_hot_col, F.col("_slots") > 1
        )
        return flagged_df.withColumn(salt_col, all_salts).drop("_slots")

    def _with_slots(self, df: DataFrame, nulls_too: bool) -> DataFrame:
        def matches_hot_key(name: str) -> Column:
            key, hot_key = F.col(name), F.col(f"_hot_{name}")
            return key.eqNullSafe(hot_key) if nulls_too else key == hot_key

        hot_key_cols = (F.col(name).alias(f"_hot_{name}") for name in self.columns)
        schema = df.select(*hot_key_cols, F.lit(1).alias("_slots")).schema.toNullable()
        hot_keys_df = create_local_df(
            df.sparkSession, [(*key, n) for key, n in self.slots.items()], schema
        )
        joined_df = df.join(
            F.broadcast(hot_keys_df),
            [matches_hot_key(name) for name in self.columns],
            "left",
        )
        return joined_df.select(
            *df.columns, F.coalesce("_slots", F.lit(1)).alias("_slots")
        )
