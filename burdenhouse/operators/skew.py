"""Hot key detection and skew-tolerant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from burdenhouse.functions.literals import lookup_code

# Session config keys and their defaults: the maximum row count for broadcasting a lookup,
# and the row count below which a key is never treated as hot.
BROADCAST_ROWS_CONF = "spark.burdenhouse.broadcastRows"
HOT_KEY_ROWS_CONF = "spark.burdenhouse.hotKeyRows"
_DEFAULTS = {BROADCAST_ROWS_CONF: 500_000, HOT_KEY_ROWS_CONF: 10_000}
_MAX_BROADCAST_TEXT_BYTES = 64 * 1024 * 1024

# Keys with less than 1 / _MAX_HOT_KEYS of all rows are left to AQE, which keeps counting cheap.
_MAX_HOT_KEYS = 1_024
_BUCKETS_PER_HOT_KEY = 16
# Streaming keys cannot be counted in advance, so each is split across this many tasks.
_TASKS_PER_STREAMED_KEY = 16


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_tasks_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of tasks to split each key across, or None if no key is hot.

    Rows are counted by key hash bucket, so only counts are shuffled. A bucket is hot if it
    holds more rows than an average partition. That bounds the number of hot buckets, so only
    that many of the largest buckets are collected to the driver.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    max_hot_keys = min(num_partitions, _MAX_HOT_KEYS)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(max_hot_keys * _BUCKETS_PER_HOT_KEY)).cast(
        "int"
    )
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    )
    total, top_buckets = bucket_counts.agg(
        F.sum("count"), F.slice(sorted_buckets, 1, max_hot_keys)
    ).first()
    threshold = max(
        (total or 0) / max_hot_keys, _get_int_conf(spark, HOT_KEY_ROWS_CONF)
    )
    tasks_by_bucket = {
        index: math.ceil(2 * num_partitions * count / total)
        for count, index in top_buckets
        if count > threshold
    }
    return (
        F.coalesce(lookup_code(bucket, tasks_by_bucket), F.lit(1))
        if tasks_by_bucket
        else None
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to a lookup table with one row per key (inner, left, semi or anti).

    Hot keys are salted across several tasks, and only their lookup rows are replicated for
    each salt value. Join keys must have the same types on both sides.
    """
    num_salts = (
        F.lit(_TASKS_PER_STREAMED_KEY)
        if df.isStreaming
        else estimate_tasks_per_key(df, keys)
    )
    if num_salts is None:
        return df.join(lookup_df, list(keys), how)
    # Salting by input partition also spreads duplicate rows and is stable across retries.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _text_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            _text_bytes(value[field.name], field.dataType) for field in data_type
        )
    return (
        F.zeroifnull(F.octet_length(value))
        if isinstance(data_type, StringType | BinaryType)
        else 0
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and size statistics for choosing a join strategy."""

    table: DataFrame
    keys: Sequence[str]
    size: int
    text_bytes: int = 0

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> "Lookup":
        """Create a lookup from `table`, computing its row count and string and binary byte size."""
        lengths = [
            _text_bytes(F.col(field.name), field.dataType) for field in table.schema
        ]
        row_count, text_bytes = table.agg(
            F.count("*"), F.sum(sum(lengths, F.lit(0)))
        ).first()
        return cls(table, keys, row_count, text_bytes or 0)

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run a skew-tolerant inner, left, semi or anti join with `df` on the left.

        A small lookup is broadcast. A larger one uses a shuffle join in which hot keys are
        salted across several tasks and only their lookup rows are replicated.
        Join keys must have the same types on both sides.
        """
        keys = list(self.keys)
        max_broadcast_rows = _get_int_conf(df.sparkSession, BROADCAST_ROWS_CONF)
        if (
            self.size <= max_broadcast_rows
            and self.text_bytes <= _MAX_BROADCAST_TEXT_BYTES
        ):
            return df.join(F.broadcast(self.table), keys, how)
        return salted_join(df, self.table, keys, how)
