"""Skew-tolerant window functions for groups too large to process in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenhouse.operators.skew import Lookup, estimate_tasks_per_key
from burdenhouse.operators.staging import materialize


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number per group. `order` must have no ties.

    A global sort range-partitions the rows evenly, regardless of group boundaries. Each row
    number is the row's index within its partition plus an offset from a small lookup table,
    which accounts for the group's rows in earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*group, *order).withColumns(
            {"_slice": F.spark_partition_id(), "_step": F.monotonically_increasing_id()}
        )
    ).withColumn("_run", F.struct("_slice", *group))
    window = Window.partitionBy(F.col("_run").withField("_slice", F.lit(0))).orderBy(
        "_run._slice"
    )
    offsets = (
        sorted_df.groupBy("_run")
        .agg(F.count("*").alias("size"), F.max("_step").alias("last_step"))
        .select(
            "_run", (F.sum("size").over(window) - F.col("last_step")).alias("_offset")
        )
    )
    return (
        Lookup.of(materialize(offsets), "_run")
        .join_to(sorted_df)
        .select(*df.columns, F.expr("_step + _offset").alias(name))
    )


def with_adjacent_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add lag and lead values per group. `order` must have no ties.

    Adds a 1-based `position` and the structs `previous` and `next`, which hold the adjacent
    rows' `value_cols`. Non-skewed groups need one shuffle and a window. Skewed groups are
    numbered across partitions and self-joined on position, which is never skewed.
    """
    tasks = estimate_tasks_per_key(df, group)
    if tasks is None:
        return _with_adjacent_by_window(df, group, order, value_cols)
    non_skewed_df = _with_adjacent_by_window(
        df.filter(tasks == 1), group, order, value_cols
    )
    return non_skewed_df.unionByName(
        _with_adjacent_by_position(df.filter(tasks > 1), group, order, value_cols)
    )


def _with_adjacent_by_window(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    window_cols = {
        "position": F.row_number().over(window).cast("bigint"),
        "previous": F.lag(F.struct(*value_cols)).over(window),
        "next": F.lead(F.struct(*value_cols)).over(window),
    }
    return df.repartition(*group).distinct().withColumns(window_cols)


def _with_adjacent_by_position(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    numbered_df = with_row_number(df.distinct(), group, order, "position")
    result_df = numbered_df.withColumn("_group", F.struct(*group))
    for name, offset in (("previous", 1), ("next", -1)):
        shifted_df = numbered_df.select(
            F.struct(*group).alias("_group"),
            (F.col("position") + offset).alias("position"),
            F.struct(*value_cols).alias(name),
        )
        result_df = result_df.join(shifted_df, ["_group", "position"], "left")
    return result_df.drop("_group")


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    For limits of up to 1,000, Spark applies the limit in each task before the shuffle, so a
    large group shuffles only a few rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
