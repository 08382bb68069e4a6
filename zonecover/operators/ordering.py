"""Row numbering and ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecover.operators.joins import lookup
from zonecover.storage.scratch import materialize


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``. The ``group_cols`` must not be null.

    A window would sort a whole group in one task. Instead, a range-partitioned sort spreads large
    groups across partitions, and the window only processes one row count per group and partition.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_cols).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_n_rows").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    partition_offsets = (
        sorted_df.groupBy(*group_cols, "_part")
        .agg(F.count("*").alias("_n_rows"), F.max("_serial").alias("_last"))
        .select(
            *group_cols, "_part", (cumulative_count - F.col("_last")).alias("_shift")
        )
    )
    position = (F.col("_serial") + F.col("_shift")).alias(output_col)
    return sorted_df.join(partition_offsets, [*group_cols, "_part"]).select(
        *df.columns, position
    )


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Compute each group's ``count`` and exact ``median``. Input columns must not be null.

    Spark's built-in ``median`` holds a whole group in memory. ``id_col`` is a sort tiebreaker, so
    even rows with equal values can be spread across tasks.
    """
    numbered_df = number_rows(df, group_cols, [value_col, id_col])
    is_middle = F.abs(2 * F.col("position") - F.col("count") - 1) <= 1
    middle_rows = lookup(
        numbered_df, df.groupBy(*group_cols).count(), group_cols
    ).filter(is_middle)
    return middle_rows.groupBy(*group_cols, "count").agg(
        F.avg(value_col).alias("median")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    ranked_df = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    top_n_df = ranked_df.filter(F.col("position") <= n)
    return top_n_df.withColumn("position", F.col("position").cast("long"))


def pair_with_previous(
    numbered_df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Pair each row's ID with the preceding row's ID in its group, as ``previous_<id_col>``."""
    previous_df = numbered_df.select(
        *group_cols,
        (F.col("position") + 1).alias("position"),
        F.col(id_col).alias(f"previous_{id_col}"),
    )
    return numbered_df.join(previous_df, [*group_cols, "position"]).select(
        id_col, f"previous_{id_col}"
    )
