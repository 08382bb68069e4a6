"""Skew-resistant window operations over each vehicle's readings.

A window partitioned by ``vin`` alone puts a whole vehicle in one task, and a test bench can send
a third of all rows. ``deduplicate_readings`` therefore splits each vehicle's readings into time
slices. Slices are processed independently, then at most two rows per slice are combined to
propagate results across slice boundaries.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonecover.functions.signals import with_sort_key
from zonecover.functions.times import hours_between, interval, time_bucket_index
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.ordering import top_n_per_group
from zonecover.storage.scratch import materialize

# A slice spans one day. Days with more rows than this are split into equal-width slices.
SLICE_ROWS = 20_000

_DAY_SECONDS = 24 * 3600

# An aggregate function that can be reapplied to partial results (sum, min or max), and its input.
Measure = tuple[Callable[[str], Column], Column]


def deduplicate_readings(history: DataFrame) -> DataFrame:
    """Deduplicate readings by ``vin`` and ``ts``, keeping the one with the highest ``event_id``.

    Adds ``slice``, a number that increases with time. The result is partitioned by vehicle and
    slice, so the operators below do not need to shuffle the readings again.
    """
    ts = F.col("ts")
    epoch_second = time_bucket_index(ts, timedelta(seconds=1))
    rows = history.withColumn("_second", epoch_second).withColumn(
        "slice", _slice_start(_DAY_SECONDS)
    )
    oversized_slices = materialize(_find_oversized_slices(rows, SLICE_ROWS))
    if not oversized_slices.isEmpty():
        width = F.coalesce(
            F.ceil(_DAY_SECONDS * SLICE_ROWS / F.col("count")), F.lit(_DAY_SECONDS)
        )
        rows = lookup(
            rows, broadcast_if_small(oversized_slices), ["vin", "slice"], "left"
        )
        rows = rows.select(*history.columns, _slice_start(width).alias("slice"))
        # A stuck clock makes one timestamp a hot key. Only deduplicating before the shuffle helps.
        if not _find_oversized_slices(rows, 4 * SLICE_ROWS).isEmpty():
            rows = top_n_per_group(rows, ["vin", "ts"], [F.desc("event_id")], 1)

    slice_window = Window.partitionBy("vin", "slice").orderBy("ts", "event_id")
    return (
        rows.withColumn("_next_ts", F.lead(ts).over(slice_window))
        .filter(~ts.eqNullSafe(F.col("_next_ts")))
        .select(*history.columns, "slice")
    )


def with_preceding_max(readings: DataFrame, column: str, name: str) -> DataFrame:
    """Add the maximum of ``column`` over the vehicle's earlier readings.

    Expects the output of ``deduplicate_readings``.
    """
    prior_slice_max = (
        readings.groupBy("vin", "slice")
        .agg(F.max(column).alias("_carried"))
        .withColumn(
            "_carried", F.max("_carried").over(_preceding_rows_window(["vin"], "slice"))
        )
    )
    in_slice_max = F.max(column).over(_preceding_rows_window(["vin", "slice"], "ts"))
    return readings.join(prior_slice_max, ["vin", "slice"]).select(
        *readings.columns, F.greatest(in_slice_max, "_carried").alias(name)
    )


def sessionize_by_state(
    readings: DataFrame,
    state: Column,
    max_gap: timedelta,
    measures: Mapping[str, Measure],
    integrand: Column | None = None,
) -> DataFrame:
    """Group consecutive readings with the same ``state``, at most ``max_gap`` apart, into sessions.

    Expects the output of ``deduplicate_readings`` and ignores readings with a null state. Returns
    one row per session with ``vin``, ``state``, ``started_at``, ``ended_at``, ``n_readings`` and
    the measures. With an ``integrand``, ``integral`` is the trapezoidal integral of its non-null
    values, in units times hours, or null if there are fewer than two.
    """
    ts = F.col("ts")
    measures = {
        "started_at": (F.min, ts),
        "ended_at": (F.max, ts),
        "n_readings": (F.sum, F.lit(1)),
        **measures,
    }
    if integrand is not None:
        measures["_head"] = (F.min, with_sort_key(integrand, "ts"))
        measures["_tail"] = (F.max, with_sort_key(integrand, "ts"))
        measures["integral"] = (F.sum, F.lit(None).cast("double"))

    def merge_segments(segments: DataFrame, can_merge: Column) -> DataFrame:
        """Merge consecutive segments of the same session within each vehicle and ``slice``."""
        slice_window = Window.partitionBy("vin", "slice").orderBy("started_at")
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_same_session = (
            can_merge
            & (F.col("state") == F.lag("state").over(slice_window))
            & (
                F.col("started_at")
                <= F.lag("ended_at").over(slice_window) + interval(max_gap)
            )
        )
        segments = segments.withColumn(
            "_opens", F.when(is_same_session, 0).otherwise(1)
        )
        segments = segments.withColumn("_run", F.sum("_opens").over(running_window))
        if integrand is not None:
            segments = _add_boundary_integral(segments)
        aggregates = (
            agg_func(name).alias(name) for name, (agg_func, _) in measures.items()
        )
        return segments.groupBy("vin", "slice", "_run", "state").agg(*aggregates)

    initial_segments = readings.select(
        "vin",
        "slice",
        state.alias("state"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    ).filter(F.col("state").isNotNull())
    segments = merge_segments(initial_segments, F.lit(True))

    # Only a slice's first and last segments can continue in another slice. Set their slice to null
    # to merge them in one window partition per vehicle, while interior segments stay distributed.
    is_first = F.col("_run") == 1
    is_last = F.col("_run") == F.max("_run").over(Window.partitionBy("vin", "slice"))
    segments = segments.withColumn(
        "slice", F.when(~is_first & ~is_last, F.col("slice"))
    )
    return merge_segments(segments, is_first).drop("slice", "_run", "_head", "_tail")


def aggregate_activity_slots(rows: DataFrame, width: timedelta) -> DataFrame:
    """Return the first and last ``ts`` and ``n_rows`` per vehicle and slot. Supports streaming.

    Rows within a time slot are less than ``width`` apart, so any gap of at least that length falls
    between two slots and can be detected from this summary alone.
    """
    return rows.groupBy("vin", time_bucket_index(F.col("ts"), width).alias("slot")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_rows"),
    )


def _slice_start(width: Column | int) -> Column:
    """Return the first second of a row's slice, with days split into ``width``-second slices."""
    return F.col("_second") - F.pmod("_second", _DAY_SECONDS) % width


def _find_oversized_slices(rows: DataFrame, n_rows: int) -> DataFrame:
    return rows.groupBy("vin", "slice").count().filter(F.col("count") > n_rows)


def _add_boundary_integral(segments: DataFrame) -> DataFrame:
    """Add the trapezoid area between a segment's first value and its session's previous value."""
    segments = segments.withColumn(
        "_before",
        F.max("_tail").over(
            _preceding_rows_window(["vin", "slice", "_run"], "started_at")
        ),
    )
    previous = F.col("_before")
    first = F.col("_head")
    integral = F.col("integral")
    gap_area = (
        (previous["value"] + first["value"])
        / 2
        * hours_between(previous["ts"], first["ts"])
    )
    return segments.withColumn(
        "integral", F.coalesce(integral + gap_area, integral, gap_area)
    )


def _preceding_rows_window(by: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
