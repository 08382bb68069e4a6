"""Plans that simulate telemetry archiving by replaying a message log.

Each plan creates its own landing area and history under ``spark.checkpoint.dir``, runs the
``zonecover.jobs.compaction`` jobs there, and summarises the resulting files.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.jobs import compaction
from zonecover.operators.messages import filter_valid_deliveries
from zonecover.operators.series import get_vehicle_days
from zonecover.sources.tables import Tables
from zonecover.storage.history import History
from zonecover.storage.landing import LandingArea
from zonecover.storage.scratch import ScratchFolder

_VEHICLE_DAY_KEY = ["day", "vin"]


def telemetry_compact_daily(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Land the message log and run daily compaction once, by default on the log's last date."""
    deliveries = Tables(spark, data_dir)["telemetry_messages"]
    scratch = ScratchFolder(spark, "archive")
    landing_dir = scratch / "landing"
    history_dir = scratch / "history"
    run_date = run_date or _get_received_date_range(deliveries)[1]

    LandingArea(spark, landing_dir).land_by_vehicle(deliveries, "log")
    compaction.compact_daily(spark, landing_dir, history_dir, run_date, scratch.delete)
    return _summarize_stored_days(History(spark, history_dir))


def telemetry_nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill nightly compaction, and count the archived rows and those still in landing."""
    deliveries = Tables(spark, data_dir)["telemetry_messages"]
    scratch = ScratchFolder(spark, "archive")
    landing_dir = scratch / "landing"
    history_dir = scratch / "history"
    first_date, last_date = _get_received_date_range(deliveries)
    compaction.backfill_nightly_runs(
        deliveries,
        landing_dir,
        history_dir,
        first_date + timedelta(1),
        last_date,
        scratch.delete,
    )

    compacted = _summarize_stored_days(History(spark, history_dir)).withColumnRenamed(
        "n_rows", "n_compacted"
    )
    landed = (
        LandingArea(spark, landing_dir)
        .lines()
        .groupBy(F.to_date("ts").alias("day"), "vin")
        .agg(F.count_distinct("event_id").alias("n_landed"))
    )
    count_cols = ["n_compacted", "n_landed", "n_files"]
    return (
        compacted.join(landed, _VEHICLE_DAY_KEY, "full")
        .fillna(0, count_cols)
        .select(*_VEHICLE_DAY_KEY, *count_cols)
    )


def telemetry_merge_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the stored history, and count rows per vehicle-day before and after."""
    tables = Tables(spark, data_dir)
    history_dir = ScratchFolder(spark, "archive") / "history"
    deliveries = tables["telemetry_messages"]
    history = History(spark, history_dir)
    history.merge(tables["telemetry_history"])
    added_counts = (
        compaction.merge_messages(deliveries, history_dir)
        .groupBy(F.to_date("ts").alias("day"), "vin")
        .agg(F.count("*").alias("n_added"))
    )
    merged = history.read_vehicle_days(
        get_vehicle_days(filter_valid_deliveries(deliveries)), "vin", "ts", "soc"
    )
    merged_summary = merged.groupBy(F.to_date("ts").alias("day"), "vin").agg(
        *_summary_aggregates("n_after")
    )
    n_before = (F.col("n_after") - F.col("n_added")).alias("n_before")
    return (
        get_vehicle_days(filter_valid_deliveries(deliveries))
        .join(added_counts, _VEHICLE_DAY_KEY, "left")
        .join(merged_summary, _VEHICLE_DAY_KEY, "left")
        .fillna(0, ["n_added", "n_after", "n_soc"])
        .select(
            *_VEHICLE_DAY_KEY,
            n_before,
            "n_added",
            "n_after",
            "n_soc",
            "first_ts",
            "last_ts"
        )
    )


def _summarize_stored_days(history: History) -> DataFrame:
    """Return the row counts, time range and file count of each stored vehicle-day."""
    readings = history.scan("vin", "ts", "soc", "file").withColumn(
        "day", F.to_date("ts")
    )
    n_files = F.count_distinct("file").alias("n_files")
    return readings.groupBy(*_VEHICLE_DAY_KEY).agg(
        *_summary_aggregates("n_rows"), n_files
    )


def _summary_aggregates(count_alias: str) -> list[Column]:
    return [
        F.count("*").alias(count_alias),
        F.count("soc").alias("n_soc"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def _get_received_date_range(deliveries: DataFrame) -> tuple[date, date]:
    """Return the first and last received dates, or an arbitrary placeholder for an empty log."""
    received_date = F.to_date("received_at")
    first_date, last_date = deliveries.agg(
        F.min(received_date), F.max(received_date)
    ).first()
    return first_date or date(1970, 1, 1), last_date or date(1970, 1, 1)
