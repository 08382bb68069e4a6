"""Compact telemetry from the landing area into the history, then release the JSON files.

A landing file is *released* (safe to delete) once all of its lines are in the history. These jobs
never delete files themselves. They pass released files to an optional ``delete`` callback as a
DataFrame with a ``uri`` column, always after the history has been written.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.times import midnight
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.messages import distinct_messages, with_signals
from zonecover.operators.ordering import top_n_per_group
from zonecover.session import repartition_across_cluster
from zonecover.storage.folder import Delete, Folder, Location
from zonecover.storage.history import READING_KEY, History, as_history
from zonecover.storage.landing import LandingArea
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize, materialize_to_parquet

_ONE_DAY = timedelta(days=1)
_COMPLETED_RUNS_DIR = "_nights"


def previous_utc_day(run_date: date) -> Column:
    """Return whether ``ts`` falls on the UTC day before ``run_date``."""
    return (F.col("ts") >= midnight(run_date - _ONE_DAY)) & (
        F.col("ts") < midnight(run_date)
    )


def compact_daily(
    spark: SparkSession,
    landing: Location,
    history: Location,
    run_date: date,
    delete: Delete | None = None,
    *,
    as_at_midnight: bool = False,
) -> DataFrame:
    """Run the nightly compaction, merging only the day before ``run_date`` into the history.

    A rerun inserts only newly landed messages. With ``as_at_midnight``, messages received after
    that day remain in the landing area. Returns the released files.
    """
    landing_area = LandingArea(spark, landing)
    lines_df = materialize_to_parquet(
        landing_area.lines(run_date - _ONE_DAY).drop("line")
    )
    is_eligible = F.col("sound") & previous_utc_day(run_date)
    if as_at_midnight:
        is_eligible &= F.coalesce("received_at", "ts") < midnight(run_date)
    History(spark, history).merge(_readings(lines_df.filter(is_eligible)))

    fully_merged_df = (
        lines_df.groupBy("file_path")
        .agg(F.bool_and(is_eligible).alias("whole"))
        .filter("whole")
    )
    released_df = materialize(
        landing_area.with_uri(fully_merged_df.select("file_path"))
    )
    if delete:
        delete(released_df)
    return released_df


def backfill_nightly_runs(
    deliveries_df: DataFrame,
    landing: Location,
    history: Location,
    first_run: date,
    last_run: date,
    delete: Delete | None = None,
) -> None:
    """Backfill nightly compaction from a delivery log, with one run as of 00:00 UTC on each date.

    Each run compacts the previous day's messages that were received before midnight. Late-arriving
    messages, and those received after the last run, remain in the landing area. Completed runs are
    checkpointed in the history folder, so an interrupted backfill resumes at the first incomplete
    run, and a date range can be split across any number of calls, even while the log grows. Days
    with no landed messages are skipped.
    """
    spark = deliveries_df.sparkSession
    landing_area = LandingArea(spark, landing)
    history_folder = Folder.at(spark, history)
    completed_runs = Folder(history_folder.uri_of(_COMPLETED_RUNS_DIR)).names()
    last_completed_run = max(map(date.fromisoformat, completed_runs), default=date.min)

    # Batch by received date so that only the files for pending days need to be scanned.
    received_at = F.col("received_at")
    batch_id = F.concat_ws("-", F.lit("received"), F.to_date(received_at))
    pending_df = deliveries_df.filter(received_at >= midnight(last_completed_run))
    landing_area.land_by_vehicle(
        landing_area.not_landed(pending_df, batch_id), batch_id
    )

    first_run = max(first_run, last_completed_run + _ONE_DAY)
    if first_run > last_run:
        return
    for day in landing_area.days(first_run - _ONE_DAY, last_run - _ONE_DAY):
        compact_daily(
            spark, landing, history, day + _ONE_DAY, delete, as_at_midnight=True
        )
        history_folder.write(f"{_COMPLETED_RUNS_DIR}/{day + _ONE_DAY}", b"")
    history_folder.write(f"{_COMPLETED_RUNS_DIR}/{last_run}", b"")


def merge_messages(deliveries_df: DataFrame, history: Location) -> DataFrame:
    """Merge new, late and replayed messages for any day into the history. Returns inserted rows."""
    messages_df = distinct_messages(
        repartition_across_cluster(deliveries_df, "event_id"), "vin", "ts", "payload"
    )
    return History(deliveries_df.sparkSession, history).merge(
        with_signals(messages_df, in_bulk=True)
    )


def resume_compaction(
    spark: SparkSession,
    landing: Location,
    history: Location,
    quarantine: Location,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Merge all remaining landing files into the history and return the inserted readings.

    Malformed lines, such as those truncated by an interrupted write, overwrite the
    ``unsound_lines`` table in the ``quarantine`` output folder. Messages are deduplicated, keeping
    the first line by ``file_path``. Files can be stored under any name if ``catalogue`` maps each
    ``stored_as`` path to its logical ``file_path``.
    """
    lines_df = LandingArea(spark, landing).lines()
    if catalogue is not None:
        path_lookup_df = broadcast_if_small(catalogue.select("stored_as", "file_path"))
        lines_df = lines_df.withColumnRenamed("file_path", "stored_as")
        lines_df = lookup(lines_df, path_lookup_df, "stored_as", "left")
        lines_df = lines_df.withColumn(
            "file_path", F.coalesce("file_path", "stored_as")
        )
    lines_df = materialize(
        lines_df.withColumn("line", F.when(~F.col("sound"), F.col("line")))
    )
    malformed_df = lines_df.filter(~F.col("sound")).select("file_path", "line")
    Output(spark, quarantine).replace("unsound_lines", malformed_df)
    return History(spark, history).merge(_readings(lines_df.filter("sound")))


def reconcile_landing_files(
    landing: Location, history: History | DataFrame, delete: Delete | None = None
) -> DataFrame:
    """Reconcile landing files against a history folder or table, returning one row per file.

    ``n_rows`` counts a file's lines and ``n_missing`` those not in the history, including the
    ``n_unsound`` malformed ones. A file with no missing lines is ``deletable`` and is released.
    """
    history = as_history(history)
    landing_area = LandingArea(history.spark, landing)
    files_df = landing_area.files()
    is_valid = F.col("sound")
    lines_df = materialize(
        landing_area.lines_of(files_df).select("file_path", "sound", *READING_KEY)
    )
    stored_keys_df = history.stored_keys(lines_df.filter(is_valid))
    count_exprs = {
        "n_rows": F.count("*"),
        "n_unsound": F.count_if(~is_valid),
        "n_missing": F.count_if(~is_valid | F.col("stored").isNull()),
    }
    file_counts_df = (
        lookup(
            lines_df,
            stored_keys_df.withColumn("stored", F.lit(True)),
            READING_KEY,
            "left",
        )
        .groupBy("file_path")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    report_df = materialize(
        files_df.select("file_path")
        .join(file_counts_df, "file_path", "left")
        .fillna(0, list(count_exprs))
        .withColumn("deletable", F.col("n_missing") == 0)
    )
    if delete:
        delete(landing_area.with_uri(report_df.filter("deletable")))
    return report_df


def _readings(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines, keeping the first per message, and parse their signals."""
    lines_df = repartition_across_cluster(lines_df.drop("line"), *READING_KEY)
    return with_signals(
        top_n_per_group(lines_df, READING_KEY, ["file_path", "place"], 1), in_bulk=True
    )
