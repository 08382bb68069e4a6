"""Streaming jobs that process a table's available files and then stop.

Rerunning a job with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from zonecover.sources.tables import Tables
from zonecover.storage.scratch import output_or_scratch
from zonecover.streaming import requests, telemetry


def telemetry_land_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the raw messages as JSON in one folder per vehicle, and read them back."""
    folder = output_or_scratch(spark, output, "landing")
    return telemetry.write_messages_to_landing(
        _read_message_stream(spark, data_dir), folder, flush_interval=None
    ).finish()


def parse_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw messages into typed signal columns."""
    folder = output_or_scratch(spark, output, "parsed")
    return telemetry.parse_messages(
        _read_message_stream(spark, data_dir), folder
    ).finish()


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate messages, dropping broker redeliveries and vehicle resends."""
    folder = output_or_scratch(spark, output, "distinct")
    return telemetry.deduplicate_messages(
        _read_message_stream(spark, data_dir), folder
    ).finish()


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count messages, redeliveries and late arrivals per vehicle and day."""
    folder = output_or_scratch(spark, output, "intake")
    return telemetry.count_daily_messages(
        _read_message_stream(spark, data_dir), folder
    ).finish()


def stream_latest_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each vehicle's latest state of charge, odometer reading and position."""
    folder = output_or_scratch(spark, output, "state")
    return telemetry.track_latest_state(
        _read_message_stream(spark, data_dir), folder
    ).finish()


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each vehicle's messages into periods of activity."""
    folder = output_or_scratch(spark, output, "sessions")
    return telemetry.track_activity_sessions(
        _read_message_stream(spark, data_dir), folder
    ).finish()


def stream_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each map's coverage as its request rows arrive."""
    tables = Tables(spark, data_dir)
    folder = output_or_scratch(spark, output, "coverage")
    return requests.track_coverage(
        tables.stream("request_rows"),
        tables["map_requests"],
        tables["zone_features"],
        folder,
    ).finish()


def stream_bundle_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track when each bundle of loose shapefile components has all the files required to load."""
    files = Tables(spark, data_dir).stream("bundle_files")
    folder = output_or_scratch(spark, output, "bundles")
    return requests.track_bundle_completion(files, folder).finish()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("telemetry_messages")
