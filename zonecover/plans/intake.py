"""Reports on the raw message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.operators import intake
from zonecover.operators.joins import lookup
from zonecover.operators.messages import filter_valid_deliveries, get_rejected_messages
from zonecover.operators.providers import unify_feeds
from zonecover.sources.tables import Tables
from zonecover.storage.folder import Delete
from zonecover.storage.history import open_history
from zonecover.storage.output import Output
from zonecover.storage.scratch import output_or_scratch


def telemetry_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the messages that cannot be archived or parsed, each with its rejection reason."""
    rejects = get_rejected_messages(Tables(spark, data_dir)["telemetry_messages"])
    return Output(spark, output_or_scratch(spark, output, "rejects")).replace(
        "rejects", rejects
    )


def unify_provider_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delete: Delete | None = None,
) -> DataFrame:
    """Write provider responses and broker messages as a single time series in normalised units.

    Records that yield no measurement are written to the ``rejects`` table with a rejection reason.
    """
    tables = Tables(spark, data_dir)
    series, rejects = unify_feeds(
        tables["provider_responses"], tables["telemetry_messages"]
    )
    enriched_series = lookup(
        series, tables["vehicles"].select("vin", "make"), "vin", "left"
    )
    load = Output(spark, output_or_scratch(spark, output, "feeds"), delete).begin()
    written_series = load.write("series", enriched_series)
    load.write("rejects", rejects)
    load.commit(full=True)
    return written_series


def buffer_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate batching with a 1,000-message buffer per vehicle, flushed every 30 seconds."""
    return intake.buffer_by_vehicle(Tables(spark, data_dir)["telemetry_messages"])


def signal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload fields sent by each make, with their JSON types and frequencies."""
    tables = Tables(spark, data_dir)
    return intake.build_signal_catalog(tables["telemetry_messages"], tables["vehicles"])


def activation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicles with missing or unexpected telemetry."""
    tables = Tables(spark, data_dir)
    return intake.audit_activations(tables["telemetry_messages"], tables["vehicles"])


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active vehicles per day and per trailing week."""
    tables = Tables(spark, data_dir)
    recent = filter_valid_deliveries(tables["telemetry_messages"]).select("vin", "ts")
    archived = open_history(spark, data_dir).scan("vin", "ts")
    return intake.estimate_active_vehicles(archived.union(recent))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay quantiles, to check whether compacting at midnight is safe."""
    return intake.estimate_delays(Tables(spark, data_dir)["telemetry_messages"])


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: vehicles that send a disproportionate number of messages."""
    heavy_hitters = intake.find_heavy_hitters(
        Tables(spark, data_dir)["telemetry_messages"]
    )
    return heavy_hitters.select(
        "day", "vin", "n_total", F.col("n_deliveries").alias("n_estimate")
    )
