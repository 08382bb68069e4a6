"""End-to-end pipeline from raw feeds to daily driving, charging and parking totals per fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.operators.activity import aggregate_fleet_usage, compute_phase_distances
from zonecover.operators.providers import unify_feeds
from zonecover.operators.series import clean_series
from zonecover.storage.folder import Delete, Location
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize


def publish_fleet_usage(
    responses_df: DataFrame,
    deliveries_df: DataFrame,
    vehicles_df: DataFrame,
    output: Location,
    delete: Delete | None = None,
) -> DataFrame:
    """Unify and clean the feeds, segment them into phases, and return the aggregated usage.

    Each step reads the table written by the previous one: ``series``, ``cleaned``, ``phases`` and
    ``usage``. ``usage`` is sorted by fleet, so filters on ``fleet_id`` can skip files. Responses
    and messages that yield no measurement are written to ``rejects`` with a reason. All five tables
    are committed atomically and replace the previous run's, whose files are passed to ``delete``.
    """
    load = Output(vehicles_df.sparkSession, output, delete).begin()
    feeds = unify_feeds(responses_df, deliveries_df)
    load.write("rejects", feeds.rejects)
    series_df = load.write("series", feeds.series)
    cleaned_df = load.write(
        "cleaned", clean_series(_as_readings(series_df)).drop("event_id")
    )
    phases_df = load.write("phases", compute_phase_distances(_as_readings(cleaned_df)))
    totals_df = materialize(aggregate_fleet_usage(phases_df, vehicles_df))
    usage_df = load.write("usage", totals_df.orderBy("fleet_id", "day", "state"))
    load.commit(full=True)
    return usage_df


def _as_readings(series_df: DataFrame) -> DataFrame:
    """Add a placeholder ``event_id``. Rows are unique by vehicle and timestamp, so any ID works."""
    return series_df.withColumn("event_id", F.lit(0))
