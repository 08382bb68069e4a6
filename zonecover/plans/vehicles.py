"""Analytics jobs over the compacted vehicle history and used-vehicle listings.

Each job reads only the signals it needs. Given a ``period``, it ignores all history outside that
date range, and its cost scales with the days selected.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.signals import SIGNALS
from zonecover.jobs import fleet_usage, upserts
from zonecover.models import consumption, health, usage
from zonecover.operators import activity, listings, places, series
from zonecover.operators.zones import select_postal_features
from zonecover.sources.tables import Tables
from zonecover.storage.folder import Delete
from zonecover.storage.history import ALL_DAYS, Period, open_history
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize, output_or_scratch

_log = logging.getLogger(__name__)

_CHARGE_SIGNALS = ["soc", "power_kw", "charging"]
_POSITION_SIGNALS = ["lat", "lon"]


def clean_vehicle_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delete: Delete | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Write a cleaned time series for each vehicle to a table partitioned by day."""
    history = _scan_history(spark, data_dir, period, *SIGNALS)
    cleaned = series.clean_series(history).withColumn("day", F.to_date("ts"))
    sink = Output(spark, output_or_scratch(spark, output, "series"), delete)
    return sink.replace("series", cleaned.hint("rebalance", "day"), ["day"]).drop("day")


def segment_vehicle_phases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delete: Delete | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Write each vehicle's charging, driving and parked phases."""
    history = _scan_history(spark, data_dir, period, "soc", "speed_kmh", "charging")
    phases = activity.detect_vehicle_phases(history)
    sink = Output(spark, output_or_scratch(spark, output, "phases"), delete)
    return sink.replace("phases", phases)


def vehicle_results_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily metrics per vehicle from the history, then upsert from new and late messages.

    If the history is a compacted folder, the upsert reads only the files it needs.
    """
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output, "results")
    history = open_history(spark, data_dir)
    upserts.build_vehicle_results(history, output)
    results = upserts.upsert_vehicle_results(
        history, tables["telemetry_messages"], output
    )
    return results.drop("day_odometer_km")


def fleet_usage_from_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delete: Delete | None = None,
) -> DataFrame:
    """Publish each fleet's daily driving, charging and parking metrics from the raw feeds."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output, "usage")
    feeds = tables["provider_responses"], tables["telemetry_messages"]
    return fleet_usage.publish_fleet_usage(*feeds, tables["vehicles"], output, delete)


def vehicle_trips(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Return each vehicle's trips, merged across short stops, with distance and top speed."""
    return activity.vehicle_trips(
        _scan_history(spark, data_dir, period, "odometer_km", "speed_kmh")
    )


def charging_sessions(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Return each vehicle's charging sessions and the energy they delivered."""
    return activity.charging_sessions(
        _scan_history(spark, data_dir, period, *_CHARGE_SIGNALS)
    )


def battery_health(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Estimate each vehicle's remaining battery capacity from its charging history."""
    history = _scan_history(spark, data_dir, period, *_CHARGE_SIGNALS)
    return activity.estimate_battery_health(
        history, Tables(spark, data_dir)["vehicles"]
    )


def vehicle_battery_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delete: Delete | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Write each vehicle's measured battery health with market stats from comparable listings.

    The reports are sorted by fleet to enable file skipping when filtering on ``fleet_id``.
    """
    tables = Tables(spark, data_dir)
    history = _scan_history(spark, data_dir, period, *_CHARGE_SIGNALS)
    vehicles = tables["vehicles"]
    vehicle_health = (
        vehicles.select("vin", "fleet_id", "make", "model_name")
        .join(
            activity.estimate_battery_health(history, vehicles).select(
                "vin", "soh_pct"
            ),
            "vin",
        )
        .join(
            series.get_max_odometer(
                _scan_history(spark, data_dir, period, "odometer_km")
            ),
            "vin",
            "left",
        )
    )
    reports = listings.with_market_stats(
        vehicle_health, tables["battery_listings"]
    ).select(
        "vin",
        "fleet_id",
        "odometer_km",
        "soh_pct",
        "n_adverts",
        "market_soh",
        "market_price",
    )
    sink = Output(spark, output_or_scratch(spark, output, "reports"), delete)
    return sink.replace("reports", materialize(reports).orderBy("fleet_id", "vin"))


def reporting_gaps(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Find gaps of more than twelve hours in each vehicle's telemetry."""
    return series.reporting_gaps(
        open_history(spark, data_dir).scan("vin", "ts", period=period)
    )


def resample_hourly(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Resample each vehicle's readings to hourly intervals, forward-filling recent values."""
    history = _scan_history(spark, data_dir, period, "soc", "odometer_km", "charging")
    return series.resample_hourly(history)


def vehicle_zone_presence(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Aggregate reported vehicle positions by fleet and postal zone."""
    tables = Tables(spark, data_dir)
    history = open_history(spark, data_dir)
    postal_features = select_postal_features(tables["zone_features"])
    positions = history.scan(
        "vin", "ts", *_POSITION_SIGNALS, period=period, having=_POSITION_SIGNALS
    )
    return places.vehicle_zone_presence(positions, tables["vehicles"], postal_features)


def charging_sites(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Find charging sites by clustering adjacent locations where vehicles charged."""
    history = open_history(spark, data_dir)
    signals = ["charging", *_POSITION_SIGNALS]
    return places.charging_sites(
        history.scan("vin", *signals, period=period, having=signals)
    )


def consumption_model(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Fit energy consumption against speed and outside temperature for each vehicle model."""
    history = _scan_history(spark, data_dir, period, "speed_kmh", "power_kw", "temp_c")
    return consumption.fit_consumption_model(
        history, Tables(spark, data_dir)["vehicles"]
    )


def usage_segments(
    spark: SparkSession, data_dir: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Assign vehicle-days to four usage segments by driving, charging and state of charge."""
    history = _scan_history(spark, data_dir, period, "soc", "speed_kmh", "charging")
    return usage.assign_usage_segments(usage.usage_figures(history))


def listings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest row for each listing, with its last reported battery health.

    The newer half of the scraped records is loaded first so that the table is usable early. The
    older half is backfilled afterwards.
    """
    scraped_listings = Tables(spark, data_dir)["battery_listings"]
    scrape_day = F.unix_date(F.to_date("scraped_at"))
    is_recent = scrape_day >= (
        scraped_listings.agg(F.percentile_approx(scrape_day, 0.5)).first()[0] or 0
    )
    output = output_or_scratch(spark, output, "listings")
    upserts.upsert_listings(scraped_listings.filter(is_recent), output)
    return upserts.upsert_listings(scraped_listings.filter(~is_recent), output).drop(
        "soh_seen"
    )


def battery_health_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the predicted battery health for every listing, and the error on the holdout set."""
    scored_listings = health.predict_health(Tables(spark, data_dir)["battery_listings"])
    load = Output(spark, output_or_scratch(spark, output, "health")).begin()
    predictions = load.write("predictions", scored_listings)
    holdout_error = load.write("held_out_error", health.held_out_error(predictions))
    load.commit(full=True)
    _log.info(
        "Battery health error on held-out listings: %s", holdout_error.first().asDict()
    )
    return predictions


def _scan_history(
    spark: SparkSession, data_dir: str, period: Period, *signals: str
) -> DataFrame:
    return open_history(spark, data_dir).scan(
        "event_id", "vin", "ts", *signals, period=period
    )
