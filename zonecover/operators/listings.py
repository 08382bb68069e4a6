"""Aggregate used-vehicle listings from their scraped snapshots (*sightings*)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.signals import last_non_null
from zonecover.operators.joins import lookup
from zonecover.operators.ordering import top_n_per_group, compute_exact_medians
from zonecover.storage.scratch import materialize

MILEAGE_BAND_KM = 20_000

LATEST_FIELDS = ["site_name", "make", "model_name", "odometer_km", "price_eur"]


def valid_reported_health() -> Column:
    """Return the reported battery state of health (SoH), or null if it is outside (0, 100]."""
    soh = F.col("soh_pct")
    return F.when((soh > 0) & (soh <= 100), soh)


def normalize_make_and_model(sightings: DataFrame) -> DataFrame:
    """Trim and lowercase the make and model."""
    return sightings.withColumns(
        {name: F.lower(F.trim(name)) for name in ("make", "model_name")}
    )


def sightings_to_listings(sightings: DataFrame) -> DataFrame:
    """Convert each sighting to one row in the listing schema."""
    scraped_at = F.col("scraped_at")
    return normalize_make_and_model(sightings).select(
        "listing_id",
        scraped_at.alias("first_seen"),
        scraped_at.alias("last_seen"),
        F.lit(1).cast("long").alias("n_sightings"),
        *LATEST_FIELDS,
        valid_reported_health().alias("soh_pct"),
        F.when(valid_reported_health().isNotNull(), scraped_at).alias("soh_seen"),
    )


def merge_listings(listings: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sightings, in any order, into one row per listing."""
    latest = F.max_by(F.struct(*LATEST_FIELDS), "last_seen")
    return listings.groupBy("listing_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_sightings").alias("n_sightings"),
        *(latest[name].alias(name) for name in LATEST_FIELDS),
        last_non_null(F.col("soh_pct"), "soh_seen").alias("soh_pct"),
        F.max("soh_seen").alias("soh_seen"),
    )


def with_market_stats(vehicles: DataFrame, sightings: DataFrame) -> DataFrame:
    """Add ``n_adverts`` and the medians ``market_soh`` and ``market_price`` of comparable listings.

    A listing is comparable if its latest sighting has a valid SoH and matches the vehicle's make,
    model and ``odometer_km`` band. Names are normalized before matching, and nulls never match.
    """
    segment_key = ["make", "model_name", "band"]

    def with_segment_key(df: DataFrame) -> DataFrame:
        mileage_band = F.floor(F.col("odometer_km") / MILEAGE_BAND_KM)
        return normalize_make_and_model(df).withColumn("band", mileage_band)

    def pivot_metric(metric: str, stat_col: str) -> Column:
        return F.max(F.when(F.col("figure") == metric, F.col(stat_col)))

    latest_sightings = top_n_per_group(
        sightings, ["listing_id"], [F.desc("scraped_at")], 1
    )
    metric_values = (
        with_segment_key(latest_sightings.filter(valid_reported_health().isNotNull()))
        .unpivot(
            [*segment_key, "listing_id"], ["soh_pct", "price_eur"], "figure", "value"
        )
        .dropna()
    )
    market_stats = (
        compute_exact_medians(
            materialize(metric_values), [*segment_key, "figure"], "value", "listing_id"
        )
        .groupBy(*segment_key)
        .agg(
            pivot_metric("soh_pct", "count").alias("n_adverts"),
            pivot_metric("soh_pct", "median").alias("market_soh"),
            pivot_metric("price_eur", "median").alias("market_price"),
        )
    )
    return (
        lookup(with_segment_key(vehicles), market_stats, segment_key, "left")
        .fillna(0, "n_adverts")
        .drop("band")
    )
