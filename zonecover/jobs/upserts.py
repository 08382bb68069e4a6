"""Jobs that maintain tables through incremental upserts.

Each load writes only the rows it changes. Loads are idempotent, and the result matches a full
recomputation regardless of load order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.operators.editions import EDITION_COLUMNS, compute_zone_validity
from zonecover.operators.joins import restrict
from zonecover.operators.listings import sightings_to_listings, merge_listings
from zonecover.operators.messages import distinct_messages, with_signals
from zonecover.operators.series import (
    VEHICLE_DAY_KEY,
    compute_daily_metrics,
    get_vehicle_days,
    with_distances,
)
from zonecover.operators.zones import select_postal_features, build_zone_domain
from zonecover.storage.folder import Location
from zonecover.storage.history import READING_KEY, HistoryTable, Readings, as_history
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize

_READING_COLUMNS = ["vin", "event_id", "ts", "soc", "odometer_km"]
_SIGHTING_KEY = ["listing_id", "scraped_at"]


def build_vehicle_results(history: Readings, output: Location) -> DataFrame:
    """Rebuild the ``results`` table of daily metrics per vehicle using only ``history``."""
    history = as_history(history)
    load = Output(history.spark, output).begin()
    load.write("revisions", history.revisions())
    readings = history.scan(*_READING_COLUMNS)
    results = load.write("results", with_distances(compute_daily_metrics(readings)))
    load.write("applied", readings.filter(F.lit(False)))
    load.commit(full=True)
    return results


def upsert_vehicle_results(
    history: Readings, deliveries: DataFrame, output: Location
) -> DataFrame:
    """Upsert ``history`` changes and new messages into the table from ``build_vehicle_results``.

    Only vehicle-days with new messages and days revised by a merge since the last load are
    recomputed. For a history folder, only their files are read; a plain table must be scanned to
    find them. Odometer values carry forward, so a late-arriving message can also change the
    vehicle's later rows. Messages are retained in the ``applied`` table for future loads until
    ``folding.fold_upserts`` finds them in the history. Returns the full table.
    """
    history = as_history(history)
    store = Output(history.spark, output)
    applied = HistoryTable(store.read("applied"))
    messages = with_signals(distinct_messages(deliveries, "vin", "ts", "payload"))
    messages = new_readings = materialize(messages.select(*_READING_COLUMNS))
    for source in (history, applied):
        new_readings = new_readings.join(
            source.stored_keys(messages), READING_KEY, "left_anti"
        )

    load = store.begin()
    new_readings = load.write("applied", new_readings.sortWithinPartitions("event_id"))
    revised_days = history.revisions().subtract(store.current("revisions", ["day"]))
    revised_days = load.write("revisions", revised_days)
    affected_keys = materialize(
        get_vehicle_days(new_readings)
        .union(history.vehicles_on(revised_days))
        .distinct()
    )
    compacted, staged = (
        source.read_vehicle_days(affected_keys, *_READING_COLUMNS)
        for source in (history, applied)
    )
    recomputed = compute_daily_metrics(
        materialize(compacted.union(staged).unionByName(new_readings))
    )

    existing = materialize(
        restrict(store.current("results", VEHICLE_DAY_KEY), affected_keys, "vin")
    )
    other_days = existing.join(affected_keys, VEHICLE_DAY_KEY, "left_anti").select(
        *recomputed.columns
    )
    load.write(
        "results", with_distances(recomputed.union(other_days)).exceptAll(existing)
    )
    load.commit(full=False)
    return store.current("results", VEHICLE_DAY_KEY)


def upsert_listings(sightings: DataFrame, output: Location) -> DataFrame:
    """Upsert sightings into the ``listings`` table, one row per listing, and return the table."""
    store = Output(sightings.sparkSession, output)
    new_sightings = sightings.distinct()
    if store.loads():
        new_sightings = new_sightings.join(
            store.read("sightings"), _SIGHTING_KEY, "left_anti"
        )

    load = store.begin()
    listings = sightings_to_listings(load.write("sightings", new_sightings))
    if store.loads():
        existing = store.current("listings", ["listing_id"])
        listings = listings.unionByName(restrict(existing, listings, "listing_id"))
    load.write("listings", merge_listings(listings))
    load.commit(full=False)
    return store.current("listings", ["listing_id"])


def merge_editions(
    layers: DataFrame, features: DataFrame, output: Location
) -> DataFrame:
    """Merge ``layers`` into the postal zone ``validity`` table and return the table.

    A backfilled edition can split or merge existing validity intervals, so those of the territories
    in this load are recomputed from the stored ``zones``. Features from earlier loads are not read.
    """
    store = Output(layers.sparkSession, output)
    load = store.begin()
    editions = load.write("editions", layers.select(*EDITION_COLUMNS))
    postal_features = select_postal_features(restrict(features, editions, "layer_id"))
    zones = load.write(
        "zones", build_zone_domain(postal_features).select("layer_id", "code")
    )
    if store.loads():
        existing_editions = store.current("editions", ["layer_id"]).join(
            editions, "layer_id", "left_anti"
        )
        related_editions = restrict(existing_editions, editions, "territory_id")
        existing_zones = store.current("zones", ["layer_id"], "editions")
        zones = zones.unionByName(
            restrict(existing_zones, related_editions, "layer_id")
        )
        editions = editions.unionByName(related_editions)
    load.write("validity", compute_zone_validity(editions, zones))
    load.commit(full=False)
    return store.current("validity", ["territory_id"], "editions")
