"""Compact (fold) a table's many small batches or loads to keep reads and writes fast.

These are regular batch jobs that can run on any schedule. Each passes the files it replaces to
``delete`` and is safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession

from zonecover.operators.series import VEHICLE_DAY_KEY
from zonecover.sources.uploads import BUNDLE_KEY
from zonecover.storage.batches import BatchStore, as_appended
from zonecover.storage.folder import Delete, Location
from zonecover.storage.history import READING_KEY, Readings, as_history
from zonecover.storage.output import Output
from zonecover.streaming import requests, telemetry
from zonecover.streaming.sinks import ROWS_DIR


def by_vehicle(batches: DataFrame) -> DataFrame:
    """Sort all messages by vehicle and time, so that filters on ``vin`` skip most files."""
    return as_appended(batches).orderBy("vin", "ts", "event_id")


# Maps each streaming plan to the function that combines its output batches.
STREAMS = {
    "parse_telemetry": by_vehicle,
    "stream_activity_sessions": telemetry.total_activity,
    "stream_bundle_completion": requests.get_latest_bundles,
    "stream_coverage": requests.get_latest_coverage,
    "stream_daily_counts": telemetry.total_intake,
    "stream_latest_state": telemetry.get_latest_states,
}

# The tables of each import command and upsert plan, each with its upsert key and, if different,
# the table that lists a load's keys. Tables without a key are append-only.
UPSERTS = {
    "import-csv": dict.fromkeys(
        ["inputs", "requests", "quarantine"], (["map_id"], "inputs")
    ),
    "ingest-layers": dict.fromkeys(
        ["inputs", "features", "quarantine"], (BUNDLE_KEY, "inputs")
    ),
    "listings_upsert": {"sightings": (), "listings": (["listing_id"],)},
    "vehicle_results_upsert": {
        "applied": (),
        "revisions": (["day"],),
        "results": (VEHICLE_DAY_KEY,),
    },
    "zone_validity_merge": {
        "editions": (["layer_id"],),
        "zones": (["layer_id"], "editions"),
        "validity": (["territory_id"], "editions"),
    },
}


def fold_stream(
    spark: SparkSession,
    stream_name: str,
    folder: Location,
    delete: Delete | None = None,
) -> None:
    """Compact the output ``folder`` of one of the ``STREAMS``. Safe while the stream is running.

    Aggregates shrink when compacted, so they are merged into one batch. Messages do not, so only
    those since the last compaction are rewritten, keeping the cost proportional to the new data.
    """
    store = BatchStore(spark, f"{folder}/{ROWS_DIR}")
    combine_fn = STREAMS[stream_name]
    compact_fn = store.fold_recent if combine_fn is by_vehicle else store.fold
    compact_fn(combine_fn, delete)
    requests.open_cell_counts(spark, folder).fold(requests.get_latest_cells, delete)


def fold_upserts(
    spark: SparkSession,
    plan_name: str,
    folder: Location,
    delete: Delete | None = None,
    history: Readings | None = None,
) -> None:
    """Compact the output ``folder`` of one of the ``UPSERTS`` into one load. Run between upserts.

    The vehicle results retain messages applied before they reached the history, and every upsert
    scans them. If ``history`` is given, messages that have since been merged into it are dropped.
    """
    store = Output(spark, folder, delete)
    tables = {
        name: store.current(name, *key_spec) if key_spec else store.read(name)
        for name, key_spec in UPSERTS[plan_name].items()
    }
    if history is not None and "applied" in tables:
        compacted_keys_df = as_history(history).stored_keys(tables["applied"])
        tables["applied"] = tables["applied"].join(
            compacted_keys_df, READING_KEY, "left_anti"
        )
    load = store.begin()
    for name, df in tables.items():
        load.write(name, df)
    load.commit(full=True)
