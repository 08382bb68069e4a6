"""Streaming queries over map users' requests and file uploads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.functions.codes import unless_missing, zone_code
from zonecover.operators.coverage import with_coverage
from zonecover.operators.joins import prefilter_by_keys, lookup, restrict
from zonecover.operators.matching import match_codes
from zonecover.operators.zones import MAP_KEY, select_zone_key, build_zone_domain
from zonecover.session import enable_rocksdb_state_store
from zonecover.sources.uploads import REQUIRED_COMPONENTS, select_loose_components
from zonecover.storage.batches import BatchStore, latest_by
from zonecover.storage.folder import Location
from zonecover.storage.scratch import materialize
from zonecover.streaming.sinks import (
    ROWS_DIR,
    RunningStream,
    start,
    store_changes,
    upsert_to_table,
)

_CELL_COUNTS_SCHEMA = "map_id long, cell string, n_rows long, first_asked timestamp_ntz"

get_latest_cells = latest_by("map_id", "cell")
get_latest_coverage = latest_by("map_id")
get_latest_bundles = latest_by("upload_id", "stem")


def track_coverage(
    requests: DataFrame,
    maps: DataFrame,
    features: DataFrame,
    folder: Location,
    trigger_interval: timedelta | None = None,
) -> RunningStream:
    """Track each map's coverage and the time it last increased as ``requests`` arrive.

    The stream counts rows per map and raw cell value. Each micro-batch recomputes coverage from
    those counts, but only for maps that received new rows. Counts are stored sorted by ``map_id``
    to enable data skipping for the other maps. Zones are read once, when the stream starts.
    """
    enable_rocksdb_state_store(requests.sparkSession)
    domain = materialize(build_zone_domain(select_zone_key(features)))
    counts = requests.groupBy("map_id", F.coalesce("cp", F.lit("")).alias("cell")).agg(
        F.count("*").alias("n_rows"), F.min("imported_at").alias("first_asked")
    )

    def compute_coverage(cell_counts: DataFrame) -> DataFrame:
        code = zone_code(unless_missing(F.col("cell")), F.col("map_mode"))
        code_counts = (
            lookup(cell_counts, maps.select(*MAP_KEY), "map_id")
            .groupBy(*MAP_KEY, code.alias("code"))
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("first_asked").alias("first_asked"),
            )
        )
        totals = (
            match_codes(code_counts, domain)
            .groupBy(*MAP_KEY)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.count_if("found").alias("n_selected"),
                F.max(F.when(F.col("found"), F.col("first_asked"))).alias("grown_at"),
            )
        )
        coverage = with_coverage(totals, domain)
        return coverage.select(
            "map_id", "n_rows", "n_selected", "coverage_pct", "grown_at"
        )

    counts_store = open_cell_counts(requests.sparkSession, folder)
    coverage_store = BatchStore(
        requests.sparkSession, f"{folder}/{ROWS_DIR}", compute_coverage(counts).schema
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        store_changes(counts_store, updates, batch_id)
        updates = counts_store.read(batch_id)
        affected_counts = restrict(
            prefilter_by_keys(counts_store.read(), updates, "map_id"), updates, "map_id"
        )
        coverage_store.write(
            compute_coverage(get_latest_cells(affected_counts)), batch_id
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(process_batch)
    return RunningStream(
        start(writer, folder, trigger_interval),
        lambda: get_latest_coverage(coverage_store.read()),
    )


def open_cell_counts(spark: SparkSession, folder: Location) -> BatchStore:
    """Open the store of counts per map and raw cell value maintained by ``track_coverage``."""
    return BatchStore(spark, f"{folder}/asked", _CELL_COUNTS_SCHEMA, sorted_by="map_id")


def track_bundle_completion(
    files: DataFrame, folder: Location, trigger_interval: timedelta | None = None
) -> RunningStream:
    """Track when the first and last required components of each loose-file bundle arrived."""
    component = F.col("component")
    uploaded_at = F.col("uploaded_at")
    arrival_times = F.array(
        *(F.min(F.when(component == name, uploaded_at)) for name in REQUIRED_COMPONENTS)
    )
    is_complete = F.forall(arrival_times, lambda ts: ts.isNotNull())
    bundles = (
        select_loose_components(files)
        .filter(component.isin(REQUIRED_COMPONENTS))
        .groupBy("upload_id", "stem")
        .agg(
            F.count("*").alias("n_files"),
            F.min(uploaded_at).alias("started_at"),
            F.when(is_complete, F.array_max(arrival_times)).alias("completed_at"),
        )
    )
    return upsert_to_table(bundles, get_latest_bundles, folder, trigger_interval)
