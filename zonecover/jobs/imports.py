"""Ingest uploaded shapefiles and CSV files into tables, quarantining invalid ones."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.session import repartition_across_cluster
from zonecover.sources.request_csv import list_latest_csv_files, scan_codes_csv
from zonecover.sources.shapefile import scan_shapefile
from zonecover.sources.uploads import (
    BUNDLE_KEY,
    files_in_folder,
    scan_loose_bundles,
    scan_zip_bundles,
)
from zonecover.storage.folder import Location
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize


class ImportResult(NamedTuple):
    """The current contents of an import folder: loaded rows and quarantined inputs."""

    rows: DataFrame
    quarantine: DataFrame


def ingest_archives(
    spark: SparkSession,
    inbox: Location,
    output: Location,
    catalogue: DataFrame | None = None,
) -> ImportResult:
    """Load the shapefile from each ZIP archive under ``inbox`` into the ``features`` table."""
    return ingest_bundles(
        scan_zip_bundles(files_in_folder(spark, inbox, catalogue)), output
    )


def ingest_loose_files(
    spark: SparkSession,
    inbox: Location,
    output: Location,
    catalogue: DataFrame | None = None,
) -> ImportResult:
    """Load each unzipped shapefile bundle under ``inbox`` into the ``features`` table."""
    return ingest_bundles(
        scan_loose_bundles(files_in_folder(spark, inbox, catalogue)), output
    )


def ingest_bundles(bundles_df: DataFrame, output: Location) -> ImportResult:
    """Incrementally load new and changed bundles.

    A changed bundle replaces its previous features, and a corrected one is removed from quarantine.
    """
    return _import_changed(bundles_df, BUNDLE_KEY, scan_shapefile, output, "features")


def import_requests(
    spark: SparkSession,
    inbox: Location,
    output: Location,
    code_columns: DataFrame | str | None = None,
) -> ImportResult:
    """Load the code column of each map's CSV under ``inbox`` into the ``requests`` table.

    A new or changed file replaces its map's existing rows, even if it is now empty or rejected.
    Files whose path, size, modification time and code column match the last import are not opened.
    ``code_columns`` names the code column, for all maps or per map as ``(map_id, csv_column)``.
    """
    files_df = list_latest_csv_files(spark, inbox, code_columns)
    return _import_changed(files_df, ["map_id"], scan_codes_csv, output, "requests")


def _import_changed(
    inputs_df: DataFrame,
    key_cols: list[str],
    scan_fn: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    output: Location,
    table_name: str,
) -> ImportResult:
    """Scan inputs with a new or changed ``version`` and upsert their rows into ``table_name``."""
    store = Output(inputs_df.sparkSession, output)
    is_first_load = not store.loads()
    if (
        not is_first_load
        and "version" in (existing_df := store.current("inputs", key_cols)).columns
    ):
        inputs_df = materialize(
            repartition_across_cluster(
                inputs_df.join(existing_df, [*key_cols, "version"], "left_anti"),
                *key_cols,
            )
        )
    if is_first_load or not inputs_df.isEmpty():
        status_df, rows_df = scan_fn(inputs_df)
        load = store.begin()
        load.write(table_name, rows_df)
        status_df = load.write("inputs", status_df)
        load.write("quarantine", status_df.filter(F.col("problem").isNotNull()))
        load.commit(full=False)
    return ImportResult(
        *(
            store.current(table, key_cols, "inputs")
            for table in (table_name, "quarantine")
        )
    )
