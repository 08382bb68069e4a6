"""Batch jobs that render presence maps from requests and report the result for each map.

Each job writes one load to an output folder: a ``summary`` table, the tables listed in its
docstring, and the files under ``maps``. For exports with logos or bitmaps, ``warnings`` lists the
logos and colours that could not be used. Each run replaces the previous one. Rerunning an
interrupted job with the same input resumes it and renders only the missing maps.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.codes import MODES, POSTAL
from zonecover.functions.labels import LIST_SEPARATOR, map_file_name
from zonecover.operators.coverage import coverage_summary, match_summary, with_coverage
from zonecover.operators.joins import prefilter_by_keys, restrict
from zonecover.operators.layer_keys import (
    key_uploaded_features,
    with_key_attribute,
    with_key_counts,
)
from zonecover.operators.matching import (
    deduplicate_codes,
    drop_null_codes,
    explode_zone_list,
    flag_presence,
    semi_join_maps,
    match_codes,
    get_matched_codes,
    extract_request_cells,
)
from zonecover.operators.selection import (
    SELECTION_COLUMNS,
    apply_quick_action,
    default_selection,
    resolve_selection,
)
from zonecover.operators.shapes import with_measures
from zonecover.operators.zones import (
    KEY_COLUMNS,
    MAP_KEY,
    select_zone_key,
    build_zone_domain,
    zone_keys,
)
from zonecover.rendering.export import Export, export_maps, export_warnings
from zonecover.rendering.logo import decode_logos
from zonecover.rendering.style import COLOR_ACTIVE, COLOR_INACTIVE, style_layer
from zonecover.session import repartition_across_cluster
from zonecover.sources.request_csv import list_latest_csv_files, scan_codes_csv
from zonecover.sources.shapefile import scan_shapefile
from zonecover.sources.uploads import files_in_folder, select_upload_bundles
from zonecover.storage.folder import Delete, Location
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize, materialize_to_parquet

DRAWN = "drawn"

_COLOURS = ["color_active", "color_inactive"]
_MATCH_COUNTS = ["n_requested", "n_matched", "n_unmatched", "n_present_features"]


@dataclass(frozen=True)
class MapSettings:
    """Configuration for a map rendering job.

    ``map_mode``, ``csv_column`` and the colours are defaults that a map can override in a column
    of the same name. ``key_columns`` maps each mode to the feature column used as the join key.
    ``logos`` holds per-map logos as ``(map_id, file_bytes)``. ``delete`` is a callback that
    receives the files of superseded runs.
    """

    map_mode: str = POSTAL
    csv_column: str | None = None
    color_active: str = COLOR_ACTIVE
    color_inactive: str = COLOR_INACTIVE
    key_columns: Mapping[str, str] = field(default_factory=KEY_COLUMNS.copy)
    export: Export = Export()
    logos: DataFrame | None = None
    delete: Delete | None = None

    def applied_to(self, maps: DataFrame) -> DataFrame:
        """Fill missing or null per-map settings with the defaults."""
        for name in ("map_mode", "csv_column", "color_active", "color_inactive"):
            default = F.lit(getattr(self, name)).cast("string")
            override_columns = [name] if name in maps.columns else []
            maps = maps.withColumn(name, F.coalesce(*override_columns, default))
        return maps


class BoundaryTables(NamedTuple):
    """Stored boundary data: the ``features`` table and a ``layers`` table with each ``crs``."""

    features: DataFrame
    layers: DataFrame


class DrawnMaps(NamedTuple):
    """The result of a run: its tables by name, and a folder with one subfolder per rendered map.

    ``shapes`` holds the features shown on the maps, each with its ``keys`` for both modes.
    """

    tables: dict[str, DataFrame]
    folder: str
    shapes: DataFrame

    def with_unknown_codes(self) -> DataFrame:
        """Return the summary with each map's ``unknown_codes`` concatenated in request order."""
        summary = self.tables["summary"]
        codes = self.tables["codes"]
        code_list = F.expr(
            f"listagg(code, '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY first_place)"
        )
        unmatched = (
            codes.filter(~F.col("found"))
            .groupBy("map_id")
            .agg(code_list.alias("unknown_codes"))
        )
        text = F.when(
            F.col("n_requested").isNotNull(), F.coalesce("unknown_codes", F.lit(""))
        )
        return summary.join(unmatched, "map_id", "left").withColumn(
            "unknown_codes", text
        )


def draw_from_lists(
    boundaries: BoundaryTables,
    maps: DataFrame,
    output: Location,
    settings: MapSettings = MapSettings(),
) -> DrawnMaps:
    """Render each map with a comma-separated ``zone_list``. ``codes`` holds the match results."""
    maps = settings.applied_to(maps.filter(F.col("zone_list").isNotNull()))
    return _match_and_draw(boundaries, maps, explode_zone_list(maps), output, settings)


def draw_from_rows(
    boundaries: BoundaryTables,
    maps: DataFrame,
    request_rows: DataFrame,
    output: Location,
    settings: MapSettings = MapSettings(),
) -> DrawnMaps:
    """Render each map with imported ``request_rows``. ``codes`` holds the match results."""
    maps = settings.applied_to(semi_join_maps(maps, request_rows))
    return _match_and_draw(
        boundaries, maps, extract_request_cells(request_rows), output, settings
    )


def draw_from_csv(
    boundaries: BoundaryTables,
    maps: DataFrame,
    csv_files: DataFrame | Location,
    output: Location,
    settings: MapSettings = MapSettings(),
) -> DrawnMaps:
    """Render each map with a CSV file. ``codes`` holds the match results.

    ``csv_files`` is a folder partitioned as ``map_id=7/<name>``, or an input for ``scan_codes_csv``.
    A map with an invalid file gets status ``csv_error`` and a ``problem``; others are unaffected.
    """
    maps = settings.applied_to(maps)
    if not isinstance(csv_files, DataFrame):
        csv_files = list_latest_csv_files(maps.sparkSession, csv_files, maps)
    files, records = scan_codes_csv(csv_files)
    cells = extract_request_cells(records, "raw_code", "record_no")
    return _match_and_draw(
        boundaries, maps, cells, output, settings, files.drop("version")
    )


def draw_from_sessions(
    boundaries: BoundaryTables,
    maps: DataFrame,
    request_rows: DataFrame,
    output: Location,
    settings: MapSettings = MapSettings(),
) -> DrawnMaps:
    """Render each saved session from its search, ``request_rows``, picked zones and quick action.

    ``selection`` holds each map's final zones. ``styled`` holds the features of the rendered maps
    with their presence flag and colour.
    """
    maps = settings.applied_to(maps)
    keyed_features = select_zone_key(boundaries.features, settings.key_columns)
    domain = materialize(build_zone_domain(keyed_features))
    imported_codes = get_matched_codes(
        deduplicate_codes(maps, extract_request_cells(request_rows)), domain
    )
    base_selection = materialize(resolve_selection(maps, imported_codes, domain))
    selection = materialize(apply_quick_action(maps, base_selection, domain))

    file_name = map_file_name(F.col("map_mode"), settings.export.formats[0])
    summary = coverage_summary(
        maps.select(*MAP_KEY, *_COLOURS), selection, domain
    ).withColumns(
        {
            "status": _status("n_selected"),
            "file_name": F.when(F.col("n_selected") > 0, file_name),
        }
    )
    map_results = materialize(summary)
    reports = {"summary": map_results.drop(*_COLOURS), "selection": selection}
    return _publish(
        boundaries, map_results, selection, reports, output, settings, keep_styled=True
    )


def draw_from_uploads(
    upload_dir: Location,
    uploads: DataFrame,
    output: Location,
    settings: MapSettings = MapSettings(),
    catalogue: DataFrame | None = None,
) -> DrawnMaps:
    """Load each upload's archive or individual files from ``upload_dir`` and render its map.

    ``uploads`` has ``upload_id``, ``map_mode``, ``key_column`` and ``zone_list``; a null list
    selects the first zones. A failed upload has the status ``bad_layer`` or ``no_column``,
    and its ``problem`` reports the missing files, the read error or the available columns.
    """
    uploads = settings.applied_to(uploads)
    files = files_in_folder(uploads.sparkSession, upload_dir, catalogue)
    bundles = select_upload_bundles(
        materialize(repartition_across_cluster(files, "file_id")), every_member=True
    )
    layers, features = scan_shapefile(bundles)
    checked_uploads = materialize(with_key_attribute(uploads, layers))
    keyed_features = materialize(key_uploaded_features(checked_uploads, features))
    domain = build_zone_domain(keyed_features)

    upload_id = F.col("upload_id")
    maps = checked_uploads.withColumns(
        {"map_id": upload_id, "layer_id": upload_id, "search_text": F.lit("")}
    )
    matched_codes = get_matched_codes(
        deduplicate_codes(maps, explode_zone_list(maps)), domain
    )
    default_codes = default_selection(maps.filter(F.col("zone_list").isNull()), domain)
    selection = materialize(
        matched_codes.select(*SELECTION_COLUMNS).union(default_codes)
    )

    has_error = F.col("problem").isNotNull()
    is_key_missing = ~F.col("found")
    missing_key_message = F.format_string(
        "no column '%s'; available: %s", "key_column", "available"
    )
    metric_columns = [
        "n_features",
        "n_zones",
        "n_selected",
        "n_present_features",
        "coverage_pct",
    ]
    coverage = coverage_summary(maps, selection, domain).drop("n_zones")
    error_status = F.when(has_error, "bad_layer").when(is_key_missing, "no_column")
    status = error_status.otherwise(_status("n_selected"))
    map_results = materialize(
        with_key_counts(coverage, keyed_features).withColumn("status", status)
    )
    summary = map_results.select(
        "upload_id",
        "status",
        *(
            F.when(~has_error & ~is_key_missing, F.col(name)).alias(name)
            for name in metric_columns
        ),
        F.coalesce("problem", F.when(is_key_missing, missing_key_message)).alias(
            "problem"
        ),
    )
    boundaries = BoundaryTables(
        keyed_features, maps.select("layer_id", F.col("prj").alias("crs"))
    )
    reports = {"summary": summary, "selection": selection}
    settings = replace(settings, key_columns=dict.fromkeys(MODES, "code"))
    return _publish(boundaries, map_results, selection, reports, output, settings)


def _match_and_draw(
    boundaries: BoundaryTables,
    maps: DataFrame,
    cells: DataFrame,
    output: Location,
    settings: MapSettings,
    files: DataFrame | None = None,
) -> DrawnMaps:
    keyed_features = select_zone_key(boundaries.features, settings.key_columns)
    domain = build_zone_domain(keyed_features)
    codes = materialize(
        match_codes(deduplicate_codes(maps, drop_null_codes(cells)), domain)
    )
    match_counts = maps.select(*MAP_KEY, *_COLOURS).join(
        match_summary(codes).drop("n_rows"), MAP_KEY, "left"
    )
    summary = with_coverage(
        match_counts.fillna(0, _MATCH_COUNTS), domain, "n_matched"
    ).withColumn("status", _status("n_matched"))
    if files is not None:
        is_valid_file = F.col("problem").isNull()
        summary = (
            summary.join(files, "map_id")
            .withColumns(
                {name: F.when(is_valid_file, F.col(name)) for name in _MATCH_COUNTS}
            )
            .withColumn(
                "status", F.when(is_valid_file, F.col("status")).otherwise("csv_error")
            )
        )
    map_results = materialize(summary)
    reports = {"summary": map_results.drop(*_COLOURS), "codes": codes}
    return _publish(
        boundaries, map_results, codes.filter("found"), reports, output, settings
    )


def _status(count_column: str) -> Column:
    return F.when(F.col(count_column) > 0, DRAWN).otherwise("no_match")


def _publish(
    boundaries: BoundaryTables,
    map_results: DataFrame,
    selection: DataFrame,
    reports: dict[str, DataFrame],
    output: Location,
    settings: MapSettings,
    keep_styled: bool = False,
) -> DrawnMaps:
    """Write the reports and render the maps whose ``status`` is ``DRAWN``, in a single load."""
    maps_to_render = map_results.filter(F.col("status") == DRAWN).select(
        *MAP_KEY, *_COLOURS
    )
    features = _get_map_features(
        maps_to_render, boundaries.features, settings.key_columns
    )
    logos = settings.logos and decode_logos(
        semi_join_maps(settings.logos, maps_to_render), settings.export.dpi
    )
    tables = dict(reports)
    if warnings := export_warnings(maps_to_render, settings.export, logos):
        tables["warnings"] = warnings
    if keep_styled:
        keyed_features = features.select("*", F.inline("keys"))
        tables["styled"] = style_layer(
            flag_presence(maps_to_render, keyed_features, selection)
        )

    inputs = filter(
        None,
        [
            maps_to_render,
            features.drop("geom"),
            boundaries.layers,
            logos,
            *reports.values(),
        ],
    )
    fingerprint = f"{settings.export} {_digest(*inputs)}"
    store = Output(maps_to_render.sparkSession, output, settings.delete)
    load = store.unfinished(fingerprint)
    if load and all(map(load.has, tables)):
        written_tables = {name: load.adopt(name, df) for name, df in tables.items()}
    else:
        load = store.begin(fingerprint)
        written_tables = {name: load.write(name, df) for name, df in tables.items()}

    folder = load.location("maps")
    export_maps(
        maps_to_render,
        selection,
        features,
        boundaries.layers,
        folder,
        settings.export,
        logos,
    )
    load.commit(full=True)
    return DrawnMaps(written_tables, folder, features.filter("has_rings"))


def _get_map_features(
    maps: DataFrame, features: DataFrame, key_columns: Mapping[str, str]
) -> DataFrame:
    """Return the features of the maps' layers, computing measures in a single geometry scan.

    Map extents, counts and the digest then need only the measures.
    """
    keys = zone_keys(features, key_columns).alias("keys")
    candidates = prefilter_by_keys(features, maps, "layer_id").select(
        "layer_id", "feature_id", "geom", keys
    )
    return materialize_to_parquet(
        with_measures(restrict(candidates, maps, "layer_id", bulky=True))
    )


def _digest(*tables: DataFrame) -> str:
    """Compute a checksum of the tables that is independent of row order."""
    hashes = (
        df.select(F.xxhash64(F.lit(i), *df.columns)) for i, df in enumerate(tables)
    )
    all_hashes = reduce(DataFrame.union, hashes).toDF("hash")
    return str(all_hashes.agg(F.sum(F.col("hash").cast("decimal(28,0)"))).first()[0])
