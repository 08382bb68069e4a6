"""Command-line interface. Run ``python -m zonecover <command> --help`` for details on each job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from zonecover.functions.codes import MODES, POSTAL
from zonecover.jobs import compaction, folding, imports, presence, publishing, upserts
from zonecover.operators.intake import BUFFER_SIZE, FLUSH_INTERVAL
from zonecover.operators.layer_keys import DEFAULT_KEY_ATTRIBUTES
from zonecover.operators.zones import KEY_COLUMNS
from zonecover.plans import catalog
from zonecover.plans.inputs import MapTables
from zonecover.rendering.export import FORMATS, SVG, Export
from zonecover.rendering.style import COLOR_ACTIVE, COLOR_INACTIVE, DOTS_PER_INCH
from zonecover.session import build_session
from zonecover.sources import broker, uploads
from zonecover.sources.request_csv import single_csv_file
from zonecover.sources.shapefile import read_shapefile
from zonecover.storage.folder import Delete
from zonecover.storage.history import History, Period
from zonecover.storage.output import Output
from zonecover.streaming.telemetry import write_messages_to_landing

_PREVIEW_ROWS = 40
# Maps plan parameters to their ``run`` options, where the names differ.
_OPTION_BY_PARAMETER = {"delete": "released", "period": "first-day or --last-day"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _parser().parse_args(argv)
    if options.command == "plans":
        for name, plan in catalog().items():
            print(f"{name:30} {plan.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("zonecover").setLevel(logging.INFO)
    try:
        options.job(spark or build_session(options.master), options)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined plan on a data folder."""
    plan = catalog()[options.plan]
    kwargs = {
        name: value for name in ("output", "logo") if (value := getattr(options, name))
    }
    if options.released:
        kwargs["delete"] = _make_release_callback(options)
    if any(period := Period(options.first_day, options.last_day)):
        if all(period) and period.first > period.last:
            raise ValueError("--first-day is after --last-day")
        kwargs["period"] = period
    if unknown := min(kwargs.keys() - signature(plan).parameters, default=None):
        raise ValueError(
            f"{options.plan} takes no --{_OPTION_BY_PARAMETER.get(unknown, unknown)}"
        )
    result_df = plan(spark, options.data, **kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        _show(result_df)


def _draw(spark: SparkSession, options: Namespace) -> None:
    """Render one map from a shapefile and a list or CSV file of codes."""
    features_df = read_shapefile(spark, options.shapefile)
    boundaries = presence.BoundaryTables(
        features_df, features_df.select("layer_id", "crs").distinct()
    )
    key_column = options.key_column or DEFAULT_KEY_ATTRIBUTES[options.mode]
    settings = _map_settings(options, {options.mode: key_column})
    maps_df = spark.createDataFrame(
        [(0, 0, options.zones)], "map_id long, layer_id long, zone_list string"
    )
    if options.csv:
        csv_file = single_csv_file(spark, options.csv, options.csv_column)
        result = presence.draw_from_csv(
            boundaries, maps_df, csv_file, options.output, settings
        )
    else:
        result = presence.draw_from_lists(boundaries, maps_df, options.output, settings)
    report = result.with_unknown_codes().drop("map_id", "layer_id").first()
    for name, value in report.asDict().items():
        if value is not None:
            print(f"{name:20} {value}")
    if report.status != presence.DRAWN:
        raise SystemExit("No map was drawn")
    print(f"The map is in {result.folder}/0")


def _draw_requests(spark: SparkSession, options: Namespace) -> None:
    """Render a data folder's map requests from CSV files (with --inbox) or their zone lists."""
    tables = MapTables(spark, options.data)
    key_override = {options.mode: options.key_column} if options.key_column else {}
    draw_args = options.output, _map_settings(options, KEY_COLUMNS | key_override)
    if options.inbox:
        result = presence.draw_from_csv(
            tables.boundaries, tables.maps, options.inbox, *draw_args
        )
    else:
        result = presence.draw_from_lists(tables.boundaries, tables.maps, *draw_args)
    _show_statuses(result)


def _draw_uploads(spark: SparkSession, options: Namespace) -> None:
    """Render one map per upload in a folder. --uploads is the Parquet table of upload settings."""
    uploads_df = spark.read.parquet(options.uploads)
    settings = _map_settings(options, KEY_COLUMNS)
    _show_statuses(
        presence.draw_from_uploads(options.inbox, uploads_df, options.output, settings)
    )


def _publish_layers(spark: SparkSession, options: Namespace) -> None:
    """Publish a folder's uploads as layers, making --output a data folder for the map commands."""
    files_df = uploads.files_in_folder(spark, options.inbox)
    uploads_df = spark.read.parquet(options.uploads)
    result = publishing.publish_layers(
        files_df, uploads_df, options.output, options.date
    )
    _show(result.quarantine)
    _show(result.missing_keys)


def _ingest_layers(spark: SparkSession, options: Namespace) -> None:
    """Ingest a folder's new archives and loose shapefiles, and show the quarantined ones."""
    files_df = uploads.files_in_folder(spark, options.inbox)
    bundles_df = uploads.scan_zip_bundles(files_df).unionByName(
        uploads.scan_loose_bundles(files_df)
    )
    quarantine_df = imports.ingest_bundles(bundles_df, options.output).quarantine
    _show(quarantine_df.select(*uploads.BUNDLE_KEY, "problem"))


def _import_csv(spark: SparkSession, options: Namespace) -> None:
    """Import a folder's CSV files of codes, and show the quarantined ones."""
    result = imports.import_requests(
        spark, options.inbox, options.output, options.csv_column
    )
    _show(result.quarantine.select("map_id", "file_name", "problem"))


def _land(spark: SparkSession, options: Namespace) -> None:
    """Land vehicle messages as JSON. --source is a folder of Parquet files or a Kafka topic."""
    if options.kafka:
        deliveries_df = broker.read_kafka(spark, options.kafka, options.source)
    else:
        deliveries_df = broker.read_message_files(spark, options.source)
    interval = None if options.once else timedelta(seconds=options.flush_seconds)
    stream = write_messages_to_landing(
        deliveries_df, options.landing, options.buffer_size, interval
    )
    stream.query.awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the UTC day before the run date."""
    on_release = _make_release_callback(options)
    compaction.compact_daily(
        spark, options.landing, options.history, options.run_date, on_release
    )


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Land a Parquet message log and backfill the nightly compaction runs."""
    deliveries_df = spark.read.parquet(options.messages)
    date_range = (options.first, options.last)
    on_release = _make_release_callback(options)
    compaction.backfill_nightly_runs(
        deliveries_df, options.landing, options.history, *date_range, on_release
    )


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet log of late or replayed messages into the history."""
    inserted_df = compaction.merge_messages(
        spark.read.parquet(options.messages), options.history
    )
    print(f"{inserted_df.count()} readings added")


def _resume(spark: SparkSession, options: Namespace) -> None:
    """Merge all messages remaining in the landing area into the history."""
    folders = options.landing, options.history, options.quarantine
    print(f"{compaction.resume_compaction(spark, *folders).count()} readings added")


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile landing files against the history, and show those that are not safe to delete."""
    history = History(spark, options.history)
    report_df = compaction.reconcile_landing_files(
        options.landing, history, _make_release_callback(options)
    )
    _show(report_df.filter("NOT deletable"))


def _update_results(spark: SparkSession, options: Namespace) -> None:
    """Upsert the daily per-vehicle metrics from the history and a message log."""
    history = History(spark, options.history)
    if not Output(spark, options.output).loads():
        upserts.build_vehicle_results(history, options.output)
    upserts.upsert_vehicle_results(
        history, spark.read.parquet(options.messages), options.output
    )


def _fold(spark: SparkSession, options: Namespace) -> None:
    """Compact the streaming batches or upsert loads that a plan has written to --output."""
    fold_args = spark, options.plan, options.output, _make_release_callback(options)
    if options.plan in folding.STREAMS:
        folding.fold_stream(*fold_args)
    else:
        folding.fold_upserts(
            *fold_args, History(spark, options.history) if options.history else None
        )


def _make_release_callback(options: Namespace) -> Delete | None:
    if not options.released:
        return None
    return (
        lambda files_df: files_df.select("uri")
        .write.mode("append")
        .text(options.released)
    )


def _map_settings(
    options: Namespace, key_columns: dict[str, str]
) -> presence.MapSettings:
    return presence.MapSettings(
        map_mode=options.mode,
        csv_column=options.csv_column,
        color_active=options.color_active,
        color_inactive=options.color_inactive,
        key_columns=key_columns,
        export=Export(options.formats, options.logo, options.dpi),
        delete=_make_release_callback(options),
    )


def _show(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=80)


def _show_statuses(result: presence.DrawnMaps) -> None:
    _show(result.tables["summary"].groupBy("status").count())
    print(f"Maps are in {result.folder}")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "zonecover", description="Presence maps and vehicle telemetry jobs."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="List the ready-made plans.")

    def add_command(name: str, job: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    run = add_command("run", _run, "data")
    run.add_argument("plan", choices=catalog(), metavar="plan")
    run.add_argument(
        "--output", help="folder for the tables and files that the plan writes"
    )
    run.add_argument("--logo", help="image for the plans that export maps")
    run.add_argument(
        "--result", help="new folder to write the result to, instead of showing it"
    )
    for bound in ("first", "last"):
        run.add_argument(
            f"--{bound}-day", type=date.fromisoformat, help="of the history to analyse"
        )

    draw = add_command("draw", _draw, "shapefile", "output")
    codes_group = draw.add_mutually_exclusive_group(required=True)
    codes_group.add_argument("--zones", help="comma-separated codes")
    codes_group.add_argument("--csv", help="CSV file with a column of codes")
    draw_requests = add_command("draw-requests", _draw_requests, "data", "output")
    draw_requests.add_argument(
        "--inbox", help="folder of CSV files, as map_id=7/<name>"
    )
    for subparser in (draw, draw_requests):
        subparser.add_argument(
            "--key-column", help="column of the layer that holds the zone key"
        )
        subparser.add_argument(
            "--csv-column", help="default: CP, or else the first column"
        )
    draw_uploads = add_command(
        "draw-uploads", _draw_uploads, "inbox", "uploads", "output"
    )
    draw_uploads.set_defaults(csv_column=None)
    for subparser in (draw, draw_requests, draw_uploads):
        subparser.add_argument("--mode", choices=MODES, default=POSTAL)
        subparser.add_argument("--color-active", default=COLOR_ACTIVE)
        subparser.add_argument("--color-inactive", default=COLOR_INACTIVE)
        subparser.add_argument("--formats", nargs="+", choices=FORMATS, default=[SVG])
        subparser.add_argument(
            "--dpi", type=int, default=DOTS_PER_INCH, help="resolution of a PNG"
        )
        subparser.add_argument(
            "--logo", help="PNG or JPEG image for the upper right corner"
        )
    publish = add_command(
        "publish-layers", _publish_layers, "inbox", "uploads", "output"
    )
    publish.add_argument(
        "--date", type=date.fromisoformat, required=True, help="of the editions"
    )
    add_command("ingest-layers", _ingest_layers, "inbox", "output")
    add_command("import-csv", _import_csv, "inbox", "output").add_argument(
        "--csv-column"
    )

    land = add_command("land", _land, "source", "landing")
    land.add_argument("--kafka", help="bootstrap servers")
    land.add_argument("--buffer-size", type=int, default=BUFFER_SIZE)
    land.add_argument(
        "--flush-seconds", type=float, default=FLUSH_INTERVAL.total_seconds()
    )
    land.add_argument(
        "--once", action="store_true", help="land what is there, then end"
    )

    compact = add_command("compact", _compact, "landing", "history")
    compact.add_argument("--run-date", type=date.fromisoformat, required=True)
    catch_up = add_command("catch-up", _catch_up, "messages", "landing", "history")
    catch_up.add_argument(
        "--first", type=date.fromisoformat, required=True, help="first run date"
    )
    catch_up.add_argument(
        "--last", type=date.fromisoformat, required=True, help="last run date"
    )
    reconcile = add_command("reconcile", _reconcile, "landing", "history")
    fold = add_command("fold", _fold, "output")
    fold.add_argument("plan", choices=[*folding.STREAMS, *folding.UPSERTS])
    fold.add_argument(
        "--history", help="lets the vehicle results forget the messages it holds"
    )
    for subparser in (
        run,
        draw,
        draw_requests,
        draw_uploads,
        compact,
        catch_up,
        reconcile,
        fold,
    ):
        subparser.add_argument(
            "--released", help="folder to list the files in that may now be deleted"
        )
    add_command("merge", _merge, "messages", "history")
    add_command("resume", _resume, "landing", "history", "quarantine")
    add_command("update-results", _update_results, "messages", "history", "output")
    return parser
