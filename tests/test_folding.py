"""Test that folding (output compaction) preserves results and reduces what the next load reads."""

from random import Random

import pytest

from tests.messages import A, B, message
from tests.shapefiles import build_zip_archive, name_components, shapefile
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    put_files,
    read_table,
    remove_files,
    run_sql,
    table,
    values,
)
from zonecover.cli import main
from zonecover.jobs import imports, upserts
from zonecover.jobs.compaction import merge_messages
from zonecover.jobs.folding import fold_stream, fold_upserts
from zonecover.plans import sql
from zonecover.sources.tables import Tables
from zonecover.storage.batches import BatchStore
from zonecover.storage.history import History
from zonecover.storage.output import AtomicLoad, Output


def stop(*_, **__):
    raise InterruptedError("stopped for this test")


def log(spark, *messages):
    return table(spark, "telemetry_messages", messages)


def split_into_three_batches(spark, data_dir, table_name):
    rows = read_table(data_dir, table_name)
    Random(0).shuffle(rows)
    return [table(spark, table_name, rows[start::3]) for start in range(3)]


def folders_with_parquet(root_dir):
    return {file.parent.name for file in root_dir.rglob("*.parquet")}


def test_parsed_messages_are_compacted_once_despite_interruption(spark, tmp_path):
    store = BatchStore(spark, tmp_path / "rows")

    def write_batches(*batch_ids):
        for batch_id in batch_ids:
            store.write(
                log(spark, message(batch_id, [B, A][batch_id % 2], "15 12:00")),
                batch_id,
            )

    write_batches(0, 1, 2)
    with pytest.raises(InterruptedError):
        fold_stream(spark, "parse_telemetry", tmp_path, stop)
    mtimes_before = get_file_mtimes(tmp_path / "rows/batches=0-1")
    write_batches(3, 4)
    fold_stream(spark, "parse_telemetry", tmp_path, remove_files)

    assert folders_with_parquet(tmp_path) == {
        "batches=0-1",
        "batches=2-3",
        "batches=4-4",
    }
    assert get_file_mtimes(tmp_path / "rows/batches=0-1") == mtimes_before
    assert values(store.read(), "event_id") == [0, 1, 2, 3, 4]
    assert [row.vin for row in store.read(2, 3).collect()] == [A, B]


def test_vehicle_results_compaction_prunes_only_applied_ids_in_history(spark, tmp_path):
    history_dir = tmp_path / "history"
    output_dir = tmp_path / "out"
    history = History(spark, history_dir)
    compacted = message(1, A, "01 12:00")
    pending = message(2, A, "01 13:00")
    upserts.build_vehicle_results(history, output_dir)
    upserts.upsert_vehicle_results(history, log(spark, compacted, pending), output_dir)
    merge_messages(log(spark, compacted, message(3, B, "02 12:00")), history_dir)

    main(
        [
            "fold",
            "vehicle_results_upsert",
            f"--output={output_dir}",
            f"--history={history_dir}",
        ],
        spark,
    )
    assert values(Output(spark, output_dir).read("applied"), "event_id") == [2]
    assert len(Output(spark, output_dir).loads()) == 1

    incoming_df = log(spark, compacted, message(4, A, "01 14:00"))
    results_df = upserts.upsert_vehicle_results(history, incoming_df, output_dir)
    metrics = values(results_df, "vin", "soc_min", "soc_max", "n_readings")
    assert metrics == [(A, 1, 4, 3), (B, 3, 3, 1)]


def test_listings_upsert_after_failed_and_successful_compaction(
    spark, awkward_tables, tmp_path
):
    first_df, second_df, third_df = split_into_three_batches(
        spark, awkward_tables, "battery_listings"
    )
    upserts.upsert_listings(first_df, tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AtomicLoad, "commit", stop)
        fold_upserts(spark, "listings_upsert", tmp_path, remove_files)
    upserts.upsert_listings(second_df, tmp_path)
    fold_upserts(spark, "listings_upsert", tmp_path, remove_files)
    assert folders_with_parquet(tmp_path) == {"load=4"}

    listings_df = upserts.upsert_listings(third_df.union(first_df), tmp_path).drop(
        "soh_seen"
    )
    assert_same_rows(
        listings_df,
        run_sql(awkward_tables, sql.load_plan_statements()["listings_upsert"]),
    )


def test_zone_validity_merge_after_compaction(spark, awkward_tables, tmp_path):
    features_df = Tables(spark, awkward_tables)["zone_features"]
    for batch_id, layers_df in enumerate(
        split_into_three_batches(spark, awkward_tables, "zone_layers")
    ):
        if batch_id == 2:
            fold_upserts(spark, "zone_validity_merge", tmp_path, remove_files)
        validity_df = upserts.merge_editions(layers_df, features_df, tmp_path)
    assert_same_rows(
        validity_df,
        run_sql(awkward_tables, sql.load_plan_statements()["zone_validity_merge"]),
    )


def test_compaction_does_not_restore_features_from_replaced_archive(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    valid_zip = build_zip_archive(
        name_components("a", shapefile([(None, "59", "1", "Lille")]))
    )
    for files in (
        {"a.zip": valid_zip, "b.zip": b""},
        {"a.zip": b"", "b.zip": valid_zip},
    ):
        imports.ingest_archives(spark, put_files(input_dir, files), output_dir)
    fold_upserts(spark, "ingest-layers", output_dir, remove_files)
    features_df, quarantine_df = imports.ingest_archives(spark, input_dir, output_dir)
    assert (values(features_df, "source"), values(quarantine_df, "source")) == (
        ["b.zip"],
        ["a.zip"],
    )
    assert folders_with_parquet(output_dir) == {"load=3"}
