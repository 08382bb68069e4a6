"""Test that out-of-order and replayed incremental loads match a full recomputation."""

from random import Random

import pytest

from tests.messages import A, B, message
from tests.support import (
    assert_same_rows,
    read_table,
    collect_records,
    run_sql,
    table,
    values,
)
from zonecover.jobs import upserts
from zonecover.jobs.compaction import merge_messages
from zonecover.plans import sql
from zonecover.plans.vehicles import vehicle_results_upsert
from zonecover.sources.tables import Tables
from zonecover.storage.history import History, HistoryTable
from zonecover.storage.output import Output


def loads_with_replay(spark, folder, table_name):
    rows = read_table(folder, table_name)
    Random(0).shuffle(rows)
    return [table(spark, table_name, rows[start::3]) for start in (0, 1, 2, 0)]


def count_last_load_rows(spark, output_dir, table_name):
    return spark.read.parquet(
        Output(spark, output_dir).loads()[-1].location(table_name)
    ).count()


def test_listings_upsert_matches_full_recomputation(spark, awkward_tables, tmp_path):
    for batch_df in loads_with_replay(spark, awkward_tables, "battery_listings"):
        listings = upserts.upsert_listings(batch_df, tmp_path)
    expected = run_sql(awkward_tables, sql.load_plan_statements()["listings_upsert"])
    assert_same_rows(listings.drop("soh_seen"), expected)
    assert count_last_load_rows(spark, tmp_path, "listings") == 0


def test_vehicle_results_upsert_matches_full_recomputation(
    spark, awkward_tables, tmp_path
):
    history = Tables(spark, awkward_tables)["telemetry_history"]
    upserts.build_vehicle_results(history, tmp_path)
    for deliveries in loads_with_replay(spark, awkward_tables, "telemetry_messages"):
        results = upserts.upsert_vehicle_results(history, deliveries, tmp_path)
    expected = run_sql(
        awkward_tables, sql.load_plan_statements()["vehicle_results_upsert"]
    )
    assert_same_rows(results.drop("day_odometer_km"), expected)
    assert count_last_load_rows(spark, tmp_path, "results") == 0


@pytest.mark.parametrize("also_sent", [True, False])
def test_vehicle_results_include_readings_compacted_between_upserts(
    spark, tmp_path, also_sent
):
    messages = [
        message(1, A, "01 12:00"),
        message(2, A, "02 12:00"),
        message(3, A, "02 13:00"),
    ]
    readings = [row | {"soc": row["event_id"]} for row in messages]
    initial_history, updated_history = (
        table(spark, "telemetry_history", readings[:count]) for count in (1, 3)
    )
    upserts.build_vehicle_results(initial_history, tmp_path / "kept")
    early_deliveries = table(spark, "telemetry_messages", messages[2:])
    upserts.upsert_vehicle_results(initial_history, early_deliveries, tmp_path / "kept")

    expected = collect_records(
        upserts.build_vehicle_results(updated_history, tmp_path / "anew")
    )
    deliveries = table(spark, "telemetry_messages", messages[1:2] if also_sent else [])
    for _ in range(2):
        results = upserts.upsert_vehicle_results(
            updated_history, deliveries, tmp_path / "kept"
        )
        assert_same_rows(results, expected)
    assert count_last_load_rows(spark, tmp_path / "kept", "results") == 0


def test_upsert_reads_only_affected_vehicle_days(spark, tmp_path):
    def create_messages_df(*messages):
        return table(spark, "telemetry_messages", messages)

    history_dir = tmp_path / "history"
    output_dir = tmp_path / "out"
    initial_messages = [
        message(1, A, "01 12:00"),
        message(2, A, "02 12:00"),
        message(3, B, "02 12:00"),
    ]
    merge_messages(create_messages_df(*initial_messages), history_dir)
    upserts.build_vehicle_results(History(spark, history_dir), output_dir)
    for file in history_dir.rglob("*.parquet"):
        if not file.match(f"day=02/{A}.parquet"):
            file.write_bytes(b"made unreadable for this test")

    merge_messages(create_messages_df(message(4, B, "03 12:00")), history_dir)
    late_deliveries = create_messages_df(message(5, A, "02 13:00"), initial_messages[1])
    results = upserts.upsert_vehicle_results(
        History(spark, history_dir), late_deliveries, output_dir
    )
    assert values(results, "vin", "soc_min", "soc_max", "n_readings") == [
        (A, 1, 1, 1),
        (A, 2, 5, 2),
        (B, 3, 3, 1),
        (B, 4, 4, 1),
    ]
    assert count_last_load_rows(spark, output_dir, "results") == 2


def test_compacted_history_returns_same_results_without_revision_scan(
    spark, awkward_tables, tmp_path, monkeypatch
):
    readings = Tables(spark, awkward_tables)["telemetry_history"]
    messages_file = "telemetry_messages.parquet"
    History(spark, tmp_path / "telemetry_history.parquet").merge(readings)
    (tmp_path / messages_file).symlink_to(awkward_tables / messages_file)
    monkeypatch.delattr(HistoryTable, "revisions")
    expected = run_sql(
        awkward_tables, sql.load_plan_statements()["vehicle_results_upsert"]
    )
    assert_same_rows(
        vehicle_results_upsert(spark, str(tmp_path)).drop("day_odometer_km"), expected
    )


def test_zone_validity_merge_matches_full_recomputation(
    spark, awkward_tables, tmp_path
):
    features = Tables(spark, awkward_tables)["zone_features"]
    for layers in loads_with_replay(spark, awkward_tables, "zone_layers"):
        validity = upserts.merge_editions(layers, features, tmp_path)
    assert_same_rows(
        validity,
        run_sql(awkward_tables, sql.load_plan_statements()["zone_validity_merge"]),
    )
