"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from datetime import UTC, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.messages import A, B, march_timestamp, message
from tests.support import (
    arrow_table,
    assert_same_rows,
    read_table,
    remove_files,
    run_sql,
    stages_run,
    values,
    write_tables,
)
from zonecover.jobs import folding
from zonecover.operators.messages import with_redelivery_watermark
from zonecover.plans import catalog, sql
from zonecover.sources.broker import ingest_telemetry, read_message_files
from zonecover.sources.tables import SCHEMAS
from zonecover.streaming.telemetry import (
    deduplicate_messages,
    write_messages_to_landing,
    parse_messages,
)

STREAMED_TABLES = {
    "telemetry_land_stream": "telemetry_messages",
    "parse_telemetry": "telemetry_messages",
    "stream_dedup_messages": "telemetry_messages",
    "stream_daily_counts": "telemetry_messages",
    "stream_latest_state": "telemetry_messages",
    "stream_activity_sessions": "telemetry_messages",
    "stream_coverage": "request_rows",
    "stream_bundle_completion": "bundle_files",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, awkward_tables, tmp_path, name
):
    streamed_table = STREAMED_TABLES[name]
    output_dir = tmp_path / "out"
    for static_table in SCHEMAS.keys() - {streamed_table}:
        (tmp_path / f"{static_table}.parquet").symlink_to(
            awkward_tables / f"{static_table}.parquet"
        )
    input_dir = tmp_path / f"{streamed_table}.parquet"
    input_dir.mkdir()
    rows = read_table(awkward_tables, streamed_table)
    Random(0).shuffle(rows)

    for batch_id in range(3):
        pq.write_table(
            arrow_table(streamed_table, rows[batch_id::3]),
            input_dir / f"{batch_id}.parquet",
        )
        result = catalog()[name](spark, str(tmp_path), str(output_dir))
        if batch_id == 1:
            # Simulate a crash after writing this batch but before committing it to the checkpoint.
            for commit_file in ("1", ".1.crc"):
                (output_dir / "_checkpoint/commits" / commit_file).unlink()
    expected = run_sql(awkward_tables, sql.load_plan_statements()[name])
    assert_same_rows(result, expected)

    if name in folding.STREAMS:
        folding.fold_stream(spark, name, output_dir, remove_files)
        assert {file.parent.name for file in output_dir.glob("rows/*/*.parquet")} == {
            "batches=0-1",
            "batches=2-2",
        }
        assert_same_rows(
            catalog()[name](spark, str(tmp_path), str(output_dir)), expected
        )


def test_running_stream_flushes_on_trigger_interval(spark, tmp_path):
    (tmp_path / "in").mkdir()
    deliveries = read_message_files(spark, tmp_path / "in")
    stream = write_messages_to_landing(
        deliveries, tmp_path / "landing", 2, timedelta(seconds=0.5)
    )
    try:
        messages = [message(event_id, A, "15 12:00") for event_id in range(3)]
        pq.write_table(
            arrow_table("telemetry_messages", messages), tmp_path / "new.parquet"
        )
        (tmp_path / "new.parquet").rename(tmp_path / "in/new.parquet")
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert values(stream.table(), "event_id") == [0, 1, 2]
    assert len(list(tmp_path.glob(f"landing/temp/{A}/*/*.json"))) == 2


def test_redelivery_watermark_bounds_state_size(spark, tmp_path):
    (tmp_path / "in").mkdir()
    deliveries = with_redelivery_watermark(
        read_message_files(spark, tmp_path / "in"), timedelta(2)
    )
    for day in (10, 20, 30):
        backlog = [message(day, A, "01 12:00", received=f"{day} 12:00")] * 2
        pq.write_table(
            arrow_table("telemetry_messages", backlog), tmp_path / f"in/{day}.parquet"
        )
        stream = parse_messages(deliveries, tmp_path / "out")
        stream.finish()
    assert values(stream.table(), "event_id") == [10, 20, 30]
    state = spark.read.load(str(tmp_path / "out/_checkpoint"), "statestore")
    assert values(state, "key.event_id") == [30]


def test_deduplicates_within_watermark_and_evicts_expired_state(spark, tmp_path):
    (tmp_path / "in").mkdir()
    deliveries = with_redelivery_watermark(
        read_message_files(spark, tmp_path / "in"), timedelta(2)
    )
    original = message(1, A, "01 12:00", received="10 12:00")
    duplicate = original | {"event_id": 2, "received_at": march_timestamp("11 12:00")}
    for i, row in enumerate(
        [original, duplicate, message(3, B, "01 12:00", received="20 12:00")]
    ):
        batch = arrow_table("telemetry_messages", [row, row, row | {"payload": None}])
        pq.write_table(batch, tmp_path / f"in/{i}.parquet")
        deduplicated = deduplicate_messages(deliveries, tmp_path / "out").finish()
    expected = [(A, None), (A, '{"soc":1}'), (B, None), (B, '{"soc":3}')]
    assert values(deduplicated, "vin", "payload") == expected
    state = spark.read.load(str(tmp_path / "out/_checkpoint"), "statestore")
    assert values(state, "key.vin") == [B, B]


def test_micro_batch_prunes_stored_counts_by_map_id(spark, tmp_path):
    write_tables(
        tmp_path,
        map_requests=[{"map_id": n, "layer_id": 1, "map_mode": "dept"} for n in (0, 1)],
        zone_features=[{"feature_id": n, "layer_id": 1, "dep": str(n)} for n in (1, 2)],
    )
    input_dir = tmp_path / "request_rows.parquet"
    output_dir = tmp_path / "out"
    input_dir.unlink()

    def ingest_batch(map_ids: range, code: str):
        ids = spark.range(map_ids.start, map_ids.stop, map_ids.step)
        ids.selectExpr("id AS map_id", f"'{code}' AS cp").write.parquet(
            str(input_dir), "append"
        )
        return catalog()["stream_coverage"](spark, str(tmp_path), str(output_dir))

    ingest_batch(range(600_000), "1")
    with stages_run(spark) as stages:
        coverage = ingest_batch(range(0, 600_000, 6000), "2")
    assert 100 < sum(stage.inputRecords() for stage in stages) < 300_000
    assert values(coverage, "map_id", "coverage_pct") == [(0, 100), (1, 50)]


def test_converts_kafka_records_to_messages(spark):
    received_at = march_timestamp("30 02:30").replace(tzinfo=UTC)
    payloads = [
        f'{{"vin":"{A}","ts":"2025-03-30T04:10:00.5+02:00"}}',
        '{"ts":"today"}',
        "{",
    ]
    records = spark.createDataFrame(
        [
            (B.encode(), text.encode(), partition, 7, received_at)
            for partition, text in enumerate(payloads)
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages = ingest_telemetry(records)
    assert values(messages, "event_id") == [
        (partition << 48) + 7 for partition in range(3)
    ]
    assert set(values(messages, "received_at")) == {march_timestamp("30 02:30")}
    assert values(messages, "vin", "ts", "payload") == [
        (A, march_timestamp("30 02:10:00.5"), payloads[0]),
        (B, None, payloads[2]),
        (B, None, payloads[1]),
    ]
