"""Test that history files are listed and read in Spark tasks, regardless of file count."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.messages import A, B, message
from tests.support import (
    assert_same_rows,
    put_files,
    read_table,
    run_sql,
    table,
    values,
    write_tables,
)
from zonecover.jobs.compaction import merge_messages
from zonecover.plans import catalog, sql
from zonecover.plans.vehicles import reporting_gaps
from zonecover.sources import listing
from zonecover.sources.tables import Tables
from zonecover.storage import named_files
from zonecover.storage.history import History, HistoryTable, Period, open_history


def corrupt_column(path, column: str) -> None:
    """Overwrite a column's Parquet pages so that any attempt to read them fails."""
    content = bytearray(path.read_bytes())
    metadata = pq.read_metadata(path)
    chunk = metadata.row_group(0).column(metadata.schema.names.index(column))
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    content[start : start + chunk.total_compressed_size] = (
        b"\xff" * chunk.total_compressed_size
    )
    path.write_bytes(content)
    with pytest.raises(OSError):
        pq.ParquetFile(path).read([column])


def test_compacted_history_matches_source_table(spark, awkward_tables, tmp_path):
    readings_df = Tables(spark, awkward_tables)["telemetry_history"]
    History(spark, tmp_path / "telemetry_history.parquet").merge(readings_df)
    scanned_df = open_history(spark, tmp_path).scan()
    assert scanned_df.schema == readings_df.schema
    assert_same_rows(scanned_df, read_table(awkward_tables, "telemetry_history"))

    gaps_df = reporting_gaps(spark, str(tmp_path))
    assert_same_rows(
        gaps_df, run_sql(awkward_tables, sql.load_plan_statements()["reporting_gaps"])
    )
    assert scanned_df.inputFiles() == gaps_df.inputFiles() == []


def test_scan_reports_source_file_and_skips_hidden_files(spark, tmp_path):
    assert History(spark, tmp_path / "absent").scan().isEmpty()
    log_df = table(
        spark,
        "telemetry_messages",
        [message(1, A, "10 12:00"), message(2, B, "11 12:00")],
    )
    merge_messages(log_df, tmp_path)
    month_dir = "year=2025/month=03"
    ignored_paths = [
        f"{month_dir}/day=10/.a.parquet",
        f"{month_dir}/_tmp/a.parquet",
        "other/a.parquet",
    ]
    put_files(tmp_path, dict.fromkeys(ignored_paths, b"made unreadable for this test"))
    assert values(
        History(spark, tmp_path).scan("file", "payload"), "file", "payload"
    ) == [
        (f"{month_dir}/day=10/{A}.parquet", '{"soc":1}'),
        (f"{month_dir}/day=11/{B}.parquet", '{"soc":2}'),
    ]


@pytest.mark.parametrize("group_rows", [500, 4000])
def test_large_file_is_split_across_tasks(spark, tmp_path, monkeypatch, group_rows):
    monkeypatch.setattr(named_files, "SPLIT_BYTES", 8000)
    pq.write_table(pa.table({"n": range(10_000)}), tmp_path / "a.parquet", group_rows)
    files_df = listing.list_files(spark, tmp_path)
    schema = StructType.fromDDL("n long")
    df = named_files.read_parquet_files(files_df.union(files_df), tmp_path, schema)
    actual = values(df.withColumn("task", F.spark_partition_id()), "n", "task")
    assert [n for n, _ in actual] == list(range(10_000))
    assert len({task for _, task in actual}) > 1


def test_few_large_directories_are_listed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "FILES_PER_WALK", 20)
    paths = [f"month/day={day}/{i}" for day in range(16) for i in range(20)]
    files_df = listing.list_files(spark, put_files(tmp_path, dict.fromkeys(paths, b"")))
    assert values(files_df, "path") == sorted(paths)
    partition_counts_df = files_df.groupBy(F.spark_partition_id()).count()
    assert max(values(partition_counts_df, "count")) < len(paths) / 2


def test_period_filter_is_inclusive_for_directory_and_table(spark, tmp_path):
    days = [date(999, 5, 5), date(2024, 12, 31)]
    days += [date(2025, month, day) for month in (1, 3) for day in (1, 30)]
    day_bounds = [datetime.min.time(), datetime.max.time()]
    timestamps = [datetime.combine(day, bound) for day in days for bound in day_bounds]
    rows = [{"event_id": n, "vin": A, "ts": ts} for n, ts in enumerate(timestamps)]
    readings_df = table(spark, "telemetry_history", rows)
    file_history = History(spark, tmp_path)
    file_history.merge(readings_df)
    for first, last in [(1, 2), (3, 4), (5, 5), (None, 1), (3, None), (4, 3)]:
        period = Period(
            *(None if bound is None else days[bound] for bound in (first, last))
        )
        expected = [
            n for n in range(len(timestamps)) if (first or 0) <= n // 2 <= (last or 5)
        ]
        for history in (file_history, HistoryTable(readings_df)):
            assert (
                values(history.scan("event_id", period=period), "event_id") == expected
            )


def test_scan_prunes_partitions_columns_and_files(spark, tmp_path):
    def make_reading(event_id: int, vin: str, ts: str, **signals) -> dict:
        return (
            message(event_id, vin, ts)
            | {"lat": 45.0, "lon": 5.0, "charging": True}
            | signals
        )

    rows = [
        make_reading(1, A, "10 12:00"),
        make_reading(2, A, "11 12:00"),
        make_reading(3, A, "11 12:01", charging=False),
        make_reading(4, A, "11 12:02", charging=None),
        make_reading(5, A, "11 12:03", lat=None),
        make_reading(6, B, "11 12:00", charging=False),
        make_reading(7, B, "12 12:00", lon=None),
        make_reading(8, A, "12 12:00", lon=0.0),
    ]
    readings_df = table(spark, "telemetry_history", rows)
    history_dir = "telemetry_history.parquet"
    History(spark, tmp_path / history_dir).merge(readings_df)
    month_dir = tmp_path / history_dir / "year=2025/month=03"
    (month_dir / f"day=10/{A}.parquet").write_bytes(b"made unreadable for this test")
    for day, vin, column in [(11, A, "soc"), (11, B, "lat"), (12, B, "lat")]:
        corrupt_column(month_dir / f"day={day}/{vin}.parquet", column)

    period = Period(date(2025, 3, 11))
    signals = ["charging", "lat", "lon"]
    for history in (open_history(spark, tmp_path), HistoryTable(readings_df)):
        scanned_df = history.scan("event_id", *signals, period=period, having=signals)
        assert values(scanned_df, "event_id") == [2, 8]
    sites_df = catalog()["charging_sites"](spark, str(tmp_path), period)
    assert values(sites_df, "lon", "n_rows") == [(0, 1), (5, 1)]


@pytest.fixture(scope="module")
def busiest_days(spark, awkward_tables, tmp_path_factory):
    """Return a compacted data directory, a period, and a baseline directory for just that period."""
    reference_tables = {
        name: read_table(awkward_tables, name) for name in ("vehicles", "zone_features")
    }
    readings = read_table(awkward_tables, "telemetry_history")
    days = sorted(row["ts"].date() for row in readings)
    period = Period(days[len(days) // 2], days[len(days) * 3 // 4])
    period_rows = [
        row for row in readings if period.first <= row["ts"].date() <= period.last
    ]
    assert len(period_rows) < len(readings)
    baseline_dir = write_tables(
        tmp_path_factory.mktemp("plain"),
        telemetry_history=period_rows,
        **reference_tables,
    )

    compacted_dir = tmp_path_factory.mktemp("compacted")
    for name in reference_tables:
        (compacted_dir / f"{name}.parquet").symlink_to(baseline_dir / f"{name}.parquet")
    history = History(spark, compacted_dir / "telemetry_history.parquet")
    history.merge(Tables(spark, awkward_tables)["telemetry_history"])
    return compacted_dir, period, baseline_dir


@pytest.mark.parametrize(
    "name", ["vehicle_trips", "charging_sessions", "vehicle_zone_presence"]
)
def test_plan_with_period_matches_prefiltered_history(spark, busiest_days, name):
    compacted_dir, period, baseline_dir = busiest_days
    expected = run_sql(baseline_dir, sql.load_plan_statements()[name])
    assert expected
    assert_same_rows(
        catalog()[name](spark, str(compacted_dir), period=period), expected
    )
