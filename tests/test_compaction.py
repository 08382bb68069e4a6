import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.messages import A, B, message
from tests.support import (
    get_shuffle_write_bytes,
    get_file_mtimes,
    list_relative_files,
    local,
    put_files,
    table,
    values,
)
from zonecover.jobs import compaction
from zonecover.plans.vehicles import clean_vehicle_series
from zonecover.sources import listing
from zonecover.storage import history as history_module
from zonecover.storage import landing as landing_module
from zonecover.storage.history import History
from zonecover.storage.landing import LandingArea
from zonecover.storage.output import Output
from zonecover.storage.scratch import ScratchFolder


class SimulatedCrash(Exception):
    pass


def stop(*_):
    raise SimulatedCrash


class CompactionFixture:
    """A landing area and a history store in this run's scratch directory."""

    def __init__(self, spark):
        self.spark = spark
        self.scratch = ScratchFolder(spark, "test")
        self.landing, self.history = self.scratch / "land ing", self.scratch / "history"

    def log(self, *messages):
        return table(self.spark, "telemetry_messages", messages)

    def land(self, batch_id, *messages):
        LandingArea(self.spark, self.landing).land_by_vehicle(
            self.log(*messages), batch_id
        )

    def compact(self, day, delete=True):
        dirs = (self.landing, self.history)
        delete_fn = self.scratch.delete if delete else None
        return compaction.compact_daily(
            self.spark, *dirs, date(2025, 3, day), delete_fn
        )

    def landed(self):
        return values(LandingArea(self.spark, self.landing).lines(), "event_id")

    def stored(self):
        return values(History(self.spark, self.history).read(), "event_id")


@pytest.fixture
def archive(spark):
    return CompactionFixture(spark)


def json_line(event_id, vin=A, ts="2025-03-15T06:00:00.000001Z", **fields) -> bytes:
    return (
        json.dumps({"event_id": event_id, "vin": vin, "ts": ts, **fields}).encode()
        + b"\n"
    )


def test_full_buffer_rolls_over_and_replay_is_idempotent(archive):
    messages = [message(event_id, A, "15 12:00") for event_id in range(2001)]
    archive.land("one", *messages)
    archive.land("one", *reversed(messages))
    files = local(archive.landing).glob(f"temp/{A}/day=2025-03-15/*.json")
    assert sorted(len(file.read_text().splitlines()) for file in files) == [
        1,
        1000,
        1000,
    ]


def test_reused_batch_id_does_not_overwrite_existing_rows(archive):
    first = message(1, A, "15 12:00")
    archive.land("one", first, message(2, A, "15 12:00"))
    archive.land("one", first, message(3, A, "15 12:00"))
    assert archive.landed() == [1, 1, 2, 3]


def test_skewed_vehicle_is_split_across_files(archive, monkeypatch):
    monkeypatch.setattr(landing_module, "LANE_ROWS", 100)
    archive.land("one", *(message(event_id, A, "15 12:00") for event_id in range(500)))
    assert len(list_relative_files(archive.landing)) == 5
    assert archive.landed() == list(range(500))


def test_invalid_messages_are_quarantined(spark, archive):
    invalid_messages = [message(1, None, "15 12:00"), message(2, "../x", "15 12:00")]
    archive.land("one", *invalid_messages, message(3, A, None, "15 12:00"))
    rejected_df = LandingArea(spark, archive.landing).rejected()
    assert values(rejected_df, "event_id", "vin", "reason") == [
        (1, None, "no_vin"),
        (2, "../x", "bad_vin"),
        (3, A, "no_ts"),
    ]
    assert archive.landed() == []


def test_only_previous_day_is_compacted_and_deleted_from_landing(archive):
    timestamps = ["14 23:59:59.999999", "15 00:00", "15 23:59:59.999999", "16 00:00"]
    messages = [message(event_id, A, ts) for event_id, ts in enumerate(timestamps)]
    archive.land("one", *messages, messages[1], message(9, B, "15 12:00"))
    archive.compact(16)
    assert (archive.stored(), archive.landed()) == ([1, 2, 9], [0, 3])
    partition = "year=2025/month=03/day=15"
    assert list_relative_files(archive.history, "*.parquet") == [
        f"{partition}/{A}.parquet",
        f"{partition}/{B}.parquet",
    ]


def test_compaction_filters_by_event_time_not_file_name(archive):
    other_day = json_line(3, ts="2025-03-14T06:00:00.000000Z")
    files = {
        "data.json": json_line(1),
        "2025-03-14_x.json": json_line(2) + other_day,
        "x/a.json": json_line(4),
    }
    put_files(local(archive.landing) / "temp" / A, files)
    archive.compact(16)
    assert (archive.stored(), archive.landed()) == ([1, 2, 4], [2, 3])


def test_compaction_does_not_list_other_day_partitions(archive):
    archive.land("one", message(1, A, "14 12:00"), message(2, A, "15 12:00"))
    # A symlink whose target name is too long makes listing its directory fail.
    (local(archive.landing) / f"temp/{A}/day=2025-03-14/trap").symlink_to("x" * 300)
    archive.compact(16)
    assert archive.stored() == [2]
    with pytest.raises(Exception, match="trap"):
        archive.compact(15)


def test_landing_reads_batch_once(spark, archive):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log_df = archive.log(*(message(event_id, A, "15 12:00") for event_id in range(10)))
    LandingArea(spark, archive.landing).land_by_vehicle(
        log_df.mapInArrow(count_rows, log_df.schema), "one"
    )
    assert rows_read.value == len(archive.landed()) == 10


@pytest.mark.parametrize("split_bytes", [7, len(json_line(1))])
def test_large_file_is_split_without_losing_lines(
    spark, archive, monkeypatch, split_bytes
):
    monkeypatch.setattr(listing, "SPLIT_BYTES", split_bytes)
    content = (
        json_line(1)
        + json_line(2)
        + b"\n\n"
        + json_line(3, payload="x" * 300)
        + json_line(4).rstrip()
    )
    put_files(local(archive.landing), {f"temp/{A}/data.json": content})
    lines = values(LandingArea(spark, archive.landing).lines(), "place", "event_id")
    assert [event_id for _, event_id in lines] == [1, 2, 3, 4]


def test_rerun_is_idempotent_and_late_data_preserves_existing_rows(archive):
    archive.land("one", message(1, A, "15 12:00"), message(2, B, "15 12:00"))
    assert archive.compact(16, delete=False).count() == 2
    mtimes_before = get_file_mtimes(archive.history, "*.parquet")
    mtimes_with_index = get_file_mtimes(archive.history)
    archive.compact(16)
    assert get_file_mtimes(archive.history) == mtimes_with_index

    archive.land("two", message(3, A, "15 13:00"))
    archive.compact(16)
    mtimes_after = get_file_mtimes(archive.history, "*.parquet")
    assert (archive.stored(), archive.landed()) == ([1, 2, 3], [])
    assert [mtimes_after[name] == mtimes_before[name] for name in mtimes_after] == [
        False,
        True,
    ]


def test_failed_write_preserves_landing_files_and_history(archive):
    compaction.merge_messages(archive.log(message(1, A, "15 11:00")), archive.history)
    archive.land("one", message(2, A, "15 12:00"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(history_module, "write_parquet_files", stop)
        archive.compact(16)
    assert (archive.stored(), archive.landed()) == ([1], [2])
    archive.compact(16)
    assert (archive.stored(), archive.landed()) == ([1, 2], [])


@pytest.mark.parametrize("index_is_lost", [False, True])
def test_merge_deduplicates_across_day_partitions(archive, index_is_lost):
    compaction.merge_messages(archive.log(message(5, A, "10 12:00")), archive.history)
    if index_is_lost:
        for file in local(archive.history).glob("_event_ids/*"):
            file.unlink()
    incoming_df = archive.log(message(5, A, "15 12:00"), message(6, A, "15 12:00"))
    assert values(
        compaction.merge_messages(incoming_df, archive.history), "event_id"
    ) == [6]
    assert compaction.merge_messages(incoming_df, archive.history).isEmpty()
    assert archive.stored() == [5, 6]


def test_merge_prunes_partitions_without_matching_event_ids(spark, archive):
    compaction.merge_messages(archive.log(message(1, A, "10 12:00")), archive.history)
    (old_file,) = local(archive.history).rglob("*.parquet")
    old_file.write_bytes(b"made unreadable for this test")
    compaction.merge_messages(archive.log(message(2, A, "15 12:00")), archive.history)
    assert values(History(spark, archive.history).read([date(2025, 3, 15)]), "soc") == [
        2
    ]


def test_merge_with_interleaved_ids_reads_only_matching_files(spark, archive):
    def make_daily_messages(day: int, vin: str) -> list[dict]:
        # One source partition runs ahead and one lags, so the daily event ID ranges overlap.
        event_ids = [day * 1000, (1 << 48) + day * 2]
        return [
            message(event_id + (vin == B), vin, f"{day} 12:00")
            for event_id in event_ids
        ]

    existing_rows = [
        row
        for day in (10, 11, 12)
        for vin in (A, B)
        for row in make_daily_messages(day, vin)
    ]
    compaction.merge_messages(archive.log(*existing_rows), archive.history)
    for file in local(archive.history).rglob("*.parquet"):
        if not file.match(f"day=11/{A}.parquet"):
            file.write_bytes(b"made unreadable for this test")
    new_message = message(10_500, B, "15 12:00")
    replayed_message = make_daily_messages(11, A)[1] | {"ts": new_message["ts"]}
    inserted_df = compaction.merge_messages(
        archive.log(new_message, replayed_message), archive.history
    )
    assert values(inserted_df, "event_id") == [10_500]


def test_backfill_lists_only_affected_partitions(archive):
    archive.land("one", message(1, A, "01 12:00"), message(2, B, "20 12:00"))
    # A symlink whose target name is too long makes listing its directory fail.
    (local(archive.landing) / f"temp/{B}/day=2025-03-20/trap").symlink_to("x" * 300)
    backfill_args = archive.landing, archive.history, date(2025, 3, 2), date(2025, 3, 2)
    compaction.backfill_nightly_runs(
        archive.log(message(3, A, "01 13:00")), *backfill_args
    )
    assert archive.stored() == [1, 3]


def test_compaction_handles_far_future_timestamp(spark, archive, tmp_path):
    future_ts = F.expr("TIMESTAMP_NTZ '+55000-01-01 00:00:00'")
    log_df = archive.log(message(1, A, "15 12:00")).withColumn("ts", future_ts)
    LandingArea(spark, archive.landing).land_by_vehicle(log_df, "one")
    compaction.resume_compaction(spark, archive.landing, archive.history, tmp_path)
    assert archive.stored() == [1]


def test_history_directory_is_readable_as_table(spark, archive, tmp_path):
    log_df = archive.log(message(1, A, "15 12:00"), message(255, B, "16 12:00"))
    compaction.merge_messages(log_df, tmp_path / "telemetry_history.parquet")
    cleaned_df = clean_vehicle_series(spark, str(tmp_path))
    assert values(cleaned_df, "vin", "soc", "n_removed") == [(A, 1, 0), (B, None, 1)]


def test_backfill_resumes_from_first_incomplete_run(archive):
    on_time = [message(day, A, f"{day} 12:00") for day in (14, 15, 16, 17)]
    log_df = archive.log(*on_time, message(1, A, "14 13:00", received="15 00:00"))
    backfill_args = (
        archive.landing,
        archive.history,
        date(2025, 3, 15),
        date(2025, 3, 17),
    )
    calls = Counter()

    def delete_and_crash_on_second_call(files):
        calls["delete"] += 1
        archive.scratch.delete(files)
        if calls["delete"] == 2:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        compaction.backfill_nightly_runs(
            log_df, *backfill_args, delete_and_crash_on_second_call
        )
    compaction.backfill_nightly_runs(
        log_df, *backfill_args, delete_and_crash_on_second_call
    )
    assert calls["delete"] == 4
    assert (archive.stored(), archive.landed()) == ([14, 15, 16], [1, 17])


@pytest.mark.parametrize(
    "calls", [[(2, 3)], [(2, 2), (3, 3)], [(2, 2), (2, 3), (3, 3)]]
)
def test_backfill_result_is_independent_of_date_range_splits(archive, calls):
    log_df = archive.log(
        message(1, A, "01 10:00"),
        message(2, A, "02 10:00"),
        message(3, A, "02 11:00", received="03 00:00"),
        message(4, A, "01 11:00", received="02 09:00"),
        message(5, A, "03 10:00"),
    )
    for start_day, end_day in calls:
        date_range = date(2025, 3, start_day), date(2025, 3, end_day)
        dirs = archive.landing, archive.history
        compaction.backfill_nightly_runs(
            log_df, *dirs, *date_range, archive.scratch.delete
        )
    assert (archive.stored(), archive.landed()) == ([1, 2], [3, 4, 5])


def test_intraday_log_appends_are_landed_without_duplicates(spark, archive):
    morning = [
        message(1, A, "01 10:00"),
        message(2, A, "02 09:00"),
        message(3, "bad", "02 09:00"),
    ]
    evening = [message(4, A, "02 18:00"), message(5, "bad", "02 18:00")]
    for messages in (morning, morning + evening):
        backfill_args = (
            archive.landing,
            archive.history,
            date(2025, 3, 2),
            date(2025, 3, 2),
        )
        compaction.backfill_nightly_runs(
            archive.log(*messages), *backfill_args, archive.scratch.delete
        )
    assert (archive.stored(), archive.landed()) == ([1], [2, 4])
    assert values(LandingArea(spark, archive.landing).rejected(), "event_id") == [3, 5]


def test_backfill_skips_dates_without_landed_messages(archive, monkeypatch):
    run_dates = []
    monkeypatch.setattr(
        compaction, "compact_daily", lambda *args, **_: run_dates.append(args[3])
    )
    put_files(local(archive.landing), {f"temp/{B}/data.json": json_line(2, B)})
    log_df = archive.log(message(1, A, "01 10:00"))
    date_range = (date(1970, 1, 1), date(2030, 1, 1))
    compaction.backfill_nightly_runs(
        log_df, archive.landing, archive.history, *date_range
    )
    assert run_dates == [date(2025, 3, 2), date(2025, 3, 16)]


@pytest.fixture
def leftovers(archive):
    """Create landing files left by an interrupted run. The malformed lines are synthetic."""
    compaction.merge_messages(archive.log(message(1, A, "15 06:00")), archive.history)
    malformed = [
        json_line("1"),
        json_line(1.0),
        json_line(1, vin=7),
        json_line(1, ts="2025-03-15 06:00:00"),
        b"[]\n",
    ]
    files = {
        "done.json": json_line(1) + b"\n" + json_line(1).rstrip(),
        "empty.json": b"",
        "blank.json": b"\n\n",
        "new 1+%.json": json_line(1)
        + json_line(2, payload='{"soc":20}')
        + json_line(2, payload='{"soc":21}'),
        "other.json": json_line(2, payload='{"soc":22}')
        + json_line(1, vin="../odd", payload={"soc": 1}),
        "torn.json": json_line(1) + b"".join(malformed) + json_line(3)[:20],
        "_hidden.json": json_line(4),
    }
    put_files(local(archive.landing) / "temp" / A, files)
    return archive


@pytest.mark.parametrize("as_table", [False, True])
def test_reconcile_deletes_only_compacted_files_when_requested(
    spark, leftovers, as_table
):
    def reconcile(delete):
        history = History(spark, leftovers.history)
        readings = history.read() if as_table else history
        report_df = compaction.reconcile_landing_files(
            leftovers.landing, readings, delete
        )
        return {
            row.file_path.removeprefix(f"temp/{A}/"): row[1:]
            for row in report_df.collect()
        }

    retained = {
        "new 1+%.json": (3, 0, 2, False),
        "other.json": (2, 0, 2, False),
        "torn.json": (7, 6, 6, False),
        "_hidden.json": (1, 0, 1, False),
    }
    deletable = {"done.json": (2, 0, 0, True), "empty.json": (0, 0, 0, True)}
    deletable["blank.json"] = deletable["empty.json"]
    assert (
        reconcile(None) == reconcile(leftovers.scratch.delete) == retained | deletable
    )
    assert reconcile(leftovers.scratch.delete) == retained
    assert list_relative_files(f"{leftovers.landing}/temp/{A}") == sorted(retained)


def test_reconcile_shuffles_only_landed_readings(spark, leftovers):
    readings_df = spark.range(300_000).selectExpr(
        "'V' || id % 1000 vin", "id DIV 1000 event_id"
    )
    put_files(local(leftovers.landing), {f"temp/{A}/new.json": json_line(299)})
    bytes_before = get_shuffle_write_bytes(spark)
    compaction.reconcile_landing_files(leftovers.landing, readings_df)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 100_000


def test_resume_merges_once_and_quarantines_malformed_lines(spark, leftovers, tmp_path):
    dirs = leftovers.landing, leftovers.history, tmp_path
    inserted_df = compaction.resume_compaction(spark, *dirs)
    expected = [("../odd", 1, None), (A, 2, 20), (A, 4, None)]
    assert values(inserted_df, "vin", "event_id", "soc") == expected
    assert compaction.resume_compaction(spark, *dirs).isEmpty()
    assert leftovers.stored() == [1, 1, 2, 4]
    assert len(list_relative_files(leftovers.history, "*.parquet")) == 2
    quarantine_df = Output(spark, tmp_path).read("unsound_lines")
    assert values(quarantine_df, "file_path") == [f"temp/{A}/torn.json"] * 6


def test_catalog_determines_file_precedence(spark, archive, tmp_path):
    files = {
        f"temp/{A}/{soc}.json": json_line(1, payload=f'{{"soc":{soc}}}')
        for soc in (11, 22)
    }
    put_files(local(archive.landing), files)
    catalog_df = spark.createDataFrame(
        zip(files, ["b", "a" * 5000]), ["stored_as", "file_path"]
    )
    inserted_df = compaction.resume_compaction(
        spark, archive.landing, archive.history, tmp_path, catalog_df
    )
    assert values(inserted_df, "soc") == [22]
