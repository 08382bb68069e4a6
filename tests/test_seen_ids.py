"""Event ID bitmaps are exact, compact and crash-safe."""

from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.messages import A, message
from tests.support import (
    arrow_table,
    get_shuffle_write_bytes,
    remove_files,
    stages_run,
    values,
)
from zonecover.operators import id_sets
from zonecover.operators.joins import prefilter_by_keys
from zonecover.sources.broker import read_message_files
from zonecover.storage import named_files
from zonecover.streaming import seen_ids, telemetry
from zonecover.streaming.seen_ids import SEEN_BEFORE, SeenIdStore

BOUNDARY_IDS = [
    -(2**63),
    -4097,
    -4096,
    -65,
    -64,
    -1,
    0,
    1,
    63,
    64,
    4095,
    4096,
    2**48,
    2**63 - 1,
]


def create_deliveries_df(spark, ids):
    return spark.createDataFrame(
        arrow_table("telemetry_messages", [{"event_id": n} for n in ids])
    )


def test_membership_is_exact_at_word_and_block_boundaries(spark):
    probe_df = create_deliveries_df(spark, BOUNDARY_IDS)
    for stored_ids in (BOUNDARY_IDS[::2], BOUNDARY_IDS[1::2]):
        blocks = id_sets.pack_bitmap_blocks(
            id_sets.build_bitmap_words(create_deliveries_df(spark, stored_ids * 2))
        )
        intersection = id_sets.intersect_bitmaps(
            blocks, id_sets.build_bitmap_words(probe_df)
        )
        flagged_df = id_sets.with_membership(probe_df, intersection, "known")
        assert values(flagged_df, "event_id", "known") == [
            (n, n in stored_ids) for n in BOUNDARY_IDS
        ]


def test_million_ids_are_stored_compactly_and_lookup_shuffle_is_small(spark, tmp_path):
    store = SeenIdStore(spark, tmp_path)
    event_id_expr = "shiftleft(id % 8, 48) + id DIV 8 AS event_id"
    store.mark(spark.range(1_000_000).selectExpr(event_id_expr), 0)
    assert spark.read.parquet(str(tmp_path)).count() == 248
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 125_000

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    wide_df = spark.range(999_990, 1_050_000).selectExpr(
        event_id_expr, "sha2(string(id), 512) body"
    )
    flagged_df = store.mark(wide_df, 1)
    assert len(flagged_df.filter(SEEN_BEFORE).collect()) == 10
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 200_000
    assert "Python" not in flagged_df._jdf.queryExecution().executedPlan().toString()


def test_duplicates_of_any_age_are_detected_across_compactions_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seen_ids, "FOLD_WIDTH", 2)
    rng, known_ids, store = Random(0), set(), SeenIdStore(spark, tmp_path, remove_files)
    for batch_id in range(6):
        ids = rng.choices(
            [*range(-150, 150), *BOUNDARY_IDS], k=0 if batch_id == 3 else 60
        )
        for _ in range(2 if batch_id == 4 else 1):
            actual = values(
                store.mark(create_deliveries_df(spark, ids), batch_id),
                "event_id",
                SEEN_BEFORE,
            )
            assert actual == [(n, n in known_ids) for n in sorted(ids)]
        known_ids |= set(ids)
    remaining_partitions = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert remaining_partitions == {"batches=0-3", "batches=4-4", "batches=5-5"}


@pytest.mark.parametrize("unfinished", ["seen_ids", "rows"])
def test_counts_are_correct_after_interrupted_write(spark, tmp_path, unfinished):
    file_counter = count()
    original_in_hadoop = named_files.in_hadoop
    (tmp_path / "in").mkdir()

    def ingest(*ids: int):
        messages = arrow_table(
            "telemetry_messages", [message(n, A, "15 12:00") for n in ids]
        )
        pq.write_table(messages, tmp_path / f"in/{next(file_counter)}.parquet")
        stream = read_message_files(spark, tmp_path / "in")
        return telemetry.count_daily_messages(stream, tmp_path / "out").finish()

    def fail_before_rename(session, location):
        if f"/out/{unfinished}/" in location:
            raise OSError("stopped for this test")
        return original_in_hadoop(session, location)

    ingest(1, 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(named_files, "in_hadoop", fail_before_rename)
        ingest(2, 3, 3)
    assert list(tmp_path.glob(f"out/{unfinished}/_unfinished/*/*.parquet"))
    assert values(ingest(1, 3, 4), "n_deliveries", "n_messages") == [(8, 4)]


@pytest.mark.parametrize("keys", [[], [5, 6, 7, 900_000], range(0, 3000, 3)])
def test_key_prefilter_limits_rows_scanned(spark, tmp_path, keys):
    spark.range(1_000_000).toDF("event_id").write.parquet(str(tmp_path / "ids"))
    filtered_df = prefilter_by_keys(
        spark.read.parquet(str(tmp_path / "ids")),
        create_deliveries_df(spark, keys),
        "event_id",
    )
    with stages_run(spark) as stages:
        assert set(keys) <= set(values(filtered_df, "event_id"))
    assert sum(stage.inputRecords() for stage in stages) <= 50_000
