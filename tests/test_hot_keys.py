"""Operators distribute a skewed key across tasks and still return complete results."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, values
from zonecover.operators import timeline
from zonecover.operators.joins import (
    PairAnnotations,
    broadcast_if_small,
    salted_join,
    lookup,
)
from zonecover.operators.ordering import (
    top_n_per_group,
    compute_exact_medians,
    number_rows,
)
from zonecover.plans import catalog, sql
from zonecover.sources.listing import list_files
from zonecover.storage.output import Output
from zonecover.storage.scratch import materialize

# Make Spark plan a few thousand rows as it would plan billions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
}


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.fixture
def large(spark):
    with configured(spark, LARGE_TABLE_CONF):
        yield spark


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark, n_rows):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 100)
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def test_rows_are_numbered_across_partitions(large):
    df = create_skewed_df(large, 3000).withColumn("text", F.col("id").cast("string"))
    expected, counts = [], {}
    for key, text in values(df, "key", "text"):
        counts[key] = counts.get(key, 0) + 1
        expected.append((key, text, counts[key]))
    assert (
        values(number_rows(df, ["key"], ["text"]), "key", "text", "position")
        == expected
    )


def test_lookup_against_aggregate_uses_skew_join(large, plan_of):
    df = create_skewed_df(large, 20_000)
    joined = lookup(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 20_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize(
    ("n_rows", "width", "small"), [(10, 10, True), (10, 4 << 20, False)]
)
def test_broadcasts_only_when_measured_size_is_small(
    large, plan_of, n_rows, width, small
):
    lookup_df = large.range(n_rows).withColumn(
        "text", F.lpad(F.col("id").cast("string"), width, "0")
    )
    joined = lookup(large.range(100), broadcast_if_small(lookup_df), "id")
    assert ("Broadcast" in plan_of(joined)) == small
    assert joined.count() == n_rows


def test_lookup_matches_int_and_long_join_keys(spark):
    lookup_df = spark.createDataFrame([(1, "one")], "id int, name string")
    assert values(lookup(spark.range(3), lookup_df, "id"), "name") == ["one"]


def test_salted_join_distributes_hot_key_and_matches_plain_join(large):
    left = create_skewed_df(large, 400).withColumnRenamed("id", "a")
    right = create_skewed_df(large, 300).withColumnRenamed("id", "b")
    joined = salted_join(left, right, ["key"], "a", "b", block_rows=16)
    assert values(joined, "a", "b") == values(left.join(right, "key"), "a", "b")
    partition_sizes = values(joined.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_annotates_pairs_in_every_block(large):
    left = create_skewed_df(large, 60).withColumnRenamed("id", "a")
    right = (
        create_skewed_df(large, 300)
        .withColumnRenamed("id", "b")
        .withColumn("tag", F.col("b") % 7)
    )
    annotated = left.select(
        "*", (F.col("a") % 9).alias("tag"), (-F.col("a")).alias("mark")
    )
    joined = salted_join(
        left, right, ["key"], "a", "b", 16, PairAnnotations(annotated, "tag", "mark")
    )
    expected = left.join(right, "key").join(annotated, ["key", "a", "tag"], "left")
    assert values(joined, "a", "b", "mark") == values(expected, "a", "b", "mark")


@pytest.mark.parametrize(
    "name", ["flag_presence", "invert_selection", "coverage_by_department"]
)
def test_map_feature_join_output_is_not_shuffled(
    large, sample_tables, plan_of, monkeypatch, name
):
    monkeypatch.setattr(Output, "replace", lambda self, name, rows: rows)
    plan = plan_of(catalog()[name](large, str(sample_tables)))
    downstream_plan, node_id = re.match(
        r"(?s)(.*?)SortMergeJoin \w+ \((\d+)\)", plan
    ).groups()
    assert "Exchange" not in downstream_plan
    assert re.search(rf"\({node_id}\) SortMergeJoin\nLeft keys .*_left#.*_right#", plan)


@pytest.mark.parametrize("name", ["present_zones", "present_feature_count"])
def test_presence_counts_avoid_salted_join(large, sample_tables, plan_of, name):
    assert "_right#" not in plan_of(catalog()[name](large, str(sample_tables)))


def test_exact_medians_handle_skewed_group_with_ties(large):
    df = create_skewed_df(large, 3001).withColumn("value", F.col("id") % 37)
    aggregates = F.count("*").alias("count"), F.median("value").alias("median")
    expected = df.groupBy("key").agg(*aggregates)
    columns = expected.columns
    assert values(
        compute_exact_medians(df, ["key"], "value", "id"), *columns
    ) == values(expected, *columns)


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    assert "Partial" in plan_of(
        top_n_per_group(create_skewed_df(spark, 10), ["key"], ["id"], 2)
    )


@pytest.mark.parametrize(
    "name",
    ["coverage_summary", "flag_presence", "resolve_selection", "never_requested_zones"],
)
def test_coverage_prunes_geometry_and_stays_in_the_jvm(
    spark, sample_tables, plan_of, name
):
    plan = plan_of(catalog()[name](spark, str(sample_tables)))
    for forbidden in ("geom", "Python", "Arrow", "CartesianProduct", "NestedLoop"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_vehicle_series",
        "segment_vehicle_phases",
        "vehicle_trips",
        "charging_sessions",
    ],
)
def test_slicing_skewed_days_preserves_results(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 2)
    expected = run_sql(awkward_tables, sql.load_plan_statements()[name])
    assert_same_rows(catalog()[name](spark, str(awkward_tables)), expected)


def test_skewed_day_is_split_into_equal_slices(spark, monkeypatch):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 450)
    ts = "TIMESTAMP_NTZ '2025-03-30 00:00:00' + INTERVAL 24 SECOND * id AS ts"
    readings = timeline.deduplicate_readings(
        spark.range(3600).selectExpr("id event_id", "'V' vin", ts)
    )
    assert values(readings.groupBy("slice").count(), "count") == [450] * 8


def test_identical_timestamps_are_deduplicated_before_shuffle(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 100)
    ts = "TIMESTAMP_NTZ '2010-01-01 00:00:00' AS ts"
    history = materialize(spark.range(1000).selectExpr("id event_id", "'V' vin", ts))
    readings = timeline.deduplicate_readings(history)
    assert "Partial" in plan_of(readings)
    assert values(readings, "event_id") == [999]


def test_file_listing_is_not_auto_broadcast(spark, tmp_path, plan_of):
    files = list_files(spark, tmp_path)
    assert "Broadcast" not in plan_of(files.join(files, "path"))


def test_bundle_validation_reads_no_file_content(spark, sample_tables, plan_of):
    assert "file_bytes" not in plan_of(
        catalog()["validate_bundles"](spark, str(sample_tables))
    )
