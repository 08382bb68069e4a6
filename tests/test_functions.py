from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from zonecover.functions.codes import code_to_string, pad_postal_code, unless_missing
from zonecover.functions.labels import format_coverage, map_file_name
from zonecover.functions.paths import file_extension, file_stem, percent_decoded
from zonecover.functions.times import time_bucket_index, time_bucket_start


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0159+- Aé😀", max_size=7), min_size=40, max_size=80))
def test_padding_equals_zfill(spark, codes):
    assert evaluate(spark, pad_postal_code, codes) == [code.zfill(5) for code in codes]


def test_padding_preserves_null_and_never_truncates(spark):
    padded = evaluate(spark, pad_postal_code, [None, "", "123456", "-12", " 59000"])
    assert padded == [None, "00000", "123456", "-0012", " 59000"]


def test_only_exact_na_markers_become_null(spark):
    actual = evaluate(
        spark, unless_missing, ["NA", "", None, "#N/A N/A", "na", " NA", "0"]
    )
    assert actual == [None, None, None, None, "na", " NA", "0"]


def test_whole_numbers_become_codes_without_decimals(spark):
    numbers = [59000.0, 1.5, 12345678.0, None]
    codes = evaluate(
        spark, lambda code: code_to_string(code, DoubleType()), numbers, "double"
    )
    assert codes == ["59000", "1.5", "12345678", None]


def test_coverage_matches_python_formatting(spark):
    percentages = [
        count / total * 100
        for total in (3, 16, 80, 400, 2000)
        for count in range(total + 1)
    ]
    assert evaluate(spark, format_coverage, percentages, "double") == [
        f"{pct:.1f}%" for pct in percentages
    ]


def test_map_file_names(spark):
    names = evaluate(spark, lambda mode: map_file_name(mode, "png"), ["postal", "dept"])
    assert names == ["carte_codes_postaux.png", "carte_départements.png"]


def test_extension_is_last_file_name_suffix(spark):
    paths = ["a.SHP", "v1.2/a", "a.shp.xml", "v1.2/a.b.Dbf", "a."]
    assert evaluate(spark, file_extension, paths) == [".shp", "", ".xml", ".dbf", ""]
    assert evaluate(spark, file_stem, paths) == [
        "a",
        "v1.2/a",
        "a.shp",
        "v1.2/a.b",
        "a.",
    ]


def test_percent_decoding_preserves_unencoded_text(spark):
    assert evaluate(spark, percent_decoded, ["a%20b+c", "100%", "é"]) == [
        "a b+c",
        "100%",
        "é",
    ]


@pytest.mark.parametrize(
    ("ts", "start"),
    [
        ("2025-03-30 02:30:29.999999", datetime(2025, 3, 30, 2, 30)),
        ("2025-03-30 02:30:30", datetime(2025, 3, 30, 2, 30, 30)),
        ("1969-12-31 23:59:59.5", datetime(1969, 12, 31, 23, 59, 30)),
    ],
)
def test_time_buckets_handle_dst_and_pre_epoch_timestamps(spark, ts, start):
    width = timedelta(seconds=30)

    def floor_to_bucket(ts_col):
        return time_bucket_start(
            time_bucket_index(ts_col.cast("timestamp_ntz"), width), width
        )

    assert evaluate(spark, floor_to_bucket, [ts]) == [start]
