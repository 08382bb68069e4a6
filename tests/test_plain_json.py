import pyarrow as pa
import pyarrow.parquet as pq

from tests.messages import A, message
from tests.support import table, values
from zonecover.jobs import compaction
from zonecover.operators.messages import with_signals
from zonecover.operators.plain_json import PlainJsonParser
from zonecover.operators.strict_json import Member

# Synthetic JSON values, including malformed ones.
VALUES = [
    *"0 -0 -0.0 -0e1 7 007 1. .5 1e2 1E-2 1e99 1e999 0.1 123456789012345678 NaN null true".split(),
    *["9007199254740993", "1" * 25, "0." + "3" * 400, "-", "", '"7"', r'"a\" b\\"'],
    *[
        '"é"',
        '"\t"',
        r'"\x"',
        "[]",
        "[1, 2]",
        "[1,]",
        "{}",
        '{"soc":3}',
        '[{"lat":1}]',
        " 4 ",
    ],
    *(f'"\\u{digits}"' for digits in ("0022", "d800", "12")),
]
PAYLOAD_TEMPLATES = [
    *(f'{{"{name}":%s}}' for name in ("soc", "charging", "gps", "SOC", "lat", "")),
    '{"other":%s,"temp_c":1.5}',
    '{"other":%s,"other":1,"gps":{"lon":2}}',
    '{ "gps" : { "lat" : %s , "lon" : 2.5 } }',
    '{"soc":1,"soc":%s}',
    '{"soc":1}%s',
    "%s",
]


def test_bulk_signal_parsing_matches_row_by_row_parsing(spark):
    payloads = [
        None,
        *(template % value for template in PAYLOAD_TEMPLATES for value in VALUES),
    ]
    messages = spark.createDataFrame(
        enumerate(payloads), "event_id long, payload string"
    )
    per_row_df, bulk_df = (
        with_signals(messages, in_bulk=in_bulk) for in_bulk in (False, True)
    )
    assert bulk_df.dtypes == per_row_df.dtypes
    assert sorted(map(repr, bulk_df.collect())) == sorted(
        map(repr, per_row_df.collect())
    )


def test_unsupported_payload_does_not_block_bulk_parsing():
    parser = PlainJsonParser(
        {"lat": Member("gps.lat", "double"), "n": Member("n", "long")}
    )
    payloads = [
        '{"gps":{"lat":1.5},"x":[1]}',
        '{"n":1.0}',
        None,
        '{"gps":null,"n":2}',
        "{",
    ]
    expected = [{"lat": 1.5, "n": None}, None, None, {"lat": None, "n": 2}, None]
    assert parser.read(pa.array(payloads)).to_pylist() == expected
    assert parser.read(pa.array(payloads)[1:3]).to_pylist() == [None, None]
    assert parser.read(pa.array(["{}"] * 200_000)).null_count == 0


def test_small_history_file_has_statistics_but_no_dictionary_pages(spark, tmp_path):
    messages = table(
        spark, "telemetry_messages", [message(n, A, "15 12:00") for n in range(3)]
    )
    assert values(compaction.merge_messages(messages, tmp_path), "soc") == [0, 1, 2]
    (file,) = tmp_path.rglob("*.parquet")
    column_chunks = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert all(
        chunk["is_stats_set"] and not chunk["has_dictionary_page"]
        for chunk in column_chunks
    )
