"""Tests for parsing user-uploaded CSV files. The malformed files are synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import put_files, values
from zonecover.jobs.imports import import_requests
from zonecover.sources.blobs import inline_blob
from zonecover.sources.request_csv import list_latest_csv_files, scan_codes_csv

# Each case is (file content, user-selected column, expected values or error message).
CASES = {
    "default column": (b"Ville,CP\nLille,59000\nBourg,01000", None, ["59000", "01000"]),
    "first column": (b"cp,x\n1,2\n", None, ["1"]),
    "named column": (b"CP,DEP,DEP\n1,2,3\n", "DEP", ["2"]),
    "order mark and blank lines": (
        b"\xef\xbb\xbf\r\nCP\r\n\r\n 1 \r\n \r\n",
        "CP",
        [" 1 ", " "],
    ),
    "quotes": (b'a,CP\n"x,\r\n\ny","""1""\n"\n5"x,2', None, ['"1"\n', "2"]),
    "missing cells": (
        b'a,CP\nx\nx,\nx,NA\nx,""\nx,na\n',
        None,
        [None, None, None, None, "na"],
    ),
    "quoted empty record": (b'CP\n""\n', None, [None]),
    "semicolons": (b"a;CP\nx;1\n", None, ["x;1"]),
    "header only": (b"CP\n", None, []),
    "long cell": (b"CP\n" + b"9" * 200_000, None, ["9" * 200_000]),
    "many records": (b"CP\n" + b"1\n2\n" * 12_000, None, ["1", "2"] * 12_000),
    "wrong case": (b"Ville,CP\nx,1\n", "cp", "no column 'cp'; available: Ville, CP"),
    "empty": (b"", None, "no header"),
    "blank": (b"\n\n", None, "no header"),
    "other encoding": (b"CP\n" + b"1\n" * 20_000 + b"\xe9", None, "not valid UTF-8"),
    "open quote": (b'CP\n1\n"2\n3\n', None, "a quote is never closed"),
    "open quote at the end": (b'CP\n"', None, "a quote is never closed"),
    "long record": (b"CP\n1\n2,\n", None, "a record has more cells than the header"),
}


def stored(spark, folder, contents: list[bytes], columns=None):
    put_files(
        folder, {f"map_id={n}/{n}": content for n, content in enumerate(contents)}
    )
    return list_latest_csv_files(spark, folder, columns)


@pytest.fixture(scope="module", params=[None, 1000])
def outcomes(request, spark, tmp_path_factory):
    files = spark.createDataFrame(
        [(map_id, name, *CASES[name][:2]) for map_id, name in enumerate(CASES)],
        "map_id long, file_name string, content binary, csv_column string",
    )
    if request.param is None:
        return collect_results_by_file(
            *scan_codes_csv(files.withColumn("file", inline_blob(F.col("content"))))
        )
    contents = [content for content, *_ in CASES.values()]
    files_on_disk = stored(spark, tmp_path_factory.mktemp("csv"), contents, files)
    return collect_results_by_file(
        *scan_codes_csv(files_on_disk, split_bytes=request.param)
    )


def collect_results_by_file(file_status_df, records_df) -> dict[str, tuple]:
    records = values(records_df, "map_id", "record_no", "raw_code")
    return {
        file.file_name: (
            file.problem,
            file.n_rows,
            [r[1:] for r in records if r[0] == file.map_id],
        )
        for file in file_status_df.collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_file_is_fully_parsed_or_fully_rejected(outcomes, name):
    expected = CASES[name][2]
    if isinstance(expected, str):
        assert outcomes[name] == (expected, None, [])
    else:
        assert outcomes[name] == (None, len(expected), list(enumerate(expected, 1)))


def parse_csv_reference(content: bytes) -> tuple:
    try:
        lines = io.StringIO(content.decode("utf-8-sig"), newline="")
    except UnicodeDecodeError:
        return "not valid UTF-8", None, []
    *records, sentinel = filter(None, csv.reader([*lines, "\n", "the end"]))
    if any(len(record) > len(records[0]) for record in records):
        return "a record has more cells than the header", None, []
    if sentinel != ["the end"]:
        return "a quote is never closed", None, []
    if not records:
        return "no header", None, []
    return (
        None,
        len(records) - 1,
        [(n, record[0] or None) for n, record in enumerate(records[1:], 1)],
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1000])
def test_split_boundaries_do_not_affect_records_or_validation(
    spark, tmp_path, split_bytes
):
    rng = Random(0)
    prefixes = [b"", b"\xef\xbb\xbf", b"a,b,c,d\n", b'\r\n"a\n",b,c,d\r']
    tokens = [
        b'"',
        b'""',
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b"x",
        "é".encode(),
        b'"a\nb"',
    ] * 30
    tokens.append("é".encode("latin-1"))
    contents = [
        rng.choice(prefixes) + b"".join(rng.choices(tokens, k=rng.randint(0, 20)))
        for _ in range(400)
    ]
    expected = {
        str(n): parse_csv_reference(content) for n, content in enumerate(contents)
    }
    assert len({error for error, *_ in expected.values()}) == 5
    assert (
        collect_results_by_file(
            *scan_codes_csv(stored(spark, tmp_path, contents), split_bytes)
        )
        == expected
    )


def test_multiline_csv_is_read_in_parallel(spark, tmp_path):
    cells = [f'{n}\n"x",\r\n' * (n % 4) + "é" for n in range(30_000)] + [
        "long\n" * 50_000,
        "last",
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("town", "CP"), *(("a,\nb", cell) for cell in cells)])
    _, records_df = scan_codes_csv(
        stored(spark, tmp_path, [buffer.getvalue().encode()]), 20_000
    )
    actual = values(records_df, "record_no", "raw_code", F.spark_partition_id())
    assert [row[:2] for row in actual] == list(enumerate(cells, 1))
    assert len({partition_id for *_, partition_id in actual}) >= 6


def test_reimport_replaces_existing_rows(spark, tmp_path):
    initial_files = {
        f"map_id={map_id}/codes.csv": b"x,DEP\n,01\n,02\n" for map_id in (1, 2, 3, 4)
    }
    updated_files = {
        "map_id=1/a.csv": b"CP\n59\n",
        "map_id=2/b.csv": b"CP\n",
        "map_id=3/c.csv": b"",
    }
    output_dir = tmp_path / "out"
    import_requests(
        spark, put_files(tmp_path / "first", initial_files), output_dir, "DEP"
    )
    records_df, quarantine_df = import_requests(
        spark, put_files(tmp_path / "again", updated_files), output_dir
    )
    assert values(records_df, "map_id", "raw_code") == [(1, "59"), (4, "01"), (4, "02")]
    assert values(quarantine_df, "file_name", "problem") == [("c.csv", "no header")]
