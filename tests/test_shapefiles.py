"""Tests for reading shapefile uploads. All corrupt files are synthetic."""

import io
import math
import zipfile
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.shapefiles import build_zip_archive, name_components, shapefile
from tests.support import (
    get_shuffle_write_bytes,
    local,
    put_files,
    collect_records,
    ring,
    shape,
    square,
    stages_run,
    table,
    values,
    write_tables,
)
from zonecover.jobs.imports import ingest_archives, ingest_loose_files
from zonecover.plans.uploads import audit_zip_archives, check_layer_keys
from zonecover.sources.shapefile import read_shapefile, scan_shapefile
from zonecover.sources.shapefile_format import read_slices, plan_splits, read_layout
from zonecover.sources.uploads import (
    audit_archives,
    files_in_folder,
    files_in_table,
    scan_loose_bundles,
    scan_zip_bundles,
    select_upload_bundles,
)
from zonecover.storage.output import Output
from zonecover.storage.scratch import get_checkpoint_folder


def layer(*names: str) -> dict[str, bytes]:
    return shapefile(
        [([square(n, 0)], "59", "4140.00", name) for n, name in enumerate(names)]
    )


def file_rows(*uploads: dict[str, bytes] | list[tuple[str, bytes]]) -> list[dict]:
    """Build file rows with one upload per argument, numbered from 0. Later files are newer."""
    files = [
        {"upload_id": upload_id, "file_path": path, "file_bytes": content}
        for upload_id, upload in enumerate(uploads)
        for path, content in (upload.items() if isinstance(upload, dict) else upload)
    ]
    return [{"file_id": file_id, **file} for file_id, file in enumerate(files)]


def create_upload_files(spark, *uploads):
    return files_in_table(table(spark, "bundle_files", file_rows(*uploads)))


def test_reads_shapefile_handcrafted_from_spec(spark, tmp_path):
    zero = "00" * 8
    one = "000000000000f03f"
    two = "0000000000000040"
    bbox = zero + zero + two + one

    def build_header(n_words: str) -> str:
        return (
            "0000270a" + "00" * 20 + n_words + "e8030000" + "05000000" + bbox + zero * 4
        )

    points = (zero + zero) + (zero + one) + (two + zero) + (zero + zero)
    record = "00000001 00000038 05000000" + bbox + "01000000 04000000 00000000" + points
    field = b"DEP".ljust(11, b"\0") + b"C\0\0\0\0\x02" + bytes(15)
    components = {
        "shp": bytes.fromhex(build_header("0000006e") + record),
        "shx": bytes.fromhex(build_header("00000036") + "00000032 00000038"),
        "dbf": bytes.fromhex("037d0101 01000000 4100 0300")
        + bytes(20)
        + field
        + b"\r 2A\x1a",
    }
    put_files(tmp_path, name_components("a", components))
    (feature,) = collect_records(read_shapefile(spark, tmp_path / "a.shp"))
    assert feature["DEP"] == "2A"
    assert feature["geom"] == shape(ring((0, 0), (0, 1), (2, 0), (0, 0)))


@pytest.mark.parametrize("shape_type", [5, 15])
def test_handles_holes_multipart_null_shapes_and_deleted_records(spark, shape_type):
    rings = [square(0, 0, 3), square(1, 1)[::-1], square(9, 9)]
    rows = [
        (rings, "01", "1000.00", " Évry "),
        (rings, "", "", "gone"),
        (None, "", "1.50", ""),
    ]
    components = shapefile(rows, deleted=(2,), shape_type=shape_type) | {
        "prj": b"GEOGCS[]"
    }
    _, features = scan_shapefile(
        select_upload_bundles(
            create_upload_files(spark, name_components("a", components))
        )
    )
    first, last = sorted(collect_records(features), key=lambda row: row["record_no"])
    assert (first["record_no"], first["geom"], first["prj"]) == (
        1,
        shape(*rings),
        "GEOGCS[]",
    )
    assert dict(first["attributes"]) == {"DEP": "01", "ID": "1000", "NOM": "Évry"}
    assert (last["record_no"], last["geom"]) == (3, None)
    assert dict(last["attributes"]) == {"DEP": None, "ID": "1.50", "NOM": None}


def test_loads_points_and_lines_and_rejects_multipatch(spark):
    parts = [ring((1, 2)), ring((3, 4))]
    uploads = [shapefile([(parts, "", "", "")], shape_type=kind) for kind in (8, 3, 31)]
    uploads.append(shapefile([(None, "", "", "")], deleted=(1,)))
    files = create_upload_files(
        spark, *(name_components("a", components) for components in uploads)
    )
    layers, features = scan_shapefile(select_upload_bundles(files))
    assert [row["geom"] for row in collect_records(features.orderBy("upload_id"))] == [
        {"kind": kind, "rings": parts} for kind in ("Point", "Line")
    ]
    assert values(layers.dropna(subset="problem"), "upload_id", "problem") == [
        (2, "unreadable: shape type 31 is no polygon, line or point")
    ]


def test_reads_bundle_with_large_sidecar_files(spark):
    sidecars = {"prj": b"P" * (2 << 20), "cpg": b"C" * (2 << 20)}
    files = create_upload_files(spark, name_components("a", layer("é", "b") | sidecars))
    _, features = scan_shapefile(select_upload_bundles(files))
    assert values(features, "attributes.NOM", F.length("prj")) == [
        ("b", 2 << 20),
        ("é", 2 << 20),
    ]


def test_normalizes_edge_case_dbf_values(spark):
    numbers = {
        "-12.000": "-12",
        "100": "100",
        "0.0": "0",
        "0.50": "0.50",
        "***": "***",
        "": None,
    }
    edge_cases = {
        "1.50e+003": "1500",
        "+7.": "7",
        "007": "7",
        "-0.00": "0",
        ".0": "0",
        "1e-1": "1e-1",
    }
    fields = [("N", "N", 9, 2), ("C", "C", 5, 0), ("C", "C", 1, 0), ("NONE", "C", 0, 0)]
    columns = [list(numbers), *([cell, "5.0"] for cell in edge_cases)]
    text = "a\0b \0"
    uploads = [
        shapefile([(None, cell, text, "x", "") for cell in column], fields)
        for column in columns
    ]
    _, features = scan_shapefile(
        select_upload_bundles(
            create_upload_files(spark, *(name_components("a", u) for u in uploads))
        )
    )
    expected = numbers | edge_cases | {"5.0": "5"}
    sorted_rows = collect_records(features.orderBy("upload_id", "record_no"))
    assert [dict(row["attributes"]) for row in sorted_rows] == [
        {"N": expected[cell], "C": "a\0b", "NONE": None}
        for column in columns
        for cell in column
    ]


def test_ignores_macos_metadata_files_in_archive(spark):
    members = name_components("layer/a", layer("real")) | {
        "__MACOSX/layer/._a.shp": b"shadow"
    }
    files = create_upload_files(spark, {"a.zip": build_zip_archive(members)})
    for bundles in (scan_zip_bundles(files), select_upload_bundles(files)):
        _, features = scan_shapefile(bundles)
        assert values(features, "shp_path", "attributes.NOM") == [
            ("layer/a.shp", "real")
        ]
    assert values(audit_archives(files), "status", "n_members", "n_layers") == [
        ("ok", 4, 1)
    ]


@pytest.mark.parametrize("plan", [audit_zip_archives, check_layer_keys])
def test_archive_contents_are_not_shuffled(spark, tmp_path, plan):
    padded_zip = build_zip_archive(
        name_components("a", layer("x")) | {"noise.bin": Random(0).randbytes(1 << 20)}
    )
    settings = [{"upload_id": 0, "map_mode": "dept"}]
    write_tables(
        tmp_path, bundle_files=file_rows({"a.zip": padded_zip}), layer_uploads=settings
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert len(plan(spark, str(tmp_path)).collect()) == 1
    assert get_shuffle_write_bytes(spark) - bytes_before < len(padded_zip) / 10


def test_decodes_text_using_declared_code_page(spark):
    cases = [
        (b"UTF-8\n", "utf-8", "Œé"),
        (b"1252", "cp1252", "Œé"),
        (b"", "latin-1", "é"),
    ]
    uploads = [
        name_components(
            "a",
            shapefile([(None, "", "", name)], encoding=encoding) | {"CPG": code_page},
        )
        for code_page, encoding, name in cases
    ]
    _, features = scan_shapefile(
        select_upload_bundles(create_upload_files(spark, *uploads))
    )
    assert values(features, "upload_id", "attributes.NOM") == [
        (0, "Œé"),
        (1, "Œé"),
        (2, "é"),
    ]


def test_read_shapefile_casts_attributes_to_declared_types(spark, tmp_path):
    fields = [("N", "N", 4, 0), ("F", "F", 6, 1), ("L", "L", 1, 0), ("D", "D", 8, 0)]
    fields += [("GEOM", "C", 1, 0)]
    components = shapefile([(None, "12", "1.5", "T", "20250330", "x")], fields)
    put_files(
        tmp_path, {"a.ZIP": build_zip_archive(name_components("deep/er/a", components))}
    )
    actual = values(
        read_shapefile(spark, tmp_path / "a.ZIP"), "N", "F", "L", "D", "GEOM_"
    )
    assert actual == [(12, 1.5, True, date(2025, 3, 30), "x")]


def test_read_shapefile_raises_on_missing_index(spark, tmp_path):
    put_files(tmp_path, {"a.shp": layer("x")["shp"], "a.dbf": layer("x")["dbf"]})
    with pytest.raises(ValueError, match="missing files: .shx"):
        read_shapefile(spark, tmp_path / "a.shp")


@pytest.mark.parametrize("zipped", [False, True])
def test_reads_all_records_across_multiple_slices(spark, tmp_path, zipped):
    long_ring = ring(*((n, n % 7) for n in range(300_000)))
    rows = [
        ([long_ring if n == 5 else square(n, 0)], "", str(n), "") for n in range(20_000)
    ]
    files = name_components("a", shapefile(rows))
    put_files(
        tmp_path,
        {"a.zip": build_zip_archive(files, zipfile.ZIP_STORED)} if zipped else files,
    )
    _, features = scan_shapefile(
        select_upload_bundles(files_in_folder(spark, tmp_path))
    )
    actual = features.selectExpr(
        "record_no", "attributes.ID", "size(geom.rings[0]) AS n"
    )
    assert values(actual, "record_no", "ID", "n") == [
        (record_no, text, len(rings[0]))
        for record_no, (rings, _, text, _) in enumerate(rows, 1)
    ]


def variable_length_records(n_records: int) -> list[tuple]:
    rng = Random(0)
    rings = (
        ring(*((rng.random(), n) for _ in range(3 + n % 90))) for n in range(n_records)
    )
    return [
        ([points], "", str(record_no), "é") for record_no, points in enumerate(rings, 1)
    ]


def test_reads_loose_bundle_in_parallel_without_shuffling_or_checkpointing_contents(
    spark, tmp_path
):
    def get_checkpoint_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in local(get_checkpoint_folder(spark)).glob("rdd-*/*")
        )

    rows = variable_length_records(9000)
    files = name_components(
        "a", shapefile(rows, deleted=(1, 4000)) | {"prj": b"GEOGCS[]"}
    )
    bundles = scan_loose_bundles(files_in_folder(spark, put_files(tmp_path, files)))
    bytes_before = get_checkpoint_bytes()
    with stages_run(spark) as stages:
        _, features = scan_shapefile(bundles, split_bytes=200_000)
        actual = collect_records(features.withColumn("task", F.spark_partition_id()))
    assert {row["record_no"]: (row["geom"], row["prj"]) for row in actual} == {
        record_no: (shape(*rings), "GEOGCS[]")
        for record_no, (rings, *_) in enumerate(rows, 1)
        if record_no not in (1, 4000)
    }
    assert len(actual) == 8998 and len({row["task"] for row in actual}) >= 6
    assert all(dict(row["attributes"])["ID"] == str(row["record_no"]) for row in actual)
    bytes_written = (
        sum(stage.shuffleWriteBytes() for stage in stages)
        + get_checkpoint_bytes()
        - bytes_before
    )
    assert bytes_written < len(files["a.shp"]) / 50


def test_split_reads_only_its_byte_range():
    read_sizes = []

    class CountingBytesIO(io.BytesIO):
        def read(self, size=-1):
            read_sizes.append(size)
            return super().read(size)

    components = shapefile(variable_length_records(2000))
    parts = {
        name: (CountingBytesIO(content), len(content))
        for name, content in components.items()
    }
    layout = read_layout(parts["dbf"], "latin-1")
    splits = plan_splits(parts, layout, 100_000)
    assert len(splits) > 10 and sum(read_sizes) < len(components["shx"]) + 1000
    for split in splits:
        read_sizes.clear()
        list(
            read_slices(parts["shp"], parts["shx"], parts["dbf"], layout, range(*split))
        )
        assert sum(read_sizes) < 105_000


def test_error_in_one_split_rejects_entire_bundle(spark, tmp_path):
    rows = variable_length_records(300)
    valid_components = shapefile(rows)
    non_finite_row = ([ring((math.inf, 0))], "", "", "")
    files = name_components("sound", valid_components) | name_components(
        "shape", shapefile([*rows, non_finite_row, *rows])
    )
    files |= name_components(
        "text", shapefile([(None, "", "", "a")] * 900 + rows[:1]) | {"cpg": b"UTF-8"}
    )
    files |= name_components(
        "index", valid_components | {"shx": valid_components["shx"][:-8] + b"\x7f" * 8}
    )
    bundles = scan_loose_bundles(files_in_folder(spark, put_files(tmp_path, files)))
    unsplit_scan = scan_shapefile(bundles)
    split_scan = scan_shapefile(bundles, split_bytes=10_000)
    assert values(split_scan.layers, "source", "problem") == values(
        unsplit_scan.layers, "source", "problem"
    )
    assert values(split_scan.features, "source") == ["sound.shp"] * 300


def test_upload_bundle_selection_precedence(spark):
    old_zip = build_zip_archive(name_components("a", layer("old")))
    new_zip = build_zip_archive(name_components("a", layer("new")))
    files = create_upload_files(
        spark,
        [
            ("z.zip", old_zip),
            ("a.ZIP", new_zip),
            *name_components("a", layer("loose")).items(),
        ],
        {
            "x.zip": build_zip_archive(
                name_components("x/b", layer("second"))
                | name_components("x/B", layer("first"))
            )
        },
        name_components("a", layer("second")) | name_components("a-b", layer("first")),
        [
            *name_components("a", layer("old")).items(),
            ("a.dbf", layer("resent")["dbf"]),
        ],
        [
            ("a.DBF", layer("first path")["dbf"]),
            *name_components("a", layer("second path")).items(),
        ],
        [("a.zip", old_zip), ("a.zip", b"")],
    )
    _, features = scan_shapefile(select_upload_bundles(files))
    expected_names = ["new", "first", "first", "resent", "first path"]
    assert values(features, "upload_id", "attributes.NOM") == list(
        enumerate(expected_names)
    )


def test_truncated_component_rejects_entire_bundle(spark):
    valid_components = layer("a", "b")
    uploads = [
        name_components("a", valid_components | {name: content[:length]})
        for name, content in valid_components.items()
        for length in (0, 10, 99, len(content) - 1)
    ]
    layers, features = scan_shapefile(
        scan_loose_bundles(create_upload_files(spark, *uploads))
    )
    assert layers.filter("problem IS NOT NULL").count() == len(uploads)
    assert features.isEmpty()


def test_random_corruption_does_not_fail_job(spark):
    rng = Random(0)
    valid_files = name_components("a", layer("a", "b", "c"))

    def corrupt_bytes(content: bytes) -> bytes:
        corrupted = bytearray(content)
        for _ in range(3):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        return bytes(corrupted)

    compression_methods = [
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ]
    uploads = [
        valid_files | {name: corrupt_bytes(valid_files[name])}
        for name in list(valid_files) * 200
    ]
    uploads += [
        {"a.zip": corrupt_bytes(build_zip_archive(valid_files, method))}
        for method in compression_methods * 200
    ]
    layers, features = scan_shapefile(
        select_upload_bundles(create_upload_files(spark, *uploads))
    )
    assert layers.count() == len(uploads)
    assert features.join(layers.filter("problem IS NOT NULL"), "upload_id").isEmpty()


def test_file_deleted_after_listing_fails_job_instead_of_being_quarantined(
    spark, tmp_path
):
    files = files_in_folder(
        spark, put_files(tmp_path, name_components("a", layer("x")))
    )
    (tmp_path / "a.dbf").unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        scan_shapefile(scan_loose_bundles(files))


def test_archive_audit(spark):
    archives = [
        build_zip_archive(
            {"d/": b"", "d/a.SHP": b"", "d/a.dbf": b"", "d/a.Shx": b"", "e.shp": b""}
        ),
        build_zip_archive({"a.shp": b"", "A.dbf": b"", "a.shp.xml": b""}),
        build_zip_archive({}),
        build_zip_archive({"a.shp": b""})[:-1],
    ]
    audit = audit_archives(
        create_upload_files(spark, [("a.Zip", content) for content in archives])
    )
    assert values(
        audit, "file_id", "status", "n_members", "n_layers", "shp_path", "missing"
    ) == [
        (0, "ok", 4, 2, "d/a.SHP", ""),
        (1, "incomplete", 3, 1, "a.shp", ".dbf, .shx"),
        (2, "no_shp", 0, 0, None, None),
        (3, "unreadable", None, None, None, None),
    ]


def test_key_column_check_requires_exact_match(spark, tmp_path):
    rows = [(None, "1", "1000", ""), (None, "01", "1000.00", ""), (None, "", "", "")]
    populated = name_components("a", shapefile(rows))
    empty = name_components("a", shapefile([]))
    settings = [("postal", None), ("dept", None), ("postal", "DEP"), ("dept", "dep")]
    write_tables(
        tmp_path,
        bundle_files=file_rows(
            populated, populated, populated, populated, empty, {"a.shp": b""}
        ),
        layer_uploads=[
            {"upload_id": upload_id, "map_mode": mode, "key_column": key}
            for upload_id, (mode, key) in enumerate(settings + [("dept", None)] * 3)
        ],
    )
    report = check_layer_keys(spark, str(tmp_path))
    assert set(values(report, "available")) == {"DEP, ID, NOM"}
    assert values(report, "upload_id", "key_column", "found", "n_blank", "n_zones") == [
        (0, "ID", True, 1, 1),
        (1, "DEP", True, 1, 2),
        (2, "DEP", True, 1, 1),
        (3, "dep", False, None, None),
        (4, "DEP", True, 0, 0),
    ]


def test_archive_ingestion_is_idempotent_and_replaces_reuploads(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out"
    files = {
        "upload_id=1/file_id=1/_a.zip": build_zip_archive(
            name_components("a", layer("one", "two"))
        ),
        "upload_id=2/file_id=2/b.zip": build_zip_archive(
            name_components("a", layer("other"))
        ),
        "upload_id=3/file_id=3/c.zip": build_zip_archive({"notes.txt": b""}),
    }
    for _ in range(2):
        features, quarantine = ingest_archives(
            spark, put_files(input_dir, files), output_dir
        )
        assert values(features, "attributes.NOM") == ["one", "other", "two"]
        assert values(quarantine, "source", "problem") == [
            ("c.zip", "no .shp file in the archive")
        ]
    assert len(Output(spark, output_dir).loads()) == 1

    reuploads = {
        "upload_id=1/file_id=4/_a.zip": b"",
        "upload_id=3/file_id=5/c.zip": build_zip_archive(
            name_components("a", layer("mended"))
        ),
    }
    features, quarantine = ingest_archives(
        spark, put_files(input_dir, reuploads), output_dir
    )
    assert values(features, "attributes.NOM") == ["mended", "other"]
    assert values(quarantine, "source", "problem") == [
        ("_a.zip", "not a complete ZIP archive")
    ]


def test_loose_bundle_is_ingested_once_complete(spark, tmp_path):
    input_dir = tmp_path / "in"
    files = name_components("données/a", layer("late"))
    index_file = {"données/a.shx": files.pop("données/a.shx")}
    features, quarantine = ingest_loose_files(
        spark, put_files(input_dir, files), tmp_path / "out"
    )
    assert features.isEmpty()
    assert values(quarantine, "problem") == ["missing files: .shx"]

    features, quarantine = ingest_loose_files(
        spark, put_files(input_dir, index_file), tmp_path / "out"
    )
    assert values(features, "shp_path", "attributes.NOM") == [("données/a.shp", "late")]
    assert quarantine.isEmpty()
