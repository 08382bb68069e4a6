from datetime import date

from tests.shapefiles import build_zip_archive, name_components, shapefile
from tests.support import (
    put_files,
    collect_records,
    ring,
    square,
    table,
    values,
    write_tables,
)
from zonecover.jobs.publishing import publish_layers
from zonecover.plans.uploads import publish_uploaded_layers
from zonecover.sources.tables import Tables
from zonecover.sources.uploads import files_in_folder

DAY = date(2025, 3, 1)
TOWNS = shapefile(
    [([square(n, 0)], "59", "1000.00", name) for n, name in enumerate("AB")]
)


def test_attributes_are_cast_to_declared_field_types(spark, tmp_path):
    fields = [("CODE_POST", "C", 5, 0), ("POP", "N", 6, 0), ("ALT_MOY", "N", 6, 0)]
    fields += [("RURAL", "L", 1, 0), ("MAJ", "D", 8, 0), ("ZONE", "C", 2, 0)]
    rows = [
        (
            [square(0, 0, 3), square(1, 1)[::-1]],
            "1000",
            "120",
            "12.5",
            "y",
            "20240229",
            "Z1",
        ),
        (None, "", "****", "7", "?", "20250229", ""),
    ]
    text_fields = [(name, "C", width, 0) for name, _, width, _ in fields]
    roads = shapefile(
        [([ring((0, 0), (0, 1), (1, 1))], *rows[0][1:])], text_fields, shape_type=3
    )
    towns = shapefile(rows, fields) | {"prj": b"GEOGCS[]"}
    files = [(1, *file) for file in name_components("a", towns).items()]
    files.append((2, "roads.zip", build_zip_archive(name_components("a", roads))))
    write_tables(
        tmp_path,
        layer_uploads=[
            {"upload_id": 1, "map_mode": "dept", "key_column": "ZONE"},
            {"upload_id": 2, "map_mode": "postal", "key_column": "zone"},
        ],
        bundle_files=[
            {
                "file_id": file_id,
                "upload_id": upload_id,
                "file_path": path,
                "file_bytes": content,
            }
            for file_id, (upload_id, path, content) in enumerate(files)
        ],
    )
    published_df = publish_uploaded_layers(spark, str(tmp_path)).drop("nom")
    assert values(published_df, *published_df.columns) == [
        (
            1,
            1,
            "Z1",
            "1000",
            120,
            12.5,
            True,
            date(2024, 2, 29),
            True,
            "polygon",
            2,
            10,
            8,
        ),
        (1, 2, None, None, None, 7, None, None, True, None, 0, 0, 0),
        (2, 1, None, None, None, None, None, None, None, "line", 1, 3, 0),
    ]


def test_rerun_preserves_ids_and_reupload_creates_new_layer_version(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    uploads = [
        {"upload_id": upload_id, "map_mode": "dept"} for upload_id in range(1, 5)
    ]
    uploads[1]["key_column"] = "dep"

    def publish(files):
        uploaded_files = files_in_folder(spark, put_files(input_dir, files))
        return publish_layers(
            uploaded_files, table(spark, "layer_uploads", uploads), output_dir, DAY
        )

    def read_features():
        return values(
            Tables(spark, output_dir)["zone_features"], "feature_id", "layer_id", "nom"
        )

    archive = build_zip_archive(name_components("towns", TOWNS | {"prj": b"GEOGCS[]"}))
    contents = {1: archive, 2: archive, 3: archive[:9]}
    first_run = publish(
        {f"upload_id={n}/file_id={n}/a.zip": content for n, content in contents.items()}
    )
    assert values(first_run.layers, *first_run.layers.columns) == [
        (n, n, "towns", "EPSG:4326", DAY, "GEOGCS[]") for n in (1, 2)
    ]
    assert values(first_run.quarantine, "upload_id", "problem") == [
        (3, "not a complete ZIP archive"),
        (4, "no shapefile was uploaded"),
    ]
    assert collect_records(first_run.missing_keys) == [
        {"upload_id": 2, "key_column": "dep", "available": "DEP, ID, NOM"}
    ]
    initial_features = read_features()
    publish({})
    assert read_features() == initial_features and len(initial_features) == 4

    reupload_run = publish(
        {f"upload_id={n}/file_id={10 + n}/a.zip": archive for n in (1, 3)}
    )
    assert values(reupload_run.layers, "territory_id", "layer_id") == [
        (1, 3),
        (2, 2),
        (3, 4),
    ]
    assert values(reupload_run.quarantine, "upload_id") == [4]
    assert (
        read_features()[:4] == initial_features
        and len({row[0] for row in read_features()}) == 8
    )
