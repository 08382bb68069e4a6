import pytest

from tests.images import semi_transparent_red_logo, read_png
from tests.messages import A, message
from tests.shapefiles import name_components, shapefile
from tests.support import (
    list_relative_files,
    local,
    put_files,
    shape,
    square,
    values,
    write_tables,
)
from zonecover.cli import main
from zonecover.storage.batches import BatchStore
from zonecover.storage.history import History
from zonecover.storage.landing import LandingArea
from zonecover.storage.output import Output

LAYER = shapefile(
    [([square(0, 0)], "01", "1000", ""), ([square(1, 0)], "59", "59000", "")]
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_draw_accepts_zone_list_or_csv_file(run, tmp_path):
    put_files(
        tmp_path,
        name_components("towns", LAYER) | {"codes.csv": b"Ville,Code\nLille,59\nX,1\n"},
    )
    stdout = run("draw --shapefile ~/towns.shp --zones 1000,99999,7 --output ~/out")
    assert "99999, 00007" in stdout
    csv_args = "--csv ~/codes.csv --csv-column Code"
    run(f"draw --shapefile ~/towns.shp --mode dept {csv_args} --output ~/out")
    assert list_relative_files(tmp_path / "out/maps") == [
        "load=1/0/carte_codes_postaux.svg",
        "load=2/0/carte_départements.svg",
    ]


def test_unknown_key_column_error_lists_available_columns(run, tmp_path):
    put_files(tmp_path, name_components("towns", LAYER))
    with pytest.raises(SystemExit, match="No column 'dep'; available: .*DEP, ID, NOM"):
        run("draw --shapefile ~/towns.shp --zones 59 --key-column dep --output ~/out")


def test_draw_fails_when_no_codes_match(run, tmp_path):
    put_files(tmp_path, name_components("towns", LAYER))
    with pytest.raises(SystemExit, match="No map was drawn"):
        run("draw --shapefile ~/towns.shp --mode dept --zones 1 --output ~/out")


def test_inbox_commands_process_uploads_and_requests(run, tmp_path):
    put_files(tmp_path / "in", name_components("a", LAYER) | {"b.zip": b""})
    put_files(tmp_path / "csv", {"map_id=1/a.csv": b"CP\n59", "map_id=2/b.csv": b""})
    write_tables(
        tmp_path,
        layer_uploads=[{"upload_id": 0, "map_mode": "dept"}],
        map_requests=[{"map_id": 1, "layer_id": 1, "map_mode": "dept"}],
        zone_features=[
            {"feature_id": 1, "layer_id": 1, "dep": "59", "geom": shape(square(0, 0))}
        ],
    )
    assert "not a complete ZIP archive" in run(
        "ingest-layers --inbox ~/in --output ~/layers"
    )
    assert "no header" in run("import-csv --inbox ~/csv --output ~/requests")
    assert "drawn" in run("draw-requests --data ~ --inbox ~/csv --output ~/maps")
    upload_args = "--uploads ~/layer_uploads.parquet"
    assert "bad_layer" in run(
        f"draw-uploads --inbox ~/in {upload_args} --output ~/uploads"
    )


def test_draw_uploads_renders_png_with_custom_colour_and_logo(run, tmp_path):
    put_files(
        tmp_path,
        name_components("in/a", LAYER) | {"logo.png": semi_transparent_red_logo()},
    )
    write_tables(tmp_path, layer_uploads=[{"upload_id": 0, "map_mode": "dept"}])
    style_args = "--formats png --dpi 20 --logo ~/logo.png --color-active #0000ff"
    run(
        f"draw-uploads --inbox ~/in --uploads ~/layer_uploads.parquet {style_args} --output ~/out"
    )
    pixels, _ = read_png(
        (tmp_path / "out/maps/load=1/0/carte_départements.png").read_bytes()
    )
    assert {(255, 0, 0), (0, 0, 255)} <= set(map(tuple, pixels.reshape(-1, 3).tolist()))


def test_draw_requests_uses_published_upload_as_layer(run, tmp_path):
    put_files(tmp_path / "in", name_components("a", LAYER))
    write_tables(
        tmp_path,
        layer_uploads=[{"upload_id": 0, "map_mode": "dept"}],
        map_requests=[
            {"map_id": 7, "layer_id": 1, "map_mode": "postal", "zone_list": "01000"}
        ],
    )
    upload_args = "--inbox ~/in --uploads ~/layer_uploads.parquet"
    run(f"publish-layers {upload_args} --date 2025-03-01 --output ~/data")
    (tmp_path / "data/map_requests.parquet").symlink_to(
        tmp_path / "map_requests.parquet"
    )
    run("draw-requests --data ~/data --output ~/out")
    assert list_relative_files(tmp_path / "out/maps") == [
        "load=1/7/carte_codes_postaux.svg"
    ]


def test_ingests_messages_from_stream_to_history_end_to_end(spark, run, tmp_path):
    messages = [message(day, A, f"{day} 12:00") for day in (14, 15, 16)]
    write_tables(tmp_path, telemetry_messages=messages)
    storage_args = "--landing ~/landing --history ~/history"
    run("land --source ~/telemetry_m* --landing ~/landing --once")
    run(f"compact {storage_args} --run-date 2025-03-16 --released ~/released")
    (released_uri,) = values(spark.read.text(str(tmp_path / "released")), "value")
    assert (
        f"{A}/day=2025-03-15/" in released_uri
        and len(list_relative_files(tmp_path / "landing/temp")) == 3
    )
    local(released_uri).unlink()
    assert values(LandingArea(spark, tmp_path / "landing").lines(), "event_id") == [
        14,
        16,
    ]

    assert run(f"reconcile {storage_args}").count(A) == 2
    assert "2 readings added" in run(f"resume {storage_args} --quarantine ~/quarantine")
    message_args = "--messages ~/telemetry_messages.parquet"
    assert "0 readings added" in run(f"merge {message_args} --history ~/history")
    run(f"catch-up {message_args} {storage_args} --first 2025-03-15 --last 2025-03-15")
    assert values(History(spark, tmp_path / "history").read(), "soc") == [14, 15, 16]
    run(f"update-results {message_args} --history ~/history --output ~/results")
    assert values(Output(spark, tmp_path / "results").read("results"), "soc_max") == [
        14,
        15,
        16,
    ]


def test_fold_command_lists_superseded_files_without_deleting_them(
    spark, run, tmp_path
):
    store = BatchStore(spark, tmp_path / "state/rows")
    for batch_id in range(3):
        store.write(spark.createDataFrame([(A, batch_id)], ["vin", "soc"]), batch_id)
    run("fold stream_latest_state --output ~/state --released ~/released")
    released_files = list(
        map(local, values(spark.read.text(str(tmp_path / "released")), "value"))
    )
    assert {file.parent.name for file in released_files} == {
        "batches=0-0",
        "batches=1-1",
    }
    assert all(file.exists() for file in released_files)
    assert values(store.read(), "soc") == [1, 2]


def test_lists_and_runs_plans(spark, run, tmp_path):
    write_tables(tmp_path)
    assert "coverage_summary" in run("plans")
    run("run input_counts --data ~ --result ~/result")
    assert values(spark.read.parquet(str(tmp_path / "result")), "n_files") == [0]
    with pytest.raises(SystemExit, match="takes no --output"):
        run("run input_counts --data ~ --output ~/out")


def test_run_filters_history_by_date_range(spark, run, tmp_path):
    readings = [
        message(day, A, f"{day} 12:00") | {"speed_kmh": day} for day in (14, 15, 16)
    ]
    write_tables(tmp_path, telemetry_history=readings)
    run("run vehicle_trips --data ~ --first-day 2025-03-15 --result ~/trips")
    assert values(spark.read.parquet(str(tmp_path / "trips")), "top_speed_kmh") == [
        15,
        16,
    ]
    with pytest.raises(SystemExit, match="--first-day is after --last-day"):
        run("run vehicle_trips --data ~ --first-day 2025-03-15 --last-day 2025-03-14")
    with pytest.raises(SystemExit, match="takes no --first-day or --last-day"):
        run("run input_counts --data ~ --last-day 2025-03-14")
