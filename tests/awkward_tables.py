"""Generate a small dataset made up mostly of edge cases.

All data is synthetic, including the deliberately malformed payloads and files.
Values are drawn from short lists so that ties, duplicates and boundary values are common.
"""

import json
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.shapefiles import build_zip_archive, name_components, shapefile
from tests.support import ring, shape, square, write_tables

POSTAL_CODES = [
    "1000",
    "01000",
    "59000",
    "59001",
    "59100",
    "5900",
    "123456",
    "-12",
    "+1",
    "2A",
    "",
]
POSTAL_CODES += [
    " 5900",
    "５９０００",
    "NA",
    "😀",
    "\uffff",
    "62000",
    "62100",
    "62200",
    "75001",
    None,
]
POSTAL_CODES += ["é😀" * 16, "é😀" * 16 + "7"]
DEPARTMENTS = ["01", "1", "2A", "2a", "59", "10", "2", "NA", "", "a_", "62", "75", None]
MALFORMED_CODES = [
    "59000.0",
    "59 000",
    "59000\t",
    " 59000",
    "590000",
    "59002",
    "0",
    "59.0",
    "x" * 300,
]
MALFORMED_CODES += [
    "7" + "é😀" * 16,
    "é😀" * 15 + "é7",
    "é😀" * 8 + "7" + "é😀" * 8 + "7",
    "😀é" * 16,
]
CELLS = POSTAL_CODES + DEPARTMENTS + MALFORMED_CODES + ["NULL", "nan", "-0012", "00000"]
VINS = [f"TESTVEHICLE{index:06}" for index in range(5)]
BAD_VINS = [None, "", "short", VINS[0].lower(), f"{VINS[0]}\n", f" {VINS[0]}"]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    '{"soc":5',
    "{'soc':5}",
    '{"soc":5} x',
    '{"soc":5},{}',
]
START = datetime(2025, 3, 29, 22)
STEPS = [timedelta(minutes=n) for n in (0, 1, 5, 5, 10, 10, 15, 15, 30, 60)]
RARE_STEPS = [timedelta(minutes=30, microseconds=n) for n in (-1, 1)]
RARE_STEPS += [
    timedelta(hours=6),
    timedelta(hours=12),
    timedelta(hours=12, microseconds=1),
]


def write_edge_case_tables(data_dir: Path, seed: int) -> Path:
    rng = Random(seed)
    history = _history(rng)
    return write_tables(
        data_dir,
        zone_layers=_layers(rng),
        zone_features=_features(rng),
        map_requests=_maps(rng),
        request_rows=_request_rows(rng),
        layer_uploads=[
            {"upload_id": n, "map_mode": rng.choice(["postal", "dept"])}
            for n in range(7)
        ],
        bundle_files=_bundle_files(rng),
        vehicles=_vehicles(rng),
        telemetry_history=history,
        telemetry_messages=_messages(rng, history),
        battery_listings=_listings(rng),
    )


def _layers(rng: Random) -> list[dict]:
    return [
        {
            "layer_id": layer_id,
            "territory_id": rng.choice([1, 1, 1, 2]),
            "crs": rng.choice(["EPSG:4326", "EPSG:2154", None]),
            "published_on": date(2024, 1, rng.randint(1, 4)),
        }
        for layer_id in range(1, 8)
    ]


def _features(rng: Random) -> list[dict]:
    features = []
    for layer_id, grid_size in {-1: 2, 1: 6, 2: 4, 3: 3, 4: 3, 5: 2, 7: 1}.items():
        for x, y in product(range(grid_size), repeat=2):
            exterior = square(x, y)
            hole = square(x + 0.25, y + 0.25, 0.5)[::-1]
            edge_case_shapes = [
                None,
                {"kind": "Polygon", "rings": None},
                shape(),
                shape(exterior[:-1]),
                shape(exterior[::-1]),
                shape(exterior, hole),
                shape(exterior[:2] + exterior[1:]),
                shape(exterior[:1]),
                shape(exterior[:2]),
                shape(ring((x, y), (x + 1, y + 1), (x + 1, y), (x, y))),
                shape(exterior, square(x + 20, y)),
            ]
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                features.append(
                    {
                        "layer_id": layer_id,
                        "dep": rng.choice(DEPARTMENTS),
                        "code_post": rng.choice(POSTAL_CODES),
                        "nom": rng.choice(["A", "A", "a", None]),
                        "population": rng.choice([0, 10, 25, None]),
                        "geom": rng.choice(edge_case_shapes + [shape(exterior)] * 12),
                    }
                )
    return _assign_ids(rng, features, "feature_id")


def _maps(rng: Random) -> list[dict]:
    def sample_cells() -> list[str | None]:
        return rng.choices(CELLS, k=rng.choice([0, 1, 6, 12]))

    return [
        {
            "map_id": map_id,
            "account_id": rng.randint(1, 2),
            "layer_id": rng.choice([-1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99]),
            "map_mode": rng.choice(["postal", "dept"]),
            "zone_list": rng.choice(
                [None, ",".join(cell or "" for cell in sample_cells())]
            ),
            "search_text": rng.choice(
                [None, None, "", "0", "a", "A", "59", "_", "%", " ", "😀"]
            ),
            "manual_picks": rng.choice([None, None, sample_cells()]),
            "quick_action": rng.choice(
                [None, None, None, "all", "none", "invert", "ALL"]
            ),
            "color_active": rng.choice([None, "#FF5733", "#f00", '"><b&']),
            "color_inactive": rng.choice([None, "#F0F0F0"]),
            "requested_at": START + rng.choice(STEPS),
        }
        for map_id in range(-2, 58)
    ]


def _request_rows(rng: Random) -> list[dict]:
    rows = [
        {"map_id": map_id, "cp": cell, "imported_at": START + rng.choice(STEPS)}
        for map_id in range(-2, 60)
        for cell in rng.choices(CELLS, k=rng.choice([0, 1, 2, 4, 12, 30, 150]))
    ]
    return _assign_ids(rng, rows, "row_id")


def _bundle_files(rng: Random) -> list[dict]:
    layer = shapefile([([square(0, 0)], "01", "1000.00", "A"), (None, "", "", "")])
    contents = (
        name_components("a", layer)
        | name_components("v1.2/A.b", layer)
        | {"a.SHX": layer["shx"]}
    )
    contents |= {
        "a.shp.xml": b"",
        "a.prj": b"",
        "README": b"",
        "x.ZIP": build_zip_archive(name_components("a", layer)),
    }
    files = [
        {
            "upload_id": upload_id,
            "file_path": path,
            "uploaded_at": START + rng.choice(STEPS),
            "file_bytes": contents[path],
        }
        for upload_id in range(1, 8)
        for path in rng.choices(list(contents), k=14)
    ]
    return _assign_ids(rng, files, "file_id")


def _vehicles(rng: Random) -> list[dict]:
    return [
        {
            "vin": vin,
            "fleet_id": rng.randint(1, 2),
            "layer_id": rng.choice([1, 2] if vin in VINS else [1, 6, None]),
            "make": rng.choice(["Alpha", "Alpha", "unknown", None]),
            "model_name": "One",
            "battery_kwh": rng.choice([50.0, 50.0, 0.0, None]),
            "home_cp": rng.choice(CELLS),
            "activated_at": rng.choice([None, START, START + timedelta(hours=3)]),
            "deactivated_at": rng.choice([None, None, START + timedelta(hours=9)]),
        }
        for vin in VINS[1:] + [f"SILENT{index}" for index in range(20)]
    ]


def _signals(rng: Random, step: int) -> dict:
    coordinates = [
        None,
        0.0,
        0.0,
        0.001,
        -0.001,
        0.002,
        0.25,
        0.5,
        1.0,
        1.5,
        2.0,
        2.1,
        91.0,
        181.0,
    ]
    return {
        "soc": rng.choice([None, 0.0, 100.0, 255.0, -1.0, *[step % 12 * 8.5] * 12]),
        "odometer_km": rng.choice(
            [None, 0.0, -5.0, 90.0 + step, 100.0 + step, 99.0 + step]
        ),
        "speed_kmh": rng.choice([None, 0.0, 0.0, 10.0, 50.0, 80.0, 300.0, 301.0, -1.0]),
        "power_kw": rng.choice([None, 0.0, 7.0, 22.0, -5.0, -12.0]),
        "charging": rng.choice([None, False, *[step % 24 < 12] * 8]),
        "temp_c": rng.choice([None, -60.0, 70.0, 71.0, 5.0, 20.0]),
        "lat": rng.choice(coordinates),
        "lon": rng.choice(coordinates),
    }


def _times(rng: Random, count: int) -> list[datetime]:
    timestamps = [START]
    while len(timestamps) < count:
        timestamps.append(timestamps[-1] + rng.choice(STEPS * 6 + RARE_STEPS))
    return timestamps


def _history(rng: Random) -> list[dict]:
    readings = [
        {"vin": vin, "ts": ts, **_signals(rng, step)}
        for vin in [*VINS, "", "../odd"]
        for step, ts in enumerate(_times(rng, 150))
    ]
    return _assign_ids(rng, readings, "event_id")


def _messages(rng: Random, history: list[dict]) -> list[dict]:
    def generate_payload(step: int) -> str | None:
        signals = _signals(rng, step)
        signals["gps"] = {"lat": signals.pop("lat"), "lon": signals.pop("lon")}
        signals[rng.choice([*signals, "SOC", 'say "hi"', "end"])] = rng.choice(
            ["54.5", "true", '{"lat":1}', 1, True, None, [1], {"soc": 1}]
        )
        return rng.choice(BAD_PAYLOADS + ["{}"] + [json.dumps(signals)] * 40)

    messages = [
        {"vin": vin, "ts": ts, "payload": generate_payload(step)}
        for vin in VINS
        for step, ts in enumerate(_times(rng, 70))
    ]
    messages += [
        {"vin": vin, "ts": START, "payload": generate_payload(0)} for vin in BAD_VINS
    ]
    messages += [
        {"vin": VINS[0], "ts": ts, "payload": generate_payload(0)}
        for ts in (None, datetime(1969, 12, 31, 23, 59, 59, 500), datetime(2031, 1, 1))
    ]
    messages += rng.sample(messages, 20)
    messages = _assign_ids(rng, messages, "event_id", start=10_000)
    for history_row in rng.sample(history, 30):
        ts = history_row["ts"] + rng.choice([timedelta(0), timedelta(days=-40)])
        messages.append({**history_row, "ts": ts, "payload": generate_payload(0)})
    for message in messages:
        sent_at = min(
            max(message["ts"] or START, START), START + timedelta(days=1, hours=4)
        )
        message["received_at"] = sent_at + rng.choice(STEPS + RARE_STEPS)
    return messages + rng.choices(messages, k=40)


def _listings(rng: Random) -> list[dict]:
    snapshots = [
        {
            "listing_id": listing_id,
            "site_name": rng.choice(["one", "two"]),
            "scraped_at": START + timedelta(days=day),
            "make": rng.choice([" ÉTOILE ", "étoile", "\tx", None]),
            "model_name": rng.choice(["One ", "two", None]),
            "registered_on": rng.choice([date(2020, 1, 1), date(2023, 6, 1), None]),
            "odometer_km": rng.choice([1000.0, 90000.0, None]),
            "price_eur": rng.choice([9000.0, None]),
            "soh_pct": rng.choice([None, 0.0, 100.0, 100.5, 88.0, 93.0]),
        }
        for listing_id in range(-5, 30)
        for day in rng.sample(range(6), rng.randint(1, 4))
    ]
    return snapshots + rng.choices(snapshots, k=10)


def _assign_ids(
    rng: Random, rows: list[dict], id_column: str, start: int = -3
) -> list[dict]:
    ids = rng.sample(range(start, start + len(rows)), len(rows))
    return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]
