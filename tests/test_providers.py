"""Provider responses are normalized into one time series. Inline response bodies are synthetic."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.messages import A, B, march_timestamp, message
from tests.support import assert_same_rows, read_table, run_sql, table, values
from zonecover.functions.signals import SIGNALS
from zonecover.operators.providers import unify_feeds
from zonecover.plans import sql
from zonecover.plans.intake import unify_provider_feeds
from zonecover.plans.vehicles import fleet_usage_from_feeds
from zonecover.storage.output import Output

MILE = 1.609344
NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?)"
ZONED_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"


def at(value, path: str, *types: type):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) in (types or (int, float)) else None


def scale_value(value, factor):
    return None if None in (value, factor) else float(value * factor)


def epoch_to_datetime(epoch, unit: str):
    return None if epoch is None else datetime(1970, 1, 1) + timedelta(**{unit: epoch})


def relais_a(body):
    def build_reading(path: str, **signals):
        ts_match = re.fullmatch(
            ZONED_TIMESTAMP_PATTERN, at(body, f"{path}.at", str) or ""
        )
        ts = ts_match and datetime.fromisoformat(ts_match[0]).astimezone(UTC).replace(
            tzinfo=None
        )
        return at(body, "vin", str), ts, signals

    for signal, path, factors in [
        ("soc", "battery.level", 100),
        ("power_kw", "battery.power", 1),
        ("temp_c", "travel.outside", 1),
        ("odometer_km", "travel.odometer", {"km": 1, "mi": MILE}),
        ("speed_kmh", "travel.speed", {"km/h": 1, "mph": MILE}),
    ]:
        factor = (
            factors
            if isinstance(factors, int)
            else factors.get(at(body, f"{path}.unit", str))
        )
        yield build_reading(
            path, **{signal: scale_value(at(body, f"{path}.value"), factor)}
        )
    charging_by_state = {
        "charging": True,
        "boost": True,
        "idle": False,
        "unplugged": False,
    }
    yield build_reading(
        "battery.state",
        charging=charging_by_state.get(at(body, "battery.state.value", str)),
    )
    position = at(body, "travel.position.value", dict)
    yield build_reading(
        "travel.position", lat=at(position, "latitude"), lon=at(position, "longitude")
    )


def relais_b(body):
    for item in at(body, "items", list) or []:
        text = at(item, "value", str) or ""
        number = float(text) if re.fullmatch(NUMBER, text) else None
        position = re.fullmatch(f"{NUMBER};{NUMBER}", text)
        signals_by_key = {
            "CHARGE_PCT": {"soc": number},
            "ODO_MI": {"odometer_km": scale_value(number, MILE)},
            "SPEED_MPH": {"speed_kmh": scale_value(number, MILE)},
            "PACK_KW": {"power_kw": number},
            "PLUG": {
                "charging": {"ACTIVE": True, "INACTIVE": False, "DONE": False}.get(text)
            },
            "AIR_F": {"temp_c": None if number is None else (number - 32) / 1.8},
            "GEO": {
                "lat": position and float(position[1]),
                "lon": position and float(position[2]),
            },
        }
        ts = epoch_to_datetime(at(item, "t", int), "milliseconds")
        yield at(body, "vehicle.id", str), ts, signals_by_key.get(
            at(item, "key", str), {}
        )


def relais_c(body):
    for car in at(body, "cars", list) or []:
        for sample in at(car, "samples", list) or []:
            position = at(sample, "pos", list) or []
            position = dict(zip(["lon", "lat"], position)) if len(position) == 2 else {}
            signals = {
                "soc": scale_value(at(sample, "soc_permille"), 0.1),
                "odometer_km": scale_value(at(sample, "odo_m"), 0.001),
                "speed_kmh": scale_value(at(sample, "speed_ms"), 3.6),
                "power_kw": scale_value(at(sample, "draw_w"), -0.001),
                "charging": {"oui": True, "non": False}.get(at(sample, "plug", str)),
                "temp_c": at(sample, "air_c"),
                "lat": at(position, "lat"),
                "lon": at(position, "lon"),
            }
            yield at(car, "vin", str), epoch_to_datetime(
                at(sample, "time", int), "seconds"
            ), signals


def entries(response: dict) -> list[tuple]:
    parser = {f.__name__: f for f in (relais_a, relais_b, relais_c)}.get(
        response["provider"]
    )
    try:
        return list(parser(json.loads(response["body"] or ""))) if parser else []
    except json.JSONDecodeError:
        return []


@pytest.fixture(scope="module")
def read_by_hand(sample_tables) -> tuple[list[dict], list[tuple]]:
    """Return the expected unified series and the keys of rejected reports, both sorted."""
    messages = read_table(sample_tables, "telemetry_messages")
    received_at_by_id = {row["event_id"]: row["received_at"] for row in messages}
    reports = {
        (received_at, event_id, "broker"): []
        for event_id, received_at in received_at_by_id.items()
    }
    for row in run_sql(sample_tables, sql.load_plan_statements()["parse_telemetry"]):
        reading = row["vin"], row["ts"], {name: row[name] for name in SIGNALS}
        reports[received_at_by_id[row["event_id"]], row["event_id"], "broker"] = [
            reading
        ]
    for row in read_table(sample_tables, "provider_responses"):
        reports[row["received_at"], row["response_id"], row["provider"] or ""] = (
            entries(row)
        )

    series = defaultdict(dict)
    providers = defaultdict(set)
    accepted = set()
    for report_key in sorted(
        reports, key=lambda key: (key[0], key[2] != "broker", key[1])
    ):
        for vin, ts, signals in reports[report_key]:
            if None in (signals.get("lat"), signals.get("lon")):
                signals = signals | {"lat": None, "lon": None}
            non_null_signals = {
                name: value for name, value in signals.items() if value is not None
            }
            if non_null_signals and ts and re.fullmatch("[A-Z0-9]{17}", vin or ""):
                series[vin, ts] |= non_null_signals
                providers[vin, ts].add(report_key[2])
                accepted.add(report_key)
    expected = [
        {"vin": vin, "ts": ts, "providers": ", ".join(sorted(providers[vin, ts]))}
        | dict.fromkeys(SIGNALS)
        | signals
        for (vin, ts), signals in sorted(series.items())
    ]
    assert {report_key[2] for report_key in accepted} == {
        "broker",
        "relais_a",
        "relais_b",
        "relais_c",
    }
    return expected, sorted(reports.keys() - accepted)


def test_series_and_rejects_match_reference_parsers(
    spark, sample_tables, tmp_path, read_by_hand
):
    expected, expected_rejects = read_by_hand
    unified = unify_provider_feeds(spark, str(sample_tables), tmp_path)
    assert_same_rows(unified.drop("make"), expected)
    rejects = Output(spark, tmp_path).read("rejects").fillna("")
    assert values(rejects, "received_at", "response_id", "provider") == expected_rejects


def expected_phases(series: list[dict]) -> list[dict]:
    phases, max_odometer = [], defaultdict(float)
    for row in series:
        vin = row["vin"]
        ts = row["ts"]
        odometer = row["odometer_km"] or 0
        speed = row["speed_kmh"]
        max_odometer[vin] = max(max_odometer[vin], odometer)
        state = (
            "driving" if 0 < (speed or 0) <= 300 else "parked" if speed == 0 else None
        )
        if state := "charging" if row["charging"] else state:
            last_phase = phases[-1] if phases else {}
            if last_phase.get("of") != (vin, state) or ts - last_phase["times"][
                -1
            ] > timedelta(minutes=30):
                phases.append({"of": (vin, state), "times": [], "km": []})
            phases[-1]["times"].append(ts)
            phases[-1]["km"] += [odometer] * (0 < odometer == max_odometer[vin])
    return phases


def test_fleet_usage_matches_reference_and_overwrites_previous_output(
    spark, sample_tables, tmp_path, read_by_hand
):
    fleet_by_vin = {
        row["vin"]: row["fleet_id"] for row in read_table(sample_tables, "vehicles")
    }
    (series, expected_rejects), groups = read_by_hand, defaultdict(list)
    phases = expected_phases(series)
    for phase in (phase for phase in phases if phase["of"][0] in fleet_by_vin):
        groups[
            fleet_by_vin[phase["of"][0]], phase["times"][0].date(), phase["of"][1]
        ].append(phase)
    expected = [
        dict(zip(["fleet_id", "day", "state"], key))
        | {
            "n_phases": len(group),
            "n_vehicles": len({phase["of"] for phase in group}),
            "duration_s": sum(
                (p["times"][-1] - p["times"][0]).total_seconds() for p in group
            ),
            "distance_km": round(
                sum((p["km"][-1] - p["km"][0] for p in group if p["km"]), 0.0), 3
            ),
        }
        for key, group in groups.items()
    ]

    output = Output(spark, tmp_path)
    output.replace("usage", spark.range(3))
    assert_same_rows(
        fleet_usage_from_feeds(spark, str(sample_tables), tmp_path), expected
    )
    expected_tables = {
        "series": series,
        "cleaned": series,
        "phases": phases,
        "rejects": expected_rejects,
    }
    for name, rows in (expected_tables | {"usage": expected}).items():
        assert output.read(name).count() == len(rows)


def test_latest_report_takes_precedence_and_rejects_have_reasons(spark):
    noon = int(march_timestamp("15 12:00").replace(tzinfo=UTC).timestamp())

    def build_relais_c_body(vin, *samples):
        return json.dumps({"cars": [7, {"vin": vin, "samples": samples}]})

    conflicting_samples = [
        {"time": noon, "air_c": 1, "pos": [2, 48]},
        {"time": noon, "air_c": 2, "pos": [3]},
    ]
    level = {"value": 0.5, "at": "2025-03-15T13:00:00+01:00"}
    bodies = [
        ("relais_c", build_relais_c_body(A, *conflicting_samples, None)),
        (
            "relais_a",
            json.dumps({"vin": A, "battery": {"level": level, "power": "off"}}),
        ),
        ("RELAIS_A", "{}"),
        ("relais_b", '{"items":['),
        ("relais_b", '{"error":"asleep"}'),
        ("relais_c", build_relais_c_body("short", {"time": noon, "air_c": 1})),
        (
            "relais_c",
            build_relais_c_body(
                B, {"time": str(noon), "air_c": 1}, {"time": 2**62, "air_c": 1}
            ),
        ),
    ]
    responses = [
        {
            "response_id": n,
            "provider": provider,
            "received_at": march_timestamp("15 13:00"),
            "body": body,
        }
        for n, (provider, body) in enumerate(bodies)
    ]
    series, rejects = unify_feeds(
        table(spark, "provider_responses", responses * 2),
        table(
            spark,
            "telemetry_messages",
            [message(99, A, "15 12:00", received="15 13:00")],
        ),
    )
    assert values(series, "vin", "ts", "providers", "soc", "temp_c", "lat", "lon") == [
        (A, march_timestamp("15 12:00"), "broker, relais_a, relais_c", 50, 2, 48, 2)
    ]
    reasons = ["unknown_provider", "bad_body", "no_signal", "bad_vin", "bad_time"]
    assert values(rejects, "response_id", "reason") == list(enumerate(reasons, 2))
