"""Helpers for building vehicle telemetry test messages. The VINs are synthetic."""

from datetime import datetime

A, B = "TESTVEHICLE00000A", "TESTVEHICLE00000B"


def message(
    event_id: int, vin: str | None, ts: str | None, received: str | None = None
) -> dict:
    """Build a message whose state of charge is ``event_id``. Times are ``DD HH:MM`` in March 2025."""
    return {
        "event_id": event_id,
        "vin": vin,
        "ts": ts and march_timestamp(ts),
        "received_at": march_timestamp(received or ts),
        "payload": f'{{"soc":{event_id}}}',
    }


def march_timestamp(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2025-03-{day_and_time}")
