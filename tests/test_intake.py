from datetime import timedelta

from tests.messages import A, B, march_timestamp, message
from tests.support import table, values
from zonecover.operators.intake import buffer_by_vehicle


def test_message_burst_is_batched_in_arrival_order(spark):
    burst = [message(event_id, A, "15 12:00:29.999999") for event_id in range(4)]
    other_messages = [
        message(9, A, "15 12:00"),
        message(7, A, "15 12:00:30"),
        message(8, B, "15 12:00"),
    ]
    messages_df = table(spark, "telemetry_messages", burst + burst + other_messages)
    batches = buffer_by_vehicle(messages_df, 2, timedelta(seconds=30))
    assert values(batches, *batches.columns) == [
        (A, march_timestamp("15 12:00"), 0, 2, 9, 0, True),
        (A, march_timestamp("15 12:00"), 1, 2, 1, 2, True),
        (A, march_timestamp("15 12:00"), 2, 1, 3, 3, False),
        (A, march_timestamp("15 12:00:30"), 0, 1, 7, 7, False),
        (B, march_timestamp("15 12:00"), 0, 1, 8, 8, False),
    ]
