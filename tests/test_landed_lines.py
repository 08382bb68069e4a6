from tests.messages import A
from tests.support import put_files, values
from zonecover.operators.plain_json import PlainJsonParser
from zonecover.operators.strict_json import Member
from zonecover.sources.listing import list_files, read_lines
from zonecover.storage.landing import LandingArea


def test_plain_json_is_parsed_on_read_and_other_lines_use_fallback(spark, tmp_path):
    # The edge-case and truncated lines are synthetic.
    lines = [
        rb'{"event_id":1,"payload":"{\"soc\": 2}"}',
        '{"event_id":2,"payload":"é"}'.encode(),
        b'{"event_id":0,"event_id":3}',
        b'{"event_id":4,"payload":"\xc3',
    ]
    put_files(tmp_path, {f"temp/{A}/data.json": b"\n".join(lines)})
    parser = PlainJsonParser({"event_id": Member("event_id", "long")})
    parsed_df = read_lines(list_files(spark, tmp_path), tmp_path, parser).select(
        "place", "plain.*"
    )
    assert values(parsed_df, "place", "event_id") == [
        (0, 1),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert values(
        LandingArea(spark, tmp_path).lines(), "place", "event_id", "payload"
    ) == [
        (0, 1, '{"soc": 2}'),
        (1, 2, "é"),
        (2, 3, None),
        (3, None, None),
    ]
