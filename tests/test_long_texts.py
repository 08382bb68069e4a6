"""Strings of any length are matched without truncation, in roughly linear time."""

import pytest

from tests.messages import march_timestamp
from tests.support import values, write_tables
from zonecover.plans.requests import search_zones, suggest_codes

ZONE = "é1 a" * 50_000 + "END"
NEAR_MATCHES = [ZONE + "x", ZONE[1:], ZONE[:100_000] + "😀" + ZONE[100_001:]]
NON_MATCHES = [ZONE + "xx", ZONE[:-2] + "DN"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    request = {"map_id": 1, "layer_id": 1, "map_mode": "postal", "search_text": "aend"}
    tables_dir = write_tables(
        tmp_path_factory.mktemp("long"),
        zone_features=[{"feature_id": 1, "layer_id": 1, "code_post": ZONE}],
        map_requests=[{**request, "requested_at": march_timestamp("15")}],
        request_rows=[
            {"row_id": n, "map_id": 1, "cp": code}
            for n, code in enumerate(NEAR_MATCHES + NON_MATCHES)
        ],
    )
    return str(tables_dir)


def test_search_matches_suffix_of_long_code(spark, folder):
    assert values(search_zones(spark, folder), "code") == [ZONE]


def test_suggestions_match_single_edit_anywhere_in_long_code(spark, folder):
    assert values(suggest_codes(spark, folder), "code") == sorted(NEAR_MATCHES)
