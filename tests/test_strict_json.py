"""Test the JSON parser against Python's json module. All malformed inputs are synthetic."""

import json
from random import Random

import pytest

from tests.support import assert_same_rows, values
from zonecover.operators.strict_json import Member, explode_members, read_members

MEMBERS = {
    "number": Member("n", "double"),
    "quoted": Member("n", "string"),
    "whole": Member("i", "long"),
    "flag": Member("b", "boolean"),
    "word": Member("s", "string"),
    "inner": Member("o.n", "double"),
}
PYTHON_TYPES = {
    "double": (int, float),
    "long": (int,),
    "boolean": (bool,),
    "string": (str,),
}
JSON_TYPES = {
    int: "number",
    float: "number",
    str: "string",
    bool: "boolean",
    list: "array",
}
JSON_TYPES |= {dict: "object", type(None): "null"}

KEYS = ['"n"', '"i"', '"b"', '"s"', '"o"', '"N"', '" n"', '"fault"', '"marker"', '""']
KEYS += [r'"\u006e"']
VALUES = [
    "1",
    "-0.5",
    "1e2",
    "2.0",
    "true",
    "false",
    "null",
    '"54.5"',
    '"true"',
    '""',
    '"NaN"',
]
VALUES += [
    r'"a\" b"',
    r'"\u0022 "',
    r'"\\u0022"',
    r'"\\"',
    '"é😀"',
    '"}"',
    '"{"',
    r'"{\"n\":1}"',
]
VALUES += ["[]", '[{"n":1}]', '{"a":{"a":{"a":{"a":{"a":1}}}}}']
FIXED = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    " {} ",
    "{}{}",
    "{},{}",
    '{}],"values":[{"n":1}',
]
FIXED += [
    '{"n":1} x',
    '{"s":"{"} x}',
    "{'n':1}",
    '{"n":NaN}',
    '{"n":01}',
    '{"n":1,}',
    '{"s":"\t"}',
]
FIXED += [
    '{"n":1,"s":"' + r"ab\n" * 50_000 + '"}',
    '{"n":1,"x":[' + '{"a":"b"},' * 20_000 + "1]}",
]


def random_object(rng: Random, depth: int = 0) -> str:
    def random_value() -> str:
        is_nested = depth < 2 and rng.random() < 0.3
        return random_object(rng, depth + 1) if is_nested else rng.choice(VALUES)

    pairs = (f"{rng.choice(KEYS)}:{random_value()}" for _ in range(rng.randint(0, 6)))
    return "{" + rng.choice([",", " ,\n"]).join(pairs) + "}"


def corrupt_text(rng: Random, text: str) -> str:
    pos = rng.randrange(len(text))
    return text[:pos] + rng.choice(["", '"', "}", ",", "x", "]"]) + text[pos + 1 :]


def parse(text: str | None) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = Random(0)
    valid_texts = [random_object(rng) for _ in range(1500)]
    return list(
        dict.fromkeys(
            FIXED + valid_texts + [corrupt_text(rng, text) for text in valid_texts]
        )
    )


def test_read_members_returns_declared_type_or_null(spark, texts):
    def extract_member(value, member: Member):
        for key in member.path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) in PYTHON_TYPES[member.kind] else None

    df = spark.createDataFrame([(text,) for text in texts], "a string")
    expected = [
        {"a": text, "ok": parse(text) is not None}
        | {
            name: extract_member(parse(text), member)
            for name, member in MEMBERS.items()
        }
        for text in texts
    ]
    assert_same_rows(read_members(df, "a", MEMBERS, valid="ok"), expected)


def test_explode_members_reports_type_of_last_value_per_key(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "a string")
    expected = [
        {"a": text, "field_name": name, "json_type": JSON_TYPES[type(value)]}
        for text in texts
        for name, value in (parse(text) or {}).items()
    ]
    assert_same_rows(explode_members(df, "a"), expected)


def test_oversized_unknown_field_does_not_affect_other_fields(spark):
    oversized_values = [
        "9" * 1100,
        "[" * 1100 + "]" * 1100,
        '{"a":' * 1100 + "1" + "}" * 1100,
    ]
    fields = [f'"x":{value}' for value in oversized_values]
    fields += [f'"{character * 60_000}" :1' for character in ("x", "😀", r"\"")]
    texts = [
        f'{{{field},"n":5,{extra_field}"s":":"}}'
        for field in fields
        for extra_field in ("", '"b":0,')
    ]
    malformed = ['{"' + "x" * 60_000 + r'\x":1,"n":5}', '{"n":5,"' + "x" * 60_000]
    df = spark.createDataFrame([(text,) for text in texts + malformed], "a string")
    actual = values(read_members(df, "a", MEMBERS, valid="ok"), "ok", "number", "word")
    assert actual == [(False, None, None)] * len(malformed) + [(True, 5, ":")] * len(
        texts
    )
    assert explode_members(df, "a").filter("field_name = 'n'").count() == len(texts)


def test_array_members_return_elements_as_json(spark):
    texts = [r'{"v":[{"s":"a\" b"},1.5,"1.5",null,[2]]}', '{"v":"[1]"}', '{"v":{}}']
    df = spark.createDataFrame(list(enumerate(texts)), "n long, a string")
    assert values(read_members(df, "a", {"v": Member("v", "array")}), "n", "v") == [
        (0, [r'{"s":"a\" b"}', "1.5", None, None, "[2]"]),
        (1, None),
        (2, None),
    ]


def test_long_field_names_are_not_truncated_or_merged(spark):
    prefixes = [
        "0" * 11_998,
        "0" * 11_999,
        "x" * 12_000,
        "😀" * 30_000,
        '\\"\n' * 40_000,
    ]
    fields = [
        (prefix + suffix, value)
        for prefix in prefixes
        for suffix, value in [("0", 1), ("1", "text")]
    ]
    text = (
        json.dumps({"inner": dict(fields[:6])} | dict(fields))[:-1]
        + f',"{fields[4][0]}" :[]}}'
    )
    actual = explode_members(spark.createDataFrame([(text,)], "a string"), "a")
    assert values(actual, "field_name", "json_type") == sorted(
        (name, JSON_TYPES[type(value)]) for name, value in json.loads(text).items()
    )


def test_explode_members_handles_deeply_nested_values(spark, texts):
    nested_json = '[{"]":' * 550 + '"[{"' + "}]" * 550
    cases = [f'{{"deep":{nested_json},{text[1:]}' for text in texts[::10] if text]
    cases += [f' {{"o":{text},"deep":{nested_json},"n":1}}\n' for text in texts[5::10]]
    cases += [
        f'{{"a":{"[" * n}{"]" * n}}}' for n in (*range(497, 502), *range(995, 1003))
    ]
    cases += [
        f'{{"n":1,"a":{"[" * 1100}1,{"]" * 1100}}}',
        f'{{"s":"{"{" * 600}"}}',
        nested_json,
    ]
    cases += [json.dumps({str(n): [{}] for n in range(20_000)})]
    expected = [
        {"n": n, "field_name": name, "json_type": JSON_TYPES[type(value)]}
        for n, text in enumerate(cases)
        for name, value in (parse(text) or {}).items()
    ]
    df = spark.createDataFrame(list(enumerate(cases)), "n long, a string")
    assert_same_rows(explode_members(df, "a").drop("a"), expected)
