"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` coerces any value to a string. To preserve types, a space is inserted after every
quotation mark before parsing. This does not affect validity, but only strings now start with a
space, so the first character of a value read as text identifies its JSON type.

``from_json`` also ignores trailing content after the first value, which is checked separately.
"""

from collections.abc import Mapping
from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# Spark has no option to raise the parser's 50,000-character limit on field names. Names that could
# exceed it are truncated to this length before parsing, so the other fields remain readable.
_MAX_NAME_LENGTH = 12_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_NAME_OR_ANY_STRING = rf'("{_CHARACTER}{{{_MAX_NAME_LENGTH}}}+){_CHARACTER}++("\s*+:)|("(?:[^"\\]++|\\.)*+"?)'
_LONG_NAME = rf'\A"{_CHARACTER}{{{_MAX_NAME_LENGTH},}}+"[ \t\n\r]*+:\z'
_NAME_OR_OTHER_TOKEN = r'"(?:[^"\\]++|\\.)*+"?(?:\s*+:)?|[^"]++'
_BRACKET_OR_OTHER_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++'
# Spark cannot read a value nested about 1,000 levels deep as text. Any such value matches this.
_MANY_BRACKETS = r"\A(?:[^\[{]*+[\[{]){500}+"
_ESCAPED_QUOTE = r"(?<!\\)(?:\\\\)*+\\u0022"

# JSON types by the first character of a value; any other character starts a number.
_JSON_TYPE_BY_PREFIX = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_READ_AS_TEXT = ("array", "string")
_FAST_PATH_MAX_DEPTH = 4

_Path = tuple[str, ...]


class Member(NamedTuple):
    """A field to extract: its dotted path and type (``double``, ``long``, ``boolean``, ``string``).

    The kind ``array`` returns each element as JSON text, with null for string and null elements.
    """

    path: str
    kind: str


def read_members(
    rows: DataFrame,
    text: str,
    members: Mapping[str, Member],
    valid: str | None = None,
    known: str | None = None,
) -> DataFrame:
    """Add one column per member of the JSON object in column ``text``.

    A member is null unless the text is a valid object that contains it with the matching JSON type.
    For duplicate keys, the last value is used. If set, ``valid`` names an output column that flags
    valid objects.

    Records are parsed with the declared types. The few that do not match the schema are reparsed
    with every member as text, so a type mismatch does not affect other members. However, a record
    is treated as invalid if a member, or an object on its path, is nested about 1,000 levels deep.

    If set, ``known`` names a struct column with the members of valid records that were already
    parsed. Only the remaining records are parsed, and the column is dropped.
    """
    if known:
        preparsed = F.col(known)
        rows = rows.withColumn("_unread", F.when(preparsed.isNull(), F.col(text)))
        merged = {name: F.coalesce(preparsed[name], name) for name in members}
        merged |= {valid: preparsed.isNotNull() | F.col(valid)} if valid else {}
        rows = read_members(rows, "_unread", members, valid)
        return rows.withColumns(merged).drop(known, "_unread")

    paths = {
        name: tuple(f" {key}" for key in m.path.split("."))
        for name, m in members.items()
    }
    types = dict.fromkeys(paths.values(), "string")
    types |= {
        paths[name]: m.kind
        for name, m in members.items()
        if m.kind not in _READ_AS_TEXT
    }
    rows = _with_fast_parsed_object(
        rows, "_typed", F.col(text), _struct_type(types, "fault")
    )

    parents = sorted({path[:depth] for path in types for depth in range(len(path))})
    fallback_cols = {parent: f"_texts{index}" for index, parent in enumerate(parents)}

    def get_raw_value(path: _Path) -> Column:
        return F.col(fallback_cols[path[:-1]])[path[-1]]

    for parent, fallback_col in fallback_cols.items():
        raw_schema = _struct_type(
            {path[:1]: "string" for path in _descendant_types(types, parent)}, "marker"
        )
        if parent:
            nested = F.when(
                get_raw_value(parent).startswith("{"), get_raw_value(parent)
            )
            rows = rows.withColumn(
                fallback_col, F.from_json(nested, raw_schema, _JSON_OPTIONS)
            )
        else:
            unparsed = F.when(F.col("_typed").isNull(), F.col(text))
            rows = _with_fallback_parsed_object(
                rows, fallback_col, unparsed, raw_schema
            )

    def extract_value(path: _Path, kind: str) -> Column:
        typed = reduce(getitem, path, F.col("_typed"))
        fallback = get_raw_value(path)
        if types[path] == "string":
            return _cast_from_text(F.coalesce(typed, fallback), kind)
        if kind != types[path]:
            return _cast_from_text(fallback, kind)
        return F.coalesce(typed, _cast_from_text(fallback, kind))

    columns = {
        name: extract_value(path, members[name].kind) for name, path in paths.items()
    }
    if valid:
        columns[valid] = (
            F.col("_typed").isNotNull() | F.col(fallback_cols[()]).isNotNull()
        )
    return rows.withColumns(columns).drop("_typed", *fallback_cols.values())


def explode_members(rows: DataFrame, text: str) -> DataFrame:
    """Explode valid objects to one row per top-level field, with ``field_name`` and ``json_type``.

    Field names of any length are returned in full, and values may be nested to any depth.
    """
    # Replace names that are too long for the parser with their token index, then restore them.
    is_long = F.octet_length("_shallow") > _MAX_NAME_LENGTH
    tokens = F.when(
        is_long, F.regexp_extract_all("_shallow", F.lit(_NAME_OR_OTHER_TOKEN), 0)
    )

    def replace_long_name(token: Column, index: Column) -> Column:
        placeholder = F.format_string(f'"%0{_MAX_NAME_LENGTH}d":', index)
        return F.when(token.rlike(_LONG_NAME), placeholder).otherwise(token)

    def describe_field(entry: Column, index: Column) -> Column:
        name = _unmark_string(entry["key"])
        literal = F.rtrim(
            F.get("_pieces", F.right(name, F.lit(10)).cast("int")), F.lit(":")
        )
        restored = F.from_json(
            F.format_string("[%s]", literal), "array<string>", _JSON_OPTIONS
        )[0]
        full_name = F.when(F.length(name) == _MAX_NAME_LENGTH, restored).otherwise(name)
        prefix = F.left(entry["value"], F.lit(1))
        return F.struct(
            full_name.alias("field_name"), index.alias("_place"), prefix.alias("_first")
        )

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return ~field["field_name"].eqNullSafe(
            F.get("_fields", index + 1)["field_name"]
        )

    json_type = F.when(F.col("_first").isNull(), "null")
    for character, type_name in _JSON_TYPE_BY_PREFIX.items():
        json_type = json_type.when(F.col("_first") == character, type_name)
    parseable = F.coalesce(
        F.array_join(F.transform("_pieces", replace_long_name), ""), "_shallow"
    )
    return (
        _with_shallow_text(rows, "_shallow", F.col(text))
        .withColumn("_pieces", tokens)
        .withColumn("_parseable", parseable)
        .transform(
            _with_fallback_parsed_object,
            "_object",
            F.col("_parseable"),
            "map<string,string>",
        )
        .withColumn(
            "_fields",
            F.sort_array(F.transform(F.map_entries("_object"), describe_field)),
        )
        .select(*rows.columns, F.inline(F.filter("_fields", is_last_occurrence)))
        .select(
            *rows.columns,
            "field_name",
            json_type.otherwise("number").alias("json_type"),
        )
    )


def _with_shallow_text(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a JSON column with the same top-level fields and types, shallow enough to read as text.

    Records that may be deeply nested are validated in full, then their nested arrays and objects
    are emptied. This takes linear time because a bracket's depth is derived from its rank among
    the opening or closing brackets.
    """

    def find_positions(*brackets: str) -> Column:
        positions = F.transform(
            "_tokens", lambda token, i: F.when(token.isin(*brackets), i + 1)
        )
        return F.array_compact(positions)

    def is_value_start(position: Column, rank: Column) -> Column:
        return (rank == 1) | (F.get("_closing", rank - 2) < position)

    def is_value_end(position: Column, rank: Column) -> Column:
        return (rank + 2 == F.size("_opening")) | (
            position < F.get("_opening", rank + 2)
        )

    def concat_tokens(start: Column, end: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the whole array each time.
        span = F.transform(
            F.sequence(start, end), lambda position: F.element_at("_tokens", position)
        )
        return F.array_join(span, "")

    span_starts = F.array_prepend(F.filter("_closing", is_value_end), 1)
    span_ends = F.array_append(F.filter("_opening", is_value_start), F.size("_tokens"))
    pruned = F.array_join(F.zip_with(span_starts, span_ends, concat_tokens), "")
    tokens = F.regexp_extract_all("_deep", F.lit(_BRACKET_OR_OTHER_TOKEN), 0)
    return (
        rows.withColumn("_deep", F.when(text.rlike(_MANY_BRACKETS), text))
        .transform(
            _with_fallback_parsed_object,
            "_checked",
            F.col("_deep"),
            "struct<marker:string>",
        )
        .withColumn("_tokens", F.when(F.col("_checked").isNotNull(), tokens))
        .withColumns(
            {"_opening": find_positions("[", "{"), "_closing": find_positions("]", "}")}
        )
        .select(
            *rows.columns,
            F.when(F.col("_deep").isNull(), text).otherwise(pruned).alias(name),
        )
    )


def _with_fast_parsed_object(
    rows: DataFrame, name: str, text: Column, schema: str
) -> DataFrame:
    """Add the parsed JSON if it is a single valid object within the schema and the depth limit."""
    token_pattern = r'[^{}"]++|"(?:[^"\\]++|\\.)*+"'
    object_pattern = "(?!)"
    for _ in range(_FAST_PATH_MAX_DEPTH):
        object_pattern = rf"\{{(?:{token_pattern}|{object_pattern})*+\}}"
    candidate = F.when(text.rlike(rf"\A{object_pattern}\z"), _mark_strings(text))
    is_valid = F.col(name)["fault"].isNull()
    return _with_parsed_json(rows, name, candidate, schema).withColumn(
        name, F.when(is_valid, F.col(name))
    )


def _with_fallback_parsed_object(
    rows: DataFrame, name: str, text: Column, object_type: str
) -> DataFrame:
    """Add the parsed JSON if it is a single valid object.

    The text is wrapped in an array between two sentinels derived from its hash. The parsed array
    contains exactly those three elements only if the text was exactly one value.
    """
    marker = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"marker":"'), marker, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        _mark_strings(text),
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    values = F.col(name)["values"]
    before, value, after = (F.get(values, index) for index in range(3))
    is_single_value = (
        (F.size(values) == 3)
        & (before["marker"] == marker)
        & (after["marker"] == marker)
    )
    parsed = _with_parsed_json(
        rows, name, wrapped, f"struct<values:array<{object_type}>,fault:string>"
    )
    return parsed.withColumn(
        name, F.when(F.col(name)["fault"].isNull() & is_single_value, value)
    )


def _with_parsed_json(
    rows: DataFrame, name: str, text: Column, schema: str
) -> DataFrame:
    # The generator blocks predicate pushdown, which would repeat the parsing in each later filter.
    return rows.withColumn(
        name, F.explode(F.array(F.from_json(text, schema, _JSON_OPTIONS)))
    )


def _descendant_types(types: Mapping[_Path, str], parent: _Path) -> dict[_Path, str]:
    depth = len(parent)
    return {
        p[depth:]: kind
        for p, kind in types.items()
        if p[:depth] == parent and p[depth:]
    }


def _struct_type(types: Mapping[_Path, str], *extra_string_fields: str) -> str:
    fields = {
        key: types.get((key,)) or _struct_type(_descendant_types(types, (key,)))
        for key, *_ in types
    }
    fields |= dict.fromkeys(extra_string_fields, "string")
    ddl_fields = (f"`{key.replace('`', '``')}`:{kind}" for key, kind in fields.items())
    return f"struct<{','.join(ddl_fields)}>"


def _mark_strings(text: Column) -> Column:
    def pad_quotes(text: Column) -> Column:
        return F.replace(text, F.lit('"'), F.lit('" '))

    truncated = F.regexp_replace(text, _LONG_NAME_OR_ANY_STRING, "$1$2$3")
    regex_padded = F.regexp_replace(pad_quotes(truncated), _ESCAPED_QUOTE, "$0 ")
    needs_regex = (F.octet_length(text) > _MAX_NAME_LENGTH) | text.contains("u0022")
    return F.when(needs_regex, regex_padded).otherwise(pad_quotes(text))


def _remove_quote_padding(text: Column) -> Column:
    return F.replace(text, F.lit('" '), F.lit('"'))


def _unmark_string(marked: Column) -> Column:
    return _remove_quote_padding(F.substr(marked, F.lit(2)))


def _cast_from_text(value: Column, kind: str) -> Column:
    if kind == "string":
        return F.when(value.startswith(" "), _unmark_string(value))
    if kind == "array":
        elements = F.from_json(
            F.when(value.startswith("["), value), "array<string>", _JSON_OPTIONS
        )
        return F.transform(
            elements,
            lambda text: F.when(~text.startswith(" "), _remove_quote_padding(text)),
        )
    if kind == "boolean":
        return F.when(value == "true", True).when(value == "false", False)
    return F.when(~value.startswith(" "), value.try_cast(kind))
