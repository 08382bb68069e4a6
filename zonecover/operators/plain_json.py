"""Vectorized fast path for parsing Arrow batches of simple JSON objects.

Spark creates a parser per record, which costs far more than parsing a short document. Arrow parses
a batch at once, but one bad record fails the whole batch. It therefore only receives *plain*
records: valid, shallow ASCII objects whose requested members occur at most once and have the
expected type.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json
from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecover.operators.strict_json import Member

_CHARACTER = r"[ !#-\[\]-~]"
_STRING = rf'"(?:{_CHARACTER}|\\["\\/bfnrt])*"'
_NUMBER = r"-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]+)?(?:[eE][-+]?[0-9]{1,2})?"
_SCALAR = f"{_STRING}|{_NUMBER}|true|false|null"
_MAX_DEPTH = 3

_ARROW_TYPES = {
    "double": pa.float64(),
    "long": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
}
# Match the start of a non-null value of the wrong type. Integer -0 also counts as a mismatch
# because parsers handle it inconsistently.
_TYPE_MISMATCH_PATTERNS = {
    pa.float64(): r"[^ n0-9-]|-0[^.]",
    pa.int64(): r"[^ n0-9-]|-0|-?[0-9]+[.eE]",
    pa.bool_(): r"[^ ntf]",
    pa.string(): r'[^ n"]',
}
_NON_OBJECT_PATTERN = r"[^ n{]"


class PlainJsonParser:
    """Parse plain JSON records into structs of ``members``, returning null for all other records.

    ``read_members`` takes these structs and parses the remaining records. Array members are not
    supported.
    """

    def __init__(self, members: Mapping[str, Member]):
        self.data_type = (
            f"struct<{','.join(f'{name}:{m.kind}' for name, m in members.items())}>"
        )
        self._paths = {name: m.path.split(".") for name, m in members.items()}
        struct_type = _build_arrow_type(
            {
                tuple(self._paths[name]): _ARROW_TYPES[m.kind]
                for name, m in members.items()
            }
        )
        self._schema = pa.schema(list(struct_type))
        self._odd = "|".join(_schema_violation_patterns(struct_type))

    def of(self, json_col: str) -> Column:
        """Parse a JSON column into a struct column using an Arrow UDF."""

        def read(records: pa.Array) -> pa.Array:
            return self.read(records)

        return F.arrow_udf(read, self.data_type)(json_col)

    def read(self, records: pa.Array) -> pa.StructArray:
        """Parse a batch of JSON records, given as strings or bytes, into structs."""
        records = records.cast(pa.binary())
        is_valid = pc.match_substring_regex(
            records, rf"\A{_object_pattern(_MAX_DEPTH)}\z"
        )
        is_plain = pc.and_not(
            is_valid, pc.match_substring_regex(records, self._odd)
        ).fill_null(False)
        table = self._schema.empty_table()
        if is_plain.true_count:
            lines = pc.binary_join_element_wise(records.filter(is_plain), b"", b"\n")
            buffer = lines.buffers()[2][: lines.total_values_length]
            table = json.read_json(
                pa.BufferReader(buffer),
                json.ReadOptions(use_threads=False, block_size=len(buffer)),
                json.ParseOptions(self._schema, unexpected_field_behavior="ignore"),
            )
        columns = (
            reduce(pc.struct_field, keys, table[root_key])
            for root_key, *keys in self._paths.values()
        )
        parsed = pa.StructArray.from_arrays(
            [col.combine_chunks() for col in columns], list(self._paths)
        )
        is_plain = np.asarray(is_plain)
        return parsed.take(pa.array(np.cumsum(is_plain) - 1, mask=~is_plain))


def _object_pattern(depth: int) -> str:
    member = rf' *"{_CHARACTER}*" *:{_value_pattern(depth - 1)}'
    return rf"\{{(?:{member}(?:,{member})*)?\}}"


def _value_pattern(depth: int) -> str:
    if not depth:
        return f" *(?:{_SCALAR}) *"
    element = _value_pattern(depth - 1)
    return (
        rf" *(?:{_SCALAR}|{_object_pattern(depth)}|\[(?:{element}(?:,{element})*)?\]) *"
    )


def _build_arrow_type(types: Mapping[tuple[str, ...], pa.DataType]) -> pa.DataType:
    if () in types:
        return types[()]
    keys = dict.fromkeys(path[0] for path in types)
    child_types = (
        {path[1:]: dtype for path, dtype in types.items() if path[0] == key}
        for key in keys
    )
    return pa.struct(zip(keys, map(_build_arrow_type, child_types)))


def _schema_violation_patterns(struct_type: pa.StructType) -> Iterator[str]:
    """Yield regexes matching schema fields that are duplicated or mistyped, at any depth."""
    for field in struct_type:
        name = f'"{re.escape(field.name)}"'
        yield f"{name}(?:.*{name}| *: *(?:{_TYPE_MISMATCH_PATTERNS.get(field.type, _NON_OBJECT_PATTERN)}))"
        if pa.types.is_struct(field.type):
            yield from _schema_violation_patterns(field.type)
