"""Parse the shapefile binary format, per the ESRI Shapefile Technical Description (1998).

Malformed input raises ``ValueError`` or ``struct.error``.
"""

import codecs
import re
import struct
from collections.abc import Iterator, Mapping
from decimal import Decimal, InvalidOperation
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonecover.arrays import Shapes
from zonecover.functions.geometry import LINE, POINT, POLYGON

SLICE_RECORDS = 8192
SLICE_BYTES = 4 << 20

_FILE_CODE = 9994
_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_ENTRY_BYTES = 8
_NULL_SHAPE = 0
# Shape type codes for the 2D, Z and M variants. Z and M values follow the points and are ignored.
_POINT_SHAPES = (1, 11, 21)
_LINE_SHAPES = (3, 13, 23)
_POLYGON_SHAPES = (5, 15, 25)
_MULTIPOINT_SHAPES = (8, 18, 28)
_DELETED_FLAG = ord("*")
_DEFAULT_ENCODING = "latin-1"
# Match whole numbers in plain decimal notation (12.00) and non-canonical numbers (+12, 012, 1e3).
_PLAIN_WHOLE_NUMBER = r"^(0|-?[1-9][0-9]*)\.0*$"
_NON_CANONICAL_NUMBER = re.compile(r"[+eE]|(?:\A|\0)(?:-?0[0-9]|-?\.|-0\.?0*(?:\0|\Z))")

Part = tuple[BinaryIO, int]


def resolve_encoding(code_page: str | None) -> str:
    """Return the codec named by a ``.cpg`` file, falling back to Latin-1 if missing or invalid."""
    name = (code_page or "").strip().upper().removeprefix("ANSI ")
    try:
        codec = codecs.lookup(f"cp{name}" if name.isdigit() else name).name
        "a".encode(codec)
    except (LookupError, ValueError):
        return _DEFAULT_ENCODING
    return codec


def read_layout(dbf: Part, encoding: str) -> dict:
    """Read the attribute table's ``fields``, ``n_records`` and sizes from the ``.dbf`` header."""
    file, size = dbf
    n_records, header_bytes, record_bytes = struct.unpack(
        "<4xIHH20x", _read_exact(file, 32, ".dbf")
    )
    if header_bytes <= 32 or size < header_bytes + n_records * record_bytes:
        raise ValueError("the .dbf file is shorter than its header declares")
    descriptors = _read_exact(file, header_bytes - 32, ".dbf")
    fields = []
    start = 1
    while len(descriptors) >= 32 and not descriptors.startswith(b"\r"):
        name, kind, width, decimals = struct.unpack_from("<11sc4xBB", descriptors)
        name = name.partition(b"\0")[0].decode(encoding).rstrip(" ")
        kind = kind.decode()
        fields.append(
            dict(name=name, kind=kind, start=start, width=width, decimals=decimals)
        )
        descriptors = descriptors[32:]
        start = start + width
    if start > record_bytes:
        raise ValueError("the .dbf fields are wider than its records")
    sizes = dict(header_bytes=header_bytes, record_bytes=record_bytes)
    return dict(fields=fields, n_records=n_records, encoding=encoding, **sizes)


def plan_splits(
    parts: Mapping[str, Part], layout: dict, split_bytes: int
) -> list[tuple[int, int]]:
    """Return one or more record ranges of about ``split_bytes`` each, scanning only the index."""
    split_starts, n_bytes, last_split_id = [0], 0, 0
    all_records = range(layout["n_records"])
    for first_index, starts, ends in _read_index_entries(
        parts["shp"], parts["shx"], layout, all_records
    ):
        sizes = ends - starts + layout["record_bytes"]
        split_ids = (n_bytes + np.cumsum(sizes) - sizes) // split_bytes
        split_starts += (
            first_index + np.flatnonzero(np.diff(split_ids, prepend=last_split_id))
        ).tolist()
        n_bytes = n_bytes + sizes.sum()
        last_split_id = split_ids[-1]
    return list(pairwise([*split_starts, len(all_records)]))


def read_slices(
    shp: Part, shx: Part, dbf: Part, layout: dict, records: range
) -> Iterator[dict]:
    """Read a 0-based range of records as independently decodable slices."""
    dbf[0].seek(layout["header_bytes"] + records.start * layout["record_bytes"])
    for first_index, starts, ends in _read_index_entries(shp, shx, layout, records):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(ends - starts) // SLICE_BYTES)) + 1
        )
        for indices in np.split(np.arange(len(starts)), boundaries):
            yield dict(
                first_record_no=first_index + indices[0] + 1,
                shape_bytes=(ends - starts)[indices],
                shapes=_read_ranges(shp[0], starts[indices], ends[indices]),
                records=_read_exact(
                    dbf[0], len(indices) * layout["record_bytes"], ".dbf"
                ),
            )


def check_slice(record_slice: dict, layout: dict) -> None:
    """Validate a slice, raising the same errors as ``decode_slice`` without building columns."""
    _, records, shapes = _get_live_records(record_slice, layout)
    for _, raw_values in _decode_fields(records, layout):
        "".join(raw_values).encode()
    _parse_parts_and_points(shapes)


def decode_slice(
    record_slice: dict, layout: dict, keep_shapes: bool = True
) -> dict[str, pa.Array]:
    """Decode non-deleted records into ``record_no``, ``attributes`` and optionally ``geom``."""
    record_numbers, records, shapes = _get_live_records(record_slice, layout)
    columns = dict(
        record_no=pa.array(record_numbers),
        attributes=_decode_attributes(records, layout),
    )
    return columns | dict(geom=_decode_geometries(shapes)) if keep_shapes else columns


def _read_index_entries(
    shp: Part, shx: Part, layout: dict, records: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield batches of index entries as (first record index, shape start offsets, end offsets)."""
    shp_bytes = _read_declared_size(shp, ".shp")
    if (
        _read_declared_size(shx, ".shx")
        != _HEADER_BYTES + _ENTRY_BYTES * layout["n_records"]
    ):
        raise ValueError("the .shx and .dbf files disagree on the number of records")
    shx[0].seek(_HEADER_BYTES + _ENTRY_BYTES * records.start)
    for first_index in records[::SLICE_RECORDS]:
        entries = _read_exact(
            shx[0],
            _ENTRY_BYTES * min(SLICE_RECORDS, records.stop - first_index),
            ".shx",
        )
        starts, sizes = (
            2 * np.frombuffer(entries, ">u4").astype(np.int64).reshape(-1, 2).T
        )
        ends = starts + _RECORD_HEADER_BYTES + sizes
        if starts.min() < _HEADER_BYTES or ends.max() > shp_bytes:
            raise ValueError("the .shx file points outside the .shp file")
        yield first_index, starts, ends


def _get_live_records(
    record_slice: dict, layout: dict
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return the record numbers, attribute bytes and shape bytes of a slice's non-deleted records."""
    records = np.frombuffer(record_slice["records"], np.uint8).reshape(
        -1, layout["record_bytes"]
    )
    live_indices = np.flatnonzero(records[:, 0] != _DELETED_FLAG)
    offsets = np.cumsum([0, *record_slice["shape_bytes"]])
    spans = zip(
        (offsets[live_indices] + _RECORD_HEADER_BYTES).tolist(),
        offsets[live_indices + 1].tolist(),
    )
    shapes = [record_slice["shapes"][start:end] for start, end in spans]
    return record_slice["first_record_no"] + live_indices, records[live_indices], shapes


def _decode_attributes(records: np.ndarray, layout: dict) -> pa.MapArray:
    """Decode column by column into a string map per record. Duplicate names keep the first field."""
    columns: dict[str, pa.Array] = {}
    for field, raw_values in _decode_fields(records, layout):
        column = (
            _normalize_numbers(raw_values)
            if field["kind"] in "NF"
            else pa.array(raw_values, pa.string())
        )
        columns.setdefault(field["name"], column)
    record, field = np.indices((len(records), len(columns))).reshape(2, -1)
    values = pa.chunked_array(columns.values(), pa.string()).combine_chunks()
    values = pc.if_else(pc.equal(values, ""), None, values).take(
        field * len(records) + record
    )
    names = pa.array(columns.keys(), pa.string()).take(field)
    return pa.MapArray.from_arrays(
        np.arange(len(records) + 1) * len(columns), names, values
    )


def _decode_fields(
    records: np.ndarray, layout: dict
) -> Iterator[tuple[dict, list[str]]]:
    for field in layout["fields"]:
        cells = records[:, field["start"] : field["start"] + field["width"]]
        try:
            raw_values = _decode_column(cells, layout["encoding"])
        except UnicodeDecodeError:
            raise ValueError(
                f"the field {field['name']} is not in {layout['encoding']}"
            ) from None
        yield field, raw_values


def _decode_column(cells: np.ndarray, encoding: str) -> list[str]:
    """Decode each row of a byte matrix into a string, stripping the padding."""
    if not cells.size:
        return [""] * len(cells)
    padded = np.frombuffer(cells.tobytes(), f"S{cells.shape[1]}")
    stripped = np.strings.lstrip(np.strings.rstrip(padded, b"\0 "), b" ").tolist()
    decoded = b"\0".join(stripped).decode(encoding).split("\0")
    # Fall back to per-cell decoding only if a cell contains the NUL separator.
    return (
        decoded
        if len(decoded) == len(stripped)
        else [cell.decode(encoding) for cell in stripped]
    )


def _normalize_numbers(raw_values: list[str]) -> pa.Array:
    """Return a numeric field's values as strings, with whole numbers in canonical integer form."""
    if _NON_CANONICAL_NUMBER.search("\0".join(raw_values)):
        return pa.array(map(_normalize_whole_number, raw_values), pa.string())
    return pc.replace_substring_regex(
        pa.array(raw_values, pa.string()), _PLAIN_WHOLE_NUMBER, r"\1"
    )


def _normalize_whole_number(text: str) -> str:
    try:
        number = Decimal(text)
    except InvalidOperation:
        return text
    is_whole = (
        number.is_finite()
        and number.adjusted() < 255
        and number == number.to_integral()
    )
    return str(int(number)) if is_whole else text


def _parse_parts_and_points(shapes: list[bytes]) -> tuple[list[tuple], np.ndarray]:
    parts = [_parse_shape(shape) for shape in shapes]
    points = np.frombuffer(b"".join(xy for _, _, xy in parts), "<f8").reshape(-1, 2)
    if not np.isfinite(points).all():
        raise ValueError("a shape has a coordinate that is not a number")
    return parts, points


def _decode_geometries(shapes: list[bytes]) -> pa.StructArray:
    parts, points = _parse_parts_and_points(shapes)
    points_per_ring = np.array([size for _, sizes, _ in parts for size in sizes])
    rings_per_shape = np.array([len(sizes) for _, sizes, _ in parts])
    kinds = pa.array([kind for kind, _, _ in parts], pa.string())
    rings = Shapes(*points.T, points_per_ring, rings_per_shape).to_arrow()
    return pa.StructArray.from_arrays(
        [kinds, rings], ["kind", "rings"], mask=kinds.is_null()
    )


def _parse_shape(shape: bytes) -> tuple[str | None, list[int], bytes]:
    """Parse a shape into its kind, ring sizes and coordinates. Points become single-vertex rings."""

    def read_coordinates(start: int, n_points: int) -> bytes:
        if len(shape) < start + 16 * n_points:
            raise ValueError("a shape has fewer points than it declares")
        return shape[start : start + 16 * n_points]

    (shape_type,) = struct.unpack_from("<i", shape)
    if shape_type == _NULL_SHAPE:
        return None, [], b""
    if shape_type in _POINT_SHAPES:
        return POINT, [1], read_coordinates(4, 1)
    if shape_type in _MULTIPOINT_SHAPES:
        xy = read_coordinates(40, *struct.unpack_from("<I", shape, 36))
        return POINT, [1] * (len(xy) // 16), xy
    if shape_type not in _POLYGON_SHAPES + _LINE_SHAPES:
        raise ValueError(f"shape type {shape_type} is no polygon, line or point")
    n_rings, n_points = struct.unpack_from("<II", shape, 36)
    xy = read_coordinates(44 + 4 * n_rings, n_points)
    ring_offsets = [*struct.unpack_from(f"<{n_rings}I", shape, 44), n_points]
    if ring_offsets[0] != 0 or ring_offsets != sorted(ring_offsets):
        raise ValueError("a shape's rings are out of order")
    kind = LINE if shape_type in _LINE_SHAPES else POLYGON
    return kind, [end - start for start, end in pairwise(ring_offsets)], xy


def _read_declared_size(part: Part, extension: str) -> int:
    file, size = part
    file.seek(0)
    file_code, n_words = struct.unpack_from(
        ">i20xI", _read_exact(file, _HEADER_BYTES, extension)
    )
    if file_code != _FILE_CODE:
        raise ValueError(f"the {extension} file has no shapefile header")
    if size < 2 * n_words:
        raise ValueError(f"the {extension} file is shorter than its header declares")
    return 2 * n_words


def _read_ranges(file: BinaryIO, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Read and concatenate byte ranges, coalescing contiguous ranges into a single read."""
    gaps = starts[1:] != ends[:-1]
    chunks = []
    for start, end in zip(
        starts[np.r_[True, gaps]].tolist(), ends[np.r_[gaps, True]].tolist()
    ):
        file.seek(start)
        chunks.append(_read_exact(file, end - start, ".shp"))
    return b"".join(chunks)


def _read_exact(file: BinaryIO, n_bytes: int, extension: str) -> bytes:
    content = file.read(n_bytes)
    if len(content) < n_bytes:
        raise ValueError(f"the {extension} file ends early")
    return content
