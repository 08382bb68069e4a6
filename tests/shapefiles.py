"""Helpers for building test shapefiles and ZIP archives."""

import io
import struct
import zipfile
from itertools import accumulate

DEFAULT_FIELDS = [("DEP", "C", 3, 0), ("ID", "N", 9, 2), ("NOM", "C", 20, 0)]


def shapefile(
    records: list[tuple],
    fields: list[tuple[str, str, int, int]] = DEFAULT_FIELDS,
    encoding: str = "latin-1",
    deleted: tuple[int, ...] = (),
    shape_type: int = 5,
) -> dict[str, bytes]:
    """Return shapefile components by extension. Each record is ``(rings or None, *attribute strings)``."""
    encoded_shapes = [_encode_shape(record[0], shape_type) for record in records]
    offsets = accumulate((8 + len(content) for content in encoded_shapes), initial=100)
    shp = b"".join(
        struct.pack(">ii", record_number, len(content) // 2) + content
        for record_number, content in enumerate(encoded_shapes, 1)
    )
    shx = b"".join(
        struct.pack(">ii", offset // 2, len(content) // 2)
        for offset, content in zip(offsets, encoded_shapes)
    )

    record_size = 1 + sum(width for _, _, width, _ in fields)
    dbf = struct.pack("<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), record_size)
    for name, field_type, width, decimals in fields:
        dbf += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals
        )
    dbf += b"\r"
    for record_number, (_, *attributes) in enumerate(records, 1):
        dbf += b"*" if record_number in deleted else b" "
        dbf += b"".join(
            value.encode(encoding).rjust(field[2])
            for value, field in zip(attributes, fields)
        )
    return {
        "shp": _with_header(shp, shape_type),
        "shx": _with_header(shx, shape_type),
        "dbf": dbf,
    }


def name_components(stem: str, components: dict[str, bytes]) -> dict[str, bytes]:
    return {f"{stem}.{extension}": content for extension, content in components.items()}


def build_zip_archive(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return buffer.getvalue()


def _encode_shape(rings: list[list[dict]] | None, shape_type: int) -> bytes:
    if rings is None:
        return struct.pack("<i", 0)
    points = [point for ring in rings for point in ring]
    coordinates = b"".join(
        struct.pack("<dd", point["x"], point["y"]) for point in points
    )
    if shape_type == 1:
        return struct.pack("<i", shape_type) + coordinates
    if shape_type == 8:
        return struct.pack("<i32xi", shape_type, len(points)) + coordinates
    ring_offsets = list(accumulate(map(len, rings), initial=0))[:-1]
    z_block = bytes(16 + 8 * len(points)) if shape_type == 15 else b""
    header = struct.pack(
        f"<i32xii{len(rings)}i", shape_type, len(rings), len(points), *ring_offsets
    )
    return header + coordinates + z_block


def _with_header(body: bytes, shape_type: int) -> bytes:
    n_words = (100 + len(body)) // 2
    return (
        struct.pack(">i20xi", 9994, n_words)
        + struct.pack("<ii64x", 1000, shape_type)
        + body
    )
