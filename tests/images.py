"""PNG encoding and decoding helpers for tests."""

import struct
import zlib
from collections import defaultdict

import numpy as np


def read_png(content: bytes) -> tuple[np.ndarray, int]:
    """Return the RGB pixels and DPI of a PNG, validating each chunk's CRC."""
    assert content.startswith(b"\x89PNG\r\n\x1a\n")
    chunks, offset = defaultdict(bytes), 8
    while offset < len(content):
        end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        assert (
            zlib.crc32(content[offset + 4 : end]).to_bytes(4) == content[end : end + 4]
        )
        chunks[content[offset + 4 : offset + 8]] += content[offset + 8 : end]
        offset = end + 4
    width, height, bit_depth = struct.unpack_from(">IIB", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert not scanlines[:, 0].any()
    pixels = scanlines[:, 1:]
    if bit_depth == 2:
        palette_indices = (pixels[..., None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
        pixels = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            palette_indices
        ]
    return pixels.reshape(height, width, 3), round(
        int.from_bytes(chunks[b"pHYs"][:4]) * 0.0254
    )


def semi_transparent_red_logo(size: int = 2) -> bytes:
    scanline = bytes(
        [0, *[255, 0, 0, 255] * (size // 2), *[0, 0, 255, 0] * (size // 2)]
    )
    chunks = {
        b"IHDR": struct.pack(">IIBB3x", size, size, 8, 6),
        b"IDAT": zlib.compress(scanline * size),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        len(data).to_bytes(4)
        + chunk_type
        + data
        + zlib.crc32(chunk_type + data).to_bytes(4)
        for chunk_type, data in chunks.items()
    )
