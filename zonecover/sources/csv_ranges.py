"""Read a byte range of a CSV file independently of the preceding bytes.

A line belongs to the range in which it starts. It starts either at a record boundary or inside a
quoted field, and the range alone cannot determine which. Each range is therefore summarized under
both assumptions. One pass over a file's summaries then resolves each range's quote state and the
number of preceding records.
"""

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO

_LINE_END = re.compile(rb"[\r\n]")
_LOOKAHEAD_BYTES = 64 << 10


def summarize_range(file: BinaryIO, start: int, end: int) -> dict:
    """Return a range's ``begin`` offset and summaries starting ``outside`` and ``inside`` quotes.

    Each summary holds the number of full or partial records, whether the last ends inside quotes
    (``left_open``), and the field counts (``widths``) of the first, widest and last records. Both
    summaries are None if the range is not valid UTF-8.
    """
    offset, content = _read_lines_in_range(file, start, end)

    def summarize(in_quotes: bool) -> dict:
        # A sentinel empty line parses as a record with no fields, unless a quote is still open.
        *widths, last_width = map(
            len, _make_csv_reader(chain(_lines(io.BytesIO(content)), [""]), in_quotes)
        )
        widths = list(filter(None, [*widths, last_width]))
        summary_widths = (
            widths if len(widths) < 3 else [widths[0], max(widths[1:-1]), widths[-1]]
        )
        return {
            "n_parts": len(widths),
            "left_open": last_width > 0,
            "widths": summary_widths,
        }

    try:
        outside, inside = summarize(False), summarize(True) if start else None
    except UnicodeDecodeError:
        outside = inside = None
    return {"begin": offset, "outside": outside, "inside": inside}


class MergedRanges:
    """The result of merging all of a file's range summaries in order.

    ``ranges`` lists the ranges in which a record starts. Each holds its start offset, whether that
    offset is ``in_quotes``, and how many records start before and within it. ``widest`` is the
    maximum field count of any complete record. ``left_open`` is true if the file ends in quotes.
    """

    def __init__(self, outlines: Iterable[dict]):
        self.ranges = []
        self.n_records = 0
        self.widest = 0
        self.left_open = False
        partial_width = 0
        for outline in outlines:
            if outline["outside"] is None:
                raise ValueError("not valid UTF-8")
            summary = outline["inside" if self.left_open else "outside"]
            if n_started := summary["n_parts"] - self.left_open:
                range_start = {"begin": outline["begin"], "in_quotes": self.left_open}
                self.ranges.append(
                    range_start | {"n_before": self.n_records, "n_started": n_started}
                )
                self.n_records += n_started
            widths = list(summary["widths"])
            if self.left_open:
                widths[0] += partial_width - 1
            self.left_open = summary["left_open"]
            partial_width = widths.pop() if self.left_open else 0
            self.widest = max([self.widest, *widths])


def read_records(file: BinaryIO, byte_range: dict) -> Iterator[list[str]]:
    """Read the records that start in a ``MergedRanges`` range, even if they extend past its end."""
    file.seek(byte_range["begin"])
    n_skipped = int(byte_range["in_quotes"])
    records = filter(None, _make_csv_reader(_lines(file), byte_range["in_quotes"]))
    return islice(records, n_skipped, n_skipped + byte_range["n_started"])


def _make_csv_reader(lines: Iterable[str], in_quotes: bool) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return csv.reader(chain(['"'] * in_quotes, lines))


def _lines(file: BinaryIO) -> Iterator[str]:
    return io.TextIOWrapper(file, encoding="utf-8", newline="")


def _read_lines_in_range(file: BinaryIO, start: int, end: int) -> tuple[int, bytes]:
    """Return the offset and bytes of the lines that start in a range, excluding a leading BOM."""
    file.seek(max(start - 1, 0))
    content = file.read(end - file.tell())
    if start:
        prev_line_end = _LINE_END.search(content)
        chunks = [content[prev_line_end.end() :] if prev_line_end else b""]
    else:
        chunks = [content]
    offset = end - len(chunks[0])
    while chunks[-1] and not chunks[-1].endswith((b"\r", b"\n")):
        lookahead = file.read(_LOOKAHEAD_BYTES)
        line_end = _LINE_END.search(lookahead)
        chunks.append(lookahead[: line_end.end()] if line_end else lookahead)
    content = b"".join(chunks)
    bom_length = (
        len(codecs.BOM_UTF8) if not start and content.startswith(codecs.BOM_UTF8) else 0
    )
    return offset + bom_length, content[bom_length:]
