"""Parse slash-separated file paths."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXTENSION_PATTERN = r"\.[^./]+\z"


def file_extension(path: Column) -> Column:
    """Return the last extension in lowercase with its dot, or an empty string if there is none."""
    return F.translate(
        F.regexp_extract(path, _EXTENSION_PATTERN, 0), ascii_uppercase, ascii_lowercase
    )


def file_stem(path: Column) -> Column:
    """Strip the extension from a path, preserving directories and case."""
    return F.regexp_replace(path, _EXTENSION_PATTERN, "")


def percent_decoded(path: Column) -> Column:
    """Decode ``%XX`` escapes. A path with invalid escapes is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def extract_partition_number(path: Column, partition_col: str) -> Column:
    """Extract the value of the first ``<partition_col>=123`` directory, or null if there is none."""
    return F.regexp_extract(path, rf"(?:\A|/){partition_col}=(-?\d+)/", 1).try_cast(
        "long"
    )
