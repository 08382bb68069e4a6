"""Format metrics and names for reports and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecover.functions.codes import POSTAL

# File names of exported maps, without the extension.
POSTAL_MAP_NAME = "carte_codes_postaux"
DEPT_MAP_NAME = "carte_départements"

LIST_SEPARATOR = ", "


def percentage(part: Column, total: Column) -> Column:
    """Return ``part / total * 100``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def format_coverage(percent: Column) -> Column:
    """Format a percentage to one decimal place, rounding half to even: 6.25 becomes ``6.2%``."""
    return F.concat(F.format_number(percent, 1), F.lit("%"))


def join_names(names: Column) -> Column:
    """Join an array of names into a comma-separated string."""
    return F.array_join(names, LIST_SEPARATOR)


def map_file_name(mode: Column, extension: str) -> Column:
    """Return the export file name for a map in the given mode."""
    stem = F.when(mode == POSTAL, POSTAL_MAP_NAME).otherwise(DEPT_MAP_NAME)
    return F.concat(stem, F.lit(f".{extension}"))
