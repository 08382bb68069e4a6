"""Normalize CSV cells and shapefile attributes into zone codes for use as join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

POSTAL = "postal"
DEPT = "dept"
MODES = (POSTAL, DEPT)

POSTAL_WIDTH = 5

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def code_to_string(code: Column, data_type: DataType) -> Column:
    """Cast a code to a string. Whole numbers have no decimals, so 59000.0 becomes ``59000``."""
    if not isinstance(data_type, FractionalType):
        return code.cast("string")
    int_code = code.try_cast("long")
    return F.when(int_code == code, int_code.cast("string")).otherwise(
        code.cast("string")
    )


def pad_postal_code(code: Column, width: int = POSTAL_WIDTH) -> Column:
    """Left-pad a code with zeros after any sign. Unlike ``lpad``, this never truncates."""
    signed = F.concat(
        F.substring(code, 1, 1), F.lpad(F.substring(code, 2, width), width - 1, "0")
    )
    return (
        F.when(F.length(code) >= width, code)
        .when(code.startswith("+") | code.startswith("-"), signed)
        .otherwise(F.lpad(code, width, "0"))
    )


def zone_code(raw_code: Column, mode: Column) -> Column:
    """Normalize a zone code: zero-pad it in postal mode, otherwise leave it unchanged."""
    return F.when(mode == POSTAL, pad_postal_code(raw_code)).otherwise(raw_code)


def unless_missing(cell: Column, marks: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Return the cell value, or null if it matches one of the null markers in ``marks``."""
    return F.when(~cell.isin(*marks), cell)


def other_mode(mode: Column) -> Column:
    """Return ``dept`` for ``postal`` and vice versa."""
    return F.when(mode == POSTAL, DEPT).otherwise(POSTAL)
