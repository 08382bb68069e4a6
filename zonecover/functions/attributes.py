"""Cast shapefile attributes from strings to their declared field types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps dBASE field type codes to type names. Any other code is treated as text.
_TYPE_BY_DBF_CODE = {"N": "double", "F": "double", "L": "boolean", "D": "date"}
_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def declared_type(type_code: str, decimals: int) -> str:
    """Return the ``typed_values`` key for a field's declared type."""
    return (
        "integer"
        if (type_code, decimals) == ("N", 0)
        else _TYPE_BY_DBF_CODE.get(type_code, "text")
    )


def typed_values(text: Column) -> dict[str, Column]:
    """Cast an attribute string to each type, keyed by type name. Failed casts are null."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    iso_date = F.when(
        text.rlike(_DATE_PATTERN), F.regexp_replace(text, _DATE_PATTERN, "$1-$2-$3")
    )
    return {
        "text": text,
        "integer": text.try_cast("long"),
        "double": F.when(F.abs(number) < float("inf"), number),
        "boolean": F.when(text.isin(*"TtYy"), True).when(text.isin(*"FfNn"), False),
        "date": iso_date.try_cast("date"),
    }


def typed_attributes(attributes: Column, fields: Column) -> Column:
    """Convert each attribute map value to a struct with one field per type, at most one non-null.

    A number that does not fit its declared integer type falls back to a double.
    """

    def cast_attribute(name: Column, text: Column) -> Column:
        field = F.filter(fields, lambda field: field["name"] == name)[0]
        type_code = field["kind"]
        values = typed_values(text)
        integer = F.when(
            (type_code == "N") & (field["decimals"] == 0), values["integer"]
        )
        return F.struct(
            F.when(~type_code.isin(*_TYPE_BY_DBF_CODE), text).alias("text"),
            integer.alias("integer"),
            F.when(type_code.isin("N", "F") & integer.isNull(), values["double"]).alias(
                "double"
            ),
            F.when(type_code == "L", values["boolean"]).alias("boolean"),
            F.when(type_code == "D", values["date"]).alias("date"),
        )

    return F.transform_values(attributes, cast_attribute)
