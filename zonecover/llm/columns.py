"""Column expressions that the corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """The text as valid UTF-8; null gives the empty text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_words(text: Column | str) -> Column:
    """The text's words in order; none for null."""
    return F.regexp_extract_all(sanitize_text(text), F.lit(WORD_PATTERN), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression that is used inside a lambda is otherwise computed anew for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack(rows: DataFrame, **columns: Column) -> DataFrame:
    """Put each row into the struct ``row`` beside ``columns``, so that no names can clash."""
    named = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias("row"), *named)


def unpack(rows: DataFrame, *results: str) -> DataFrame:
    """The packed columns, and then the ``results``, which replace those of the same name."""
    kept = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    )
    return rows.select(*(F.col("row")[name].alias(name) for name in kept), *results)
