"""Exact sets of event ids as bitmaps, built and searched with built-in functions.

A *word* has one of its ``bits`` for each of 64 consecutive ids, so sets meet in a join on two
numbers. To be stored, the non-empty words of 4,096 consecutive ids form one row, a *block*. A
million ids of a log take 245 rows, and an id far from all others takes a single word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.operators.joins import prefilter_by_keys, broadcast_if_small, lookup

BLOCKS_SCHEMA = "block long, words array<struct<place:tinyint,bits:long>>"

# Of an id's bits, the lowest six choose a bit in its word, and the next six a word in its block.
_INDEX_SHIFT = 6
_OFFSET_MASK = (1 << _INDEX_SHIFT) - 1


def build_bitmap_words(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The ids in column ``event_id`` as ``(word, bits)``, with one set for each value of ``by``."""
    return rows.groupBy(*by, _word_index().alias("word")).agg(
        F.bit_or(_bit_mask()).alias("bits")
    )


def pack_bitmap_blocks(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The union of the words as ``BLOCKS``, sorted so that a reader can skip most of a file."""
    entry = F.struct(
        F.col("word").bitwiseAND(_OFFSET_MASK).cast("tinyint").alias("place"), "bits"
    )
    return (
        words.groupBy(*by, "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(*by, _block_index())
        .agg(F.sort_array(F.collect_list(entry)).alias("words"))
        .sortWithinPartitions("block")
    )


def unpack_bitmap_blocks(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The words of stored blocks."""
    word = (F.shiftleft("block", _INDEX_SHIFT) + F.col("place")).alias("word")
    return blocks.select(*by, "block", F.inline("words")).select(*by, word, "bits")


def intersect_bitmaps(
    blocks: DataFrame, words: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """What each stored set has in common with ``words``. Only blocks near those are read."""
    stored = unpack_bitmap_blocks(
        prefilter_by_keys(blocks, words.select(_block_index()), "block"), by
    )
    both = F.col("bits").bitwiseAND(F.col("wanted"))
    return (
        stored.join(
            words.select("word", F.col("bits").alias("wanted")).hint("merge"), "word"
        )
        .filter(both != 0)
        .groupBy(*by, "word")
        .agg(F.bit_or(both).alias("bits"))
    )


def with_membership(rows: DataFrame, words: DataFrame, name: str) -> DataFrame:
    """Add whether each row's ``event_id`` is among the words, and any other columns of those."""
    paired = lookup(
        rows.withColumn("word", _word_index()),
        broadcast_if_small(words),
        "word",
        "left",
    )
    is_member = F.coalesce("bits", F.lit(0)).bitwiseAND(_bit_mask()) != 0
    return paired.withColumn(name, is_member).drop("word", "bits")


def _word_index() -> Column:
    return F.shiftright(F.col("event_id").cast("long"), _INDEX_SHIFT)


def _bit_mask() -> Column:
    return F.expr(f"shiftleft(1L, CAST(event_id & {_OFFSET_MASK} AS INT))")


def _block_index() -> Column:
    return F.shiftright("word", _INDEX_SHIFT).alias("block")
