"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

The sketch (FracMinHash, Irber et al., 2022) grows with the text, and a given shingle is sampled
consistently across all texts. It can therefore estimate containment between texts of very different
sizes, and the sketch of a collection is simply the union of its documents' sketches.

A fingerprint is ``struct<digest: long, hashes: array<long>>``. The digest covers the whole word
sequence and detects exact matches between texts too short to have any sampled hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.llm.columns import bind, sanitize_text
from zonecover.operators.joins import lookup

SHINGLE_WORDS = 5
FRACTION = 1 / 8

_HASH_RANGE = 1 << 63

# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Kana and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
# The first alternative in the group is only a fast path for code points below those ranges.
_WORD_PATTERN = rf"(?:[\x21-\u0DFF]++|[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}])++|[{_UNSPACED_SCRIPT_RANGES}]"


def fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION
) -> Column:
    """Compute a case-sensitive, whitespace-normalized fingerprint of a text of any length.

    In scripts without spaces, such as Chinese, each character counts as a word. A text with fewer
    than ``shingle_words`` words forms a single shingle. Null and empty texts have no shingles and
    share the same fingerprint. Fingerprints are only comparable if built with the same settings.
    """
    if shingle_words < 1 or not 0 < fraction <= 1:
        raise ValueError(
            "shingle_words must be positive, and fraction above 0 and at most 1"
        )
    max_hash = int(fraction * _HASH_RANGE) - 1

    def build_sketch(hashed_words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(hashed_words, start + offset) for offset in range(shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        n_words = F.size(hashed_words)
        starts = F.sequence(F.lit(0), F.greatest(n_words - shingle_words, F.lit(0)))
        sampled = F.filter(
            F.transform(starts, hash_shingle), lambda h: (h <= max_hash) & (n_words > 0)
        )
        return F.struct(
            F.xxhash64(hashed_words).alias("digest"),
            F.sort_array(F.array_distinct(sampled)).alias("hashes"),
        )

    words = F.regexp_extract_all(sanitize_text(text), F.lit(_WORD_PATTERN), 0)
    return bind(F.transform(words, lambda word: F.xxhash64(word)), build_sketch)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION
) -> DataFrame:
    """Add or replace the ``fingerprint`` of ``text``, without adding or deduplicating rows."""
    return documents.withColumn(
        "fingerprint", fingerprint("text", shingle_words, fraction)
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``reference``.

    If ``query`` has no sampled hashes, return 1 for identical word sequences and null otherwise.
    """
    return _overlap_ratio(query, reference, F.size(query["hashes"]))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two fingerprints.

    If neither has sampled hashes, return 1 for identical word sequences and 0 otherwise.
    """
    jaccard = _overlap_ratio(
        left, right, F.size(F.array_union(left["hashes"], right["hashes"]))
    )
    return F.coalesce(jaccard, F.lit(0.0))


def fingerprint_to_hex(value: Column) -> Column:
    """Format a fingerprint in hexadecimal as ``<digest>:<hash>,<hash>,...``."""
    hashes = F.array_join(F.transform(value["hashes"], lambda h: F.hex(h)), ",")
    return F.concat(F.hex(value["digest"]), F.lit(":"), hashes)


def merge_fingerprints(fingerprinted: DataFrame, *group_cols: str) -> DataFrame:
    """Merge sketches per group, or across all rows if no grouping columns are given.

    The result has one row per ``hash``, so a sketch can be any size. Merged sketches can be
    combined further with ``union`` and ``distinct``.
    """
    return fingerprinted.select(
        *group_cols, F.explode("fingerprint.hashes").alias("hash")
    ).distinct()


def containment_in_collection(
    fingerprinted: DataFrame, collection: DataFrame
) -> DataFrame:
    """Estimate each document's containment in a merged sketch, as ``(doc_id, containment)``.

    ``containment`` is null for documents with no sampled hashes.
    """
    known_hashes = collection.select("hash").distinct().withColumn("known", F.lit(True))
    hashes = fingerprinted.select(
        "doc_id", F.explode_outer("fingerprint.hashes").alias("hash")
    )
    ratio = F.try_divide(F.count("known"), F.count("hash"))
    return (
        lookup(hashes, known_hashes, "hash", "left")
        .groupBy("doc_id")
        .agg(ratio.alias("containment"))
    )


def _overlap_ratio(left: Column, right: Column, denominator: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    exact_match_score = F.when(left["digest"] == right["digest"], 1.0)
    return F.coalesce(F.try_divide(intersection_size, denominator), exact_match_score)
