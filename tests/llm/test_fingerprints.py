from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    generate_text,
    uses_python_udf,
)
from tests.support import values
from zonecover.llm import fingerprints
from zonecover.llm.fingerprints import (
    containment,
    fingerprint,
    resemblance,
    with_fingerprints,
)


def estimate_similarities(spark, pairs, **options) -> list[tuple[float, float]]:
    df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = df.select(
        *(fingerprint(name, **options).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return list(
        map(
            tuple,
            fingerprints_df.select(containment(a, b), resemblance(a, b)).collect(),
        )
    )


def exact_similarity(text_a: str, text_b: str) -> tuple[float, float]:
    a, b = (
        set(zip(*(text.split()[n:] for n in range(5)))) for text in (text_a, text_b)
    )
    return len(a & b) / len(a), len(a & b) / len(a | b)


@pytest.mark.parametrize(("fraction", "tolerance"), [(1, 0), (1 / 8, 0.25)])
def test_estimates_similarity_between_short_and_long_texts(spark, fraction, tolerance):
    rng = Random(0)
    excerpt = generate_text(rng, 1000)
    unrelated = generate_text(rng, 1000)
    document = f"{generate_text(rng, 100_000)} {excerpt}"
    pairs = [
        (excerpt, document),
        (f"{excerpt} {unrelated}", document),
        (unrelated, document),
        (document, excerpt),
    ]
    for estimate, pair in zip(
        estimate_similarities(spark, pairs, fraction=fraction), pairs
    ):
        assert estimate == pytest.approx(exact_similarity(*pair), rel=tolerance)


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    df = create_documents_df(spark, [generate_text(Random(1), 8000)])
    all_hashes, sampled_hashes = df.select(
        *(fingerprint("text", fraction=f).hashes for f in (1, 1 / 8))
    ).first()
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]
    assert len(sampled_hashes) == pytest.approx(1000, rel=0.1)


def test_texts_with_empty_sketches_match_only_if_words_are_equal(spark):
    pairs = [(None, ""), ("a b", " a\tb\n"), ("a b", "b a"), ("a", "A"), ("", "a")]
    assert estimate_similarities(spark, pairs, fraction=1e-9) == [
        (1, 1),
        (1, 1),
        *[(None, 0)] * 3,
    ]


def test_merged_sketch_is_union_of_member_sketches(spark):
    rng = Random(2)
    first, second, unseen = (generate_text(rng, 2000) for _ in range(3))
    members_df = with_fingerprints(
        create_documents_df(spark, [first, second, second, None])
    )
    queries_df = with_fingerprints(
        create_documents_df(spark, [second, f"{first} {unseen}", unseen, ""])
    )
    merged_df = fingerprints.merge_fingerprints(members_df)
    by_member_df = fingerprints.merge_fingerprints(members_df, "doc_id")
    assert values(merged_df, "hash") == sorted(set(values(by_member_df, "hash")))
    containment_scores = values(
        fingerprints.containment_in_collection(queries_df, merged_df),
        "doc_id",
        "containment",
    )
    assert containment_scores == [
        (0, 1),
        (1, pytest.approx(0.5, abs=0.08)),
        (2, 0),
        (3, None),
    ]


def test_handles_edge_cases_duplicates_and_column_name_collision(spark):
    df = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "fingerprint", F.lit("mine")
    )
    fingerprints_df = with_fingerprints(df)
    hex_col = fingerprints.fingerprint_to_hex(F.col("fingerprint"))
    hex_values = [value for _, value in values(fingerprints_df, "doc_id", hex_col)]
    assert (
        hex_values[:7] == hex_values[7:]
        and len(set(hex_values[:3])) == 1
        and len(set(hex_values)) == 5
    )
    assert not uses_python_udf(fingerprints_df) and "Exchange" not in physical_plan(
        fingerprints_df
    )
    assert with_fingerprints(df.limit(0)).isEmpty()


def test_excerpt_containment_in_source_document_is_one_or_null(spark):
    document = generate_text(Random(3), 1000)
    excerpts = [
        " ".join(document.split()[start : start + 10]) for start in range(0, 1000, 10)
    ]
    containment_scores = [
        score
        for score, _ in estimate_similarities(
            spark, [(excerpt, document) for excerpt in excerpts]
        )
    ]
    assert set(containment_scores) == {1, None}


@pytest.mark.parametrize("first_character", [0x4E00, 0x3041, 0x0E01, 0x20000])
def test_detects_near_duplicates_in_scripts_without_spaces(spark, first_character):
    rng = Random(4)
    alphabet = [chr(first_character + n) for n in range(45)]
    text, unrelated = ("".join(rng.choices(alphabet, k=5000)) for _ in range(2))
    near_duplicate = f"{text[:99]}x{text[100:]}"
    (_, near_duplicate_score), (_, unrelated_score) = estimate_similarities(
        spark, [(text, near_duplicate), (text, unrelated)]
    )
    assert near_duplicate_score > 0.98 and unrelated_score < 0.01
