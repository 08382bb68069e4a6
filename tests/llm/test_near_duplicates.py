from collections import defaultdict
from itertools import combinations, count, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import values
from zonecover.llm import near_duplicates
from zonecover.llm.min_max_hash import MinMaxHash, iter_shingle_sets
from zonecover.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def shingles(text: str | None, length: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_deduplicate(texts: list, length: int) -> list[tuple]:
    sets, groups = [shingles(text, length) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    return [(n, len(sets[n]), group, n == group) for n, group in enumerate(groups)]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate duplicates, an edit chain, near-threshold variants and short texts sharing a passage."""
    rng = Random(seed)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 50)
    chain = [generate_text(rng, 80)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        base,
        base.upper(),
        *chain,
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(80)]
    texts += [f"{passage} {generate_text(rng, rng.randint(4, 16))}" for _ in range(80)]
    texts += [generate_text(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    return texts


def test_hashed_shingle_sets_preserve_sizes_and_overlaps():
    texts = [text or "" for text in generate_near_duplicate_texts(0)[:60]] + [
        "a b",
        "b a",
        "a a a a a a",
    ]
    hashed_sets = [
        set(hashes.tolist()) for hashes in iter_shingle_sets(pa.array(texts), 4)
    ]
    exact_sets = [shingles(text, 4) for text in texts]
    for a, b in product(range(len(texts)), repeat=2):
        assert len(hashed_sets[a] & hashed_sets[b]) == len(
            exact_sets[a] & exact_sets[b]
        )


def test_min_max_hash_estimate_is_unbiased_with_reduced_variance():
    rng = np.random.default_rng(0)
    hasher = MinMaxHash(0.8)
    matches = []
    for _ in range(3000):
        elements = rng.integers(1 << 62, size=4)
        matches.append(hasher.signature(elements[:3]) == hasher.signature(elements[1:]))
    min_matches, max_matches = np.hsplit(np.array(matches), 2)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.01
    )
    assert np.mean(matches, axis=1).var() < 0.5 * 0.5 / 240


def test_pairs_at_the_threshold_share_a_bucket():
    rng = np.random.default_rng(1)
    hasher = MinMaxHash(0.8)
    for _ in range(2000):
        elements = rng.integers(1 << 62, size=50)
        assert (hasher.buckets(elements[:45]) == hasher.buckets(elements[5:])).any()


def test_duplicate_groups_match_brute_force(spark):
    texts = generate_near_duplicate_texts(1)
    groups_df = find_duplicate_groups(
        create_documents_df(spark, texts).repartition(5), 4, block_documents=4
    )
    assert values(groups_df, *COLUMNS) == brute_force_deduplicate(texts, 4)


def test_finds_edges_between_non_anchor_documents(spark, monkeypatch):
    """Simulate all documents sharing the same buckets, with an anchor that matches none of them."""
    texts = ["an unrelated anchor", *generate_near_duplicate_texts(2)]

    def build_single_star_graph(signatures):
        return signatures.filter("doc_id > 0").selectExpr(
            "0L AS anchor", "doc_id", "true AS best"
        )

    monkeypatch.setattr(near_duplicates, "_stars", build_single_star_graph)
    groups_df = find_duplicate_groups(
        create_documents_df(spark, texts), block_documents=16
    )
    assert values(groups_df, *COLUMNS) == brute_force_deduplicate(texts, 5)


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    rng = Random(3)
    short = generate_text(rng, 103)
    other = generate_text(rng, 103)
    long = generate_text(rng, 60_000)
    texts = [short, " ".join(short.split()[:83]), other, " ".join(other.split()[:82])]
    texts += [
        long,
        f"{long} {generate_text(rng, 14_000)}",
        f"{long} {generate_text(rng, 16_000)}",
    ]
    groups_df = find_duplicate_groups(create_documents_df(spark, texts), 4)
    assert values(groups_df, "doc_id", "component_id") == list(
        enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_large_group_needs_one_comparison_per_member(spark, monkeypatch):
    rng = Random(4)
    pair_counts = []
    verify_pairs = near_duplicates._confirmed

    def verify_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_pairs_spy)
    monkeypatch.delattr(near_duplicates, "_links_between_groups")
    base = generate_text(rng, 150)
    texts = [apply_random_edits(rng, base, 1) for _ in range(2000)] + [base] * 2000
    assert (
        values(find_duplicate_groups(create_documents_df(spark, texts)), "component_id")
        == [0] * 4000
    )
    assert pair_counts == [2000]


def test_shingle_set_shuffle_is_bounded_for_templated_texts(spark, monkeypatch):
    rng = Random(5)
    shuffled_set_counts = []
    find_edges = near_duplicates._links_between_groups

    def find_edges_spy(block_assignments, *args):
        shuffled_set_counts.append(block_assignments.agg(F.sum("n_met")).first()[0])
        return find_edges(block_assignments, *args)

    monkeypatch.setattr(near_duplicates, "_links_between_groups", find_edges_spy)
    template = generate_text(rng, 100)
    phrases = [generate_text(rng, 10) for _ in range(40)]
    texts = [" ".join([template, *rng.sample(phrases, 4)]) for _ in range(3000)]
    actual = values(
        find_duplicate_groups(create_documents_df(spark, texts), 4),
        "doc_id",
        "component_id",
    )

    shingle_ids = defaultdict(count().__next__)
    sets = [shingles(text, 4) for text in texts]
    ids_by_doc = [
        [shingle_ids[shingle] for shingle in shingle_set] for shingle_set in sets
    ]
    incidence = np.array(
        [np.bincount(ids, minlength=len(shingle_ids)) for ids in ids_by_doc], np.float32
    )
    adjacency = 9 * (incidence @ incidence.T) >= 4 * np.add.outer(
        *[incidence.sum(axis=1)] * 2
    )
    groups = np.arange(len(texts))
    while (
        (min_labels := np.where(adjacency, groups, len(texts)).min(axis=1)) < groups
    ).any():
        groups = min_labels
    assert actual == list(enumerate(groups.tolist()))
    # Seven blocks of up to 512 documents, plus one block for the largest group.
    assert shuffled_set_counts[0] <= 8 * len(texts)


def test_keeps_one_complete_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "x"),
        (3, "y"),
        (4, None),
        (5, None),
    ]
    rows += [(None, "a b"), (None, "a b")]
    docs_df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["kept", "row", "count", "position"], F.lit("mine"))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id", "text") == [
        *rows[-2:],
        (1, "a b"),
        (3, "y"),
        *rows[5:7],
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
