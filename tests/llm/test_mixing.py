from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import collect_records, values
from zonecover.llm.mixing import (
    mix_corpus,
    plan_mix,
    with_copy_counts,
    compute_word_counts,
)

SIZES_SCHEMA = "doc_id long, source string, size long"


def weights(spark, *rows):
    return spark.createDataFrame(rows, "source string, weight int")


def test_excess_is_redistributed_until_no_source_exceeds_max_epochs(spark):
    rows = [(1, "a", 10), (2, "b", 90), (3, "c", 100), (4, None, 100)]
    sizes_df = spark.createDataFrame(rows, SIZES_SCHEMA)
    weights_df = weights(spark, ("a", 4), ("b", 3), ("c", 2), (None, 2))
    plan = plan_mix(sizes_df, weights_df, volume=1.5, max_epochs=2)
    assert values(plan, "source", "target") == [
        (None, 125),
        ("a", 20),
        ("b", 180),
        ("c", 125),
    ]


def test_targets_and_copy_counts_match_reference_implementation(spark):
    rng = Random(1)
    source_weights = {f"s{n}": rng.randint(1, 9) for n in range(12)}
    sources = rng.choices(list(source_weights), range(1, 13), k=600)
    sizes_df = spark.createDataFrame(
        [(n, s, 1 + n % 50) for n, s in enumerate(sources)], SIZES_SCHEMA
    )
    plan = plan_mix(
        sizes_df, weights(spark, *source_weights.items()), volume=1.5, max_epochs=2
    )
    sampling_key = F.expr("shiftrightunsigned(xxhash64(0L, doc_id), 2)")
    by_source = defaultdict(list)
    for row in collect_records(with_copy_counts(sizes_df, plan).orderBy(sampling_key)):
        by_source[row["source"]].append(row)
    totals = {
        source: sum(row["size"] for row in docs) for source, docs in by_source.items()
    }

    low, high = 0, 1e9
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * source_weights[source], 2 * n)
            for source, n in totals.items()
        }
        is_below_volume = sum(targets.values()) < 1.5 * sum(totals.values())
        low, high = (scale, high) if is_below_volume else (low, scale)
    for source, docs in by_source.items():
        full_epochs, remainder = divmod(targets[source], totals[source])
        errors = [
            abs(sum(row["size"] for row in docs[:n]) - remainder)
            for n in range(len(docs) + 1)
        ]
        n_extra = errors.index(min(errors))
        assert docs[0]["target"] == pytest.approx(targets[source])
        assert [row["copies"] for row in docs] == [
            full_epochs + (n < n_extra) for n in range(len(docs))
        ]


def test_unreachable_volume_is_capped_at_max_epochs(spark):
    sizes_df = spark.createDataFrame(
        [(n, source, 10) for n, source in enumerate("abcd")], SIZES_SCHEMA
    )
    plan = plan_mix(
        sizes_df, weights(spark, ("a", 1), ("a", 1), ("b", -1), ("c", None)), 9, 2.5
    )
    assert values(plan, "weight", "target") == [(0, 0)] * 3 + [(2, 25)]


def test_each_source_is_within_half_a_document_of_target(spark):
    rng = Random(0)
    sources = rng.choices(["hot", "b", "c", None], [60, 20, 1, 4], k=20_000)
    rows = [
        (n, source, int(rng.paretovariate(1.5))) for n, source in enumerate(sources)
    ]
    sizes_df = spark.createDataFrame(rows, SIZES_SCHEMA)
    weights_df = weights(spark, ("hot", 4), ("b", 3), ("c", 1), (None, 1))

    def collect_copy_counts(seed, n_partitions):
        plan = plan_mix(sizes_df.repartition(n_partitions), weights_df, 1, 3, seed)
        return sorted(
            collect_records(with_copy_counts(sizes_df, plan)),
            key=lambda row: row["doc_id"],
        )

    mixed_rows = collect_copy_counts(0, 1)
    by_source = defaultdict(list)
    for row in mixed_rows:
        by_source[row["source"]].append(row)
    for docs in by_source.values():
        sampled_size = sum(row["size"] * row["copies"] for row in docs)
        target = docs[0]["target"]
        full_epochs = int(target // docs[0]["source_size"])
        assert abs(sampled_size - target) <= max(row["size"] for row in docs) / 2
        assert {row["copies"] for row in docs} <= {full_epochs, min(full_epochs + 1, 3)}
    assert mixed_rows == collect_copy_counts(0, 7) != collect_copy_counts(1, 1)


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    duplicate_row = {"doc_id": None, "text": "two words", "source": "a"}
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, duplicate_row, duplicate_row]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["key", "seed", "size", "copies"], F.lit("mine"))
    )
    sizes_df = compute_word_counts(docs_df)
    assert values(sizes_df, "size") == [0, 0, 0, 1, 1, 1, 2, 2, 3]
    mixed_df = mix_corpus(
        docs_df, plan_mix(sizes_df, weights(spark, ("a", 1), (None, 1)), 2, 2)
    )
    assert values(mixed_df, "text") == values(docs_df.union(docs_df), "text")
    assert set(values(mixed_df, "key", "seed", "size", "copies", "epoch")) == {
        ("mine", "mine", "mine", 2, epoch) for epoch in (1, 2)
    }


def test_mix_is_empty_when_corpus_has_no_words(spark):
    docs_df = create_documents_df(spark, [None, ""])
    for sizes_df in (
        compute_word_counts(docs_df),
        compute_word_counts(docs_df.limit(0)),
    ):
        assert mix_corpus(
            docs_df, plan_mix(sizes_df, weights(spark, (None, 1)), 1.5, 2)
        ).isEmpty()
