"""Tests for the toxicity classifier. All texts and insults are synthetic."""

import math
import re
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_records, values
from zonecover.llm import plans, toxicity
from zonecover.llm.toxicity import (
    iter_ngram_buckets,
    score_toxicity,
    train_toxicity_model,
)

INSULTS = ["grobnik", "snarfwit", "dülmkopf", "βλαξόνι"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(n_texts: int, seed: int) -> list[tuple[str, int]]:
    rng = Random(seed)

    def build_text(is_toxic: bool) -> str:
        words = generate_text(
            rng, rng.randint(10, 200), rng.choice(["en", "de", "el"])
        ).split()
        for _ in range(rng.randint(2, 4) * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        return " ".join(words)

    return [(build_text(i % 5 == 0), int(i % 5 == 0)) for i in range(n_texts)]


def get_ngram_buckets(text: str) -> list[int]:
    return sorted(np.concatenate(list(iter_ngram_buckets(text))).tolist())


def train(spark, examples, **kwargs):
    texts, labels = zip(*examples)
    labels = spark.createDataFrame(enumerate(labels), LABELS_SCHEMA)
    return train_toxicity_model(create_documents_df(spark, texts), labels, **kwargs)


@pytest.fixture(scope="module")
def examples():
    return generate_labelled_texts(400, seed=0)


@pytest.fixture(scope="module")
def model(spark, examples):
    return train(spark, examples)


def test_each_ngram_maps_to_one_bucket_regardless_of_block_size(monkeypatch):
    text = "Où  est-il?\n😀 OÙ est le chat"
    normalized = re.sub(r"[\s?-]+", " ", f" {text.lower()} ")
    ngrams = [
        normalized[i : i + n]
        for n in toxicity.NGRAM_LENGTHS
        for i in range(len(normalized) - n + 1)
    ]
    buckets = get_ngram_buckets(text)
    assert (len(buckets), len(set(buckets))) == (len(ngrams), len(set(ngrams)))
    for block_size in (1, 2, 7):
        monkeypatch.setattr(toxicity, "_BLOCK_CHARACTERS", block_size)
        assert get_ngram_buckets(text) == buckets


def test_ratios_match_naive_bayes_log_count_ratios(model, examples):
    by_label = [
        [set(get_ngram_buckets(text)) for text, label in examples if label == target]
        for target in (0, 1)
    ]
    for bucket, ratio in zip(model.slots.tolist(), model.ratios):
        p_clean, p_toxic = (
            (sum(bucket in doc for doc in docs) + 1) / (len(docs) + 2)
            for docs in by_label
        )
        assert ratio == pytest.approx(math.log(p_toxic / p_clean))


def test_scores_match_reference_newton_fit(model, examples):
    counts = [
        np.bincount(get_ngram_buckets(text), minlength=1 << 20)[model.slots]
        for text, _ in examples
    ]
    features = np.column_stack(
        [np.log1p(counts) * model.ratios, np.ones(len(examples))]
    )
    labels = np.array([label for _, label in examples])
    weights = np.zeros(features.shape[1])
    penalty = np.diag([1.0] * len(model.slots) + [0.0])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (scores - labels) + penalty @ weights
        weights -= np.linalg.solve(
            features.T * scores * (1 - scores) @ features + penalty, gradient
        )
    assert [model.score(text) for text, _ in examples] == pytest.approx(
        scores, abs=0.01
    )


def test_classifies_unseen_texts_without_shuffle(spark, model):
    texts, labels = zip(*generate_labelled_texts(300, seed=1))
    scored_df = score_toxicity(create_documents_df(spark, texts), model)
    assert "Exchange" not in physical_plan(scored_df)
    predictions = [
        predicted for _, predicted in values(scored_df, "doc_id", "predicted")
    ]
    assert np.mean(np.equal(predictions, labels)) >= 0.99


def test_scores_long_text_without_truncation(model):
    long_text = "0123456789 " * 200_000
    assert (
        model.score(long_text)
        < 0.1
        < 0.9
        < model.score(f"{long_text} GROBNIK, snarfwit!")
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark, model):
    df = create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'mine' AS Score", "2 AS row"
    )
    scored_df = score_toxicity(df.union(df), model)
    assert scored_df.columns == [*df.drop("Score").columns, "score", "predicted"]
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert set(scores[:4]) == {model.score("")}
    assert values(score_toxicity(df.limit(1), model, model.score("")), "predicted") == [
        1
    ]
    assert score_toxicity(df.limit(0), model).isEmpty()


def test_edge_case_labels_and_single_class_fall_back_to_prior(spark):
    labels_df = spark.createDataFrame(
        [(0, 0), (0, 1), (1, None), (2, 7), (None, 0), (99, 0)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        create_documents_df(spark, [None, "b", "c", {"doc_id": None}]), labels_df
    )
    assert model.score("anything") == pytest.approx(2 / 3)


def test_ratios_use_all_texts_regardless_of_sample_size(spark, model, examples):
    sampled_model = train(spark, examples, sample_rows=1)
    assert (
        np.array_equal(sampled_model.ratios, model.ratios)
        and not sampled_model.weights.any()
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory, examples):
    def compute_scores(flipped_ids: set[int]) -> list[dict]:
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("labelled"),
            documents=[
                {"doc_id": n, "text": text}
                for n, (text, _) in enumerate(examples[:100])
            ],
            labels=[
                {"doc_id": n, "toxic": examples[n][1] ^ (n in flipped_ids)}
                for n in range(100)
            ],
        )
        return collect_records(plans.toxicity_scores(spark, corpus_dir))

    baseline = compute_scores(set())
    held_out_ids = {row["doc_id"] for row in baseline if row["held_out"]}
    assert 20 < len(held_out_ids) < 45
    assert_same_rows(compute_scores(held_out_ids), baseline)


def test_model_json_round_trip_preserves_scores(spark, model):
    texts = [text for text, _ in generate_labelled_texts(20, seed=5)] + [""]
    restored = toxicity.ToxicityModel.from_json(model.to_json())
    actual = values(
        score_toxicity(create_documents_df(spark, texts), restored), "text", "score"
    )
    assert actual == sorted((text, model.score(text)) for text in texts)
