import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    physical_plan,
    generate_text,
)
from tests.support import values
from zonecover.llm import language
from zonecover.llm.language import identify_language, train_language_model


def generate_labelled_documents(
    seed: int, docs_per_language: int, n_words: int
) -> list[dict]:
    rng = Random(seed)
    languages = list(SYLLABLES) * docs_per_language
    return [
        {"text": generate_text(rng, n_words, lang), "lang": lang} for lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        {"text": None, "lang": "xx"},
        {"text": "123", "lang": "yy"},
        {"text": "the"},
    ]
    return train_language_model(
        create_documents_df(
            spark, generate_labelled_documents(0, 30, 40) + invalid_rows
        )
    )


def test_trains_one_svm_per_family_and_per_pair_within_family(model):
    assert model.families == [["de", "en", "nl"], ["el"], ["es", "fr"]]
    assert model.family_weights.shape[1] == 3
    assert [weights.shape[1] for weights in model.duel_weights] == [3, 0, 1]


@pytest.mark.parametrize(("n_words", "least_accuracy"), [(50, 1), (3, 0.95)])
def test_classifies_held_out_texts(spark, model, n_words, least_accuracy):
    predictions_df = identify_language(
        create_documents_df(spark, generate_labelled_documents(1, 50, n_words)), model
    )
    rows = values(predictions_df, "lang", "lang_pred", "score")
    assert np.mean([lang == predicted for lang, predicted, _ in rows]) >= least_accuracy
    assert all(0 <= score <= 1 for _, _, score in rows)


def test_unknown_script_scores_low_and_prediction_is_case_insensitive(model):
    text = generate_text(Random(2), 30, "fr")
    assert model.predict(text.upper()) == model.predict(text)
    assert model.predict(text)[1] > 0.9
    assert model.predict("これは日本語の文です")[1] < 0.3


def test_classifies_long_text_without_truncation(model):
    rng = Random(3)
    assert (
        model.predict(
            generate_text(rng, 2000, "en") + generate_text(rng, 300_000, "es")
        )[0]
        == "es"
    )


def test_features_do_not_depend_on_the_block_size(monkeypatch):
    text = generate_text(Random(4), 100, "de")
    expected = language._extract_features(text)
    monkeypatch.setattr(language, "_BLOCK_BYTES", 7)
    assert all(map(np.array_equal, expected, language._extract_features(text)))


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_language(
        create_documents_df(spark, [None, "", " \n", "12 + 30", "😀 —"]), model
    )
    assert values(predictions_df, "lang_pred", "score") == [("und", 0)] * 5


def test_preserves_duplicates_and_overwrites_conflicting_columns(spark, model):
    row = {"doc_id": None, "text": generate_text(Random(5), 20, "el")}
    df = create_documents_df(spark, [row, row]).withColumns(
        dict.fromkeys(["Score", "row"], F.lit("mine"))
    )
    predictions_df = identify_language(df, model)
    assert predictions_df.columns == [*df.drop("Score").columns, "lang_pred", "score"]
    assert values(predictions_df, "row", "lang_pred") == [("mine", "el")] * 2
    plan = physical_plan(predictions_df.filter("score > 0.5"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_training_and_prediction_input(spark, model):
    df = create_documents_df(spark, [{"text": "some words", "lang": "en"}])
    predictions_df = identify_language(df, train_language_model(df.limit(0)))
    assert values(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert identify_language(df.limit(0), model).isEmpty()


@pytest.mark.parametrize("learned", [["en"], ["en", "el"]])
def test_single_language_families_reject_unknown_script(spark, learned):
    rows = [
        row for row in generate_labelled_documents(7, 20, 40) if row["lang"] in learned
    ]
    trained_model = train_language_model(create_documents_df(spark, rows))
    predicted, score = trained_model.predict(generate_text(Random(8), 30, "en"))
    assert predicted == "en" and score > 0.9
    assert trained_model.predict("これは日本語の文です")[1] < 0.3


def test_supports_any_number_and_format_of_labels(spark):
    rng = Random(9)
    lang_by_label = {"deu": "de", "nld": "nl", "ES": "es", "fr-FR": "fr"}
    rows = [
        {"text": generate_text(rng, 200, lang), "lang": label}
        for label, lang in lang_by_label.items()
    ]
    rows += [{"text": chr(0x4E00 + 37 * n) * 3, "lang": f"x{n}"} for n in range(501)]
    trained_model = train_language_model(create_documents_df(spark, rows))
    assert (
        trained_model.families[:2] == [["ES", "fr-FR"], ["deu", "nld"]]
        and len(trained_model.families) == 503
    )
    assert [weights.shape[1] for weights in trained_model.duel_weights[:3]] == [1, 1, 0]
    assert [trained_model.predict(row["text"])[0] for row in rows] == [
        row["lang"] for row in rows
    ]


def test_breaks_ties_by_language_sort_order(model):
    pairwise_weights = list(map(np.zeros_like, model.duel_weights))
    zero_weight_model = language.LanguageModel(
        model.families, np.zeros_like(model.family_weights), pairwise_weights
    )
    assert zero_weight_model.predict("word") == ("de", 0.25)


def test_features_match_naive_ngram_counts():
    text = "Où  est-il? 😀 OÙ est le 1er chat"
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = [
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    ]
    bucket_counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
    )
    expected = {
        bucket: (count / len(ngrams)) ** 0.5 for bucket, count in bucket_counts.items()
    }
    assert dict(zip(*language._extract_features(text))) == pytest.approx(expected)


def test_svm_matches_projected_gradient_solution(monkeypatch):
    monkeypatch.setattr(language, "_EPOCHS", 200)
    rows = [
        row
        for row in generate_labelled_documents(10, 15, 20)
        if row["lang"] in ("de", "nl")
    ]
    vectors = [language._extract_features(row["text"]) for row in rows]
    labels = [1 if row["lang"] == "de" else -1 for row in rows]
    signed_features = np.array(
        [
            label * np.bincount(*vector, 1 << 16)
            for vector, label in zip(vectors, labels)
        ]
    )
    gram_matrix = signed_features @ signed_features.T
    duals = np.zeros(len(rows))
    for _ in range(5000):
        duals = (duals + (1 - gram_matrix @ duals) / len(rows)).clip(
            0, language._SVM_PENALTY
        )
    assert signed_features @ language._fit_svm(vectors, labels) == pytest.approx(
        gram_matrix @ duals, abs=1e-3
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    majority_class_rows = [
        {"text": f"the {index}", "lang": "en"} for index in range(3000)
    ]
    df = create_documents_df(
        spark, majority_class_rows + generate_labelled_documents(6, 5, 3)
    )
    samples = [
        values(
            language._sample_balanced_by_language(df.repartition(n), 60), "lang", "text"
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert Counter(lang for lang, _ in samples[0]) == dict.fromkeys(SYLLABLES, 5) | {
        "en": 10
    }
