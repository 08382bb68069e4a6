from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text, write_corpus
from tests.support import values
from zonecover.llm.byte_bpe import decode_ids
from zonecover.llm.plans import load_default_vocabulary

# Fake credential, for testing only.
LEAKED_SECRET = 'token = "9f2c41d7e0b85a36c1f4d92b7e63a058d41c7b9e"'
CONFLICTING_COLUMNS = ["row", "score", "kept", "n_secrets", "copies", "size", "epoch"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input (60 clean documents, plus edge cases from ID 100) and each stage's output."""
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("pipeline")
    rows = [
        {"text": generate_text(rng, 100, lang), "lang": lang, "source": source}
        for lang in ("de", "en", "es", "fr")
        for source in ["a", "b", None] * 5
    ]
    edge_cases = [
        None,
        "",
        "12 + 30",
        "これは日本語の文です",
        rows[0]["text"],
        f"{rows[1]['text']} ein",
    ]
    edge_cases += [
        f"{generate_text(rng, 100)} {LEAKED_SECRET}",
        generate_text(rng, 30_000),
    ]
    rows += [
        {"doc_id": n, "text": text, "source": "a"}
        for n, text in enumerate(edge_cases, 100)
    ]
    rows += [
        {"doc_id": 2, **rows[2]},
        {"doc_id": None, "text": generate_text(rng, 100)},
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {
            "n_chars": F.length("text").cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")),
        }
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stages_by_name = dict(corpus_pipeline.STAGES)
    stage_outputs = {
        name: spark.read.parquet(f"{data_dir}/out/{name}") for name in stages_by_name
    }
    return {"documents": docs_df, **stage_outputs}


def test_all_stages_except_last_preserve_input_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["documents"].dtypes
        assert set(values(stages[name], *CONFLICTING_COLUMNS)) == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }


def test_language_id_drops_unknown_languages(stages):
    rejected_df = stages["documents"].exceptAll(stages["language_id"])
    assert values(rejected_df, "doc_id") == [100, 101, 102, 103]


def test_near_dedup_keeps_one_document_per_group(stages):
    assert values(stages["near_dedup"], "doc_id") == [None, *range(60), 106, 107]


def test_secret_scan_redacts_only_the_secret(stages):
    (before,) = stages["near_dedup"].exceptAll(stages["secret_scan"]).collect()
    (after,) = stages["secret_scan"].exceptAll(stages["near_dedup"]).collect()
    assert after.text == before.text.replace(LEAKED_SECRET, 'token = "[REDACTED]"')
    assert (after.doc_id, after.n_chars) == (106, len(after.text))


def test_source_mix_emits_each_document_once_or_twice(stages):
    copy_counts = Counter(values(stages["source_mix"], "source", "doc_id"))
    assert set(copy_counts) == set(values(stages["secret_scan"], "source", "doc_id"))
    assert {n for (source, _), n in copy_counts.items() if source != "a"} == {2}
    assert {n for (source, _), n in copy_counts.items() if source == "a"} == {1, 2}


def test_token_ids_decode_to_source_mix_texts(stages):
    encoded_df = stages["byte_bpe"].filter("round_trip AND n_tokens = size(ids)")
    decoded_df = decode_ids(encoded_df, load_default_vocabulary())
    assert values(decoded_df, "doc_id", "text") == values(
        stages["source_mix"], "doc_id", "text"
    )


def test_language_id_without_labels_drops_only_texts_with_no_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_documents_df(spark, [None, "12", "word"]), ""
    )
    assert values(filtered_df, "text") == ["word"]


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    calls = []
    text_exprs = [
        F.raise_error("stopped for this test").cast("string"),
        F.upper("text"),
    ]

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.withColumn("text", text_exprs.pop(0))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    io_dirs = write_corpus(tmp_path, documents=[{"text": "a"}]), str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped for this test"):
        corpus_pipeline.run(spark, *io_dirs)
    assert values(corpus_pipeline.run(spark, *io_dirs), "text") == ["A"]
    assert calls == ["first", "second", "second"]


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
