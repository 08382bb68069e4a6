"""Test the corpus plans against sample tables, edge-case rows and empty tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, run_sql, write_corpus
from tests.support import assert_same_rows, read_table, collect_records, values
from zonecover.llm import plans, sql
from zonecover.llm.sharding import SlotMap

# Fake URLs, for testing only.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "x://NET",
    "x://net/",
    "x://a.example.net/en/#/login",
]
EDGE_CASE_URLS += [
    "x://example.net:80/en/",
    "x://aexample.com/de/",
    "x://ads.casino.org/fr/a.exe",
]
EDGE_CASE_URLS += [
    "x://ads.b",
    "x://b/login?next=y://net/",
    "x://b/a\n.exe",
    "x://poker",
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    rng = Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(rng, rng.randint(1, 9)) for _ in range(40)
    ]
    sources = rng.choices([None, "", "B", "a", "é", "\uffff", "😀"], k=len(texts))
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": doc_id, "text": text, "source": source}
            for doc_id, (text, source) in enumerate(zip(texts, sources), -5)
        ],
        pages=[
            {"page_id": page_id, "url": url}
            for page_id, url in enumerate(EDGE_CASE_URLS)
        ],
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        pytest.param(plans.url_verdicts, sql.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            plans.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL, id="duplicates"
        ),
        pytest.param(plans.source_mix, sql.SOURCE_TARGETS_SQL, id="mix"),
    ],
)
def test_plan_matches_reference_sql(request, spark, tables, plan, statement):
    data_dir = str(request.getfixturevalue(tables))
    expected = run_sql(data_dir, statement)
    assert_same_rows(plan(spark, data_dir).select(*expected[0]), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample_tables, "documents")
    }
    rows = collect_records(plans.language_id(spark, str(sample_tables)))
    held_out = {row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]}
    assert len(rows) == len(labels)
    assert held_out.keys() == {
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert (
        np.mean([labels[n] == predicted for n, predicted in held_out.items()]) >= 0.98
    )


def test_tokenization_round_trips_every_text(spark, sample_tables):
    tokenizer = plans.load_default_vocabulary().tokenizer
    expected = []
    for row in read_table(sample_tables, "documents"):
        token_ids = tokenizer.encode(row["text"]).ids
        digest_inputs = ",".join(map(str, token_ids)), row["text"]
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs)
        expected.append((row["doc_id"], len(token_ids), *digests, len(row["text"])))
    digests_df = plans.token_digests(spark, str(sample_tables))
    assert values(digests_df, *digests_df.columns) == sorted(expected)


def test_shard_assignments_match_saved_slot_map(spark, sample_tables, tmp_path):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table(sample_tables, "documents")
    }
    rows = collect_records(plans.document_shards(spark, str(sample_tables), tmp_path))
    sizes = Counter()
    slot_map = SlotMap.load(spark, tmp_path)
    for row in rows:
        text = texts.pop(row["doc_id"])
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert row["shard"] == slot_map.shards[row["virtual_slot"]]
        sizes[row["shard"]] += row["size"]
    assert (
        not texts
        and len(sizes) == 40
        and max(sizes.values()) < 1.02 * min(sizes.values())
    )


def test_recall_of_similar_vectors(spark, sample_tables):
    expected = run_sql(sample_tables, sql.EXACT_NEIGHBOURS_SQL)
    actual = values(
        plans.similar_vectors(spark, str(sample_tables)), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in actual for row in expected]) >= 0.9
    )


def test_secret_findings_match_sample_token_assignments(spark, sample_tables):
    expected = [
        (row["doc_id"], match.start(1))
        for row in read_table(sample_tables, "documents")
        for match in re.finditer(r'(?i)token = "(\w+)"', row["text"])
    ]
    findings_df = plans.secret_findings(spark, str(sample_tables))
    assert expected and values(findings_df, "doc_id", "start") == sorted(expected)


def test_page_texts_preserve_visible_words_in_order(spark, sample_tables):
    texts = dict(values(plans.page_texts(spark, str(sample_tables)), "page_id", "text"))
    for page in read_table(sample_tables, "pages"):
        visible_text = html.unescape(
            re.sub(r"(?s)<head>.*</head>|<[^>]*>", " ", page["html"])
        )
        assert (
            re.sub(r"(?m)^\* ", "", texts[page["page_id"]]).split()
            == visible_text.split()
        )


@pytest.mark.parametrize(
    "plan",
    [
        plans.language_id,
        plans.source_mix,
        plans.url_verdicts,
        plans.near_duplicate_groups,
        plans.token_digests,
        plans.document_shards,
        plans.similar_vectors,
        plans.secret_findings,
        plans.page_texts,
        plans.vector_codes,
        plans.toxicity_scores,
        plans.repaired_conversations,
    ],
)
def test_plan_runs_on_empty_tables(spark, tmp_path, plan):
    assert plan(spark, write_corpus(tmp_path)).isEmpty()
