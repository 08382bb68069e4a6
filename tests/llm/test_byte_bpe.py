import base64
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    generate_text,
)
from tests.support import values
from zonecover.llm import byte_bpe
from zonecover.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from zonecover.llm.plans import BPE_RANK_FILE, load_default_vocabulary

# GPT-2 pre-tokenization pattern.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECES = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000aZé日😀7½.'_\0",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], BPE_RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join), min_size=1, max_size=5))
def test_ids_offsets_and_bytes_match_reference_on_edge_cases(
    vocabulary, expected_ids, texts
):
    ids = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.table.decode(ids).to_pylist() == [text.encode() for text in texts]
    for text, spans in zip(texts, vocabulary.table.offsets(ids).to_pylist()):
        assert [tuple(span.values()) for span in spans] == vocabulary.tokenizer.encode(
            text
        ).offsets


def test_cache_eviction_does_not_change_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 2000)
    rng = Random(0)
    for text in (generate_text(rng, 60, "de") for _ in range(20)):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_merges_match_reference_for_every_token_in_context(vocabulary, expected_ids):
    rng = Random(2)
    n_tokens = vocabulary.tokenizer.get_vocab_size()
    ids = [
        [rng.randrange(n_tokens), n, n, rng.randrange(n_tokens)]
        for n in range(n_tokens)
    ]
    decoded_bytes = vocabulary.table.decode(pa.array(ids)).to_pylist()
    texts = [text.decode(errors="ignore").replace(" ", "") for text in decoded_bytes]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_token_unreachable_by_merges_matches_only_whole_words():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    assert ByteBpe(ranks).encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, vocabulary, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 300_000, "fr"),
    ]
    encoded_df = encode_texts(
        create_documents_df(spark, texts), vocabulary, offsets=False
    )
    assert [ids for _, ids in values(encoded_df, "doc_id", "ids")] == [
        expected_ids(text or "") for text in texts
    ]
    decoded_df = decode_ids(encoded_df, vocabulary)
    assert values(decoded_df, "doc_id", "text") == [
        (n, text or "") for n, text in enumerate(texts)
    ]
    assert "Exchange" not in physical_plan(decoded_df)


def test_inline_decoding_uses_single_map_in_arrow(spark, vocabulary):
    encoded_df = encode_texts(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        vocabulary,
        decode=True,
        verify=True,
    )
    expected = [
        (n, (text or "").encode(), True) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert physical_plan(encoded_df).count("MapInArrow") == 1
    assert values(encoded_df, "doc_id", "bytes", "round_trip") == expected


def test_tokens_of_multibyte_character_share_offsets(spark, vocabulary):
    (row,) = encode_texts(create_documents_df(spark, ["a𓀀b"]), vocabulary).collect()
    assert len(row.ids) > 3
    assert list(map(tuple, row.offsets)) == [
        (0, 1),
        *[(1, 2)] * (len(row.ids) - 2),
        (2, 3),
    ]


def test_truncated_characters_and_unknown_ids_are_replaced(
    spark, vocabulary, expected_ids
):
    full_ids, (a_id,) = expected_ids("a𓀀"), expected_ids("a")
    id_lists = [full_ids, full_ids[:-1], [a_id, -1, None, 10**9], [], None]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n long, ids array<int>")
    assert values(decode_ids(df, vocabulary), "n", "text") == list(
        enumerate(["a𓀀", "a\ufffd", "a\ufffd\ufffd\ufffd", "", ""])
    )


def test_handles_column_name_collisions_and_empty_input(spark, vocabulary):
    df = create_documents_df(spark, ["a"]).withColumns(
        dict.fromkeys(["IDS", "bytes", "a.b"], F.lit(1))
    )
    (row,) = decode_ids(encode_texts(df, vocabulary), vocabulary).collect()
    assert (row["a.b"], row.bytes, row.text) == (1, b"a", "a")
    assert decode_ids(encode_texts(df.limit(0), vocabulary), vocabulary).isEmpty()


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})
