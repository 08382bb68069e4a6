"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The ``tokenizers`` library handles pre-tokenization and merging. It operates on characters, so each
byte is mapped to a printable character, and decoding reverses that mapping.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from zonecover.arrays import split_into_lists
from zonecover.llm.columns import sanitize_text
from zonecover.llm.workers import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    broadcast_model,
    slices,
)

_SLICE_BYTES = 1 << 20
_SLICE_TOKENS = 1 << 19
_REMEMBERED_BYTES = 8 << 20
_BYTES_PER_CALL = 32 << 10

# Printable Latin-1 bytes map to themselves; the rest map to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + n
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}

# The UTF-8 encoding of every whitespace character starts with one of these bytes.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(0x100), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class TokenTable:
    """Lookup table from token id to bytes, the only part of a vocabulary needed for decoding."""

    def __init__(self, vocabulary: Mapping[str, int]):
        tokens = [_REPLACEMENT_BYTES] * (max(vocabulary.values()) + 2)
        for token, rank in vocabulary.items():
            tokens[rank] = token.translate(_CHAR_TO_BYTE).encode("latin-1")
        self._tokens = pa.array(tokens, pa.binary())
        lead_byte_flags = [[byte & 0xC0 != 0x80 for byte in token] for token in tokens]
        self._characters_begun = np.array(
            [sum(flags) for flags in lead_byte_flags], np.int32
        )
        self._continues_character = np.array(
            [flags[:1] == [False] for flags in lead_byte_flags]
        )

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        """Return each token's code point span as ``start`` and exclusive ``end``."""
        flat_ids = ids.flatten().to_numpy()
        lengths = ids.value_lengths().to_numpy()
        char_offsets = lengths_to_offsets(self._characters_begun[flat_ids])
        text_starts = np.repeat(char_offsets[lengths_to_offsets(lengths)[:-1]], lengths)
        bounds = (
            char_offsets[:-1] - text_starts - self._continues_character[flat_ids],
            char_offsets[1:] - text_starts,
        )
        spans = [pa.array(bound, pa.int32()) for bound in bounds]
        return split_into_lists(
            pa.StructArray.from_arrays(spans, ["start", "end"]), lengths
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        return pc.binary_join(
            split_into_lists(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )


class ByteBpe:
    """A byte-level BPE tokenizer that uses the GPT-2 split pattern and no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        """``ranks`` maps each token to its id. Merges with lower ids take priority."""
        if any(bytes([byte]) not in ranks for byte in range(0x100)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        vocabulary = {
            token.decode("latin-1").translate(_BYTE_TO_CHAR): rank
            for token, rank in sorted(ranks.items(), key=lambda entry: entry[1])
        }
        merges = [
            merge
            for token in vocabulary
            if (merge := _find_last_merge(token, vocabulary))
        ]
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.table = TokenTable(vocabulary)
        self._forget_words()

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "ByteBpe":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to token ids, caching recent words to avoid repeating merges."""
        words, word_offsets = _split_into_words(texts)
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget_words()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = pa.record_batch({"word": dict_encoded.dictionary[n_cached:]})
        chunks = slices(new_words, pc.binary_length(new_words["word"]), _BYTES_PER_CALL)
        ids = pa.concat_arrays(
            [self._word_ids, *(self._merge(chunk["word"]) for chunk in chunks)]
        )
        self._words, self._word_ids = dict_encoded.dictionary, ids
        ids_by_word = ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        encoding = self.tokenizer.encode(words.to_pylist(), is_pretokenized=True)
        return split_into_lists(
            pa.array(encoding.ids, pa.int32()), np.bincount(encoding.word_ids)
        )

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))


def encode_texts(
    documents: DataFrame,
    tokenizer: ByteBpe,
    *,
    offsets: bool = True,
    decode: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and, unless disabled, their ``offsets``.

    If a character is split across tokens, each token's span includes it. The ids can be decoded
    in the same pass, avoiding the second Python worker per task that ``decode_ids`` would need:
    ``decode`` adds their ``bytes``, and ``verify`` adds ``round_trip``, true if they match the text.

    Null and empty texts produce no tokens, and long texts are not truncated. Rows are encoded
    independently, without a shuffle, so duplicates are preserved and empty input gives empty output.
    Added columns overwrite existing ones of the same name. Texts are sent to Python in Arrow
    batches whose size ``workers.limit_arrow_batch_size`` sets for the session.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizer_bc = broadcast_model(documents.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        for chunk in slices(batch, pc.binary_length(batch[0]), _SLICE_BYTES):
            texts, *columns = chunk.columns
            columns.append(ids := tokenizer_bc.value.encode(texts))
            if offsets:
                columns.append(tokenizer_bc.value.table.offsets(ids))
            if decode:
                columns.append(tokenizer_bc.value.table.decode(ids))
            if verify:
                columns.append(
                    pc.equal(
                        tokenizer_bc.value.table.decode(ids), texts.cast(pa.binary())
                    )
                )
            yield columns

    output_fields = ["ids array<int>"]
    output_fields += ["offsets array<struct<start:int,end:int>>"] if offsets else []
    output_fields += ["bytes binary"] if decode else []
    output_fields += ["round_trip boolean"] if verify else []
    return _transform_column(
        documents, "text", sanitize_text("text"), ", ".join(output_fields), encode_batch
    )


def decode_ids(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace ``ids`` with the decoded ``bytes`` and ``text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    Truncated characters and null or unknown ids decode to U+FFFD. A null or empty list decodes to
    an empty string. Rows are handled as in ``encode_texts``.
    """
    limit_arrow_batch_size(encoded.sparkSession)
    token_table_bc = broadcast_model(encoded.sparkSession, tokenizer.table)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        for chunk in slices(batch, batch[0].value_lengths(), _SLICE_TOKENS):
            yield [*chunk.columns[1:], token_table_bc.value.decode(chunk[0])]

    decoded = _transform_column(
        encoded, "ids", F.col("ids"), "bytes binary", decode_batch
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))


def _transform_column(
    df: DataFrame,
    name: str,
    value: Column,
    output_ddl: str,
    transform_batch: Callable[[pa.RecordBatch], Iterator[list[pa.Array]]],
) -> DataFrame:
    """Replace ``name`` with the ``output_ddl`` columns. Batches hold ``value``, then the rest."""
    new_fields = StructType.fromDDL(output_ddl)
    other_fields = df.drop(name, *new_fields.names).schema
    schema = StructType([*other_fields, *new_fields])

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in transform_batch(batch):
                yield pa.record_batch(columns, names=schema.names)

    # mapInArrow does not support dots in column names, so rename the columns by position.
    input_df = df.select(
        value, *("`" + column.replace("`", "``") + "`" for column in other_fields.names)
    )
    return input_df.toDF(*map(str, range(len(other_fields) + 1))).mapInArrow(
        transform_partition, schema
    )


def _find_last_merge(
    token: str, vocabulary: Mapping[str, int]
) -> tuple[str, str] | None:
    """Return the final merge pair that produces ``token``, or None if no merge produces it.

    Merges within a token's span occur in the same order in every text, so no other pair can
    produce it. Omitting the other pairs halves the merge table held by each worker.
    """
    parts = list(token)
    while len(parts) > 2:
        pairs = enumerate(map("".join, pairwise(parts)))
        candidates = [
            (vocabulary[pair], index, pair)
            for index, pair in pairs
            if pair in vocabulary
        ]
        if not candidates:
            return None
        _, index, pair = min(candidates)
        parts[index : index + 2] = [pair]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's start offset, ending with the total word count.

    Splits occur before a space that is followed by non-whitespace, and between an ASCII letter
    and a following ASCII non-letter. The split pattern always starts a match at these positions,
    so the words can be encoded independently.
    """
    _, offsets, data = (
        texts.cast(pa.large_string()).take(np.arange(len(texts))).buffers()
    )
    text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    content = np.frombuffer(data, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE[content[1:]]
    is_letter = (content | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words, boundaries.searchsorted(text_offsets)
