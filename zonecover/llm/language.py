"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams of the whole text.
Families are classified one-vs-rest. Languages within a family are much harder to distinguish, so
they are classified one-vs-one, and the language with the most votes is chosen.
"""

import math
import re
import string
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from zonecover.arrays import batch_rows
from zonecover.llm.columns import pack, unpack, sanitize_text
from zonecover.llm.workers import limit_arrow_batch_size, broadcast_model
from zonecover.operators.ordering import top_n_per_group
from zonecover.session import repartition_across_cluster

UNDETERMINED = "und"
SAMPLE_ROWS = 4000

# Closely related languages, by two- and three-letter ISO 639 code. Any other language forms its
# own family, together with its regional variants.
LANGUAGE_FAMILIES = {
    "baltic": "lt lit lv lav".split(),
    "celtic": "br bre cy cym wel ga gle gd gla".split(),
    "finnic": "et est fi fin".split(),
    "germanic": "af afr da dan de deu ger en eng is isl ice nl nld dut no nor sv swe".split(),
    "indic": "hi hin mr mar ne nep".split(),
    "malayic": "id ind ms msa may".split(),
    "romance": "ca cat es spa fr fra fre gl glg it ita pt por ro ron rum".split(),
    "slavic": """be bel bg bul bs bos cs ces cze hr hrv mk mkd mac pl pol ru rus sk slk slo sl slv
        sr srp uk ukr""".split(),
    "turkic": "az aze kk kaz tr tur uz uzb".split(),
}

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 1 << 20
_ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)

# Word counts of the excerpts added to the training data so the classifiers handle short texts.
_EXCERPT_WORD_COUNTS = (2, 8)
_SVM_PENALTY = 4.0
_EPOCHS = 8
# Classifiers are assigned round-robin to this many tasks, which caps the copies of each example.
_TRAINING_TASKS = 32
# Maps a text on the SVM margin to 98% confidence.
_SIGMOID_SLOPE = 4.0

_EXAMPLES_SCHEMA = pa.schema(
    {
        "tasks": pa.list_(pa.int32()),
        "lang": pa.string(),
        "serial": pa.int64(),
        "index": pa.list_(pa.int32()),
        "value": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels grouped by family, with one weight column per binary classifier."""

    families: list[list[str]]
    family_weights: np.ndarray
    duel_weights: list[np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and the combined confidence of both stages."""
        if not self.families or not _has_letter(text):
            return UNDETERMINED, 0.0
        indices, values = _extract_features(text)
        margins = values @ self.family_weights.take(indices, axis=0)
        family = int(margins.argmax())
        # A single-family model has no negative examples, so unrelated texts score 0 instead of -1.
        score = _margin_to_confidence(
            margins[family] if len(self.families) > 1 else 2 * margins[0] - 1
        )
        members = self.families[family]
        if len(members) == 1:
            return members[0], score * score

        lang_margins: dict[str, list[float]] = {lang: [] for lang in members}
        pairwise_margins = values @ self.duel_weights[family].take(indices, axis=0)
        for (first, second), margin in zip(
            combinations(members, 2), pairwise_margins.tolist()
        ):
            lang_margins[first].append(margin)
            lang_margins[second].append(-margin)
        best_lang = max(
            members,
            key=lambda lang: (
                sum(m > 0 for m in lang_margins[lang]),
                sum(lang_margins[lang]),
            ),
        )
        return best_lang, score * _margin_to_confidence(min(lang_margins[best_lang]))


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, fitting the classifiers in parallel on the executors.

    Samples up to ``sample_rows`` rows by ``doc_id`` hash, with an equal quota of at least one row
    per language. Rows with a null ``lang`` or no letters are ignored. Any number of labels is
    supported, and each classifier adds 256 KiB to the model. Labels are matched to families by
    their language code, ignoring case, so ``deu``, ``ES`` and ``fr-FR`` are all recognised.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    sample = _sample_balanced_by_language(labelled, sample_rows).persist()
    try:
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        groups = _group_by_family(languages, families)
        all_languages = frozenset(languages)
        classifier_specs = [(members, all_languages) for members in groups]
        classifier_specs += [
            (pair[:1], pair) for members in groups for pair in combinations(members, 2)
        ]
        weights = _fit_binary_classifiers(sample, classifier_specs)
    finally:
        sample.unpersist()
    end_offsets = np.cumsum(
        [len(groups), *(math.comb(len(members), 2) for members in groups)]
    )
    family_weights, *pairwise_weights = map(
        np.ascontiguousarray, np.hsplit(weights, end_offsets[:-1])
    )
    return LanguageModel(groups, family_weights, pairwise_weights)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Ties go to the language that sorts first. Rows are scored independently without a
    shuffle, so duplicates are preserved and empty input gives empty output. Existing ``lang_pred``
    and ``score`` columns are overwritten. Sets the session's Arrow batch size through
    ``workers.limit_arrow_batch_size``.
    """
    limit_arrow_batch_size(documents.sparkSession)
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [model_broadcast.value.predict(text.as_py()) for text in texts], result_type
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter.
    prediction = predict.asNondeterministic()(sanitize_text("text"))
    scored = pack(documents, prediction=prediction).select("row", "prediction.*")
    return unpack(scored, "lang_pred", "score")


def _sample_balanced_by_language(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """Return a class-balanced sample as ``(lang, text, position)``.

    Each language is first downsampled according to its row count to keep the shuffle small.
    """
    valid_rows = labelled.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = valid_rows.groupBy("lang").count().collect()
    quota = max(1, sample_rows // max(1, len(counts)))
    # Use a map literal: a DataFrame of Python rows would start a second worker pool per executor.
    strides = (
        (lang, n) for lang, count in counts if (n := count // (2 * quota + 20)) > 1
    )
    stride_map = F.create_map(*map(F.lit, chain.from_iterable(strides))).cast(
        "map<string,long>"
    )
    downsampled = (
        valid_rows.select("lang", sanitize_text("text").alias("text"), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", F.octet_length("text")))
        .where(
            F.pmod("draw", F.coalesce(F.try_element_at(stride_map, "lang"), F.lit(1)))
            == 0
        )
    )
    sample = top_n_per_group(downsampled, ["lang"], ["draw", "text"], quota)
    return repartition_across_cluster(
        sample.select("lang", "text", "position"), "position"
    )


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    groups: dict[str | tuple[str], list[str]] = {}
    for lang in languages:
        code = re.split("[-_]", lang.lower())[0]
        groups.setdefault(
            family_by_lang.get(lang) or family_by_lang.get(code, (code,)), []
        ).append(lang)
    return list(groups.values())


def _fit_binary_classifiers(
    sample: DataFrame, classifier_specs: list[tuple[Collection[str], Collection[str]]]
) -> np.ndarray:
    """Fit one SVM per spec and return a weight matrix with a column for each.

    Each spec is a pair of the positive-class languages and all languages to train on.
    """

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            spec_ids = (
                i
                for i, (_, train_langs) in enumerate(classifier_specs)
                if row["lang"] in train_langs
            )
            tasks = sorted({spec_id % _TRAINING_TASKS for spec_id in spec_ids})
            texts = _augment_with_excerpts(row["text"])
            for serial, text in enumerate(
                texts, row["position"] * (len(_EXCERPT_WORD_COUNTS) + 1)
            ):
                yield dict(
                    zip(
                        _EXAMPLES_SCHEMA.names,
                        (tasks, row["lang"], serial, *_extract_features(text)),
                    )
                )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_rows(
            iter_examples(batches), _EXAMPLES_SCHEMA, lambda row: 8 * len(row["index"])
        )

    def fit(rows: pa.Table) -> pa.Table:
        langs = rows["lang"].to_pylist()
        order = np.lexsort([langs, rows["serial"].to_numpy()])
        pairs = zip(rows["index"], rows["value"])
        vectors = [
            (np.asarray(indices.values), np.asarray(values.values))
            for indices, values in pairs
        ]

        def fit_classifier(
            positive_langs: Collection[str], train_langs: Collection[str]
        ) -> bytes:
            train_indices = [i for i in order if langs[i] in train_langs]
            labels = [1 if langs[i] in positive_langs else -1 for i in train_indices]
            return _fit_svm([vectors[i] for i in train_indices], labels).tobytes()

        spec_ids = range(
            rows["task"][0].as_py(), len(classifier_specs), _TRAINING_TASKS
        )
        return pa.table(
            {
                "contest": spec_ids,
                "weights": [fit_classifier(*classifier_specs[i]) for i in spec_ids],
            }
        )

    examples = sample.mapInArrow(featurize, from_arrow_schema(_EXAMPLES_SCHEMA)).select(
        F.explode("tasks").alias("task"), "lang", "serial", "index", "value"
    )
    by_task = repartition_across_cluster(examples, "task").groupBy("task")
    weights = np.zeros((_N_FEATURES, len(classifier_specs)), np.float32)
    for classifier in by_task.applyInArrow(
        fit, "contest long, weights binary"
    ).collect():
        weights[:, classifier.contest] = np.frombuffer(classifier.weights, np.float32)
    return weights


def _fit_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int]
) -> np.ndarray:
    """Minimise the hinge loss on unit vectors by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_N_FEATURES, np.float32)
    dual_coefs = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)):
            indices, values = vectors[i]
            margin_violation = 1 - labels[i] * float(weights.take(indices) @ values)
            step = (
                min(max(dual_coefs[i] + margin_violation, 0.0), _SVM_PENALTY)
                - dual_coefs[i]
            )
            if step:
                dual_coefs[i] += step
                weights[indices] += step * labels[i] * values
    return weights


def _augment_with_excerpts(text: str) -> list[str]:
    tail = text[len(text) // 2 :].split(maxsplit=max(_EXCERPT_WORD_COUNTS) + 1)[1:]
    return [
        text,
        *filter(_has_letter, (" ".join(tail[:n]) for n in _EXCERPT_WORD_COUNTS)),
    ]


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of the square roots of the hashed n-gram relative frequencies."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_ASCII_NON_LETTERS_TO_SPACES), np.uint8
    )
    text_bytes = text_bytes[
        np.append(True, (text_bytes[1:] != 32) | (text_bytes[:-1] != 32))
    ]
    counts = np.zeros(_N_FEATURES, np.int64)
    for start in range(0, len(text_bytes), _BLOCK_BYTES):
        ngrams = block = text_bytes[
            start : start + _BLOCK_BYTES + _MAX_NGRAM_LENGTH
        ].astype(np.uint32)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            buckets = ngrams[:_BLOCK_BYTES] * _GOLDEN_RATIO >> (32 - _FEATURE_BITS)
            np.add.at(counts, buckets.astype(np.intp), 1)
            ngrams = ngrams[:-1] << 8 | block[length:]
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _margin_to_confidence(margin: float) -> float:
    return (1 + math.tanh(_SIGMOID_SLOPE * margin / 2)) / 2
