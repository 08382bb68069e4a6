"""Detect and redact credentials: high-recall regex candidates, filtered by a random forest.

The features are a candidate's length, character transitions, dictionary coverage, document path
and surrounding words. The forest is trained once on labelled findings and compiled to a single SQL
expression, so scans use only built-in functions.

Texts are scanned in full. Null and empty texts yield no candidates, a null path provides no
signal, and an empty input produces an empty result.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecover.llm.columns import bind, pack, unpack, sanitize_text

SAMPLE_ROWS = 20_000
DICTIONARY_WORDS = 2000
MIN_SCORE = 0.5
REDACTED = "[REDACTED]"

# Words commonly used in source code identifiers and placeholders.
CODE_WORDS = tuple("""
    access account address admin application buffer build cache change class client code config
    connection content context controller create data database default delete description dummy
    element enter environment error event example factory false field file format function
    handler header here hidden home host image index input insert instance interface item library
    local login manager message method model module name none null number object option output
    package password path placeholder private process production project property provider public
    query read redacted replace request required resource response result sample secret server
    service session settings source static status storage stream string system table test text
    token true type undefined update user value version write your
    """.split())

_CONTEXT_CHARACTERS = 48
# A candidate plus its preceding text is at least three characters, so this many segments fill the context.
_CONTEXT_PIECES = 2 * _CONTEXT_CHARACTERS // 3
_FRAGMENT_LETTERS = 4

# Credential prefixes used by well-known issuers.
_ISSUER_PREFIX_PATTERN = r"(?:A[KS]IA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abpr]-|-----BEGIN)"
# Keywords in the identifier before a value: passwords, other credentials, keys, qualifiers that
# mark a key or token as benign, and suffixes that indicate something other than the credential.
_PASSWORD_WORD_PATTERN = r"\w*pass(?:code|phrase|wd|word)|(?:db)?pass|pwd?"
_CREDENTIAL_WORD_PATTERN = (
    r"auth|authorization|basic|bearer|cred(?:ential)?s?|\w*secret|\w*token"
)
_KEY_WORD_PATTERN = r"(?:access|api|app|private|secret)?key"
_BENIGN_QUALIFIER_PATTERN = (
    r"cache|continuation|foreign|idempotency|lookup|next|page|partition|primary|pub|public"
    r"|publishable|routing|row|site|sort"
)
_NON_SECRET_WORD_PATTERN = (
    r"algorithm|checksum|commit|count|digest|dir|endpoint|etag|expiry|field|file|fingerprint|hash"
    r"|header|hint|id|integrity|label|length|md|name|path|policy|prompt|revision|sha|size|timeout"
    r"|ttl|type|ur[il]|version"
)
_PLACEHOLDER_PATTERN = (
    r"(?i)change|enter|here|invalid|must|passw|please|redact|replace|secret|token|your"
)
_REFERENCE_PATTERN = (
    r"\A(?:\$[A-Za-z_]+|[$%#]?[<{(\[].*[>})\]]s?|[\w.]+[(\[].*|[~.]*/[a-z/._-]+)\z"
)
_SAMPLE_WORD_PATTERN = (
    r"(?i)demo|dummy|example|fake|fixture|mock|placeholder|sample|test"
)
_CONFIG_PATH_PATTERN = (
    r"(?i)\.env|\.ini$|\.key$|\.pem$|\.properties$|config|credential|secret|settings"
)

_NAME_PATTERN = r"(?<![\w.-])[\w.-]++"
# An identifier that may name a credential. Any value assigned to it is a candidate.
_SENSITIVE_NAME_PATTERN = (
    rf"(?<![\w.-])(?=[\w.-]*?(?i:auth|cred|key|pass|pw|secret|token)){_NAME_PATTERN}"
)
_ASSIGNMENT_OPERATOR_PATTERN = (
    r"""["']?+\]?+[ \t]*+(?::=|=>|=|:(?!//))(?![=:>])[ \t]*+"""
)
_AUTH_SCHEME_PATTERN = r"(?:(?i:basic|bearer|token)[ \t]++)?+"
# Look ahead for the assignment operator first, which skips the keyword search for most words.
_SENSITIVE_ASSIGNMENT_PATTERN = rf"(?={_NAME_PATTERN}{_ASSIGNMENT_OPERATOR_PATTERN}){_SENSITIVE_NAME_PATTERN}{_ASSIGNMENT_OPERATOR_PATTERN}"
_URL_USER = r"//[^\s/:]*+:"
_URL_PASSWORD = r"""[^\s"'`/]+(?=@)"""

# Quotes and whitespace always terminate an unquoted value.
_UNQUOTED_CHAR_PATTERN = r"""[^\s"'`]"""
# A value also ends at trailing punctuation, a closing tag, the next setting or another credential.
_VALUE_END_PATTERN = "|".join(
    [
        rf"[,;](?!{_UNQUOTED_CHAR_PATTERN})|</[a-z]++>",
        r"[,;&](?:[A-Za-z][a-z]{2}|[A-Z]{3})[\w.-]*+=",
        rf"[,;&@<>?](?:{_SENSITIVE_NAME_PATTERN}[=:]|(?={_ISSUER_PREFIX_PATTERN})[\w-]{{10}})",
    ]
)
_VALUE_CHAR_PATTERN = rf"(?:(?!{_VALUE_END_PATTERN}){_UNQUOTED_CHAR_PATTERN})"
_PARAMETER_CHAR_PATTERN = rf"(?:(?!&){_VALUE_CHAR_PATTERN})"
_NO_SECRET_PREFIX_PATTERN = rf"(?![\w+.:-]++{_URL_USER}{_URL_PASSWORD}|{_SENSITIVE_NAME_PATTERN}[=:](?!=){_UNQUOTED_CHAR_PATTERN})"

# One (prefix, value) pattern pair per candidate format.
_PREFIX_VALUE_PATTERNS = (
    # A private key block, with any headers.
    (
        "",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----(?:BEGIN|END) ))*+"
        r"-----END [A-Z ]*PRIVATE KEY-----",
    ),
    # A value of any length for a sensitive name: in an XML element or URL, quoted or unquoted.
    (
        rf"(?<=<){_SENSITIVE_NAME_PATTERN}(?: [^<>\n]*+)?+>\s*+",
        r"[^<\n]*[^<\s](?=\s*+</)",
    ),
    (rf"(?<=:){_URL_USER}", _URL_PASSWORD),
    (rf"(?<=[?&]){_SENSITIVE_NAME_PATTERN}=", rf"{_PARAMETER_CHAR_PATTERN}++"),
    (
        rf"""(?:{_SENSITIVE_ASSIGNMENT_PATTERN}|(?=-){_SENSITIVE_NAME_PATTERN}[ \t]++(?!-))["']?+{_AUTH_SCHEME_PATTERN}""",
        rf"""(?<=")(?:[^"\\\n]|\\.)++(?=")|(?<=')(?:[^'\\\n]|\\.)++(?=')"""
        rf"|{_NO_SECRET_PREFIX_PATTERN}{_VALUE_CHAR_PATTERN}++",
    ),
    # For any other name, a value of at least 8 characters.
    (rf"(?<=[?&]){_NAME_PATTERN}=", rf"{_PARAMETER_CHAR_PATTERN}{{8,}}+"),
    (
        rf"""(?:{_NAME_PATTERN})?+{_ASSIGNMENT_OPERATOR_PATTERN}["']?+""",
        rf"{_NO_SECRET_PREFIX_PATTERN}{_VALUE_CHAR_PATTERN}{{8,}}+",
    ),
    # A long token anywhere, unless it is an assignment target.
    (
        "",
        rf"""(?!{_NAME_PATTERN}=[\w"'])[A-Za-z0-9][\w+/.-]{{18,}}[\w+/-](?:==?+(?![\w"']))?""",
    ),
)
_CANDIDATE_PATTERN = r"(?<!\w)(?=[\w./:=-])(?:{})".format(
    "|".join(f"({prefix})({value})" for prefix, value in _PREFIX_VALUE_PATTERNS)
)

_TREE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SecretModel:
    """The dictionary's character n-grams, and the forest as SQL over a feature array ``f``."""

    fragments: tuple[str, ...]
    forest_sql: str

    def scores(self, features_col: str) -> Column:
        """Score each feature array in an array column by the fraction of trees voting "secret"."""
        return F.expr(f"transform({features_col}, f -> {self.forest_sql})")

    def to_json(self) -> str:
        """Serialize the model to JSON, so later scans can reuse it without retraining."""
        return json.dumps([self.fragments, self.forest_sql])

    @classmethod
    def from_json(cls, text: str) -> "SecretModel":
        fragments, forest_sql = json.loads(text)
        return cls(tuple(fragments), forest_sql)


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Return ``(doc_id, path, start, candidate, before, after)`` for every potential secret.

    ``start`` is a zero-based code point offset. Candidates from duplicate rows are deduplicated.
    Review the candidates and add an ``is_secret`` column to use them as labelled findings.
    """
    text = sanitize_text("text")
    candidates = documents.select(
        "doc_id",
        F.col(path_col).cast("string").alias("path"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    ).select(
        "*",
        F.posexplode(_extract_candidates(_split_on_candidates(F.col("text")))).alias(
            "number", "found"
        ),
    )
    document_keys = ["doc_id", "path", "text_hash"]
    window = Window.partitionBy(*document_keys).orderBy("number")
    end_offset = F.sum(F.col("gap") + F.length("candidate")).over(window)
    return (
        candidates.select(*document_keys, "number", "found.*")
        .distinct()
        .withColumn("start", end_offset - F.length("candidate"))
        .select("doc_id", "path", "start", "candidate", "before", "after")
    )


def find_frequent_words(
    documents: DataFrame, n_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the corpus's most frequent words of 4 to 24 letters, breaking ties lexicographically."""
    word_pattern = rf"(?<![\p{{L}}\d])\p{{L}}{{{_FRAGMENT_LETTERS},24}}+(?![\p{{L}}\d])"
    occurrences = F.explode(
        F.regexp_extract_all(sanitize_text("text"), F.lit(word_pattern), 0)
    )
    counts = documents.select(occurrences.alias("word")).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(n_words)]


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = CODE_WORDS,
    sample_rows: int = SAMPLE_ROWS,
    n_trees: int = 25,
    max_depth: int = 14,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on ``(candidate, before, after, path, is_secret)``.

    Uses at most ``sample_rows`` findings, sampled by hash. Rows with a null candidate or label are
    dropped. Raises ``ValueError`` if no rows remain.
    """
    fragments = sorted(
        {
            word[start : start + _FRAGMENT_LETTERS]
            for word in map(str.lower, filter(str.isalpha, dictionary))
            for start in range(len(word) - _FRAGMENT_LETTERS + 1)
        }
    )
    text_cols = ["candidate", "before", "after"]
    sample = (
        findings.dropna(subset=["candidate", "is_secret"])
        .orderBy(F.xxhash64(*text_cols, "path"), "is_secret")
        .limit(sample_rows)
    )
    finding = F.struct(*(sanitize_text(name).alias(name) for name in text_cols))
    training_data = sample.select(
        array_to_vector(
            _extract_features(finding, sanitize_text("path"), fragments)
        ).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    ).persist()
    try:
        if training_data.isEmpty():
            raise ValueError("There are no labelled findings to learn from")
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.5",
            seed=seed,
        ).fit(training_data)
    finally:
        training_data.unpersist()
    nodes = _TREE_LINE_PATTERN.finditer(forest.toDebugString)
    votes_sql = " + ".join(_tree_to_sql(nodes) for _ in range(n_trees))
    return SecretModel(tuple(fragments), f"({votes_sql}) / {n_trees}")


def find_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``(doc_id, path, start, length, score, secret_sha256)`` where ``score >= min_score``.

    Secret values are omitted from the output; their digests can be used to detect reuse.
    """
    finding = F.struct("candidate", "before", "after")
    features = F.array(
        _extract_features(finding, sanitize_text("path"), model.fragments)
    )
    high_scores = F.filter(model.scores("features"), lambda score: score >= min_score)
    return (
        find_candidates(documents, path_col)
        .withColumn("features", features)
        .select(
            "doc_id",
            "path",
            "start",
            F.length("candidate").alias("length"),
            F.explode(high_scores).alias("score"),
            F.sha2("candidate", 256).alias("secret_sha256"),
        )
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the secrets ``find_secrets`` detects in ``text`` with ``REDACTED``; add ``n_secrets``.

    Texts without secrets, including nulls, are unchanged. Rows are processed independently with no
    shuffle, so duplicates are preserved. An existing ``n_secrets`` column is overwritten.
    """
    features = F.transform(
        "found",
        lambda finding: _extract_features(finding, F.col("path"), model.fragments),
    )

    def redact_segment(segment: Column, idx: Column) -> Column:
        is_secret = (idx % 2 == 1) & F.get("verdicts", F.shiftright(idx, 1))
        return F.when(is_secret, REDACTED).otherwise(segment)

    classified = (
        pack(documents, path=sanitize_text(F.col(path_col).cast("string")))
        .withColumn("pieces", _split_on_candidates(sanitize_text("row.text")))
        .withColumn("found", _extract_candidates(F.col("pieces")))
        .withColumn("features", features)
        .withColumn(
            "verdicts",
            F.transform(model.scores("features"), lambda score: score >= min_score),
        )
        .withColumn(
            "n_secrets", F.size(F.filter("verdicts", lambda is_secret: is_secret))
        )
    )
    joined_text = F.array_join(F.transform("pieces", redact_segment), "")
    redacted_text = F.when(F.col("n_secrets") > 0, joined_text).otherwise(
        F.col("row.text")
    )
    return unpack(
        classified.withColumn("row", F.col("row").withField("text", redacted_text)),
        "n_secrets",
    )


def _split_on_candidates(text: Column) -> Column:
    """Split the text into segments, with the candidates at the odd indexes."""
    prefix_refs, value_refs = (
        "".join(f"${2 * n + offset}" for n in range(len(_PREFIX_VALUE_PATTERNS)))
        for offset in (1, 2)
    )

    def split_text(delimiter: Column) -> Column:
        replacement = F.concat(
            F.lit(prefix_refs), delimiter, F.lit(value_refs), delimiter
        )
        return F.split(
            F.regexp_replace(text, F.lit(_CANDIDATE_PATTERN), replacement), delimiter
        )

    # A text will not contain its own digest, so the digest is a safe delimiter.
    return bind(F.concat(F.lit("~"), F.md5(text)), split_text)


def _extract_candidates(segments: Column) -> Column:
    """Return each candidate with its context and the length of the ``gap`` since the previous one.

    The context includes other candidates. It is built from the adjacent segments, because taking a
    substring of the full text would rescan it for every candidate.
    """
    context_size = F.lit(_CONTEXT_CHARACTERS)

    def extract_edges(segment: Column) -> Column:
        return F.struct(
            F.left(segment, context_size).alias("head"),
            F.right(segment, context_size).alias("tail"),
        )

    def build_candidate(segments: Column, edges: Column, idx: Column) -> Column:
        n_before = F.least(idx, F.lit(_CONTEXT_PIECES))
        before = F.slice(edges, idx - n_before + 1, n_before)
        after = F.slice(edges, idx + 2, _CONTEXT_PIECES)
        return F.struct(
            segments[idx].alias("candidate"),
            F.right(F.array_join(before["tail"], ""), context_size).alias("before"),
            F.left(F.array_join(after["head"], ""), context_size).alias("after"),
            F.length(segments[idx - 1]).alias("gap"),
        )

    def build_all_candidates(segments: Column) -> Column:
        candidate_indexes = F.filter(
            F.sequence(F.lit(0), F.size(segments) - 1), lambda idx: idx % 2 == 1
        )
        return bind(
            F.when(F.size(segments) > 1, F.transform(segments, extract_edges)),
            lambda edges: F.transform(
                candidate_indexes, lambda idx: build_candidate(segments, edges, idx)
            ),
        )

    return bind(segments, build_all_candidates)


def _extract_features(
    finding: Column, path: Column, fragments: Sequence[str]
) -> Column:
    candidate = finding["candidate"]
    before = finding["before"]
    after = finding["after"]
    length = F.length(candidate)

    def normalize_by_length(count: Column) -> Column:
        return count / F.greatest(length, F.lit(1))

    def match_rate(pattern: str) -> Column:
        return normalize_by_length(F.regexp_count(candidate, F.lit(pattern)))

    def extract_keyword_features(words: Column) -> Column:
        keyword_patterns = [
            _PASSWORD_WORD_PATTERN,
            _CREDENTIAL_WORD_PATTERN,
            _KEY_WORD_PATTERN,
            _BENIGN_QUALIFIER_PATTERN,
        ]
        patterns = [
            *(rf"\b(?:{pattern})\b" for pattern in keyword_patterns),
            rf"\b(?:{_NON_SECRET_WORD_PATTERN}) *\z",
        ]
        return F.array(*(words.rlike(pattern).cast("double") for pattern in patterns))

    identifier = F.regexp_extract(
        before, r"(\w[\w.-]*+)(?: [^<>\n]*+>\s*+|[^\w\n]*+|>\s*+)\z", 1
    )
    identifier = F.when(before.rlike(rf":{_URL_USER}\z"), "password").otherwise(
        identifier
    )
    words = F.lower(
        F.regexp_replace(identifier, r"[\d_.-]+|(?<=[A-Za-z])(?=[A-Z][a-z])", " ")
    )
    ngram_pattern = F.lit(rf"(?=(\p{{L}}{{{_FRAGMENT_LETTERS}}}))")
    known_fragments = F.filter(
        F.regexp_extract_all(F.lower(candidate), ngram_pattern, 1),
        lambda fragment: _is_known_fragment(fragment, fragments),
    )
    features = [
        length,
        match_rate(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"),
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"(.)(?=\1)"),
        match_rate(r"\d"),
        match_rate(r"[\W_]"),
        match_rate(" "),
        match_rate(r"[a-z](?=[A-Z])"),
        normalize_by_length(F.size(known_fragments)),
        candidate.rlike(_PLACEHOLDER_PATTERN),
        candidate.rlike(_REFERENCE_PATTERN),
        candidate.rlike(f"^{_ISSUER_PREFIX_PATTERN}"),
        path.rlike(_SAMPLE_WORD_PATTERN),
        path.rlike(_CONFIG_PATH_PATTERN),
        before.rlike(r"""(?:[=:>]|(?<!\S)-[\w-]+)\s*["']?\z"""),
        before.rlike(r"""["'>]\z"""),
        after.rlike(rf"^[^\n@]*(?:#|(?<!:)//|\()[^\n@]*(?:{_SAMPLE_WORD_PATTERN})"),
    ]
    return F.concat(
        F.array(*(feature.cast("double") for feature in features)),
        bind(words, extract_keyword_features),
    )


def _is_known_fragment(fragment: Column, fragments: Sequence[str]) -> Column:
    """Look up ``fragment`` in a hash table encoded as one literal; thousands would slow planning."""
    buckets = [""] * (len(fragments) // 4 + 1)
    for known_fragment in fragments:
        buckets[
            zlib.crc32(known_fragment.encode()) % len(buckets)
        ] += f" {known_fragment}"
    bucket = F.split(F.lit(",".join(buckets)), ",")[
        (F.crc32(fragment) % len(buckets)).cast("int")
    ]
    return F.contains(bucket, fragment)


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Convert the next decision tree in a pre-order node listing to a SQL expression."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return str(round(float(prediction)))
    return f"IF(f[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
