"""Plans that apply the corpus operators to a data directory's tables, with production settings.

Each plan is a function of ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang,
source, n_chars), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding, label) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.llm import (
    byte_bpe,
    language,
    mixing,
    secrets,
    sharding,
    toxicity,
    url_filter,
)
from zonecover.llm.conversations import repair_conversations, repaired_turns
from zonecover.llm.html_text import extract_text
from zonecover.llm.near_duplicates import find_duplicate_groups
from zonecover.llm.nearest_neighbours import build_index, find_nearest_neighbours
from zonecover.llm.starter_findings import generate_starter_findings
from zonecover.llm.url_filter import ALLOW, BLOCK, UrlRule
from zonecover.llm.vector_codes import encode_vectors, train_codebooks
from zonecover.operators.joins import broadcast_if_small, lookup
from zonecover.operators.ordering import number_rows
from zonecover.storage.scratch import materialize, output_or_scratch

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

SITE_VERDICTS = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Fallback blocklist for URLs that match no site rule.
UNWANTED_URL_RULES = (
    UrlRule("gambling", ("*casino*/**", "*poker*/**", "*betting*/**"), BLOCK),
    UrlRule("pharmacy", ("*-pills*/**", "*viagra*/**"), BLOCK),
    UrlRule("adult", ("*porn*/**", "*.xxx/**"), BLOCK),
    UrlRule("advertising", ("ads.**", "*.ads.**", "ads-**", "*.ads-**"), BLOCK),
    UrlRule("account pages", ("**/login", "**/login/**", "**/wp-admin/**"), BLOCK),
    UrlRule("programs", ("*/**.exe", "*/**.apk", "*/**.dmg"), BLOCK),
)

GROUP_SHINGLE_WORDS = 4

BPE_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

QUERY_STRIDE = 50
N_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = language.train_language_model(documents.filter(~F.col("held_out")))
    predictions = language.identify_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, including repeats."""
    word_counts = mixing.compute_word_counts(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = mixing.with_copy_counts(
        word_counts, build_default_mix_plan(word_counts)
    )
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL verdict, with the matching site ``rule`` or fallback ``category``."""
    site_rules = url_filter.build_site_rules(SITE_VERDICTS)
    verdicts = url_filter.filter_urls(
        read_table(spark, data_dir, "pages"), [*site_rules, *UNWANTED_URL_RULES]
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in site_rules])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("category"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (4-word shingles, at least 80% similarity)."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), GROUP_SHINGLE_WORDS
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes.

    ``last_offset`` is the end offset of the last token, in code points.
    """
    vocabulary = load_default_vocabulary(tokenizer_dir)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode_texts(documents, vocabulary, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("bytes", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("offsets", F.lit(-1))["end"], F.lit(0)).alias(
            "last_offset"
        ),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document a shard, balanced by bytes, and a position in that shard (``slot``).

    The initial slot map is written to ``output``. Slots are keyed on ``doc_id``, so even a very
    large group of identical texts is distributed across shards. Null text has a null checksum.
    """
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32("text").alias("text_crc32")
    )
    slot_totals = sharding.compute_slot_totals(records, "doc_id", F.col("size"))
    slot_map = sharding.build_initial_slot_map(slot_totals, N_SHARDS)
    slot_map.save(spark, output_or_scratch(spark, output, "slot-map"))
    return sharding.assign_shard_positions(
        records, "doc_id", slot_map, slot_totals
    ).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(build_index(vectors, queries, N_NEIGHBOURS), queries)


def secret_findings(
    spark: SparkSession, data_dir: str, model: secrets.SecretModel | None = None
) -> DataFrame:
    """Locate secrets in the documents, using each document's source as its path.

    A pretrained ``model`` skips the word count and makes each document's findings independent of
    the other documents.
    """
    documents = read_table(spark, data_dir, "documents")
    return secrets.find_secrets(documents, model or build_secret_model(documents))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "title", "text"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's hex code and quantization error, with the total error for its ``label``.

    Errors and totals that overflow 64 bits are null.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join null-safe.
    join_key = F.struct("label").alias("label")
    codes = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "code", "error", join_key)
    )
    total_error = F.when(
        F.count("error") == F.count("*"), F.sum(F.col("error").cast("decimal(28,0)"))
    )
    label_errors = codes.groupBy("label").agg(
        total_error.try_cast("long").alias("label_error")
    )
    return lookup(codes, broadcast_if_small(label_errors), "label").select(
        "vec_id",
        F.translate(F.hex("code"), "ABCDEF", "abcdef").alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third out of training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    return scored.select("doc_id", held_out, "score", "predicted")


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that make its roles alternate."""
    return repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def build_secret_model(documents: DataFrame) -> secrets.SecretModel:
    """Train a random forest on the starter findings, with frequent corpus words in its dictionary."""
    dictionary = [*secrets.CODE_WORDS, *secrets.find_frequent_words(documents)]
    findings = generate_starter_findings(documents.sparkSession, dictionary)
    return secrets.train_secret_model(findings, dictionary)


def build_default_mix_plan(
    sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Build a mixing plan, assigning weights round-robin to sources sorted by name, nulls last."""
    sources = sizes.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
    source_weights = number_rows(sources, [], ["unnamed", "source"]).select(
        "source", F.lit(list(weights))[weight_idx].alias("weight")
    )
    return mixing.plan_mix(sizes, source_weights, MIX_VOLUME, MAX_EPOCHS)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.ByteBpe:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Give the folder that holds {BPE_RANK_FILE}, or set TOKENIZER_DIR"
        )
    return byte_bpe.ByteBpe.from_rank_file(Path(directory, BPE_RANK_FILE))
