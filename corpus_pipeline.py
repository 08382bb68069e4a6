"""From raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. It
processes the full output of the previous stage, and all but the last preserve the input columns.

Every stage handles texts of any length without truncation, returns empty output for empty input,
and passes other columns through unchanged, unless the last stage adds a column of the same name.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.llm import byte_bpe, language, mixing, near_duplicates, plans, secrets
from zonecover.llm.columns import pack, unpack
from zonecover.session import build_session
from zonecover.storage.folder import Folder, in_hadoop
from zonecover.storage.named_files import publish_table
from zonecover.storage.scratch import output_or_scratch

# A text scores 0.25 when both classifier stages are tied.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages labelled in ``lang``.

    With no labels, only texts without letters are dropped. Duplicates are kept or dropped together.
    """
    model = language.train_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = language.identify_language(
        _pack_required_columns(docs, "text"), model
    )
    return unpack(predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (5-word shingles, 80% similarity).

    Rows with the same id count as one document. Rows with a null id or no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    scanned_df = secrets.redact_secrets(
        _pack_required_columns(docs, "text", "source"), plans.build_secret_model(docs)
    )
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", n_chars)
    row = F.when(F.col("n_secrets") > 0, redacted_row).otherwise(F.col("row"))
    return unpack(scanned_df.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with the default mix plan, emitting zero, one or two copies of each.

    Null text has size 0, a null source forms its own group, and duplicate rows are each resampled.
    """
    plan = plans.build_default_mix_plan(mixing.compute_word_counts(docs))
    return unpack(
        mixing.mix_corpus(_pack_required_columns(docs, "doc_id", "source"), plan)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and flag whether they decode to the original.

    Null text yields no tokens. Overwrites any ``ids``, ``round_trip`` or ``n_tokens`` column.
    """
    encoded_df = byte_bpe.encode_texts(
        docs, plans.load_default_vocabulary(), offsets=False, verify=True
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``<output>/<stage>``.

    Results are published only when complete, and existing results are reused as is. An interrupted
    run therefore resumes at its first incomplete stage, and each corpus needs its own output
    directory. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = Folder.at(spark, output_or_scratch(spark, output, "corpus"))
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        file_system, stage_path = in_hadoop(spark, output_dir.uri_of(name))
        if not file_system.exists(stage_path):
            publish_table(stage(spark, docs, sf_dir), output_dir, name)
        docs = spark.read.parquet(output_dir.uri_of(name))
    return docs


def _pack_required_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and pack the full row into a struct to avoid name collisions."""
    return pack(docs, **{name: F.col(name) for name in columns})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
