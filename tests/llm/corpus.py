"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "12 + 30", "😀\u00a0é\0", "x" * 100_000]

SYLLABLES = {
    "en": "the wh ing ou th ea ly sh er in".split(),
    "de": "sch ung ein ach ü ß keit pf er in".split(),
    "nl": "ij aa oe sch ge lijk uw ee er in".split(),
    "fr": "eau é oi que è ç ment ou la de".split(),
    "es": "ción ñ ll que os ado í rr la de".split(),
    "el": "κα το μη ος πο λε ρι να".split(),
}


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)) for _ in range(n_words))
    return " ".join(map("".join, words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[str | dict | None]
) -> DataFrame:
    """Create a documents DataFrame from texts or dicts. ``doc_id`` defaults to the row index."""
    records = [
        {"doc_id": index} | (row if isinstance(row, dict) else {"text": row})
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS["documents"]))


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: Path | str, query: str) -> list[dict]:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(query).to_arrow_table().to_pylist()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
