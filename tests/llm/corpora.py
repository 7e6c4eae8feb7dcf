"""Synthetic corpora and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelwatch.runtime import create_local_df

CLASHING_COLUMNS = "_record _KEY _found _serial _row key_hash holder node root words spans bucket shard serial count a.b".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate mostly unique random words, with a stop word in every third position."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if i % 3 == 2
            else "".join(rng.choices("aeioulmnrst", k=6))
        )
        for i in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_text("twice", 40)),
    (5, generate_text("twice", 40)),
    (5, generate_text("same id", 40)),
    (6, generate_text("twice", 40)),
    (None, generate_text("twice", 40)),
    (None, generate_text("no id", 40)),
    (None, None),
    (7, "日本語　é ß 😀 \x00 <|endoftext|> it's\r\n\r\nend "),
    (8, "\n".join(generate_text(line, 12) for line in range(5_000))),
    (9, "ab" * 50_000),
    (10, "echo " * 20_000),
    (-(2**63), generate_text("least", 30)),
    (2**63 - 1, generate_text("least", 30) + "\n" + generate_text("greatest", 30)),
]


def make_documents_df(spark, rows: Iterable[tuple], n_partitions: int = 3) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def row_multiset(rows: Iterable[dict], columns: str) -> Counter:
    """Count rows by the space-separated ``columns``, for comparisons that ignore order but not duplicates."""
    return Counter(tuple(row[name] for name in columns.split()) for row in rows)


def read_sample_rows(
    data_dir: str, table: str = "documents", columns: str = "doc_id text"
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=columns.split())
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()
