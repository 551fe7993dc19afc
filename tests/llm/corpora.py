"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerflow.llm.common.exchange import BUCKET_BYTES, DIRECT_BUCKETS
from tests.helpers import LARGE_SCALE_CONF, frame

Document = tuple[int | None, str | None]

# Force the large-corpus code paths: many buckets, a two-stage shuffle, and skewed key handling.
LARGE_CORPUS_CONF = LARGE_SCALE_CONF | {BUCKET_BYTES.key: 20_000, DIRECT_BUCKETS.key: 4}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    _metadata _salt band block bucket class count digest draw file found ids item kept key kind
    length lines number pattern position row row_index score spans task terms trusted value
""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words of 2-3 syllables, varied enough to avoid shared passages."""
    rng = Random(str(seed))
    syllables = "ba de ki lo mu né ra si tö vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return rows covering null/empty/blank text, null/extreme IDs, duplicates and a long word."""
    duplicate_row = (-7, generate_text("twice", 80))
    return [
        (-(2**63), None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-5, "x" * 3000),
        (-6, "no\u00a0break 日本語 😀 \x00 nul"),
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        (None, None),
        (2**63 - 1, duplicate_row[1]),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def has_conflicting_columns_intact(df: DataFrame) -> bool:
    return all(
        row[name] == name
        for row in df.collect()
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD"))


def run_corpus_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table().to_pylist()
