"""Synthetic test documents and reference implementations for the corpus operators."""

import random
import re
import string
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.queries import get_query_sql
from tractwise.operators.columns import create_local_dataframe

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "found",
    "_found",
    "row",
    "text_hash",
    "node",
    "key",
    "label",
    "line",
    "names",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopé"
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed)) + "."


def replace_words(text: str, positions: Sequence[int], seed: object = 0) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split(" ")
    for position, word in zip(
        positions, generate_words(len(positions), ("change", seed))
    ):
        words[position] = word
    return " ".join(words)


LONG_TEXT = generate_text(150_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (None, generate_text(30, "no id")),
    (4, generate_text(30, "twice")),
    (4, generate_text(30, "twice")),
    (4, generate_text(30, "same id")),
    (5, LONG_TEXT),
    (6, "x" * 700_000),
    (7, "é🚧\0\x85  İß\n\n"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})


def labels(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, {"doc_id": "bigint", "label": "int"})


def add_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *extra_columns), F.lit("mine"))
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def brute_force_components(
    items: Sequence[Hashable], is_linked: Callable[..., bool]
) -> dict:
    """Map each item to the first item of its connected component by checking all pairs."""
    roots = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if roots[a] != roots[b] and is_linked(items[a], items[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return {item: items[root] for item, root in zip(items, roots)}


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(get_query_sql(name)).to_arrow_table()
