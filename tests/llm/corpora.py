"""Synthetic corpora and sample data helpers for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nichemap.sources.tables import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """count kept key bucket row rate target score size ids start tie text_hash block digest
              keep_id offset bytes place license folder content payload original a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces   and more" + " " * 40,
    "It's they'll we'VE 'quoted' ''s <|endoftext|> <s></s><unk> x<|endoftext|>.",
    "no break  wide　  thin \x85 \x1c next\n\nline\r\n end\n",
    "▁marked ▁▁ twice▁",
    "Ünï çà ß İ é 日本語のテキスト 🙂🫠 \x00 nul � 12345.678",
    "a" * 70_001,
    "ab " * 30_000,
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame from null-padded rows, adding conflicting column names."""
    n_columns = schema.count(",") + 1
    df = create_local_df(
        spark, [[*row, *[None] * (n_columns - len(row))] for row in rows], schema
    )
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)


def random_text(n_words: int, seed: int, vocabulary: int = 100_000) -> str:
    """Generate a reproducible string of random, space-separated words."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def load_sample_texts(data_dir: str, column: str = "text") -> dict[int, str]:
    """Load one column of the sample documents, keyed by doc_id, with nulls as empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {
        doc_id: value or "" for doc_id, value in zip(table["doc_id"], table[column])
    }
