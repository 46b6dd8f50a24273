"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row id doc block bucket set group label size digest anchor start spans words word template
    score kept tokens n_tokens part topic probability sampled document owner counts text_hash
    count phrase shard term rank draw key copies gap
""".split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ID, text and ``extra_schema`` columns, plus conflicting columns."""
    df = create_df(spark, f"doc_id bigint, text{extra_schema}", rows)
    columns_to_add = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns({name: lit("clash") for name in columns_to_add})


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words, about a quarter of which are English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def read_sample_rows(folder: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample dataset table as a list of tuples."""
    rows = pq.read_table(folder / f"{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]
