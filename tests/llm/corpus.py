"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally. They are added to every input to catch name collisions.
CONFLICTING_COLUMNS = (
    "anchor component digit document group group_size head held_out host ids item keep_id kept key listed_id "
    "n_bytes n_tokens path place rank rest row score shingle size spans start words"
).split()


def random_text(seed, n_words, letters="abcdefghilmnoprstu"):
    """Generate random words, so that texts with different seeds have no phrase in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def table(spark, schema, rows):
    """Create a DataFrame with up to three partitions and an extra column for each name in `CONFLICTING_COLUMNS`."""
    return (
        make_df(spark, schema, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        .coalesce(3)
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", rows)


def edge_case_rows(text):
    """Return rows with null, empty and blank text, plus `text` in duplicate rows and in a row with a null id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, text),
        (9004, text),
        (None, text),
    ]


def stored(data_dir, table_name):
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def query_documents(data_dir, sql):
    """Run a DuckDB query against the `documents` table in a data directory and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()
