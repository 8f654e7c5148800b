"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections import Counter

import pyarrow as pa

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id row text_hash words lines size count spans scores blob place deleted a.b".split()

EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (None, None),
    (None, "a row without an id"),
    (9004, "a repeated row"),
    (9004, "a repeated row"),
    (9005, "one id"),
    (9005, "for two texts"),
    (-9006, "Ünïcödé 😀 \x00     text"),
]


def make_docs_df(spark, rows, column_names=("doc_id", "text")):
    """Build a DataFrame of (ID, text) rows, plus extra columns that collide with internal names."""
    columns = {
        column_names[0]: pa.array([row[0] for row in rows], pa.int64()),
        column_names[1]: pa.array([row[1] for row in rows], pa.string()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns))


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random words that rarely repeat."""
    syllables = [c + v for c in "klmnprst" for v in "aiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = generate_random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def collect_multiset(df, *columns) -> Counter:
    """Collect the rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def has_native_plan(df) -> bool:
    """Return whether the DataFrame's physical plan contains no Python operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
