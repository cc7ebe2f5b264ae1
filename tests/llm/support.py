"""Synthetic documents and helpers for corpus operator tests."""

import random

from pyspark.sql import functions as F

from tests.support import collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row _salt score label fingerprint component_id first_id content count law copies rate weight size source_key "
    "words seed position cut lowered sentence_ids metadata partition task vector head data"
).split()


def generate_words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed):
    return " ".join(generate_words(num_words, seed))


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect_rows(df)}
