"""Convert raw documents into packed training sequences: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the source directory. All stages except the last
preserve the document schema. Each stage's output is checkpointed to Parquet and read back by the next, so losing an
executor recomputes at most part of one stage.

Every stage processes text of any length without truncation and returns an empty DataFrame for empty input. Extra
columns, regardless of name, pass through unchanged in all stages except the last, which ignores them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm import mixing, packing, passages, simhash, toxicity
from tillwork.llm.corpus import nest_rows, read_corpus
from tillwork.llm.queries import (
    EOS_TOKEN_ID,
    get_default_tokenizer_path,
    read_training_labels,
)
from tillwork.session import get_session
from tillwork.sources.tables import resolve_output_dir


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a neural classifier trained on the source's labelled documents.

    Each row is scored on its text alone, including duplicates and rows with null ids. Null text is treated as empty,
    and a score equal to the threshold is classified as toxic.
    """
    model = toxicity.train_toxicity(
        read_corpus(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each near-duplicate cluster.

    Null and empty texts form a single cluster. Rows that share an id are treated as one document. Rows with a null id
    are always kept.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=simhash.SHINGLE_WORDS, radius=simhash.HAMMING_RADIUS
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages across documents, update ``n_chars``, and drop documents whose text is entirely removed.

    Each passage is kept in the document with the smallest id. Rows that share an id are treated as one document. Rows
    with null or empty text, or with a null id, pass through unchanged.
    """
    other_columns = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = passages.remove_repeated_passages(
        docs.select("doc_id", "text", other_columns)
    )
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter(is_unchanged | (F.col("text") != ""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source in proportion to the square root of its size, then shuffle. Upsampled rows keep their id.

    A null source is treated as a separate source. Rows that share an id get the same number of copies, and rows with a
    null id are sampled based on their content. Values are never modified, so null text stays null.
    """
    return mixing.mix_sources(nest_rows(docs, "doc_id", "source"), exponent=0.5).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack the resulting chunks, with their token ids, into sequences.

    Duplicates and rows with null ids are packed like any other row. Null or empty text produces a single chunk
    containing the EOS token.
    """
    return packing.pack_documents(docs, get_default_tokenizer_path(), EOS_TOKEN_ID)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the final stage's output.

    Each stage's output is written to a new ``<stage>.parquet`` under ``output``, which defaults to a scratch directory.
    """
    output_dir = resolve_output_dir(spark, sf_dir, output)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}.parquet")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source")
    parser.add_argument("output")
    options = parser.parse_args()
    run(get_session(), options.source, output=options.output)
