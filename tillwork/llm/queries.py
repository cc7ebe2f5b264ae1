"""Corpus processing jobs. Each takes a SparkSession and a data source, and applies one operator to a whole table.

The input tables are ``documents`` (doc_id, text, source, n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm import (
    licenses,
    mixing,
    neighbours,
    packing,
    passages,
    quality,
    simhash,
    toxicity,
    warc,
    winnowing,
)
from tillwork.llm.corpus import read_corpus
from tillwork.llm.training import is_held_out
from tillwork.sources.tables import resolve_output_dir

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def mixed_documents(
    spark: SparkSession,
    source: str,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the documents to downweight large sources, and shuffle them.

    Each source's target share is proportional to its document count raised to the power ``exponent``.
    """
    return mixing.mix_sources(
        read_corpus(spark, source, "documents"),
        exponent=exponent,
        epochs=epochs,
        seed=seed,
    )


def toxicity_scores(
    spark: SparkSession, source: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score every document for toxicity. Rows marked ``held_out`` are excluded from training."""
    documents = read_corpus(spark, source, "documents")
    model = toxicity.train_toxicity(
        documents, read_training_labels(spark, source, "toxic")
    )
    return _with_predictions(toxicity.score_toxicity(documents, model), threshold)


def quality_scores(
    spark: SparkSession, source: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score every document for quality. Rows marked ``held_out`` are excluded from training.

    The only metadata used is ``n_chars``. Language and source are excluded to avoid biasing scores by origin.
    """
    documents = read_corpus(spark, source, "documents")
    metadata = [F.floor(F.log2("n_chars"))]
    model = quality.train_quality(
        documents, read_training_labels(spark, source, "quality"), metadata
    )
    return _with_predictions(
        quality.score_quality(documents, model, metadata), threshold
    )


def embedding_neighbours(
    spark: SparkSession, source: str, *, every: int = 20, k: int = 20
) -> DataFrame:
    """For each vector whose id is divisible by ``every``, find the top ``k`` other vectors by inner product."""
    vectors = read_corpus(spark, source, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(F.col("vec_id") % every == 0), vectors, k
    )


def simhash_groups(
    spark: SparkSession,
    source: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.HAMMING_RADIUS,
) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    documents = read_corpus(spark, source, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, shingle_words=shingle_words, radius=radius
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses declared in each document, with the matching sentences as evidence."""
    return licenses.scan_licenses(read_corpus(spark, source, "documents"))


def document_fingerprints(
    spark: SparkSession,
    source: str,
    *,
    gram: int = winnowing.KGRAM_SIZE,
    window: int = winnowing.WINDOW_SIZE,
) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return winnowing.fingerprint_documents(
        read_corpus(spark, source, "documents"), gram=gram, window=window
    )


def archived_pages(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    revisit_from_bytes: int = 0,
) -> DataFrame:
    """Write the pages as WARC files to ``<output>/archives``, then read them back and summarise each record."""
    archive_dir = f"{resolve_output_dir(spark, source, output)}/archives"
    warc.archive_pages(
        read_corpus(spark, source, "pages"),
        archive_dir,
        revisit_from_bytes=revisit_from_bytes,
    )
    return warc.summarise_records(warc.read_warc(spark, archive_dir)).select(
        warc.parse_record_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_record_id("refers_to").alias("refers_to"),
        "intact",
    )


def documents_without_repeats(
    spark: SparkSession, source: str, *, min_words: int = passages.MIN_WORDS
) -> DataFrame:
    """Remove passages that already appear in an earlier document, and list the removed spans."""
    documents = read_corpus(spark, source, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(documents, min_words=min_words)


def packed_documents(
    spark: SparkSession,
    source: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = _pack_corpus(spark, source, tokenizer_file, capacity)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def training_sequences(
    spark: SparkSession,
    source: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack the documents and return each sequence's token ids and document start offsets."""
    return packing.assemble_sequences(
        _pack_corpus(spark, source, tokenizer_file, capacity)
    )


def read_training_labels(spark: SparkSession, source: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` (aliased as ``label``) from the labels table, excluding the evaluation holdout."""
    return (
        read_corpus(spark, source, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(column).alias("label"))
    )


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer file's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def _pack_corpus(
    spark: SparkSession, source: str, tokenizer_file: str | None, capacity: int
) -> DataFrame:
    documents = read_corpus(spark, source, "documents")
    return packing.pack_documents(
        documents,
        tokenizer_file or get_default_tokenizer_path(),
        EOS_TOKEN_ID,
        capacity=capacity,
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
