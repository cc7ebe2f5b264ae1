"""End-to-end pipeline tests that verify each stage's output on sample data with added edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, load_rows, collect_rows
from tillwork.cli import main
from tillwork.llm.__main__ import JOBS

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def numbers(start, stop):
    return " ".join(map(str, range(start, stop)))


# Synthetic documents: toxic text, two near duplicates, two sharing a passage, a duplicate row, and null and empty values.
EXTRA_DOCUMENTS = [
    (-1, "you stupid worthless idiot"),
    (-3, numbers(0, 3000)),
    (-2, numbers(0, 3001)),
    (-5, numbers(4000, 4200)),
    (-4, numbers(4100, 4300)),
    (-6, "twice"),
    (-6, "twice"),
    (-8, None),
    (-7, ""),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def stages(spark, sample_source, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    output_dir = tmp_path_factory.mktemp("output")
    extra_df = spark.createDataFrame(
        EXTRA_DOCUMENTS, "doc_id long, text string"
    ).withColumn("n_chars", F.length("text"))
    docs_df = spark.read.parquet(f"{sample_source}/documents.parquet").unionByName(
        extra_df, allowMissingColumns=True
    )
    with_conflicting_columns(docs_df).write.parquet(f"{source_dir}/documents.parquet")
    spark.read.parquet(f"{sample_source}/labels.parquet").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(source_dir), output=str(output_dir))
    return [
        load_rows(source_dir, "documents"),
        *(load_rows(output_dir, name) for name in STAGE_NAMES[:-1]),
        collect_rows(result_df),
    ]


def get_extra_doc_ids(rows):
    return sorted(row["doc_id"] for row in rows if (row["doc_id"] or 0) < 0)


def test_stages_before_packing_preserve_columns(stages):
    assert all(
        list(rows[0]) == list(stages[0][0]) and rows[0]["row"] == "own row"
        for rows in stages[1:-1]
    )


def test_removes_toxic_documents_and_retains_clean_documents(stages, sample_source):
    retained_ids = {row["doc_id"] for row in stages[1]}
    labels = load_rows(sample_source, "labels")
    clean_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (0, 1)
    )
    assert get_extra_doc_ids(stages[1]) == [-8, -7, -6, -6, -5, -4, -3, -2]
    assert len(clean_ids & retained_ids) > 0.97 * len(clean_ids) and len(
        toxic_ids & retained_ids
    ) < 0.25 * len(toxic_ids)


def test_retains_one_document_per_near_duplicate_cluster(stages):
    assert get_extra_doc_ids(stages[2]) == [-8, -6, -5, -4, -3]
    assert (
        len({row["text"] for row in stages[2]}) == len(stages[2]) > 0.8 * len(stages[1])
    )


def test_removes_repeated_passages(stages):
    texts = {row["doc_id"]: row["text"] for row in stages[3]}
    assert (texts[-5], texts[-4], texts[-8], texts[None]) == (
        numbers(4000, 4200),
        numbers(4200, 4300),
        None,
        "no id",
    )
    assert all(
        row["n_chars"] == len(row["text"]) > 0
        for row in stages[3]
        if row["text"] is not None
    )


def test_resamples_documents_and_packs_all_sampled_rows(stages):
    input_docs, mixed_docs = (
        [(row["doc_id"], row["text"]) for row in rows] for rows in stages[3:5]
    )
    assert set(mixed_docs) < set(input_docs) and len(set(mixed_docs)) < len(
        mixed_docs
    ) == pytest.approx(len(input_docs), rel=0.15)
    packed_doc_ids = [row["doc_id"] for row in stages[5] if row["piece"] == 0]
    assert sorted(packed_doc_ids, key=str) == sorted(
        (doc_id for doc_id, _ in mixed_docs), key=str
    )


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Create edge-case documents with nulls in each base column and extra columns that collide with operator outputs."""
    rows = [
        (1, None, None, None),
        (2, "", "a", 0),
        *[(3, "twice", "a", None)] * 2,
        (None, "no id", "b", 5),
    ]
    rows += [(doc_id, numbers(0, 20_000), "b", 7) for doc_id in (4, 5)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_chars long"
    ).coalesce(2)
    output_columns = (
        "passages",
        "removed_words",
        "copy",
        "shuffle_key",
        "piece",
        "ids",
        "offset",
    )
    return with_conflicting_columns(docs_df).withColumns(
        dict.fromkeys(output_columns, F.lit("own"))
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", range(7)),
        ("simhash_near_dedup", [0, 2, 4, 5]),
        ("substring_dedup", [0, 1, 2, 4, 5]),
    ],
)
def test_filter_stages_handle_edge_case_rows(
    spark, sample_source, odd_documents, name, kept
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_documents, sample_source)
    input_rows = collect_rows(odd_documents)
    assert result_df.dtypes == odd_documents.dtypes
    assert_same_rows(collect_rows(result_df), [input_rows[index] for index in kept])


def test_mixing_and_packing_handle_edge_case_rows(spark, sample_source, odd_documents):
    mixed_rows = collect_rows(
        corpus_pipeline.mix_sources(spark, odd_documents, sample_source)
    )
    input_rows = collect_rows(odd_documents)
    assert (
        mixed_rows
        and all(row in input_rows for row in mixed_rows)
        and mixed_rows.count(input_rows[2]) % 2 == 0
    )
    first_chunks = collect_rows(
        corpus_pipeline.pack_sequences(spark, odd_documents, sample_source).filter(
            "piece = 0"
        )
    )
    assert [row["doc_id"] for row in first_chunks] == [
        row["doc_id"] for row in input_rows
    ]
    assert [first_chunks[index]["length"] for index in (0, 1, 5)] == [1, 1, 4096]


def test_handles_empty_input(spark, sample_source, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sample_source}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_corpus_job(spark, sample_source, output):
    jobs = {job.__name__: job for job in JOBS}
    main(
        ["training_sequences", sample_source, "--capacity", "512", "--save", output],
        jobs,
    )
    assert spark.read.parquet(output).agg(F.max(F.length("ids"))).first()[0] == 512 * 4
