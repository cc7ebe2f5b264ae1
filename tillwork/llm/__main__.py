"""CLI entry point for the corpus jobs: ``python -m tillwork.llm JOB SOURCE [options]``."""

from tillwork.cli import main
from tillwork.llm import queries

JOBS = (
    queries.archived_pages,
    queries.document_fingerprints,
    queries.document_licenses,
    queries.documents_without_repeats,
    queries.embedding_neighbours,
    queries.mixed_documents,
    queries.packed_documents,
    queries.quality_scores,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.training_sequences,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
