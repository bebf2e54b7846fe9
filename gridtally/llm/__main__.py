"""CLI entry point for the corpus queries: ``python -m gridtally.llm JOB INPUT_DIR``."""

import sys

from gridtally.cli import main
from gridtally.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.languages,
    queries.pii_report,
    queries.line_dedup_report,
    queries.simhash_components,
    queries.embedding_components,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_pieces,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
