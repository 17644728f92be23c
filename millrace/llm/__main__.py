"""Command-line entry point for the corpus queries."""

import sys

from millrace.cli import main
from millrace.llm import queries

QUERIES = (
    queries.exact_copies,
    queries.similar_documents,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.stated_licenses,
    queries.benchmark_leaks,
    queries.packed_sequences,
)

if __name__ == "__main__":
    sys.exit(main(offered={"query": {query.__name__: query for query in QUERIES}}))
