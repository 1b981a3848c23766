"""CLI entry point for the corpus jobs: `python -m channelmill.llm <job> --data-dir DIR [options]`."""

import sys

from channelmill.cli import main
from channelmill.llm import queries

AREAS = {
    "text": [queries.page_texts, queries.personal_data_spans],
    "copies": [
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.benchmark_leaks,
    ],
    "scores": [queries.toxicity_scores, queries.document_likelihoods],
    "tokens": [queries.packed_pieces, queries.stored_token_ids],
}

if __name__ == "__main__":
    sys.exit(main(areas=AREAS))
