"""Command-line interface: ``python -m accrete.llm JOB DATA_DIR [options]``."""

from accrete.cli import run_command
from accrete.llm import jobs

_JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.document_quality,
    jobs.near_duplicate_groups,
    jobs.documents_without_repeats,
    jobs.benchmark_matches,
    jobs.document_secrets,
    jobs.byte_pair_round_trip,
    jobs.packed_pieces,
    jobs.stored_token_ids,
    jobs.document_shards,
    jobs.document_manifest,
    jobs.nearest_embeddings,
)

if __name__ == "__main__":
    run_command({job.__name__: job for job in _JOBS})
