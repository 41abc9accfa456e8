"""Command-line entry point for corpus jobs: ``python -m wardlens.llm JOB --data FOLDER``."""

from __future__ import annotations

from collections.abc import Sequence

from wardlens.command_line import OUTPUT_OPTION, Option, build_job_parser, run_job
from wardlens.llm import jobs

JOBS = (
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.secret_findings,
    jobs.exact_copy_groups,
    jobs.close_copy_clusters,
    jobs.fingerprint_clusters,
    jobs.mix_usage,
    jobs.chat_examples,
    jobs.token_budgets,
    jobs.encoding_checksums,
    jobs.tokenizer_alignment,
    jobs.token_dictionary,
    jobs.whitened_embeddings,
    jobs.shard_manifest,
    jobs.sharded_documents,
)
OPTIONS = {
    "output_dir": OUTPUT_OPTION,
    "index_dir": Option(
        "--index", str, "folder of the digest index; name it again to extend it"
    ),
    "tokenizer_dir": Option("--tokenizers", str, "folder of the vocabulary files"),
    "n_shards": Option("--shards", int, "number of shards"),
    "n_components": Option("--components", int, "most components to keep"),
    "turns_per_part": Option(
        "--turns-per-part", int, "cut conversations after so many turns"
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected corpus job."""
    parser = build_job_parser(
        "wardlens.llm", {job.__name__: job for job in JOBS}, OPTIONS
    )
    run_job(parser.parse_args(argv))


if __name__ == "__main__":
    main()
