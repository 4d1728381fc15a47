"""Entry point for ``python -m lexmill.llm`` and ``spark-submit``: one command per corpus job."""

from __future__ import annotations

from collections.abc import Sequence

from lexmill import cli, llm
from lexmill.llm import jobs

COMMANDS = {
    "fingerprint-classes": jobs.fingerprint_classes,
    "exact-duplicate-report": jobs.exact_duplicate_report,
    "quality-scores": jobs.quality_scores,
    "near-duplicate-groups": jobs.near_duplicate_groups,
    "shard-manifest": jobs.shard_manifest,
    "pseudonymized-texts": jobs.pseudonymized_texts,
    "mixing-schedule": jobs.mixing_schedule,
    "secret-report": jobs.secret_report,
    "texts-without-copied-lines": jobs.texts_without_copied_lines,
    "token-report": jobs.token_report,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    cli.main(argv, cli.build_parser(COMMANDS, llm))


if __name__ == "__main__":
    main()
