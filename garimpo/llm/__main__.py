"""Run a training data job on a data folder and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from garimpo.llm import (
    chat,
    decontamination,
    html_content,
    jaccard,
    packing,
    quality,
    token_counts,
    urls,
    warc,
)
from garimpo.llm.pii import detection
from garimpo.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        warc.archived_pages,
        urls.url_verdicts,
        html_content.main_texts,
        quality.document_quality,
        jaccard.near_duplicate_groups,
        decontamination.contaminated_documents,
        detection.personal_data,
        token_counts.redacted_token_counts,
        packing.packed_documents,
        chat.chat_windows,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m garimpo.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", default=".", help="folder of the input tables (default: .)"
    )
    parser.add_argument("--save", required=True, help="new folder for the result")
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(), arguments.data).write.parquet(arguments.save)


if __name__ == "__main__":
    main()
