"""Inject a failure after a job has written its data but before it commits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from garimpo.sources.journal import Journal

_OUTAGE_MESSAGE = "outage made up for the test"


@contextmanager
def outage_at_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits, fail the next one, and assert that the block raises that error."""
    original_record = Journal.record
    attempts = itertools.count()

    def failing_record(journal: Journal, state: dict) -> None:
        if next(attempts) >= after:
            raise InterruptedError(_OUTAGE_MESSAGE)
        original_record(journal, state)

    with patch.object(Journal, "record", failing_record), pytest.raises(
        Exception, match=_OUTAGE_MESSAGE
    ):
        yield
