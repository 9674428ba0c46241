"""Crash-safe JSON state for progress tracking and table manifests."""

from __future__ import annotations

import json
from typing import Any

from garimpo.sources.files import Location


class Journal:
    """An append-only log of numbered JSON files; the latest entry holds the current state.

    Entries are immutable, so a crash leaves the previous state intact. Only one writer is
    supported at a time: a stale writer fails on its next write.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        latest = folder.last_match("*.json")
        self.number = int(latest.removesuffix(".json")) if latest else 0
        self.state: dict[str, Any] = (
            json.loads((folder / latest).read_text()) if latest else {}
        )

    def record(self, state: dict[str, Any]) -> None:
        """Persist ``state`` as a new entry and make it the current state."""
        entry = self._folder / f"{self.number + 1:012d}.json"
        entry.create_text(json.dumps(state, indent=1))
        self.number += 1
        self.state = state
