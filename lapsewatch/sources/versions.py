"""Atomic, versioned writes on plain directories.

Each write goes to a new numbered subdirectory and is committed by creating a marker file. A job
that fails midway leaves the previous version current, and readers never see a partial write.
This module deletes nothing; ``superseded`` lists what a retention policy may remove. Each
directory supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from lapsewatch.sources.files import Location

# TRUNCATE and REPLACE reset the data; COMPACT rewrites the same data as a single snapshot.
TRUNCATE = "truncate"
REPLACE = "replace"
COMPACT = "compact"
APPEND = "append"
UPSERT = "upsert"

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)(?:-([\w.-]+))?", re.ASCII)


@dataclass(frozen=True)
class Version:
    """A single write. ``tag`` identifies its input so a restarted job can skip completed work."""

    number: int
    kind: str
    tag: str | None
    location: Location

    @property
    def is_whole(self) -> bool:
        """Whether this version is a full snapshot that supersedes all earlier versions."""
        return self.kind in (TRUNCATE, REPLACE, COMPACT)

    def is_published(self) -> bool:
        """Return whether the write was committed."""
        return (self.location / _COMMIT_MARKER).exists()


class VersionedFolder:
    """The version history of one table or model."""

    def __init__(self, location: Location):
        self.location = location

    def current(self) -> list[Version]:
        """Return the committed versions that make up the current state, oldest first."""
        committed = []
        for version in reversed(self._all()):
            if version.is_published():
                committed.append(version)
                if version.is_whole:
                    break
        return committed[::-1]

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag was committed, with no later truncate or replace."""
        for version in reversed(self._all()):
            is_match_or_reset = version.tag == tag or version.kind in (
                TRUNCATE,
                REPLACE,
            )
            if is_match_or_reset and version.is_published():
                return version.tag == tag
        return False

    def generation(self) -> int:
        """Return the version number of the last committed truncate or replace, or 0 if none."""
        resets = (v for v in reversed(self._all()) if v.kind in (TRUNCATE, REPLACE))
        return next((version.number for version in resets if version.is_published()), 0)

    def superseded(self) -> list[Version]:
        """Return replaced versions and abandoned writes, excluding any write still in progress."""
        active_numbers = {version.number for version in self.current()}
        latest_number = max(active_numbers, default=0)
        return [
            v
            for v in self._all()
            if v.number < latest_number and v.number not in active_numbers
        ]

    @contextmanager
    def writing(
        self, kind: str, tag: str | None = None, after: int = 0
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error.

        Its number is greater than ``after`` and than every existing version number.
        """
        number = 1 + max([after, *(version.number for version in self._all())])
        name = f"{number:08d}-{kind}" + (f"-{tag}" if tag else "")
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        version = Version(number, kind, tag, self.location / name)
        yield version
        (version.location / _COMMIT_MARKER).create()

    def _all(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.location.names())
        )
        return [Version(int(m[1]), m[2], m[3], self.location / m[0]) for m in matches]
