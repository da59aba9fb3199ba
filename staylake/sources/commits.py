"""Atomic writes to a directory using commit markers.

Each write goes to a new ``commit=N`` subdirectory and becomes visible only once an empty marker
file is created next to it. Nothing is renamed or deleted, so this also works on object stores:
partial writes are never visible, and readers keep a consistent snapshot. Only one writer per
directory is supported at a time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from staylake.sources.files import Folder

_COMMIT_DIR_PATTERN = re.compile(r"commit=(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"_commit-(\d+)-(replace|append)-(\d+)")


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write. ``progress`` is the writer's source offset, such as a batch ID."""

    number: int
    replaces: bool
    progress: int

    @property
    def marker(self) -> str:
        return f"_commit-{self.number}-{'replace' if self.replaces else 'append'}-{self.progress}"


class CommitFolder:
    """A directory whose current snapshot is the latest replace commit plus subsequent appends."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, self._folder.names())
        )
        commits = sorted(
            Commit(int(m[1]), m[2] == "replace", int(m[3])) for m in markers
        )
        start = max(
            (index for index, commit in enumerate(commits) if commit.replaces),
            default=0,
        )
        return commits[start:]

    def latest(self) -> Commit | None:
        return max(self.live(), default=None)

    def stamp(self) -> tuple | None:
        """Return a version token that changes with the data, even if the directory is recreated."""
        latest = self.latest()
        return latest and (latest, self._folder.signature(latest.marker))

    def location(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.number}"

    def publish(
        self, write_fn: Callable[[str], bool | None], replaces: bool, progress: int = 0
    ) -> None:
        """Call ``write_fn`` on a new subdirectory and commit unless it raises or returns False."""
        commit = Commit(max(self._numbers(), default=0) + 1, replaces, progress)
        if write_fn(self.location(commit)) is not False:
            self._folder.write_text(commit.marker)

    def superseded(self) -> list[str]:
        """Return the paths of replaced or aborted writes, which a retention job may delete."""
        live = {commit.number for commit in self.live()}
        obsolete = [
            n for n in self._numbers() if n not in live and n < max(live, default=0)
        ]
        return [f"{self.path}/commit={number}" for number in sorted(obsolete)]

    def _numbers(self) -> list[int]:
        return [
            int(m[1])
            for m in map(_COMMIT_DIR_PATTERN.fullmatch, self._folder.names())
            if m
        ]
