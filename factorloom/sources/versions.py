"""Atomic publishing of job output."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from factorloom.sources.files import Folder

RETAINED_VERSIONS_SETTING = "spark.factorloom.keptVersions"
LATEST = "latest"

_DEFAULT_RETAINED_VERSIONS = 100
_COMMIT_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


def get_retained_version_count(spark: SparkSession) -> int:
    """Return the number of table versions to retain for readers of older snapshots."""
    return max(
        1,
        int(spark.conf.get(RETAINED_VERSIONS_SETTING, str(_DEFAULT_RETAINED_VERSIONS))),
    )


class Version(NamedTuple):
    number: int
    folder: Folder


class VersionStore:
    """Numbered, write-once subfolders that become visible only when a commit marker is written.

    An interrupted write leaves an uncommitted folder that readers ignore. Nothing is overwritten
    or renamed, so readers see a consistent snapshot, even on object stores. Concurrent writers
    are not supported.
    """

    def __init__(self, root: Folder):
        self.root = root
        self._published: list[str] = []

    def newest_first(self) -> Iterator[Version]:
        for name in reversed(self.root.names()):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and self.root.has(f"{name}/{_COMMIT_MARKER}"):
                yield Version(int(match[1]), self.root.child(name))

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def has_reached(self, version_no: int) -> bool:
        latest = self.latest()
        return latest is not None and latest.number >= version_no

    @contextmanager
    def publishing(self, version_no: int | None = None) -> Iterator[Folder]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        if version_no is None:
            latest = self.latest()
            version_no = latest.number + 1 if latest else 1
        version_folder = self.root.child(f"v{version_no:010d}-{uuid4().hex[:8]}")
        yield version_folder
        version_folder.touch(_COMMIT_MARKER)
        self._published.append(version_folder.name)

    def expire(self, protected_versions: Collection[str] = ()) -> None:
        """Delete expired versions published by this instance, except ``protected_versions``.

        Versions from earlier runs are never deleted.
        """
        for name in self._published[: -get_retained_version_count(self.root.spark)]:
            if name not in protected_versions:
                self.root.remove_own(name)
                self._published.remove(name)


@contextmanager
def replacing_latest(root: Folder) -> Iterator[Folder]:
    """Yield a staging folder to write to, and promote it to ``latest`` if the block succeeds.

    Use this for files that downstream programs import from a fixed path. The previous ``latest``
    is archived as a numbered sibling folder.
    """
    with root.staging() as name:
        staging_folder = root.child(name)
        yield staging_folder
        staging_folder.touch(_COMMIT_MARKER)
        if root.has(LATEST):
            archive_no = len(root.names("replaced-")) + 1
            root.move(LATEST, f"replaced-{archive_no:010d}-{uuid4().hex[:8]}")
        root.move(name, LATEST)
