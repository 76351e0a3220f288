"""Atomic, versioned outputs: each write goes to a new directory and is committed by a completion marker.

Readers never see partial output, a failed write leaves the previous version in place, and nothing is
renamed or overwritten, so this is safe on object stores. A root supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from walletscore.sources import filesystem

COMPLETE_MARKER = "_COMPLETE"


class NothingPublishedError(FileNotFoundError):
    """Raised when an output is requested before any run has published it."""


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned output, stored in directories named ``<sequence>_<label>_<attempt>`` under ``root``."""

    spark: SparkSession
    root: str

    def names(self) -> list[str]:
        """Return the directory names of the committed versions, oldest first."""
        return filesystem.list_folders_containing(
            self.spark, self.root, COMPLETE_MARKER
        )

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.names()
        if not versions:
            raise NothingPublishedError(
                f"Nothing complete has been published at {self.root}"
            )
        return f"{self.root}/{versions[-1]}"

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[str]:
        """Yield a new output directory and commit it as the latest version if the block succeeds."""
        versions = self.names()
        sequence = int(versions[-1].partition("_")[0]) + 1 if versions else 1
        version_dir = f"{self.root}/{sequence:09d}_{label}_{uuid4().hex}"
        try:
            yield version_dir
        except Exception:
            filesystem.remove_owned_folder(self.spark, version_dir)
            raise
        filesystem.write_text(self.spark, f"{version_dir}/{COMPLETE_MARKER}", "")
