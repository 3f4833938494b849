"""Outputs that are replaced as a whole, without touching what readers still use.

Every run writes a new folder below the output folder and then publishes it: an
empty marker, made in one step, names the folder that readers take from then on.
A run that fails publishes nothing.  Earlier snapshots stay until whoever owns
the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ledgerlens.sources.tables import file_system

MARKERS = "_published"


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what ``folder`` holds; none if there is no such folder."""
    fs, path = file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def published(spark: SparkSession, folder: str) -> str | None:
    """Name of the snapshot that readers of ``folder`` see."""
    return max(names_in(spark, f"{folder.rstrip('/')}/{MARKERS}"), default=None)


def new_snapshot(spark: SparkSession, folder: str, number: int | None = None) -> str:
    """Path of a snapshot to write and then publish; ``number`` defaults to the next one.

    The highest number is current; of two runs that took the same number, one wins.
    """
    if number is None:
        last = published(spark, folder)
        number = int(last.split("-")[1]) + 1 if last else 0
    return f"{folder.rstrip('/')}/snapshot-{number:012d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, snapshot: str) -> None:
    """Let readers see a snapshot that has been written."""
    folder, _, name = snapshot.rpartition("/")
    fs, path = file_system(spark, f"{folder}/{MARKERS}/{name}")
    fs.mkdirs(path)


def latest(spark: SparkSession, folder: str) -> str:
    """Path of the current snapshot of ``folder``, or ``folder`` itself if nothing has been published there."""
    name = published(spark, folder)
    return f"{folder.rstrip('/')}/{name}" if name else folder.rstrip("/")
