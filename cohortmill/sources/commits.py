"""Versioned commit log that makes writes to multiple folders visible atomically."""

import json
from bisect import bisect_left
from typing import Any

from cohortmill.sources import storage
from cohortmill.sources.zone import Zone


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. This run's writes are not visible, so it is safe to retry."""


def get_latest_commit(zone: Zone) -> tuple[int, dict[str, Any]]:
    """Return the zone's latest version and commit record, or ``(0, {})`` if it has no commits.

    Versions are contiguous, so this uses binary search instead of listing every commit.
    """

    def is_missing(version: int) -> bool:
        return not storage.exists(zone.spark, _commit_record_path(zone, version))

    upper = 1
    while not is_missing(upper):
        upper *= 2
    if not (
        version := bisect_left(range(1, upper), True, lo=upper // 2, key=is_missing)
    ):
        return 0, {}
    return version, json.loads(
        storage.read_text(zone.spark, _commit_record_path(zone, version))
    )


def commit(zone: Zone, base_version: int, record: dict[str, Any]) -> None:
    """Commit ``record`` as version ``base_version + 1``, failing if that version already exists."""
    path = _commit_record_path(zone, base_version + 1)
    try:
        storage.create_text_atomically(zone.spark, path, json.dumps(record, indent=2))
    except FileExistsError as error:
        raise ConcurrentCommitError(
            f"{zone.root} changed after version {base_version}."
        ) from error


def _commit_record_path(zone: Zone, version: int) -> str:
    return f"{zone.path('commits')}/{version:012d}.json"
