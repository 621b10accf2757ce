"""Commit protocol for adding and removing files in a zone shared by multiple writers and readers.

A job writes to a staging location that readers skip, then moves its finished files into the zone. It
first records the move in its manifest, ``_manifests/<job>/<number>``, which acts as a write-ahead log.
Later jobs can therefore complete an interrupted move and detect changes without listing the zone.
Files are never deleted: removed files are moved to an archive directory chosen by the caller.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from awardlake.sources import files


@dataclass(frozen=True)
class Change:
    """A manifest entry that lists the files added to and removed from a zone.

    ``added`` maps file names under ``source`` to their names in the zone. ``removed`` files are archived
    under ``retired``. ``same_rows`` means the added files contain exactly the rows of the removed files.
    """

    source: str = ""
    added: Mapping[str, str] = field(default_factory=dict)
    retired: str = ""
    removed: Sequence[str] = ()
    same_rows: bool = False
    note: Mapping = field(default_factory=dict)


class Manifest:
    """The commit log of one ``job`` type's changes to a zone, with versions numbered from 1."""

    def __init__(self, spark: SparkSession, zone: str, job: str):
        self.spark = spark
        self.zone = zone
        self.folder = f"{zone}/_manifests/{job}"

    def read(self, version: int) -> Change:
        return (
            Change(
                **json.loads(files.read_text(self.spark, f"{self.folder}/{version}"))
            )
            if version
            else Change()
        )

    def finish(self) -> int:
        """Complete the latest change if it was interrupted, and return its version."""
        version = files.find_last_numbered_child(self.spark, self.folder)
        if version and not files.exists(self.spark, f"{self.folder}/{version}-done"):
            self._carry_out(version, self.read(version))
        return version

    def commit(self, build_change: Callable[[int], Change]) -> None:
        """Commit the result of ``build_change`` as the next version, retrying if another writer claims it first."""
        while True:
            version = self.finish() + 1
            change = build_change(version)
            if not change.added and not change.removed:
                return
            try:
                files.create_text(
                    self.spark, f"{self.folder}/{version}", json.dumps(asdict(change))
                )
            except FileExistsError:
                continue
            return self._carry_out(version, change)

    def take(
        self,
        source: str = "",
        removed: Sequence[str] = (),
        retired: str = "",
        same_rows: bool = False,
    ) -> None:
        """Commit the data files under ``source`` to the zone, replacing the ``removed`` files."""
        source, retired = (
            path and files.qualify_path(self.spark, path) for path in (source, retired)
        )

        def build_change(_: int) -> Change:
            names = files.list_data_files(self.spark, source) if source else []
            return Change(source, dict(zip(names, names)), retired, removed, same_rows)

        self.commit(build_change)

    def _carry_out(self, version: int, change: Change) -> None:
        moves = [
            (f"{change.source}/{name}", f"{self.zone}/{new_name}")
            for name, new_name in change.added.items()
        ]
        files.move_all(self.spark, moves, must_arrive=True)
        files.move_all(
            self.spark,
            [
                (f"{self.zone}/{name}", f"{change.retired}/{name}")
                for name in change.removed
            ],
        )
        files.make_folders(self.spark, f"{self.folder}/{version}-done")


def new_staging_path(zone: str) -> str:
    """Return a unique staging path that is on the zone's file system but hidden from its readers."""
    return f"{zone}/_staging/{uuid.uuid4().hex}"


def positions(spark: SparkSession, zone: str) -> dict[str, int]:
    """Complete any interrupted changes and return each job's latest manifest version."""
    return {
        job: Manifest(spark, zone, job).finish()
        for job in files.list_child_names(spark, f"{zone}/_manifests")
    }


def changes_between(
    spark: SparkSession, zone: str, before: Mapping[str, int], after: Mapping[str, int]
) -> list[Change]:
    """Return the changes committed between two results of ``positions``."""
    return [
        Manifest(spark, zone, job).read(version)
        for job, last_version in after.items()
        for version in range(before.get(job, 0) + 1, last_version + 1)
    ]
