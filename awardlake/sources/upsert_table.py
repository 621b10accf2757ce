"""A merge-on-read Parquet table with upserts by key, for deployments without a table format.

Each update writes only its own rows to a new directory, followed by a small commit file listing the
directories that now make up the table. If the writer fails before committing, the table is unchanged.
The commit also stores the writer's progress metadata (``note``), so data and progress are committed
atomically. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.sources import files
from awardlake.sources.tables import create_empty_df

# Reads merge all data directories, so an upsert that would exceed this limit compacts them into one.
MAX_FOLDERS = 16


class StagedVersion(NamedTuple):
    """Staged ``rows`` that are not visible in the table until they are committed as ``version``."""

    folder: str
    version: int
    rows: DataFrame


class UpsertTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._version = None

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        # A live table commits on every batch, so list its large commit log only once.
        if self._version is None:
            self._version = max(
                map(int, files.list_child_names(self.spark, f"{self.path}/commits")),
                default=0,
            )
        while files.exists(self.spark, self._commit_path(self._version + 1)):
            self._version += 1
        return self._version

    def note(self) -> dict:
        """Return the writer's metadata from the latest commit."""
        return self._commit(self.version())["note"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot as of ``version``."""
        commit = self._commit(self.version() if version is None else version)
        return self._newest([self._folder(name) for name in commit["folders"]])

    def upsert(self, rows: DataFrame, note: dict) -> None:
        """Insert ``rows``, replacing existing rows with the same keys. Keys must be unique in ``rows``."""
        version = self.version()
        folders = self._commit(version)["folders"]
        if len(folders) >= MAX_FOLDERS:
            rows = self._newest([*map(self._folder, folders), rows])
            folders = []
        self._enter(self._draft(rows, version + 1), folders, note)

    def replace(self, rows: DataFrame, note: dict) -> None:
        """Overwrite the table with ``rows``."""
        self.replace_by(self.draft(rows), note)

    def draft(self, rows: DataFrame) -> StagedVersion:
        """Stage ``rows`` for the next commit without changing the table."""
        return self._draft(rows, self.version() + 1)

    def replace_by(self, staged: StagedVersion, note: dict) -> None:
        """Overwrite the table with a staged version."""
        self._enter(staged, [], note)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}"

    def _commit(self, version: int) -> dict:
        if version == 0:
            return {"folders": [], "note": {}}
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _folder(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/{name}")

    def _draft(self, rows: DataFrame, version: int) -> StagedVersion:
        folder = f"{version:012d}-{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.parquet(f"{self.path}/data/{folder}")
        return StagedVersion(folder, version, self._folder(folder))

    def _enter(self, staged: StagedVersion, kept: list[str], note: dict) -> None:
        commit = json.dumps({"folders": [*kept, staged.folder], "note": note})
        files.create_text(self.spark, self._commit_path(staged.version), commit)

    def _newest(self, dfs: list[DataFrame]) -> DataFrame:
        """Return the latest row for each key, given ``dfs`` ordered from oldest to newest."""
        if not dfs:
            return create_empty_df(self.spark, self.schema)
        if len(dfs) == 1:
            return dfs[0]
        values = F.struct(
            *[name for name in self.schema.names if name not in self.keys]
        )
        unioned_df = reduce(
            DataFrame.unionByName,
            [df.withColumn("layer", F.lit(index)) for index, df in enumerate(dfs)],
        )
        latest_df = unioned_df.groupBy(*self.keys).agg(
            F.max_by(values, "layer").alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*").select(*self.schema.names)
