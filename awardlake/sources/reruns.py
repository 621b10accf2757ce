"""Datasets that are rewritten at a fixed path on every run, so readers see only the latest version.

Each run stages its output in ``_history/<dataset>/<run>`` next to the dataset, then swaps it with the
current data. A failed run leaves the previous rows in place, and a successful run archives them in the
history. Registered tables serve the previous rows until all new rows are available.
Concurrent runs are not supported.
"""

import json
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from awardlake.functions.quoting import identifier
from awardlake.sources import catalog, datasets, files

OVERWRITE, APPEND = "overwrite", "append"


class Dataset:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        parent, _, name = self.path.rpartition("/")
        self.history = f"{parent}/_history/{name}"

    def begin_run(self) -> str:
        """Start a run, marking the dataset as incomplete, and return the run's directory."""
        last_run = files.find_last_numbered_child(self.spark, self.history)
        self._put_back(f"{self.history}/{last_run}")
        files.make_folders(self.spark, run_dir := f"{self.history}/{last_run + 1}")
        return run_dir

    def is_complete(self) -> bool:
        """Return whether the most recently started run has finished."""
        return files.exists(
            self.spark,
            f"{self.history}/{files.find_last_numbered_child(self.spark, self.history)}/done",
        )

    def write(
        self,
        aggregates: DataFrame,
        keys: Sequence[str],
        mode: str = OVERWRITE,
        run_dir: str | None = None,
    ) -> int:
        """Overwrite or append to the dataset with ``aggregates``, and return the number of rows written."""
        if mode not in (OVERWRITE, APPEND):
            raise ValueError(f"The save mode is {OVERWRITE} or {APPEND}, not {mode}")
        if any(
            not name.startswith(f"{keys[0]}=")
            for name in files.list_child_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds more than partitions of {keys[0]}, so it is left as it is"
            )
        run_dir = run_dir or self.begin_run()
        row_count = datasets.write_aggregates(aggregates, f"{run_dir}/next", keys)
        if mode == APPEND and files.exists(self.spark, self.path):
            self._exchange(
                run_dir,
                [
                    f"/{name}"
                    for name in files.list_data_files(self.spark, f"{run_dir}/next")
                ],
            )
        else:
            self._exchange(run_dir, [""])
        return row_count

    def replace_partitions(self, aggregates: DataFrame, keys: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``aggregates``."""
        run_dir = self.begin_run()
        datasets.write_aggregates(aggregates, f"{run_dir}/next", keys)
        self._exchange(
            run_dir,
            [
                f"/{name}"
                for name in files.list_child_names(self.spark, f"{run_dir}/next")
            ],
        )

    def register(
        self, database: str, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> str:
        """Register the dataset as a table that later runs keep up to date, and return its name.

        If partition values may have been encoded, the view ``<table>_restored`` exposes the originals.
        """
        name = catalog.register_table(
            self.spark, database, table, self.path, "parquet", schema, partition_by
        )
        if files.exists(self.spark, self.history):
            files.make_folders(
                self.spark, f"{self.history}/tables/{quote(name, safe='')}"
            )
        if partition_by and (
            view_sql := datasets.restore_partition_values_sql(
                name, schema.names, partition_by[0]
            )
        ):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {identifier(database, f'{table}_restored')} AS {view_sql}"
            )
        return name

    def _tables(self) -> list[str]:
        names = map(
            unquote, files.list_child_names(self.spark, f"{self.history}/tables")
        )
        return [
            name
            for name in names
            if catalog.table_properties(self.spark, name).get(catalog.FOLDER_PROPERTY)
            == self.path
        ]

    def _exchange(self, run_dir: str, subpaths: list[str]) -> None:
        """Swap the run's staged ``subpaths`` into the dataset. An empty subpath means the whole dataset."""
        tables = self._tables()
        if files.exists(self.spark, self.path):
            for index, name in enumerate(tables):
                catalog.pin_table_snapshot(
                    self.spark, name, f"{run_dir}/pinned/{index}"
                )
            files.create_text(self.spark, f"{run_dir}/parts", json.dumps(subpaths))
        try:
            files.move_all(
                self.spark,
                [
                    (self.path + subpath, f"{run_dir}/previous{subpath}")
                    for subpath in subpaths
                ],
            )
            files.move_all(
                self.spark,
                [
                    (f"{run_dir}/next{subpath}", self.path + subpath)
                    for subpath in subpaths
                ],
                must_arrive=True,
            )
        except BaseException:
            self._put_back(run_dir)
            raise
        for name in tables:
            catalog.unpin_table(self.spark, name)
        files.make_folders(self.spark, f"{run_dir}/done")

    def _put_back(self, run_dir: str) -> None:
        """Restore the paths that an interrupted run archived but did not replace."""
        if files.exists(self.spark, f"{run_dir}/parts") and not files.exists(
            self.spark, f"{run_dir}/done"
        ):
            subpaths = json.loads(files.read_text(self.spark, f"{run_dir}/parts"))
            missing = [
                subpath
                for subpath in subpaths
                if not files.exists(self.spark, self.path + subpath)
            ]
            files.move_all(
                self.spark,
                [
                    (f"{run_dir}/previous{subpath}", self.path + subpath)
                    for subpath in missing
                ],
            )
