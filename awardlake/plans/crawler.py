"""Crawlers that discover the schemas and partitions of the raw and processed zones and register them in the catalog."""

import datetime
import json
import logging
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from awardlake.functions.json_text import MAX_SAFE_KEY_LENGTH
from awardlake.functions.quoting import identifier
from awardlake.operators import discovery, typed
from awardlake.operators.records import (
    KNOWN_KEYS,
    column_names,
    filter_valid_records,
    with_fields,
)
from awardlake.operators.summaries import FIELDS, TOTAL
from awardlake.plans import summary_jobs
from awardlake.sources import (
    catalog,
    datasets,
    files,
    manifests,
    scratch,
    settings,
    zones,
)
from awardlake.sources.reruns import Dataset
from awardlake.sources.tables import create_empty_df, read_table
from awardlake.sources.upsert_table import UpsertTable
from awardlake.sources.zones import DATE_COLUMN

log = logging.getLogger(__name__)

_PROFILE_KEYS = [DATE_COLUMN, *FIELDS, "path", "kind"]
_PROFILE_SCHEMA = ", ".join(
    [*(f"{key} STRING" for key in _PROFILE_KEYS), "value_count BIGINT"]
)


class RawCrawler:
    """Keeps the raw zone at ``path`` registered as one JSON table of typed columns, partitioned by date.

    Crawls are incremental: new files are found through the loaders' manifests and parsed only once.
    A profile of each date is stored under ``state_path``, with its JSON paths and its record counts by
    the summary fields. A date is rescanned only after records have been removed from it.

    A partition normally points to its date directory. However, Spark's JSON reader produces rows for
    some invalid lines, and cannot map a key to a different column name. A date with such lines, or
    with a key that must be renamed, therefore points to a conformed copy under ``state_path``. The
    zone itself is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        table: str,
        state_path: str,
        schema_limits: discovery.SchemaLimits = discovery.SchemaLimits(),
    ):
        self.spark = spark
        self.database = database
        self.table = table
        self.typing = schema_limits
        self.path = files.qualify_path(spark, path)
        self.state_path = files.qualify_path(spark, state_path)
        self.name = identifier(database, table)
        self.profile = UpsertTable(
            spark, state_path, StructType.fromDDL(_PROFILE_SCHEMA), _PROFILE_KEYS
        )

    def crawl(self, since: str | None = None) -> list[str]:
        """Bring the table up to date, and return the dates that have changed.

        A write that bypasses the loaders is detected if it adds a date or, on a file system with real
        directories, if it adds, replaces or removes a file in a date that no loader has modified since the
        last crawl. For any other change, pass ``since`` to force a rescan from that date onwards.
        """
        changed_dates = self._update_profile(since)
        self._register()
        return changed_dates

    def revision(self) -> int:
        """Return the revision number, which increases with every crawl that detects a change."""
        return self.profile.note().get("revision", 0)

    def dates(self) -> list[str]:
        """Return the date partitions registered in the catalog."""
        return [date for (date,) in catalog.list_partitions(self.spark, self.name)]

    def counts(self) -> DataFrame:
        """Return record counts by date and ``summaries.FIELDS``."""
        record_counts_df = self.profile.read().filter("path = '' AND kind = 'object'")
        return record_counts_df.select(
            DATE_COLUMN, *FIELDS, F.col("value_count").alias(TOTAL)
        )

    def column_of(self, key: str) -> str | None:
        layout = self._layout(self.revision())
        return layout["names"][key] if key in layout["schema"] else None

    def columns(self) -> DataFrame:
        """Return each key as ``column_name``, with ``data_type``, ``is_partition``, ``filled_rows``, ``registered_name``."""
        path_types_df = self._types()
        key_column = discovery.path_step_to_key(F.col("path"))
        column_mapping = self._layout(self.revision())["names"]
        rename_cases = [
            F.when(key_column == key, name)
            for key, name in column_mapping.items()
            if name != key
        ]
        data_columns_df = path_types_df.filter(discovery.path_depth() == 1).select(
            key_column.alias("column_name"),
            "data_type",
            F.lit(False).alias("is_partition"),
            F.col("filled").alias("filled_rows"),
            F.coalesce(*rename_cases, key_column).alias("registered_name"),
        )
        record_count = F.coalesce(F.sum("filled"), F.lit(0))
        return data_columns_df.union(
            path_types_df.filter("path = ''").agg(
                F.lit(DATE_COLUMN),
                F.lit("string"),
                F.lit(True),
                record_count,
                F.lit(DATE_COLUMN),
            )
        )

    def retire_copies(self, archive_path: str) -> None:
        """Move the conformed copies that the table no longer uses to ``archive_path``."""
        conformed_root = f"{self.state_path}/conformed"
        active_locations = set(self._layout(self.revision())["locations"].values())
        copies = [
            f"{crawl_id}/{date_dir}"
            for crawl_id in files.list_child_names(self.spark, conformed_root)
            for date_dir in files.list_child_names(
                self.spark, f"{conformed_root}/{crawl_id}"
            )
        ]
        unused_copies = [
            name
            for name in copies
            if f"{conformed_root}/{name}" not in active_locations
        ]
        files.move_all(
            self.spark,
            [
                (f"{conformed_root}/{name}", f"{archive_path}/{name}")
                for name in unused_copies
            ],
        )

    def _update_profile(self, since: str | None) -> list[str]:
        zone_args = self.spark, self.path
        checkpoint = {
            "positions": {},
            "stamps": {},
            "revisions": {},
            "revision": 1,
        } | self.profile.note()
        positions = manifests.positions(*zone_args)
        change_times = zones.get_partition_change_times(*zone_args)
        if (
            self.profile.version()
            and since is None
            and (positions, change_times)
            == (checkpoint["positions"], checkpoint["stamps"])
        ):
            return []
        changes = manifests.changes_between(
            *zone_args, checkpoint["positions"], positions
        )
        new_files, stale_dates = _classify_changes(changes)
        manifest_dates = {
            zones.date_of(name)
            for change in changes
            for name in [*change.added.values(), *change.removed]
        }
        stale_dates |= {
            date for date, _ in change_times.items() ^ checkpoint["stamps"].items()
        } - manifest_dates
        if since is not None:
            stale_dates |= {date for date in change_times if date >= since}
        # Scan new dates in full, since their directories may hold files that the loaders did not write.
        stale_dates |= change_times.keys() ^ checkpoint["stamps"].keys()
        new_files = [
            name for name in new_files if zones.date_of(name) not in stale_dates
        ]
        lines_df = zones.read_lines(
            *zone_args,
            [zones.date_folder(date) for date in change_times if date in stale_dates]
            + new_files,
        )
        lines_df = lines_df.fillna(datasets.DEFAULT_PARTITION_NAME, DATE_COLUMN)
        # Defer files that a loader added concurrently to the next crawl.
        if concurrent_changes := manifests.changes_between(
            *zone_args, positions, manifests.positions(*zone_args)
        ):
            lines_df = lines_df.filter(
                ~F.col("file_name").isin(_classify_changes(concurrent_changes)[0])
            )

        profile_df = (
            self.profile.read().filter(~F.col(DATE_COLUMN).isin(list(stale_dates)))
            if self.profile.version()
            else None
        )
        for partial_profile_df in discovery.profile_in_turn(
            lines_df, [DATE_COLUMN], FIELDS
        ):
            counts_df = partial_profile_df.drop("line_count")
            if profile_df is not None:
                counts_df = (
                    counts_df.unionByName(profile_df)
                    .groupBy(*_PROFILE_KEYS)
                    .agg(F.sum("value_count").alias("value_count"))
                )
            profile_df = (draft := self.profile.draft(counts_df)).rows
        changed_dates = sorted(stale_dates.union(map(zones.date_of, new_files)))
        revision = (
            self.profile.version() + 1 if changed_dates else checkpoint["revision"]
        )
        date_revisions = checkpoint["revisions"] | dict.fromkeys(
            changed_dates, revision
        )
        new_checkpoint = {
            "positions": positions,
            "stamps": change_times,
            "revisions": date_revisions,
            "revision": revision,
        }
        self.profile.replace_by(draft, new_checkpoint)
        return changed_dates

    def _types(self) -> DataFrame:
        # The partition column shadows any record key with the same name.
        is_data_path = ~F.concat("path", F.lit("/")).startswith(f"/{DATE_COLUMN}/")
        return discovery.infer_path_types(self.profile.read().filter(is_data_path))

    def _layout(self, revision: int) -> dict:
        """Return a revision's layout: key types in ``schema``, column ``names`` and partition ``locations``."""
        if not revision:
            return {"schema": {}, "names": {}, "locations": {}}
        path = f"{self.state_path}/layouts/{revision}"
        if not files.exists(self.spark, path):
            files.create_text(self.spark, path, json.dumps(self._new_layout()))
        return json.loads(files.read_text(self.spark, path))

    def _new_layout(self) -> dict:
        previous_revision = max(
            map(int, files.list_child_names(self.spark, f"{self.state_path}/layouts")),
            default=0,
        )
        previous_layout = self._layout(previous_revision)
        date_revisions = self.profile.note()["revisions"]
        schema = discovery.build_record_schema(self._types(), self.typing)
        column_mapping = column_names(
            list(schema), [DATE_COLUMN], previous_layout["names"]
        )

        is_renamed = discovery.path_step_to_key(F.col("path")).isin(
            [key for key in schema if column_mapping[key] != key]
        )
        needs_conforming = (
            (F.col("kind") == discovery.UNREADABLE)
            | (F.length("path") > MAX_SAFE_KEY_LENGTH)
            | is_renamed
        )
        conformed_path = f"{self.state_path}/conformed/{uuid.uuid4().hex}"
        locations = {}
        dirs_to_conform = []
        for date, needs_copy in (
            self.profile.read()
            .groupBy(DATE_COLUMN)
            .agg(F.max(needs_conforming))
            .collect()
        ):
            date_dir = zones.date_folder(date)
            if date_revisions[date] <= previous_revision:
                locations[date] = previous_layout["locations"][date]
            elif needs_copy:
                locations[date] = f"{conformed_path}/{date_dir}"
                dirs_to_conform.append(date_dir)
            else:
                locations[date] = f"{self.path}/{date_dir}"
        if dirs_to_conform:
            lines_df = zones.read_lines(self.spark, self.path, dirs_to_conform).drop(
                "file_name"
            )
            for conformed_df in typed.iter_conformed_lines(
                lines_df, schema, column_mapping
            ):
                conformed_df.write.mode("append").partitionBy(DATE_COLUMN).text(
                    conformed_path
                )
        return {"schema": schema, "names": column_mapping, "locations": locations}

    def _register(self) -> None:
        registered_state_path, _, registered_revision = (
            catalog.table_properties(self.spark, self.name)
            .get(catalog.CRAWL_PROPERTY, "")
            .rpartition("#")
        )
        registered_revision = (
            int(registered_revision) if registered_state_path == self.state_path else 0
        )
        revision = self.revision()
        if registered_revision == revision:
            return self.spark.catalog.refreshTable(self.name)
        layout = self._layout(revision)
        previous_locations = self._layout(
            registered_revision if registered_revision < revision else 0
        )["locations"]
        # A table needs at least one non-partition column, even before any record has a key.
        placeholder_schema = StructType().add(KNOWN_KEYS["year"], "string")
        columns = (
            typed.column_types(layout["schema"], layout["names"]) or placeholder_schema
        ).add(DATE_COLUMN, "string")
        partitions = {
            (date,): location for date, location in layout["locations"].items()
        }
        relocated_partitions = [
            (date,)
            for date, location in layout["locations"].items()
            if previous_locations.get(date) != location
        ]
        table_args = self.database, self.table, self.path
        catalog.register_table(
            self.spark,
            *table_args,
            "json",
            columns,
            [DATE_COLUMN],
            typed.READER_OPTIONS,
            partitions,
            relocated_partitions,
        )
        catalog.set_properties(
            self.spark,
            self.name,
            {catalog.CRAWL_PROPERTY: f"{self.state_path}#{revision}"},
        )
        log.info(
            "Registered %s with %d columns and %d dates",
            self.name,
            len(columns),
            len(partitions),
        )


def _classify_changes(
    changes: Sequence[manifests.Change],
) -> tuple[list[str], set[str]]:
    """Return the files with new lines and the dates that need a full rescan."""
    new_files = {
        name
        for change in changes
        if not change.same_rows
        for name in change.added.values()
        if zones.date_of(name)
    }
    removed_files = [
        name
        for change in changes
        for name in change.removed
        if not change.same_rows or name in new_files
    ]
    return sorted(new_files), set(map(zones.date_of, removed_files))


def read_known_fields(
    spark: SparkSession,
    database: str,
    table: str,
    columns: Sequence[str] = tuple(KNOWN_KEYS),
) -> DataFrame:
    """Read the date and the given known fields from a crawled table, as strings in their original form.

    Numeric columns lose their source formatting, so such fields are read from the table's raw lines.
    """
    table_df = spark.table(qualified_name := identifier(database, table))
    if all((KNOWN_KEYS[column], "string") in table_df.dtypes for column in columns):
        return table_df.select(
            DATE_COLUMN,
            *[F.col(KNOWN_KEYS[column]).alias(column) for column in columns],
        )
    lines_df = zones.read_lines(
        spark, catalog.get_crawled_zone_path(spark, qualified_name)
    ).drop("file_name")
    return with_fields(filter_valid_records(lines_df, "line"), "line", columns).select(
        DATE_COLUMN, *columns
    )


def schema_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each key of the later crawl as ``added``, ``retyped`` or ``unchanged``."""

    def select_types(columns: DataFrame, type_alias: str) -> DataFrame:
        return columns.filter("NOT is_partition").select(
            "column_name", F.col("data_type").alias(type_alias)
        )

    change_type = (
        F.when(F.isnull("type_before"), "added")
        .when(F.col("type_before") != F.col("type_after"), "retyped")
        .otherwise("unchanged")
    )
    joined_df = select_types(after_df, "type_after").join(
        select_types(before_df, "type_before"), "column_name", "left"
    )
    return joined_df.select(
        "column_name", "type_before", "type_after", change_type.alias("change")
    )


def crawl_processed_zone(
    spark: SparkSession, root: str, database: str
) -> dict[str, list[str]]:
    """Register each Parquet dataset under ``root`` as a table named after its directory.

    Returns each table's partition columns. They are typed as strings to keep ``+1920`` distinct
    from ``1920``. Tables that are already registered have partitions added and dropped in place.
    """
    partition_columns_by_table = {}
    for table in files.list_child_names(spark, root):
        path, qualified_name = f"{root}/{table}", identifier(database, table)
        partition_by = datasets.partition_columns(spark, path)
        if partition_by or any(
            child.endswith(".parquet") for child in files.list_child_names(spark, path)
        ):
            with settings.local_listing_conf(spark, path):
                stored_df = spark.read.options(
                    mergeSchema=True, recursiveFileLookup=True
                ).parquet(path)
            schema = StructType(
                [
                    *stored_df.schema,
                    *[StructField(key, StringType()) for key in partition_by],
                ]
            )
        elif spark.catalog.tableExists(qualified_name):
            # A rerun left no rows to infer the schema from, so reuse the registered one.
            schema = spark.table(qualified_name).schema
            partition_by = [
                column.name
                for column in spark.catalog.listColumns(qualified_name)
                if column.isPartition
            ]
        else:
            log.warning("%s holds no data and is not registered", path)
            continue
        Dataset(spark, path).register(database, table, schema, partition_by)
        partition_columns_by_table[table] = partition_by
    return partition_columns_by_table


def count_recent_landings(
    spark: SparkSession, database: str, table: str, days: int = 7
) -> DataFrame:
    """Count records by date and category over the last ``days`` of a crawled table.

    The latest date comes from the catalog, so the filter uses a literal bound and allows partition pruning.
    """
    (latest_date,) = max(
        catalog.list_partitions(spark, identifier(database, table)), default=[""]
    )
    start_date = (
        datetime.date.fromisoformat(latest_date) - datetime.timedelta(days - 1)
        if latest_date
        else ""
    )
    recent_df = read_known_fields(spark, database, table, ["category"]).filter(
        F.col(DATE_COLUMN) >= str(start_date)
    )
    return recent_df.groupBy(DATE_COLUMN, "category").agg(F.count("*").alias(TOTAL))


def create_scratch_crawler(spark: SparkSession) -> RawCrawler:
    """Create a crawler for a new, empty zone in the scratch directory."""
    root = scratch.new_scratch_path(spark, "lake")
    return RawCrawler(
        spark,
        f"{root}/raw",
        catalog.create_scratch_database(spark),
        "laureates",
        f"{root}/crawler",
    )


def catalog_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``raw_lines`` as date-partitioned files, crawl them and return the registered columns."""
    crawler = create_scratch_crawler(spark)
    zones.append_lines(read_table(spark, data_dir, "raw_lines"), crawler.path)
    crawler.crawl()
    return crawler.columns()


def recrawl_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema changes caused by loading the last seven dates of ``raw_lines``."""
    lines_df = read_table(spark, data_dir, "raw_lines")
    crawler = create_scratch_crawler(spark)
    latest_dates_df = (
        lines_df.select(DATE_COLUMN).distinct().orderBy(F.desc(DATE_COLUMN)).limit(7)
    )
    cutoff_date = latest_dates_df.agg(F.min(DATE_COLUMN)).first()[0] or ""

    zones.append_lines(lines_df.filter(F.col(DATE_COLUMN) < cutoff_date), crawler.path)
    crawler.crawl()
    before_df = crawler.columns()
    zones.append_lines(lines_df.filter(F.col(DATE_COLUMN) >= cutoff_date), crawler.path)
    crawler.crawl()
    return schema_changes(before_df, crawler.columns())


def recent_landings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the last week of ``raw_lines`` by date and category, querying through the catalog."""
    crawler = create_scratch_crawler(spark)
    zones.append_lines(read_table(spark, data_dir, "raw_lines"), crawler.path)
    crawler.crawl()
    return count_recent_landings(spark, crawler.database, crawler.table)


def catalog_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and record totals per partition of the three summaries, read through the catalog."""
    root = scratch.new_scratch_path(spark, "processed")
    database = catalog.create_scratch_database(spark)
    base_counts_df = summary_jobs.materialize_base_counts(
        read_table(spark, data_dir, "laureates")
    )
    summary_jobs.write_summaries(base_counts_df, root)

    schema = f"table_name STRING, partition_column STRING, partition_value STRING, {TOTAL} BIGINT"
    summary_dfs = [create_empty_df(spark, StructType.fromDDL(schema))]
    for table, (partition_column,) in crawl_processed_zone(
        spark, root, database
    ).items():
        stored_df = datasets.restore_partition_values(
            spark.table(identifier(database, table)), partition_column
        )
        summary_dfs.append(
            stored_df.select(
                F.lit(table),
                F.lit(partition_column),
                F.nullif(partition_column, F.lit("")),
                TOTAL,
            )
        )
    return (
        reduce(DataFrame.union, summary_dfs)
        .groupBy("table_name", "partition_column", "partition_value")
        .agg(F.count("*").alias("row_count"), F.sum(TOTAL).alias(TOTAL))
    )
