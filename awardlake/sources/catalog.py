"""Register directories as external tables so that jobs can read them by name.

Catalog entries are updated in place, so a table stays readable during an update and after a crash.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from awardlake.functions.quoting import identifier, literal
from awardlake.sources import files, scratch, settings, zones
from awardlake.sources.datasets import DEFAULT_PARTITION_NAME
from awardlake.sources.tables import create_file_stream_reader

# Table properties: the directory a table was registered with, and the crawl that a raw table reflects.
FOLDER_PROPERTY = "awardlake.folder"
CRAWL_PROPERTY = "awardlake.crawl"

_PARTITIONS_PER_STATEMENT = 1_000

# One value per partition column.
Partition = tuple[str, ...]


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    location_clause = (
        f" LOCATION {literal(files.qualify_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}{location_clause}")


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database that isolates one run from existing tables, and return its name."""
    database = f"awardlake_{uuid.uuid4().hex}"
    create_database(spark, database, scratch.new_scratch_path(spark, "database"))
    return database


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    if not spark.catalog.tableExists(table_name):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").collect()[0][0]
    )


def table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return the table's properties, or an empty dict if the table does not exist."""
    return _describe_table(spark, table_name).get("table_properties", {})


def get_crawled_zone_path(spark: SparkSession, table_name: str) -> str | None:
    """Return the raw zone path of a crawled table, or None for any other table."""
    properties = table_properties(spark, table_name)
    return properties[FOLDER_PROPERTY] if CRAWL_PROPERTY in properties else None


def set_properties(
    spark: SparkSession, table_name: str, properties: Mapping[str, str]
) -> None:
    spark.sql(
        f"ALTER TABLE {table_name} SET TBLPROPERTIES {_format_key_values(properties)}"
    )


def _format_key_values(values: Mapping[str, str]) -> str:
    return (
        "("
        + ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in values.items()
        )
        + ")"
    )


def _parse_partition_path(path: str) -> Partition:
    return tuple(unquote(segment.partition("=")[2]) for segment in path.split("/"))


def _discover_partitions(
    spark: SparkSession, location: str, depth: int
) -> dict[Partition, str]:
    paths = [""]
    for _ in range(depth):
        paths = [
            f"{parent}/{name}"
            for parent in paths
            for name in files.list_child_names(spark, location + parent)
            if "=" in name
        ]
    return {_parse_partition_path(path[1:]): location + path for path in paths}


def list_partitions(spark: SparkSession, table_name: str) -> list[Partition]:
    return sorted(
        _parse_partition_path(row[0])
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    )


def _partition_spec(columns: Sequence[str], partition: Partition) -> str:
    values = (
        "NULL" if value == DEFAULT_PARTITION_NAME else literal(value)
        for value in partition
    )
    return f"PARTITION ({', '.join(f'{identifier(column)} = {value}' for column, value in zip(columns, values))})"


def _alter_partitions(
    spark: SparkSession,
    table_name: str,
    action: str,
    clauses: list[str],
    separator: str,
) -> None:
    for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {table_name} {action} {separator.join(clauses[start:][:_PARTITIONS_PER_STATEMENT])}"
        )


def drop_partitions(
    spark: SparkSession,
    table_name: str,
    columns: Sequence[str],
    partitions: Collection[Partition],
) -> None:
    """Drop partitions from an external table without deleting their files."""
    _alter_partitions(
        spark,
        table_name,
        "DROP IF EXISTS",
        [_partition_spec(columns, partition) for partition in partitions],
        ", ",
    )


def _sync_partitions(
    spark: SparkSession,
    table_name: str,
    columns: Sequence[str],
    desired: Mapping[Partition, str],
    relocated: Collection,
) -> None:
    existing = set(list_partitions(spark, table_name))
    add_clauses = [
        f"{_partition_spec(columns, key)} LOCATION {literal(path)}"
        for key, path in desired.items()
        if key not in existing
    ]
    _alter_partitions(spark, table_name, "ADD IF NOT EXISTS", add_clauses, " ")
    for partition in existing.intersection(relocated):
        spark.sql(
            f"ALTER TABLE {table_name} {_partition_spec(columns, partition)} SET LOCATION {literal(desired[partition])}"
        )
    drop_partitions(spark, table_name, columns, existing - desired.keys())


def _set_columns(spark: SparkSession, metadata: dict, columns: StructType) -> None:
    """Replace the data schema via the external catalog. Spark SQL can add columns to file tables but not retype them."""
    session = spark._jsparkSession
    session.sharedState().externalCatalog().alterTableDataSchema(
        metadata["schema_name"],
        metadata["table_name"],
        session.parseDataType(columns.json()),
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    file_format: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] = {},
    partitions: Mapping[Partition, str] | None = None,
    relocated: Collection[Partition] = (),
) -> str:
    """Create or update the external table at ``path`` and return its qualified name.

    The table's partitions are synced to ``partitions``, which maps each to its absolute location, or by
    default to the directories under ``path``. ``relocated`` lists the partitions whose location changed.
    The table is only recreated when its format or partition columns change.
    """
    table_name = identifier(database, table)
    location = files.qualify_path(spark, path)
    data_schema = StructType(
        [column for column in schema.toNullable() if column.name not in partition_by]
    )
    create_database(spark, database)
    if (metadata := _describe_table(spark, table_name)) and metadata[
        "type"
    ] != "EXTERNAL":
        raise ValueError(
            f"{table_name} exists and is not an external table, so it is left as it is"
        )
    if (metadata.get("provider"), metadata.get("partition_columns", [])) != (
        file_format,
        list(partition_by),
    ):
        # "${" triggers variable substitution in Spark SQL. The schema update below restores these column names.
        columns_ddl = schema.toNullable().toDDL().replace("${", "$_{")
        definition = f"({columns_ddl}) USING {file_format}" + (
            f" OPTIONS {_format_key_values(options)}" if options else ""
        )
        definition += (
            f" PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            if partition_by
            else ""
        )
        if metadata:
            spark.sql(f"DROP TABLE {table_name}")
        properties_sql = _format_key_values({FOLDER_PROPERTY: location})
        spark.sql(
            f"CREATE TABLE {table_name} {definition} LOCATION {literal(location)} TBLPROPERTIES {properties_sql}"
        )
        metadata = _describe_table(spark, table_name)

    current_schema = StructType(
        [
            column
            for column in spark.table(table_name).schema
            if column.name not in partition_by
        ]
    )
    if current_schema.simpleString() != data_schema.simpleString():
        _set_columns(spark, metadata, data_schema)
    location_changed = (
        metadata.get("table_properties", {}).get(FOLDER_PROPERTY) != location
    )
    if partition_by:
        desired = (
            _discover_partitions(spark, location, len(partition_by))
            if partitions is None
            else partitions
        )
        _sync_partitions(
            spark,
            table_name,
            partition_by,
            desired,
            desired if location_changed else relocated,
        )
    if location_changed or _is_pinned(metadata):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {literal(location)}")
        set_properties(spark, table_name, {FOLDER_PROPERTY: location})
    spark.catalog.refreshTable(table_name)
    return table_name


def _is_pinned(metadata: dict) -> bool:
    return unquote(metadata["location"]) != unquote(
        metadata["table_properties"][FOLDER_PROPERTY]
    )


def pin_table_snapshot(
    spark: SparkSession, table_name: str, snapshot_path: str
) -> None:
    """Point a Parquet table at a snapshot of its current rows so that its directory can be swapped.

    A streaming query writes the snapshot. Spark reads streaming output through its metadata log and ignores
    the catalog's partitions, so the whole table switches atomically. ``unpin_table`` reverses this.
    """
    if _is_pinned(metadata := _describe_table(spark, table_name)):
        return
    with settings.local_listing_conf(
        spark, table_path := metadata["table_properties"][FOLDER_PROPERTY]
    ):
        stream_df = (
            create_file_stream_reader(spark)
            .schema(spark.table(table_name).schema)
            .parquet(table_path)
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{snapshot_path}/checkpoint"
        )
        writer.trigger(availableNow=True).start(
            f"{snapshot_path}/rows", "parquet"
        ).awaitTermination()
    spark.sql(
        f"ALTER TABLE {table_name} SET LOCATION {literal(files.qualify_path(spark, f'{snapshot_path}/rows'))}"
    )


def unpin_table(spark: SparkSession, table_name: str) -> None:
    """Point a table back at its registered directory and sync its partitions with that directory."""
    metadata = _describe_table(spark, table_name)
    schema = spark.table(table_name).schema
    table_args = (
        metadata["schema_name"],
        metadata["table_name"],
        metadata["table_properties"][FOLDER_PROPERTY],
    )
    register_table(
        spark,
        *table_args,
        metadata["provider"],
        schema,
        metadata.get("partition_columns", []),
    )


def partition_values(spark: SparkSession, table_name: str) -> DataFrame:
    """Return the ``partition_value`` of each catalog partition of a table partitioned by one column."""
    value = zones.percent_decode(F.expr("substr(partition, instr(partition, '=') + 1)"))
    return spark.sql(f"SHOW PARTITIONS {table_name}").select(
        F.nullif(value, F.lit(DEFAULT_PARTITION_NAME)).alias("partition_value")
    )
