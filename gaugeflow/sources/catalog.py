"""Create, list and drop namespaces, tables and partitions through Spark's catalog."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from gaugeflow.folders import Folder

logger = logging.getLogger(__name__)

_DROPPED_MARKER = "_dropped"


def get_namespace(table: str) -> str:
    """Return the namespace part of a ``namespace.table`` name."""
    namespace, _, _ = table.rpartition(".")
    if not namespace:
        raise ValueError(f"expected namespace.table, got {table!r}")
    return namespace


def quote_identifier(name: str) -> str:
    """Quote each part of a dotted identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create ``namespace`` if it does not exist."""
    location_clause = (
        f"LOCATION {_quote_literal(Folder(spark, location).absolute_uri())}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} {location_clause}"
    )


def create_file_table(
    spark: SparkSession,
    table: str,
    schema: str,
    partition_by: Sequence[str],
    provider: str = "parquet",
    warehouse: str | None = None,
) -> bool:
    """Create a partitioned table, and its namespace at ``warehouse``, if they do not exist.

    If ``find_orphaned_folder`` finds a folder for the table, it is registered as an external table.
    Return whether one was found.
    """
    orphaned_folder = find_orphaned_folder(spark, table, warehouse)
    default_folder = _default_table_folder(spark, table)
    location = (
        orphaned_folder.uri
        if orphaned_folder
        else default_folder.exists() and f"{default_folder.uri}-{uuid.uuid4().hex}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(table)} ({schema}) USING {provider} "
        "OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY ({', '.join(partition_by)}) "
        + (f"LOCATION {_quote_literal(location)}" if location else "")
    )
    if orphaned_folder:
        spark.catalog.recoverPartitions(table)
    return bool(orphaned_folder)


def find_orphaned_folder(
    spark: SparkSession, table: str, warehouse: str | None = None
) -> Folder | None:
    """Find the data folder of a table missing from the catalog, ignoring dropped tables.

    Spark's default in-memory catalog loses its table metadata when the process exits.
    """
    create_namespace(spark, get_namespace(table), warehouse)
    namespace_uri, _, name = _default_table_folder(spark, table).uri.rpartition("/")
    folders = Folder(spark, namespace_uri).children(f"{{{name},{name}-*}}")
    return next(
        (folder for folder in folders if not (folder / _DROPPED_MARKER).exists()), None
    )


def register_external_table(
    spark: SparkSession,
    table: str,
    folder: Folder,
    provider: str,
    schema_source: Folder | None = None,
) -> None:
    """Register ``folder`` as an external table.

    The schema and partitioning are inferred from ``schema_source`` if given, else from ``folder``.
    """
    spark.catalog.createTable(table, (schema_source or folder).uri, provider)
    spark.sql(
        f"ALTER TABLE {quote_identifier(table)} SET LOCATION {_quote_literal(folder.uri)}"
    )
    if get_partition_columns(spark, table):
        spark.catalog.recoverPartitions(table)


def get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the names of the table's partition columns."""
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


def get_table_folder(spark: SparkSession, table: str) -> Folder:
    """Return the table's storage location."""
    return Folder(
        spark, _describe(spark, f"TABLE EXTENDED {quote_identifier(table)}")["Location"]
    )


def list_namespaces(spark: SparkSession) -> list[str]:
    """Return the namespaces in the current catalog."""
    return [row.namespace for row in spark.sql("SHOW NAMESPACES").collect()]


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the qualified names of the tables in ``namespace``."""
    tables = spark.sql(f"SHOW TABLES IN {quote_identifier(namespace)}").collect()
    return [f"{namespace}.{row.tableName}" for row in tables if not row.isTemporary]


def drop_partitions(
    spark: SparkSession, table: str, partitions: Sequence[Mapping[str, str | None]]
) -> None:
    """Truncate and drop ``partitions``, each a mapping of partition column to value.

    Dropping alone would leave an external table's files behind, and their rows would reappear.
    """
    quoted_table = quote_identifier(table)
    for partition in partitions:
        spec = (
            "PARTITION ("
            + ", ".join(f"{k} = {_quote_literal(v)}" for k, v in partition.items())
            + ")"
        )
        nulls = ", ".join("NULL" for _ in spark.table(table).drop(*partition).columns)
        spark.sql(f"INSERT OVERWRITE {quoted_table} {spec} SELECT {nulls} WHERE false")
        spark.sql(f"ALTER TABLE {quoted_table} DROP IF EXISTS {spec}")


def drop_table(spark: SparkSession, table: str) -> None:
    """Permanently drop ``table`` if it exists, so a new table with the same name starts empty.

    The catalog purges managed tables. An external table's folder may contain unrelated files, so
    instead of deleting it, mark it as dropped and log a warning.
    """
    folder = (
        get_table_folder(spark, table) if spark.catalog.tableExists(table) else None
    )
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(table)} PURGE")
    if folder and folder.exists():
        folder.mark(_DROPPED_MARKER)
        logger.warning(
            "%s is dropped, but the catalog left its files in %s", table, folder.uri
        )


def _default_table_folder(spark: SparkSession, table: str) -> Folder:
    namespace_uri = _describe(
        spark, f"NAMESPACE {quote_identifier(get_namespace(table))}"
    )["Location"]
    return Folder(spark, namespace_uri) / table.rpartition(".")[2].lower()


def _describe(spark: SparkSession, target: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE {target}").collect()}


def _quote_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
