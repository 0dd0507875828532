"""Reading source tables, publishing views and writing result tables.

Result tables are always written to a fresh location and then read back, so a
job never overwrites its own input. The shared folder for written tables is
taken from the session: the cluster's ``spark.checkpoint.dir`` when set, else the
SQL warehouse directory. Only locations that this process chose for itself are
ever removed: the copy that a newer snapshot replaces, and a job's own
intermediate tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str) -> str:
    """Where a file stream finds table ``name``.

    File streams read folders, or whatever a pattern matches; as a pattern the path
    serves both a table in one file and a table in a folder of part files."""
    path = table_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a source folder; filters and projections push down."""
    return spark.read.parquet(table_path(source_dir, name))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext handle (Spark Connect) only carry the setting.
        return None


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the checkpoint folder, else the SQL warehouse."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


# Locations that this process chose, and the current one of each snapshot.
_own_locations: set[str] = set()
_snapshots: dict[str, str] = {}


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never used location for one run of a job that writes ``name``."""
    location = f"{shared_root(spark)}/panelwash/{name}/run-{uuid.uuid4().hex}"
    _own_locations.add(location)
    return location


def own_locations() -> set[str]:
    """The locations that this process has chosen and not removed."""
    return set(_own_locations)


def remove_own_table(spark: SparkSession, location: str) -> None:
    """Delete a table that this process wrote to a location from ``fresh_location``."""
    if location not in _own_locations:
        raise ValueError(f"{location} was not chosen by this process")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _own_locations.discard(location)


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``location`` (which must be new) and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return df.sparkSession.read.parquet(location)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view; the view is re-evaluated on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def snapshot_table(df: DataFrame, name: str, schema: T.StructType | None = None,
                   location: str | None = None) -> DataFrame:
    """Materialise ``df`` once as a durable table and register it under ``name``.

    Columns are cast by position to ``schema`` when one is given, as an
    ``INSERT INTO ... SELECT`` would. The data is written to a new shared
    location, so it survives executor loss and later readers do not recompute
    the query. Only when it is complete does ``name`` move to it; the copy that an
    earlier call made is then removed, so there is one copy, and a failed run
    leaves the earlier one in place. A copy at a given ``location`` is the caller's
    and stays.
    """
    spark = df.sparkSession
    if schema is not None:
        df = df.select([
            df[df.columns[i]].cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema.fields)
        ])
    target = location or fresh_location(spark, name)
    write_table(df, target).createOrReplaceTempView(name)
    replaced = _snapshots.pop(name, None)
    if location is None:
        _snapshots[name] = target
    if replaced:
        remove_own_table(spark, replaced)
    return spark.table(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 database: str | None = None) -> DataFrame:
    """Declare an empty Parquet table of nullable typed columns in the catalog.

    The database is created when missing, in the shared folder; an existing table
    is left as it is.
    """
    if database:
        if not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{fresh_location(spark, database)}'")
        name = f"`{database}`.`{name}`"
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, source="parquet", schema=nullable)
    return spark.table(name)


def insert_select(df: DataFrame, table: str) -> None:
    """Append ``df`` to catalog table ``table`` by position, cast to the table's types."""
    target = df.sparkSession.table(table).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{table} has {len(target.fields)} columns, the query {len(df.columns)}")
    named = df.toDF(*target.names)
    named.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields]).write.insertInto(table)
