"""Create the six output tables empty, with fixed schemas, dropping any existing ones.

The archive table takes its schema from the landed archive (schema only, no rows); the
others are declared in ``rollcall.schemas``. Tables are Parquet tables in the session
catalog, stored in a folder of the job's choosing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollcall import schemas
from rollcall.session import fresh_dir, table_path
from rollcall.sources.tables import ARCHIVE_TABLE

COLUMNS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_output_tables(spark: SparkSession, archive_schema: T.StructType, location: str,
                         database: str) -> list[str]:
    """Drop and recreate the output tables in ``database``, stored below ``location``.

    Dropping a table leaves its files, so each run stores its tables in a new folder."""
    run = uuid.uuid4().hex[:12]
    tables = dict(schemas.OUTPUT_TABLES)
    tables["rsvps"] = archive_schema
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = []
    for name, schema in tables.items():
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} ({_ddl(schema)}) USING parquet "
                  f"LOCATION '{location}/{name}-{run}'")
        names.append(name)
    return names


def describe_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per column of each table, in table and column order."""
    rows = [(name, i, f.name, f.dataType.simpleString())
            for name in names
            for i, f in enumerate(spark.table(f"`{database}`.`{name}`").schema.fields, start=1)]
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def output_tables_setup(spark: SparkSession, data_dir: str, location: str | None = None,
                        database: str = "rollcall_outputs") -> DataFrame:
    """Recreate the six output tables empty; returns their columns and types."""
    where = location or fresh_dir(spark, "output-tables")
    archive_schema = spark.read.parquet(table_path(data_dir, ARCHIVE_TABLE)).schema
    names = create_output_tables(spark, archive_schema, where, database)
    return describe_tables(spark, database, names)
