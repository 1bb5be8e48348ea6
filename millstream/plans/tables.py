"""Loading the standard tables from a folder of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

from millstream.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from millstream.session import prepare
from millstream.sources.catalogue import read_machines
from millstream.sources.tables import read_table, table_path
from millstream.sources.topic import read_topic


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic(prepare(spark), table_path(tables, "machine_messages"))


def bronze(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(prepare(spark), table_path(tables, "bronze_events"), BRONZE_SCHEMA)


def silver(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(prepare(spark), table_path(tables, "silver_events"), SILVER_SCHEMA)


def gold(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(prepare(spark), table_path(tables, "gold_kpis"), GOLD_SCHEMA)


def machines(spark: SparkSession, tables: str) -> DataFrame:
    return read_machines(prepare(spark), table_path(tables, "machines"))
