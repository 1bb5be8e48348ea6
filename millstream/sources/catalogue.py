"""The machine catalogue: one row per registered machine with its limits."""

from pyspark.sql import DataFrame, SparkSession

from millstream.schemas import MACHINE_SCHEMA

MACHINE_COLUMNS = [f.name for f in MACHINE_SCHEMA.fields]


def read_machines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the catalogue with its declared schema, nothing inferred.

    CSV files must carry a header row. Text is kept as it is: no trimming or
    case folding, and nulls stay null.
    """
    reader = spark.read.schema(MACHINE_SCHEMA)
    if fmt == "csv":
        reader = (
            reader.option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
        )
    return reader.format(fmt).load(path).select(*MACHINE_COLUMNS)
