"""The receipt CSV export: typed receipt rows out, unparseable lines into a quarantine.

The export has a header row and the 32 receipt columns in table order;
timestamps are written ``yyyy-MM-dd HH:mm:ss.SSS``, money with up to two
decimals, and NULL as an empty field.  The file is read with the declared
receipt schema (never inferred), in Spark's permissive mode with a corrupt
record column: a line with the wrong number of fields or a value that does
not parse as its type keeps its raw text in that column instead of failing the
job or silently turning into NULLs.

The reader is an ordinary file scan, split across tasks by
``spark.sql.files.maxPartitionBytes`` like any other.  The ingest keeps the
parsed lines (memory, spilling to disk) while it writes the two outputs, so
the export is parsed once and both outputs see the same verdict per line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewise.sources.schemas import RIDE_RECEIPTS

# Name of the column that holds the raw text of a line that did not parse.
CORRUPT_COLUMN = "_corrupt_line"
# Timestamp layout of the export.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def read_receipts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the export as a receipt row plus ``_corrupt_line`` (NULL when the line parsed).

    ``source_file`` names the file of each line.  Empty fields become NULL,
    strings included.
    """
    schema = T.StructType(list(RIDE_RECEIPTS.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def parsed_receipts(lines: DataFrame) -> DataFrame:
    """Lines that parsed, as typed receipt rows in table order.

    Spark checks only the columns a query reads, so the full row is selected
    here; every field of a line is validated before it counts as parsed.
    """
    return lines.filter(F.col(CORRUPT_COLUMN).isNull()).select(*RIDE_RECEIPTS.fieldNames())


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that did not parse: their text, the file they came from and how many fields did parse.

    Counting the parsed fields reads every column, so each line is checked
    against the whole schema, exactly as for the parsed rows.
    """
    parsed = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in RIDE_RECEIPTS.fieldNames())
    return lines.filter(F.col(CORRUPT_COLUMN).isNotNull()).select(
        F.col(CORRUPT_COLUMN).alias("line_text"),
        "source_file",
        parsed.alias("fields_parsed"),
    )


def ingest_receipt_export(
    spark: SparkSession, csv_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Read the export, write parsed receipts as a Parquet table and bad lines to a quarantine table.

    Both outputs are replaced on every run, so ingesting the same export again
    gives the same two tables.  Returns the published receipt table.
    """
    lines = read_receipts_csv(spark, csv_path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed_receipts(lines).write.mode("overwrite").parquet(table_path)
        bad_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    finally:
        lines.unpersist()
    return spark.read.schema(RIDE_RECEIPTS).parquet(table_path)
