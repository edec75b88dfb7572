"""CSV folders with a header, written and read back without losing text detail.

Quotes are doubled inside quoted fields, leading and trailing spaces are
kept, an empty string is written as "" and a null as an empty field, and
multi-line values are read back whole.  Reading takes an explicit schema
and fails on a malformed row instead of silently dropping it, or lists such
rows apart (``salvage_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmetrics.session import materialize

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# Reading compares every unquoted field with nullValue; a value no text
# field holds keeps a quoted "" as the empty string, while an unquoted empty
# field still reads as null.
NEVER_NULL = "\u0001"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as a CSV folder with a header row (one file per partition)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _reader(spark: SparkSession, schema: StructType, mode: str) -> DataFrameReader:
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", mode)
            .option("enforceSchema", "false").option("emptyValue", "")
            .option("nullValue", NEVER_NULL))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV folder with a declared schema; malformed rows fail the read."""
    return _reader(spark, schema, "FAILFAST").csv(path)


def salvage_csv(spark: SparkSession, path: str, schema: StructType, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a header CSV folder in which some records are damaged, without failing.

    A record is damaged if it has too few or too many fields, or one that
    isn't of its column's type.  Good rows go to ``out_dir``/rows and damaged
    records, as their text in ``bad_line``, to ``out_dir``/bad_lines; both name
    their ``source_file``.  Returns the two tables.
    """
    # Without all columns the parser couldn't tell records with missing or surplus fields.
    read = (_reader(spark, StructType([*schema.fields, StructField("bad_line", StringType())]), "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "bad_line").option("columnPruning", "false").csv(path))
    records = materialize(read.select("*", F.col("_metadata.file_path").alias("source_file")))
    records.where("bad_line IS NULL").drop("bad_line").write.parquet(f"{out_dir}/rows")
    records.where("bad_line IS NOT NULL").select("bad_line", "source_file").write.parquet(f"{out_dir}/bad_lines")
    return spark.read.parquet(f"{out_dir}/rows"), spark.read.parquet(f"{out_dir}/bad_lines")


def replace_file(spark: SparkSession, folder: str, path: str) -> None:
    """Move the one data file of a folder just written to ``path``, over an earlier file, and drop the folder."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source = hadoop.Path(folder)
    (written,) = source.getFileSystem(conf).globStatus(hadoop.Path(source, "part-*"))
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = source.getFileSystem(conf).makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(written.getPath(), target, options)
    source.getFileSystem(conf).delete(source, True)
