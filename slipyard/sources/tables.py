"""Reading the stored tables with their declared schemas.

A stored table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files).  Reads always pass the declared schema, so Spark never infers
types, and a column whose stored type differs from the declared one fails the
read instead of being silently widened or misread.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slipyard import schemas


class SchemaMismatch(ValueError):
    """A stored column is missing or has another type than the declared one."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{where}: column {field.name!r} is missing")
        if by_name[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name!r} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, failing on a type mismatch.

    The stored schema comes from the Parquet footer only (no data is read).
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def scan(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table by name, with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), schemas.TABLES[name])


def scan_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored notes, every row kept and values unchanged."""
    return scan(spark, tables_dir, "bl_notes")


def scan_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored attachment rows, repeated rows and unknown notes included."""
    return scan(spark, tables_dir, "bl_attachments")


def scan_page_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the page store: path, modification time, size and bytes."""
    return scan(spark, tables_dir, "bl_page_files")


def scan_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan(spark, tables_dir, "bl_submissions")


def scan_submission_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan(spark, tables_dir, "bl_submission_photos")


def scan_capture_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan(spark, tables_dir, "bl_capture_log")


def scan_rename_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan(spark, tables_dir, "bl_rename_requests")
