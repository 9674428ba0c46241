"""Inspect the metadata of a newly loaded table without triggering a Spark job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Matches integer and null partition values as Spark and Hive write them in folder names.
_INTEGER_PARTITION_PATTERN = re.compile(
    "0|-?[1-9][0-9]{0,17}|__HIVE_DEFAULT_PARTITION__"
)


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the size of the table's files, based on Spark's existing file listing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the table size is within the session's ``autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return get_table_size_bytes(df) <= threshold


def is_integer_column(df: DataFrame, column: str) -> bool:
    """Return whether a Parquet table stores ``column`` as an integer.

    A partition column has no declared type. It counts as an integer if all its values are canonical
    integers, so a single leading zero makes it a string. Other columns use the type in the first
    file's footer; Spark fails to read files with a different type.
    """
    files = df._jdf.inputFiles()
    if not files:
        return False
    spark = df.sparkSession
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(files[0])
    )
    footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(spark._jsparkSession.sessionState().newHadoopConf(), path)
    schema = footer.getFileMetaData().getSchema()
    if not schema.containsField(column):
        values = re.findall(f"/{column}=([^/]*)/", " ".join(files))
        return bool(values) and all(map(_INTEGER_PARTITION_PATTERN.fullmatch, values))
    physical_type = schema.getType(column).asPrimitiveType().getPrimitiveTypeName()
    return physical_type.name() in ("INT32", "INT64")
