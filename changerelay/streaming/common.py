"""Stream sources and triggers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The recurring jobs run once a minute.
DEFAULT_TRIGGER = {"processingTime": "1 minute"}
# Run-once mode: process everything available, then stop.
RUN_ONCE = {"availableNow": True}


def _is_folder(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` is a folder in its own file system, which may be any that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(path) and files.getFileStatus(path).isDirectory()


def table_stream(spark: SparkSession, location: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table's Parquet files.

    ``location`` is a folder of the table's files, or a ``<folder>/<name>.parquet``
    file, in which case its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if location.endswith(".parquet") and not _is_folder(spark, location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def start(stream_writer, checkpoint: str, trigger: dict | None):
    return stream_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
