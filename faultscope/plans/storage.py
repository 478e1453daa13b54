"""Where jobs write their tables, and idempotent writes.

Jobs write under the session's checkpoint directory (``spark.checkpoint.dir``), the shared
folder a cluster designates for materialised state. Each run takes a fresh sub-folder, so a
job never deletes anything it did not create. Only a local session without a checkpoint
directory gets a private temporary folder, as tests do.
"""

from __future__ import annotations

import os
import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultscope.session import checkpoint_root


def run_folder(spark: SparkSession, job: str, root: Optional[str] = None) -> str:
    """A new, unique folder for one run of ``job``."""
    base = root or checkpoint_root(spark)
    return os.path.join(base, "faultscope-runs", job, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, partition_by: Optional[list] = None, row_group_bytes: Optional[int] = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and return the written table."""
    writer = df.write.mode("overwrite")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Partition columns are read last and with types of their own; else the schema is known without reading files.
    reader = df.sparkSession.read if partition_by else df.sparkSession.read.schema(df.schema)
    return reader.parquet(path)


def stored(df: DataFrame, name: str, row_group_bytes: Optional[int] = None) -> DataFrame:
    """``df`` written once to a new folder and read from there by all later steps, also after an executor is lost."""
    return write_table(df, run_folder(df.sparkSession, name), row_group_bytes=row_group_bytes)


def _located(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    system, place = _located(spark, path)
    return system.exists(place)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """How much storage the files of a folder take."""
    system, place = _located(spark, path)
    return system.getContentSummary(place).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file, in any storage that Spark reads. Patterns and folders do not."""
    system, place = _located(spark, path)
    return system.exists(place) and system.getFileStatus(place).isFile()


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table of known schema; without rows if nothing, or only batches without rows, has been written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
