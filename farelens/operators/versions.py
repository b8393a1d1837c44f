"""Saved versions of a model under one path.

A version is listed once it is whole, so a reader gets either the old one or
the new one, also if a save fails halfway. Of several savers at the same time
one wins and the others are told. Old versions stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

VERSION_SCHEMA = "number long, folder string"


def saved_versions(spark: SparkSession, path: str) -> list:
    """Number and folder of each whole version under ``path``."""
    try:
        return spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest whole version; ``path`` itself if it lists none."""
    versions = saved_versions(spark, path)
    return f"{path}/{max(versions).folder}" if versions else path


def save_version(spark: SparkSession, path: str, write: Callable[[str], None], overwrite: bool = False) -> str:
    """Let ``write`` fill a new folder, then list it; gives the folder.

    Versions that are there already are only followed by another one with
    ``overwrite``. Raises ``FileExistsError`` otherwise, and also if another
    version was saved while this one was being written.
    """
    if saved_versions(spark, path) and not overwrite:
        raise FileExistsError(f"{path} holds a version already")
    number, folder = next_number(spark, path), f"version-{uuid.uuid4().hex}"
    write(f"{path}/{folder}")
    claim_number(spark, path, number)
    spark.createDataFrame([(number, folder)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{folder}"


def _claims(spark: SparkSession, path: str):
    """The folder of claimed numbers, as Hadoop's path and file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/claims")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def next_number(spark: SparkSession, path: str) -> int:
    """The first number that no save has claimed."""
    folder, files = _claims(spark, path)
    claimed = [int(f.getPath().getName()) for f in files.listStatus(folder)] if files.exists(folder) else []
    return max([0, *claimed, *(v.number for v in saved_versions(spark, path))]) + 1


def claim_number(spark: SparkSession, path: str, number: int) -> None:
    """Take a number by creating its file, which only one of several savers can do."""
    folder, files = _claims(spark, path)
    if not files.createNewFile(spark._jvm.org.apache.hadoop.fs.Path(folder, str(number))):
        raise FileExistsError(f"another version was saved under {path} at the same time")
