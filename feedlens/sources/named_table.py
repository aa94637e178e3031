"""Tables with a name that outlive the job that writes them.

A named table is a folder with one Parquet sub-folder per version, and a
``_versions`` folder with one small file per finished version.  A change
writes a whole new version beside the current one; creating its version file,
a single step on the file system, makes it the one that readers find.  A job
that stops halfway leaves the current version as it was, and readers that
opened an earlier version keep reading it.

One writer should run at a time.  A second one that finished a version in the
meantime makes the change fail rather than disappear.  Earlier versions stay
on disk until whoever owns the folder removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import path_exists

Result = TypeVar("Result")


class NamedTable:
    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _versions(self) -> dict[int, str]:
        """The folder of each finished version by number."""
        log = self._hadoop.Path(f"{self.path}/_versions")
        fs = log.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(log):
            return {}
        names = [f.getPath().getName() for f in fs.listStatus(log)]
        return {int(number): folder for number, _, folder in (n.partition("-") for n in names) if number.isdigit()}

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        """The current version; a table that was never written raises."""
        versions = self._versions()
        if not versions:
            raise LookupError(f"no table at {self.path}")
        return self.spark.read.parquet(f"{self.path}/{versions[max(versions)]}")

    def replace(self, write: Callable[[str], Result]) -> Result:
        """Let ``write`` fill a new folder, then make that folder the current version."""
        before = self._versions()
        folder = uuid.uuid4().hex
        result = write(f"{self.path}/{folder}")
        if not path_exists(self.spark, f"{self.path}/{folder}/_SUCCESS"):
            raise RuntimeError(f"nothing was written for {self.path}")
        if self._versions() != before:
            raise RuntimeError(f"{self.path} was changed by another job")
        marker = self._hadoop.Path(f"{self.path}/_versions/{max(before, default=0) + 1:09d}-{folder}")
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.createNewFile(marker):
            raise RuntimeError(f"could not finish the new version of {self.path}")
        return result

    def change(self, transform: Callable[[DataFrame, str], Result]) -> Result:
        """Replace the table by what ``transform`` writes from its current version."""
        current = self.read()
        return self.replace(lambda target: transform(current, target))
