"""A user-defined, partitioned and replayable stream source.

``FolderLinesSource`` reads the text files of a folder as a stream: the
offset names the files already handed out, so files may arrive in any order of
names; each new file is one input partition, and a restart resumes from the
committed offset, so batches replay exactly after a failure. The folder must
be mounted on every machine.
"""

from __future__ import annotations

import os
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class _FolderLinesReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def _files(self) -> list[str]:
        return sorted(f for f in os.listdir(self.folder) if not f.startswith((".", "_")))

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": self._files()}

    def partitions(self, start: dict, end: dict):
        names = sorted(set(end["files"]) - set(start["files"]))
        return [_FilePartition(os.path.join(self.folder, n)) for n in names]

    def read(self, partition: _FilePartition):
        with open(partition.path, encoding="utf-8") as fh:
            for number, line in enumerate(fh, start=1):
                yield (os.path.basename(partition.path), number, line.rstrip("\n"))

    def commit(self, end: dict) -> None:
        pass


class FolderLinesSource(DataSource):
    """``spark.readStream.format("folder_lines").option("path", ...)``: file, line number, text."""

    @classmethod
    def name(cls) -> str:
        return "folder_lines"

    def schema(self) -> str:
        return "file string, line_no int, line string"

    def streamReader(self, schema):
        return _FolderLinesReader(self.options["path"])


# The source travels to the Python workers by value, so executors need no installation.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the files in ``folder`` through the custom source."""
    spark.dataSource.register(FolderLinesSource)
    return spark.readStream.format("folder_lines").option("path", folder).load()
