"""Search indexes published in versions, one of which is in use.

Layout under one folder: ``versions/<name>`` holds the postings of a version, and the
small files ``switches/<number>`` hold one version name each, the last of which is in use.
A version is named there only after all of its files are written, so searches never
see a part of one, and a publication that fails leaves the version in use as it was.
Of two publications at once, the one that is complete later fails at its switch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from termgrove.operators.postings import write_postings


class PublishedIndex:
    def __init__(self, spark: SparkSession, folder: str):
        self._root = folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._switches = self._path(self._root + "/switches")
        self._fs = self._switches.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._switches)

    def _numbers(self) -> list[int]:
        return sorted(int(f.getPath().getName()) for f in self._fs.listStatus(self._switches))

    def _history(self) -> list[str]:
        """Names of the versions switched to, oldest first; an empty file is a switch that never ended."""
        names = []
        for number in self._numbers():
            file = self._path(self._switches, str(number))
            if self._fs.getFileStatus(file).getLen():
                stream = self._fs.open(file)
                names.append(stream.readUTF())
                stream.close()
        return names

    def _next_number(self) -> int:
        return max(self._numbers(), default=-1) + 1

    def _switch(self, number: int, name: str) -> None:
        stream = self._fs.create(self._path(self._switches, str(number)), False)  # fails if the number is taken
        stream.writeUTF(name)
        stream.close()

    def folder(self) -> str:
        """Where the version in use lies; searches of a saved index take this path."""
        history = self._history()
        if not history:
            raise FileNotFoundError(f"no index has been published in {self._root}")
        return self.version_folder(history[-1])

    def version_folder(self, name: str) -> str:
        return f"{self._root}/versions/{name}"

    def publish(self, postings: DataFrame) -> str:
        """Write ``postings`` as a new version beside the one in use, then switch to it; returns its name."""
        number, name = self._next_number(), uuid.uuid4().hex
        write_postings(postings, self.version_folder(name))
        self._switch(number, name)
        return name

    def go_back(self) -> str:
        """Switch to the version published before the one in use; returns its name."""
        number, history = self._next_number(), self._history()
        published = list(dict.fromkeys(history))
        at = published.index(history[-1]) if history else 0
        if at == 0:
            raise ValueError(f"{self._root} has no version before the one in use")
        self._switch(number, published[at - 1])
        return published[at - 1]
