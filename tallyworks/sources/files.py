"""Hadoop FileSystem utilities for local, HDFS and cloud storage paths."""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Names are relative paths; an empty name is the folder itself."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(path)
        self._store = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._store.makeQualified(root_path).toString()
        self._workspaces: set[str] = set()

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._store.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a folder's direct children by name, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._store.listStatus(self._at(name))
        ]

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._store.getContentSummary(self._at("")).getLength()

    def make(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._store.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target's parent folder must exist."""
        if not self._store.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def new_workspace(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named folder under ``parent`` and return its relative path."""
        name = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make(name)
        self._workspaces.add(name)
        return name

    def is_workspace(self, name: str) -> bool:
        """Return whether this instance created the folder with ``new_workspace``."""
        return name in self._workspaces

    def discard_workspace(self, name: str) -> None:
        """Delete a workspace created by this instance. Raise ValueError for any other folder."""
        if not self.is_workspace(name):
            raise ValueError(f"{name} is not a workspace of this run")
        self._workspaces.discard(name)
        self._store.delete(self._at(name), True)

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a small JSON metadata file."""
        stream = self._store.create(self._at(name), True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict | None:
        """Read a JSON file written by ``write_note``. Return None if it is missing or incomplete."""
        if (
            not self.exists(name)
            or self._store.getFileStatus(self._at(name)).getLen() == 0
        ):
            return None
        stream = self._store.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()
