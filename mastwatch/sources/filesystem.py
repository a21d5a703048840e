"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._java = spark.sparkContext._jvm.org.apache
        self._path = self._java.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        paths = self._java.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path(directory))
        )
        # Join the paths in the JVM as "{path,path}" to avoid one Py4J call per entry.
        listing = self._java.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        parent = self.qualified(directory).rstrip("/")
        names = f",{listing}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish(self, staging_path: str, path: str) -> None:
        """Move a staged file or directory to its final path with a single rename. Never overwrites."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._files.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"could not rename {staging_path} to {path}")

    def write_json(self, path: str, document: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        staging_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(staging_path), False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def read_json(self, path: str) -> Any:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
