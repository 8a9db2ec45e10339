"""File utilities built on the Hadoop FileSystem API, so that they work on any file system Spark supports."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from airledger.errors import WriteConflictError

_HIDDEN_PREFIXES = ("_", ".")


def without_globs(path: str) -> str:
    """Escape glob characters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Lists, creates and moves files. Existing paths are never overwritten."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _locate_plain(self, path: str) -> tuple[JavaObject, JavaObject]:
        # Use the raw local file system: a checksum file would make a CSV unreadable after a manual edit.
        fs, hadoop_path = self.locate(path)
        child_file_systems = (
            fs.getChildFileSystems() if fs.getUri().getScheme() == "file" else None
        )
        return (child_file_systems[0] if child_file_systems else fs), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it doesn't exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def is_empty(self, folder: str) -> bool:
        """Return whether a folder is empty apart from hidden entries. Listing stops at the first visible entry."""
        fs, hadoop_path = self.locate(folder)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if not statuses.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
                return False
        return True

    def url(self, path: str) -> str:
        """Return the fully qualified, encoded URI of a path, for executor code without a Hadoop configuration."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        folder, _ = path.rsplit("/", 1)
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate_plain(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate_plain(target)
        if not fs.exists(hadoop_path.getParent()):
            fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise WriteConflictError(f"Can't create {target}: it exists already")

    def can_splice(self, folder: str) -> bool:
        fs, hadoop_path = self.locate(folder)
        supports_concat = fs.hasPathCapability(
            hadoop_path, "fs.capability.paths.concat"
        )
        return supports_concat and not fs.getFileStatus(hadoop_path).isEncrypted()

    def splice(self, part_paths: Sequence[str]) -> str | None:
        """Merge files in one folder with native concat, as on HDFS. Return the new path, or None if unsupported."""
        if not self.can_splice(part_paths[0].rpartition("/")[0]):
            return None
        merged_path = f"{part_paths[0]}.whole"
        fs, target = self.locate(merged_path)
        sources = self._gateway.new_array(self._path, len(part_paths))
        for i, part_path in enumerate(part_paths):
            sources[i] = self._path(part_path)
        fs.create(target, False).close()
        fs.concat(target, sources)
        return merged_path


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = FileSystem(spark).locate(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
