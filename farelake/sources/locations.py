"""Directory listings, renames and small JSON files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path}/{child}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """The path as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def absolute_path(self) -> str:
        """The fully qualified path, resolved against the working directory if relative."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @cached_property
    def uri(self) -> str:
        """:attr:`absolute_path` as a percent-encoded URI."""
        uri = self.file_system.makeQualified(self.hadoop_path).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def resolve(self) -> tuple[str, str, str]:
        """Return scheme, authority and path, resolving file system defaults and ViewFs mounts."""
        uri = self.hadoop_path.toUri()
        if uri.getScheme() is None:
            return Location(self.spark, self.absolute_path).resolve()
        if uri.getScheme() != "viewfs":
            return uri.getScheme(), uri.getAuthority() or "", uri.getPath()
        if self.exists():
            resolved_path = self.file_system.resolvePath(self.hadoop_path)
            return Location(self.spark, resolved_path.toString()).resolve()
        parent, _, name = self.path.rpartition("/")
        scheme, authority, path = Location(self.spark, parent).resolve()
        return scheme, authority, f"{path}/{name}"

    def settings(self, prefix: str) -> dict[str, str]:
        """Return the session's Hadoop settings under ``prefix``, with the prefix stripped."""
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return dict(hadoop_conf.getPropsWithPrefix(prefix))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self.file_system.mkdirs(self.hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def entries(self, depth: int = 1) -> list[str]:
        """List sorted relative paths exactly ``depth`` levels deep, skipping Spark's hidden paths."""
        pattern = self / "/".join(["[!_.]*"] * depth)
        statuses = self.file_system.globStatus(pattern.hadoop_path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a small JSON file atomically."""
        parent, _, _ = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class RecordLog:
    """An append-only log of numbered JSON files. The latest record holds the current state."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def latest(self) -> Any:
        """Return the latest record, or None if the log is empty."""
        names = self.folder.entries()
        return (self.folder / names[-1]).read_json() if names else None

    def append(self, record: Any) -> None:
        """Append ``record`` to the log, making it the current state."""
        names = self.folder.entries()
        sequence_number = int(names[-1].removesuffix(".json")) + 1 if names else 1
        (self.folder / f"{sequence_number:08d}.json").create_json(record)
