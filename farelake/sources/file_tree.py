"""Byte-level access to a folder from inside tasks, under the storage settings of the session.

Python workers cannot call Hadoop's file systems, so they use Arrow's. S3 is reached with the
session's ``fs.s3a`` credentials, endpoint and timeouts. Any other remote store is reached through
Hadoop's own client library (libhdfs), which gets all of the session's file system settings.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs

from farelake.sources.locations import Location

# Files are written here first, so that a lost task never leaves half a file under its real name.
STAGING_DIR = "_farelake_drafts"

# Hadoop's S3A settings, and the options of Arrow's S3 file system that mean the same.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_TIMEOUTS = {
    "connection.establish.timeout": "connect_timeout",
    "connection.timeout": "request_timeout",
}
# The units of Hadoop's durations. A bare number counts milliseconds.
_SECONDS_PER_UNIT = {"": 0.001, "ms": 0.001, "s": 1, "m": 60, "h": 3_600, "d": 86_400}


class FileTree:
    """A folder as tasks see it. It is made beside the session and travels with their function."""

    def __init__(self, folder: Location) -> None:
        scheme, authority, path = folder.resolve()
        self._root = path
        self._connection: arrow_fs.FileSystem | None = None
        if scheme == "file":
            self._kind, self.options = "LocalFileSystem", {}
        elif scheme in ("s3", "s3a", "s3n"):
            settings = folder.settings("fs.s3a.") | folder.settings(
                f"fs.s3a.bucket.{authority}."
            )
            self._kind = "S3FileSystem"
            self.options = _s3_options(settings)
            self._root = authority + path
        else:
            settings = {
                prefix + name: value
                for prefix in ("fs.", "dfs.")
                for name, value in folder.settings(prefix).items()
            }
            self._kind = "HadoopFileSystem"
            self.options = {
                "host": f"{scheme}://{authority}",
                "port": 0,
                "extra_conf": settings,
            }

    def children(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """Path and size of what a subfolder holds. Folders have no size."""
        selector = arrow_fs.FileSelector(f"{self._root}/{folder}".rstrip("/"))
        for entry in self._files().get_file_info(selector):
            path = f"{folder}/{entry.base_name}".removeprefix("/")
            if path != STAGING_DIR:
                yield path, entry.size if entry.is_file else None

    def open(self, path: str) -> pa.NativeFile:
        """The file's bytes as they are stored, for reading in order or at any position."""
        return self._files().open_input_file(f"{self._root}/{path}")

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """A stream whose bytes replace the file once the block ends normally."""
        parts = path.split("/")
        if parts[0] == STAGING_DIR or {"", ".", ".."} & set(parts):
            raise ValueError(
                f"{path!r} is not a relative path inside the target folder"
            )
        files = self._files()
        files.create_dir(f"{self._root}/{STAGING_DIR}")
        draft = f"{self._root}/{STAGING_DIR}/{uuid.uuid4().hex}"
        with files.open_output_stream(draft, compression=None) as stream:
            yield stream
        files.create_dir("/".join([self._root, *parts[:-1]]))
        files.move(draft, f"{self._root}/{path}")

    def _files(self) -> arrow_fs.FileSystem:
        if self._connection is None:
            self._connection = getattr(arrow_fs, self._kind)(**self.options)
        return self._connection


def _s3_options(settings: Mapping[str, str]) -> dict[str, Any]:
    options: dict[str, Any] = {
        option: settings[name]
        for name, option in _S3_OPTIONS.items()
        if settings.get(name)
    }
    for name, option in _S3_TIMEOUTS.items():
        if duration := re.fullmatch(
            r"\s*(\d+)\s*(ms|[smhd]|)\s*", settings.get(name, "")
        ):
            options[option] = int(duration[1]) * _SECONDS_PER_UNIT[duration[2]]
    if settings.get("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    if "access_key" not in options:
        if settings.get("assumed.role.arn"):
            options["role_arn"] = settings["assumed.role.arn"]
        elif "Anonymous" in settings.get("aws.credentials.provider", ""):
            options["anonymous"] = True
    return options
