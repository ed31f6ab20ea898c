"""Folders for files that Spark has no writer for."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder shared by the cluster, and the folder's path in it."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else uri
    return fs.FileSystem.from_uri(uri)
