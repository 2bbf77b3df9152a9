"""Shared storage access from within tasks, where Spark's Hadoop file systems are unavailable."""

import re

from pyarrow import fs

# Map Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path (`Location.uri`) to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(.*)", uri
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + path
