"""Files on the cluster's storage, opened from Python tasks."""

from __future__ import annotations

import re

from pyarrow import fs

# Hadoop's names for an object store that PyArrow knows by another.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def split_location(location: str) -> tuple[str, str]:
    """The address of the file system (empty for a path that all machines share) and the path in it.

    Any character may stand in the path.
    """
    scheme, host, path = re.fullmatch(r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(.*)", location, re.DOTALL).groups()
    return "" if scheme in (None, "file") else f"{SCHEMES.get(scheme, scheme)}://{host or ''}/", path


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location as Spark writes it, and the location's path there."""
    address, path = split_location(location)
    if not address:
        return fs.LocalFileSystem(), path
    store, root = fs.FileSystem.from_uri(address)
    return store, f"{root.rstrip('/')}{path}"
