"""Files of the operators' own formats in the folder that all executors share."""

from __future__ import annotations

from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs

#: Address schemes as Spark knows them, and the names that Arrow gives them.
SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs",
           "abfs": "abfs", "abfss": "abfss"}


def arrow_address(folder: str) -> str:
    """A folder's address for Arrow. A plain path stays as it is; an unknown scheme is an error."""
    parts = urlsplit(folder)
    if not parts.scheme:
        return folder
    if parts.scheme not in SCHEMES:
        raise ValueError(f"{folder}: no way to write files to {parts.scheme}; use one of {', '.join(SCHEMES)}")
    if parts.scheme == "file":
        return f"file://{quote(unquote(parts.path))}"
    return f"{SCHEMES[parts.scheme]}://{folder.split('://', 1)[1]}"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder lies in, and the folder's path there."""
    return fs.FileSystem.from_uri(arrow_address(folder))
