"""Binary files in the shared folder, written and read inside tasks."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder that all executors reach: a mounted
    path or any store that Arrow knows (hdfs, s3, gs, abfs)."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
