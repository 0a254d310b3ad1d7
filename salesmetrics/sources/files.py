"""Files of a folder on any store that ``pyarrow.fs`` knows, whatever their names."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem, FileType


class ListedFile(NamedTuple):
    """A file by its modification time in nanoseconds and its path below the folder."""

    changed: int
    name: str


def _store(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder given as a path or an address."""
    local = folder.removeprefix("file:") if folder.startswith("file:") else folder
    if re.match(r"[A-Za-z][\w+.-]+:", local):
        return FileSystem.from_uri(folder)
    return FileSystem.from_uri("file:///")[0], "/" + local.strip("/")


def list_files(folder: str) -> list[ListedFile]:
    """Every file at any depth of ``folder``, the oldest first; checksum files of Hadoop's local file system are no files of their own."""
    store, root = _store(folder)
    found = [f for f in store.get_file_info(FileSelector(root, recursive=True)) if f.type == FileType.File]
    names = {f.path for f in found}

    def is_checksum(path: str) -> bool:
        place, _, name = path.rpartition("/")
        return name.startswith(".") and name.endswith(".crc") and f"{place}/{name[1:-4]}" in names

    return sorted(ListedFile(f.mtime_ns or 0, f.path[len(root):].lstrip("/")) for f in found if not is_checksum(f.path))


def open_file(folder: str, name: str) -> NativeFile:
    """A file of ``folder`` for reading at any place."""
    store, root = _store(folder)
    return store.open_input_file(f"{root}/{name}")


def read_file(folder: str, name: str) -> bytes:
    with open_file(folder, name) as f:
        return f.read()
