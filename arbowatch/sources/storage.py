"""Binary files on mounted folders or shared storage, opened inside tasks.

A path is plain, or a URI that Arrow's file systems know (``s3://``,
``gs://``, ``hdfs://``, ``abfs://``, ``file:/``).
"""

from __future__ import annotations

import codecs
import os
import re
from pathlib import PurePosixPath

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path's name there."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def open_binary(path: str):
    """The file at ``path``, open for reading from any position."""
    system, place = locate(path)
    return system.open_input_file(place)


def file_size(path: str) -> int | None:
    """Bytes of the file at ``path``; null if there is none."""
    system, place = locate(path)
    info = system.get_file_info(place)
    return info.size if info.type == fs.FileType.File else None


def list_paths(path: str, ending: str | tuple[str, ...]) -> list[str]:
    """The file at ``path``, the files of that folder with this ending in any case, or those a glob matches."""
    system, place = locate(path)
    found = system.get_file_info(place)
    if found.type == fs.FileType.File:
        return [path]
    if found.type == fs.FileType.Directory:
        inside = system.get_file_info(fs.FileSelector(place))
        places = [f.path for f in inside if f.type == fs.FileType.File and f.path.lower().endswith(ending)]
    else:
        base = re.split(r"[*?\[]", place)[0].rpartition("/")[0]
        inside = system.get_file_info(fs.FileSelector(base or "/", recursive=True, allow_not_found=True))
        places = [f.path for f in inside if f.type == fs.FileType.File and PurePosixPath(f.path).match(place)]
    if not places:
        raise FileNotFoundError(f"no {ending} file at {path}")
    before = path[: -len(place)] if "://" in path and path.endswith(place) else ""
    return sorted(before + p for p in places)


def beside(path: str, ending: str) -> str | None:
    """The file with the same stem and another ending, in lower or upper case; null if there is none."""
    stem = path.rpartition(".")[0]
    return next((p for p in (stem + ending, stem + ending.upper()) if file_size(p) is not None), None)


def declared_encoding(path: str, default: str) -> str:
    """The encoding that a ``.cpg`` file beside ``path`` names (``UTF-8``, ``1252``, ``ISO 88591``), else ``default``."""
    page = beside(path, ".cpg")
    if page is None:
        return default
    with open_binary(page) as f:
        name = f.read().decode("ascii", "replace").strip()
    number = re.sub(r"\D", "", name)
    for codec in (name, f"iso8859-{number[4:]}" if number.startswith("8859") else name, f"cp{number}"):
        try:
            return codecs.lookup(codec).name
        except LookupError:
            continue
    raise ValueError(f"{page}: unknown code page {name!r}")
