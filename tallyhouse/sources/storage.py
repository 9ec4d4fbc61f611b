"""Files on shared storage, by the same paths that Spark takes."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections.abc import Callable

from pyarrow import fs

# Schemes of Hadoop's connectors and what the same stores are called here.
SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "hdfs": "hdfs", "viewfs": "viewfs", "file": "file"}

RETRIES = 3
FIRST_WAIT_S = 1.0
CHUNK_BYTES = 1 << 20


def storage_uri(path: str) -> str:
    """``path`` as a full URI: bare paths and ``file:/x`` become ``file:///x``, ``s3a://`` becomes ``s3://``."""
    scheme, colon, rest = path.partition(":")
    if not colon or not re.fullmatch(r"[A-Za-z][A-Za-z0-9+.-]+", scheme):
        return f"file://{path}"
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"{SCHEMES.get(scheme, scheme)}:{rest}"


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    return fs.FileSystem.from_uri(storage_uri(path))


def retried(action: Callable, retries: int = RETRIES, wait_s: float = FIRST_WAIT_S):
    """``action()``, tried again after 1, 2 and 4 seconds if the storage fails.

    A missing file is no passing trouble and raises at once.
    """
    for attempt in range(retries + 1):
        try:
            return action()
        except FileNotFoundError:
            raise
        except OSError:
            if attempt == retries:
                raise
            time.sleep(wait_s * 2**attempt)


def checksum(filesystem: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def claim(filesystem: fs.FileSystem, part: str, target: str) -> bool:
    """Give ``part`` its final name unless another file has it by now.

    On a local store the name is taken in one step that fails if it exists;
    elsewhere it is looked up right before the rename.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        try:
            os.link(part, target)
        except FileExistsError:
            return False
        finally:
            os.unlink(part)
        return True
    if filesystem.get_file_info(target).type != fs.FileType.NotFound:
        filesystem.delete_file(part)
        return False
    filesystem.move(part, target)
    return True


def place_file(filesystem: fs.FileSystem, source: str, target: str, move: bool) -> str | None:
    """Copy or move one file and return why it failed, if it did.

    No content is ever lost: a target with other content is left alone, and a
    source is deleted only once the target is verified to hold the same bytes.
    A source that is gone while its target stands was moved by an earlier try.
    """
    found = filesystem.get_file_info([source, target])
    there, taken = (i.type == fs.FileType.File for i in found)
    if not there:
        return None if taken and source != target else "source file does not exist"
    if source == target:
        return None
    if not taken:
        filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
        # Under another name first, so that a copy that stops half way never stands at the target.
        part = f"{target}.part-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
        filesystem.copy_file(source, part)
        if checksum(filesystem, source) != checksum(filesystem, part):
            raise OSError("the copy differs from its source")
        taken = not claim(filesystem, part, target)
    if taken and checksum(filesystem, source) != checksum(filesystem, target):
        return "destination holds a different file"
    if move:
        filesystem.delete_file(source)
    return None
