"""Small files in folders that the driver and all executors reach."""

from __future__ import annotations

import uuid

from pyarrow import fs


def shared_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's place in it."""
    # Spark writes local folders as file:/path, which is no URI for other readers.
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def write_whole(folder: str, name: str, text: str) -> None:
    """Write a file that other readers see complete or not at all; an older one is replaced.

    Spark skips names that begin with an underscore, as the unfinished file's does.
    """
    system, root = shared_folder(folder)
    system.create_dir(root, recursive=True)
    unfinished = f"{root}/_{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        out.write(text.encode())
    system.move(unfinished, f"{root}/{name}")
