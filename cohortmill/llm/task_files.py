"""Reading and writing binary files from inside tasks, on any store that Arrow supports."""

import io
import uuid
from collections.abc import Iterable
from hashlib import sha256
from typing import BinaryIO

from cohortmill.sources.streamed_files import resolve_filesystem

_BUFFER_BYTES = 2**20


def open_file(path: str) -> BinaryIO:
    """A buffered, seekable stream over the file with this qualified path."""
    system, name = resolve_filesystem(path)
    return io.BufferedReader(system.open_input_file(name), _BUFFER_BYTES)


def write_file(folder: str, suffix: str, parts: Iterable[bytes]) -> str:
    """Write the parts as one file that is named after its content, and return that name.

    The file appears whole or not at all. A task that runs twice writes the same file twice, and
    what a lost task leaves behind has a hidden name.
    """
    system, parent = resolve_filesystem(folder)
    system.create_dir(parent)
    draft = f"{parent}/.{uuid.uuid4().hex}.draft"
    content = sha256()
    with system.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for part in parts:
            stream.write(part)
            content.update(part)
    name = content.hexdigest()[:32] + suffix
    system.move(draft, f"{parent}/{name}")
    return name
