"""Byte files in the shared folder, reached through the store's own file system.

Tasks may run twice, so each attempt writes a file of its own; only the names
that a successful attempt returns are ever read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's URI or absolute path, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def attempt_name(kind: str, partition: int) -> str:
    return f"{kind}-{partition:05d}-{uuid.uuid4().hex[:12]}"


def coalesced(ranges: list[tuple[int, int]], gap: int, most: int) -> list[tuple[int, int, int, int]]:
    """Joins sorted (offset, length) ranges into reads.

    Neighbours at most ``gap`` bytes apart share a read of up to ``most``
    bytes; a longer range is a read of its own. Returns (offset, length, first
    range, end range) for each read.
    """
    reads: list[tuple[int, int, int, int]] = []
    for i, (offset, length) in enumerate(ranges):
        if reads:
            at, size, first, _ = reads[-1]
            end = max(at + size, offset + length)
            if offset - (at + size) <= gap and end - at <= most:
                reads[-1] = (at, end - at, first, i + 1)
                continue
        reads.append((offset, length, i, i + 1))
    return reads
