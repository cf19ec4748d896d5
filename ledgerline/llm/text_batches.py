"""Reading texts from Arrow batches inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``limit`` bytes each, or of one longer text."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + n > limit:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    yield texts.slice(start)


def raw(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; empty for null."""
    for part in by_bytes(texts):
        for value in part.cast(pa.large_binary() if pa.types.is_large_string(part.type) else pa.binary()).to_pylist():
            yield value or b""
