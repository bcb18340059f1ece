"""Vectorised work on the text columns of Arrow batches: bytes, words, 64-bit hashes, packed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_cache: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base, their inverses modulo 2**64, and a random value for each byte."""
    if not _cache:
        up = np.full(_PIECE + 1, _BASE, np.uint64)
        down = np.full(_PIECE + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _cache["up"], _cache["down"] = np.cumprod(up), np.cumprod(down)
        _cache["byte"] = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return _cache["up"], _cache["down"], _cache["byte"]


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text begins (one more than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, ends, data = column.buffers()
    if len(column) == 0 or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of non-separators, and the first word of each text."""
    inside = ~separators[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begin[first] = inside[first]
    end[last] = inside[last]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; ``fold`` lower-cases A-Z first.

    Spans must be in order.  Work goes in pieces of about a megabyte, so memory does not follow the
    length of a text.
    """
    up, down, table = powers()
    if fold:
        table = table[LOWER]
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = int(np.searchsorted(ends, at + _PIECE, side="right"))
        if j <= i:  # one span longer than a piece: fold its pieces one after another
            value = np.uint64(0)
            for lo in range(at, int(ends[i]), _PIECE):
                part = data[lo:min(lo + _PIECE, int(ends[i]))]
                with np.errstate(over="ignore"):
                    value = mix(np.array([value]))[0] + (table[part] * up[:len(part)]).sum(dtype=np.uint64)
            out[i] = value
            i += 1
            continue
        part = data[at:int(ends[j - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * up[:len(part)], out=sums[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def by_size(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about ``most`` bytes of ``text`` each; a single longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    lo = 0
    while lo < len(ends):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + most, side="right")))
        yield batch.slice(lo, hi - lo)
        lo = hi


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
                most_bytes: int | None = None) -> DataFrame:
    """Apply ``work`` to each Arrow batch of ``df``, cut into slices of about ``most_bytes`` of text if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, most_bytes) if most_bytes else [batch]:
                if part.num_rows and (out := work(part)) is not None:
                    yield out

    return df.mapInArrow(run, schema)


def blob(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def joined(cells: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The arrays packed in a binary column, end to end."""
    parts = [np.zeros(0, kind)]
    for part in cells.chunks if isinstance(cells, pa.ChunkedArray) else [cells]:
        part = part.drop_null().cast(pa.large_binary())
        _, ends, data = part.buffers()
        lo, hi = np.frombuffer(ends, np.int64)[[part.offset, part.offset + len(part)]] if len(part) else (0, 0)
        if lo < hi:
            parts.append(np.frombuffer(data, np.uint8)[lo:hi].view(kind))
    return np.concatenate(parts)
