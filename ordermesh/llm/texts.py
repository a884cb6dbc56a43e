"""Word and shingle hashes of whole Arrow text columns.

Texts are read as bytes and hashed with numpy, one array operation for many
documents, so a task keeps a few megabytes at a time however long a text is.
A hash has 64 bits; two different words or shingles share one with a
probability of about 5e-20, which the operators accept as equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled by one round of array operations.
BLOCK_BYTES = 1 << 20
#: Bytes of text whose documents are handled together.
PART_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


@dataclass
class Ragged:
    """One run of values per document; document i owns ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, i: int) -> np.ndarray:
        return self.values[self.offsets[i] : self.offsets[i + 1]]

    def to_arrow(self, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), pa.array(self.values, kind))


def parts(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``size`` bytes of text; no row is split."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and each row's offsets into them; a null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    return data, offsets if len(offsets) else np.zeros(1, np.int64)


def words(column: pa.Array) -> Ragged:
    """Hashes of each text's words: runs of bytes other than space, tab and line ends, A-Z lower-cased."""
    data, offsets = text_bytes(column)
    first = int(offsets[0])
    data, offsets = data[first : int(offsets[-1])], offsets - first
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text never continues the last word of the text before it
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), dtype=np.uint64)
    ends = np.append(starts[1:], len(data))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)))
        low, high = starts[at], ends[to - 1]
        lengths = ends[at:to] - starts[at:to]
        powers = np.full(int(lengths.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        places = np.arange(low, high) - np.repeat(starts[at:to], lengths)
        values = _BYTE_VALUES[_LOWER[data[low:high]]] * powers[places]
        values[~inside[low:high]] = 0
        out[at:to] = np.add.reduceat(values, starts[at:to] - low)
        at = to
    return Ragged(mixed(out), np.searchsorted(starts, offsets))


def shingles(tokens: Ragged, size: int, short: bool = True) -> Ragged:
    """Hashes of every run of ``size`` words, in order and with repeats.

    With ``short``, a text of fewer words gives its whole word sequence as one
    shingle; otherwise it gives none. A text without words gives none.
    """
    counts = np.diff(tokens.offsets)
    per_text = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64) * short)
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    first = np.repeat(tokens.offsets[:-1], per_text) + np.arange(offsets[-1]) - np.repeat(offsets[:-1], per_text)
    length = np.repeat(np.minimum(counts, size), per_text)
    out = length.astype(np.uint64)
    for k in range(size):
        has = k < length
        np.copyto(out, out * _BASE + tokens.values[np.where(has, first + k, 0)] if len(tokens.values) else out, where=has)
    return Ragged(mixed(out), offsets)
