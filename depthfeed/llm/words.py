"""Cutting the texts of an Arrow batch into words, whole batches at a time.

Texts are handled as UTF-8 bytes. Every byte of a character outside ASCII is
0x80 or more, so a rule for such characters is a rule for their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut at once; a longer text is cut alone.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Digits, small letters and everything outside ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def slices(batches, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        ends = np.cumsum(_byte_lengths(batch[column]) + 1)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


@dataclass
class Words:
    """The words of some texts, one after another.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and text ``t`` has the words
    ``first[t]`` to ``first[t + 1] - 1``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word stands."""
        size = len(self.data)
        up = np.full(size, _BASE)
        up[:1] = 1
        up = np.cumprod(up, dtype=np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)])
        down = np.full(size, _INVERSE)
        down[:1] = 1
        down = np.cumprod(down, dtype=np.uint64)
        return mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash so that each of its bits depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def cut(texts: pa.Array, kinds: np.ndarray = ALPHANUMERIC, lower: bool = True) -> Words:
    """Cut texts into words: longest runs of bytes of one kind, where kind 0 separates.

    ``kinds`` gives each of the 256 bytes its kind, after A-Z became a-z if
    ``lower``. A null text has no words.
    """
    lengths = _byte_lengths(texts) + 1
    # A space before, between and after the texts ends every word inside its text.
    joined = " " + " ".join(pc.fill_null(texts, "").to_pylist()) + " "
    data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
    if lower:
        data = LOWER[data]
    kind = kinds.astype(np.uint8)[data]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    opens = kind[edges] != 0
    closes = kind[edges - 1] != 0
    starts, ends = edges[opens], edges[closes]
    bounds = np.concatenate([[1], 1 + np.cumsum(lengths)])
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def as_longs(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))
