"""Words of many texts at once, as positions in one byte buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over all bytes that is true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the column's texts in one piece hold about ``most`` bytes; a
    longer text gets a piece of its own. Memory then doesn't depend on how long texts are."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


class Words:
    """The words of ``texts``: runs of bytes outside the ``gaps`` table. NULL has none.

    ``data`` holds every word followed by one space; word i is ``data[at[i]:at[i + 1] - 1]``, so
    any run of words joined by spaces is one slice. Text k has words ``first[k]`` to
    ``first[k + 1]``; its bytes, and one space, lie in ``raw`` from ``bounds[k]`` on.
    """

    def __init__(self, texts: pa.Array, gaps: np.ndarray = WHITE_SPACE, lower: bool = False):
        padded = pc.binary_join_element_wise(
            pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar(" ", pa.large_string()),
            pa.scalar("", pa.large_string()))
        bounds = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:padded.offset + len(padded) + 1]
        raw = np.frombuffer(padded.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        self.raw, self.bounds = raw, bounds - bounds[0]
        gap = gaps[raw]
        end = gap.copy()
        end[1:] &= ~gap[:-1]
        end[:1] = False
        kept = ~gap | end
        data = raw[kept]
        data[end[kept]] = 0x20
        self.data = LOWER[data] if lower else data
        self.at = np.concatenate([[0], np.flatnonzero(end[kept]) + 1])
        self.first = np.searchsorted(np.flatnonzero(end), self.bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.at) - 1

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number in a list of the different words (each with its final space)."""
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(self.at.astype(np.int64)), pa.py_buffer(self.data)])
        coded = words.dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        codes, different = self.coded()
        made = np.fromiter(map(xxhash.xxh3_64_intdigest, different.to_pylist()), np.uint64, len(different))
        return made[codes]
