"""NumPy views and word hashing for batches of text, for use inside Spark tasks."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Intermediate arrays take about 20 times the memory of the slice they are derived from.
SLICE_BYTES = 1 << 20

# SplitMix64 constants.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The sequence index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def span(self, index: int) -> slice:
        """Return the slice of ``values`` for the sequence at ``index``."""
        return slice(self.offsets[index], self.offsets[index + 1])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving their grouping into sequences."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))


def utf8(texts: pa.Array) -> Ragged:
    """Return the bytes of each text as a ragged array, treating nulls as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into evenly sized row ranges of up to about ``max_bytes``. A single text is never split."""
    if len(texts):
        end_offsets = np.cumsum(
            pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1, dtype=np.int64
        )
        n_slices = -(-end_offsets[-1] // max_bytes)
        bounds = np.unique(
            np.searchsorted(
                end_offsets,
                np.arange(n_slices + 1) * end_offsets[-1] // n_slices,
                "right",
            )
        ).tolist()
        yield from map(slice, bounds, bounds[1:])


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def chain(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Combine ``heads`` and ``tails`` element-wise into order-dependent hashes."""
    return mix64(heads * _GOLDEN + tails)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the uint64 that starts at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Ragged:
    """Split each text on ``separators``, lowercase ASCII letters, and return a 64-bit hash per word."""
    data, offsets = utf8(texts)
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalised = data.tobytes().translate(translation_table)
    in_word = np.zeros(len(normalised) + 2, bool)
    np.not_equal(np.frombuffer(normalised, np.uint8), ord(" "), out=in_word[1:-1])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts
    return Ragged(
        _hash_spans(normalised, starts, lengths), np.searchsorted(starts, offsets)
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64(data)
    hashes = chain(
        lengths.astype(np.uint64),
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = chain(
            hashes[pending],
            blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
