"""Array helpers for the work that tasks do on Arrow batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in slices of about this size, which bounds a task's memory.
SLICE_BYTES = 2**22


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive (start, stop) ranges whose sizes add up to the limit plus one item at most."""
    groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*find_run_starts(groups).tolist(), len(sizes)]
    return zip(bounds, bounds[1:])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of a column. No value is cut."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)
        # Arrow would keep freed memory from NumPy and from the worker's next task.
        pa.default_memory_pool().release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return slice_batches(batches, "text")


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some adjoining lists starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of some adjoining lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The total of each of some adjoining lists of integers."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and their offsets. Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Texts cut into pieces: text ``i`` is ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    indices: np.ndarray
    distinct: pa.Array


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Texts with A to Z in lower case, cut at ASCII white space. Null is empty."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    words = flat.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
        words.indices.to_numpy(),
        words.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers, with the shifts and multipliers of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
