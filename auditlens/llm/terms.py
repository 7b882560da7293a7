"""Search and vocabulary terms: runs of letters or digits, found in the bytes of whole Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from auditlens.llm.wordhash import column_bytes, word_bounds


def term_table(digits: bool) -> np.ndarray:
    """What each byte of a text becomes: terms keep their bytes with A-Z lower-cased, all else is a blank.

    ASCII letters and every byte of other characters belong to terms; ASCII
    digits do so on request.
    """
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for first, last, shift in (("a", "z", 0), ("A", "Z", 0x20), *([("0", "9", 0)] if digits else [])):
        span = np.arange(ord(first), ord(last) + 1)
        table[span] = span + shift
    return table


def spell_terms(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with their terms between blanks; null texts are empty."""
    data, offsets = column_bytes(texts)
    return pa.Array.from_buffers(pa.large_utf8(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(table[data])])


def words_at(texts: pa.Array, places: np.ndarray) -> pa.Array:
    """The words at these places, counted over all texts in order."""
    data, starts, ends, _ = word_bounds(texts)
    lengths = (ends - starts)[places]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    letters = data[np.arange(offsets[-1]) + np.repeat(starts[places] - offsets[:-1], lengths)]
    return pa.Array.from_buffers(pa.utf8(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
