"""Texts of an Arrow array as bytes that numpy can work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is a piece of its own.
PIECE = 4_000_000


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins, with the end of the last."""
    _, ends, data = texts.buffers()
    borders = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return held[borders[0] : borders[-1]], borders - borders[0]


def as_texts(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The opposite of ``raw``."""
    return pa.Array.from_buffers(pa.string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(data)])


def pieces(texts: pa.Array, size: int = PIECE) -> Iterator[tuple[int, pa.Array]]:
    """(place of its first text, texts) of successive pieces of about ``size`` bytes; NULL is an empty text."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, borders = raw(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + size, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to
