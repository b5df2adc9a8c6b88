"""Texts as flat arrays: UTF-8 bytes laid end to end, and the words in them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoplens.llm.repeats import SEGMENT, Prefixes

#: A random 64-bit value for each byte, so that hashes of short strings spread.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts end to end and the place where each text ends."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[places[0] : places[-1]], places[1:] - places[0]


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return where each word starts and stops, and how many words precede each text's end.

    Words are the longest stretches without ASCII white space; none spans two texts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    solid = (data != 32) & ((data < 9) | (data > 13))
    start, stop = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    stop[:-1] &= ~solid[1:]
    inner = ends[(ends > 0) & (ends < len(data))]
    start[inner] = solid[inner]
    stop[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(start)
    return start, np.flatnonzero(stop) + 1, np.searchsorted(start, ends)


def word_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(stop, start[at] + SEGMENT, side="right")))
        base = start[at]
        out[at:to] = Prefixes(BYTE_VALUES[data[base : stop[to - 1]]]).of(start[at:to] - base, stop[at:to] - base)
        at = to
    return out


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = 4 << 20):
    """Cut a batch into slices of about ``size`` text bytes, whole rows each."""
    column = batch.column(batch.schema.get_field_index(text))
    _, ends = flat(column)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(at, to - at)
        at = to
