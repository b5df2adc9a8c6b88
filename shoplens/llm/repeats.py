"""Find repeated stretches of documents by runs of windows that share their smallest gram hash.

Every window of ``window`` items holds ``window - gram + 1`` grams. Consecutive windows with the same
smallest gram hash form a run, about one for each ``(window - gram) / 2`` items, and equal windows always
have the same smallest hash. So a few rows per document, one a run, are enough to find each repeated
window: runs alone with their hash hold none, runs of equal content repeat as a whole, and only runs that
share the hash but differ in content have to be compared window by window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_SCHEMA = "h long, s long, doc_id long, start long, n int, twice boolean"
#: Items hashed at a time; bounds a worker's memory for texts of any length.
SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    have = _POWERS.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, SEGMENT + 4096)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        have = _POWERS[0] = (both[0], both[1])
    return have


class Prefixes:
    """Polynomial (Rabin-Karp) hashes of any stretch of ``values``, from one running sum."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hash of the stretch of ``length`` items at each place that has one."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def runs(values: np.ndarray, ends: np.ndarray, window: int, gram: int):
    """Yield arrays (h, s, document, place, n, twice) of the runs in documents laid end to end.

    ``values`` holds a 64-bit value for each item and ``ends`` the place where each document ends. ``place``
    counts from the start of ``values``; ``s`` identifies the content of the run's windows together. ``twice`` marks runs that
    hold their smallest gram more than once, as those of periodic text do: they may hold a window more than once.
    """
    width = window - gram + 1
    longest = 2 * width
    for at in range(0, max(0, len(values) - window + 1), SEGMENT):
        part = values[at : at + SEGMENT + window - 1]
        hashes = Prefixes(part)
        grams = hashes.every(gram)
        low = sliding_min(grams, width)
        places = np.arange(at, at + len(low))
        doc = np.searchsorted(ends, places[:: max(1, len(places) - 1)], side="right")
        doc = np.repeat(np.arange(doc[0], doc[-1] + 1), np.diff(np.concatenate([[at], np.clip(ends[doc[0] : doc[-1]], at, at + len(low)), [at + len(low)]])))
        inside = places + window <= ends[doc]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        # Runs of periodic text have no end of their own; they are cut at a fixed length.
        new[first[0] :] |= (np.arange(len(low)) - np.repeat(first, np.diff(np.append(first, len(low))))) % longest == 0
        start = np.flatnonzero(new & inside)
        edge = np.append(np.flatnonzero(new | ~inside), len(low))
        n = edge[np.searchsorted(edge, start, side="right")] - start
        # Grams that are the smallest of some window equal the greatest minimum of the windows around them.
        around = ~sliding_min(np.pad(~low, width - 1, constant_values=~np.uint64(0)), width)
        least = np.flatnonzero(grams == around)
        pair = np.flatnonzero(grams[least[1:]] == grams[least[:-1]])
        upto = np.searchsorted(least[pair + 1], start + n + width - 2, side="right")
        twice = upto > np.searchsorted(least[pair], start)
        yield low[start], hashes.of(start, start + n + window - 1), doc[start], start + at, n, twice


def repeated_runs(found: DataFrame) -> DataFrame:
    """Keep the runs whose windows may start earlier, with two decisions.

    ``again``: a run of equal content starts earlier, so all its windows do. ``open``: the first run of its
    content, but others share its hash or it may repeat a window itself, so some of its windows may start earlier.
    """
    by_hash = Window.partitionBy("h")
    by_content = Window.partitionBy("h", "s").orderBy("doc_id", "start")
    return (
        found.withColumn("alike", F.count("*").over(by_hash))
        .where("alike > 1 or twice")
        .withColumn("again", F.row_number().over(by_content) > 1)
        .withColumn("open", ~F.col("again") & (F.col("twice") | (F.min("s").over(by_hash) != F.max("s").over(by_hash))))
        .where("again or open")
        .drop("alike", "twice")
    )


def spans(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching intervals, given in any order."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.append(True, start[1:] > end[:-1])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
