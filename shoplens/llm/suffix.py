"""Suffix arrays of many short texts at once, by linear grouping, and removal of repeated byte strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import, one_row_per_document, table
from shoplens.llm.repeats import RUN_SCHEMA, Prefixes, merged, repeated_runs, runs, spans
from shoplens.llm.texts import BYTE_VALUES, flat, pieces

#: Bytes of texts that one suffix array holds, and bytes of suffix arrays built side by side.
LANE, TOGETHER = 1200, 1 << 21


def _ragged(n: np.ndarray) -> np.ndarray:
    """0..n-1 for each n, end to end."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def suffix_arrays(texts: np.ndarray) -> np.ndarray:
    """Return the suffix array of each row of ``texts``, a matrix of small integers.

    First the suffixes are grouped by their longest Lyndon prefix. Groups are processed in descending order: the nearest
    suffix to the left in a smaller group (its previous-smaller pointer) takes the group's prefix onto its own, and moves up
    within its group, further the more copies it takes. Then one ascending pass emits the order within groups:
    each suffix lets those whose Lyndon prefix ends where it starts take the next place of their group. All
    rows take each step together.
    """
    rows, width = texts.shape
    lane = np.arange(rows)
    base = lane * width
    order = np.argsort(texts, axis=1, kind="stable")
    ranked = np.take_along_axis(texts, order, 1)
    new = np.ones((rows, width), bool)
    new[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
    first = np.maximum.accumulate(np.where(new, np.arange(width), 0), axis=1)
    group = np.empty((rows, width), np.int16)  # where the group of each suffix starts
    np.put_along_axis(group, order, first.astype(np.int16), 1)
    head = np.zeros((rows, width + 1), np.int32)  # start of the group that ends at a place
    last = np.append(new[:, 1:], np.ones((rows, 1), bool), 1)
    r, p = np.nonzero(last)
    head[r, p + 1] = first[r, p]
    tail = np.zeros((rows, width + 1), np.int32)  # and end of the group that starts at a place
    tail[r, first[r, p]] = p + 1
    flat_group, flat_head, flat_tail = group.ravel(), head.ravel(), tail.ravel()
    wide = lane * (width + 1)
    before = np.tile(np.arange(-1, width - 1, dtype=np.int32), rows)
    reach = np.tile(np.arange(1, width + 1, dtype=np.int32), rows)

    top = np.full(rows, width)
    while top.any():
        top = np.where(top > 0, flat_head[wide + top], 0)
        own = np.flatnonzero(group == np.where(top > 0, top, -1).astype(np.int16)[:, None])
        if not len(own):
            continue
        row = own // width
        at, limit = base[row], top[row]
        live = np.arange(len(own))
        while len(live):
            left = before[own[live]]
            go = left >= 0
            live, left = live[go], left[go]
            go = flat_group[at[live] + left] >= limit[live]
            live, left = live[go], left[go]
            before[own[live]] = before[at[live] + left]
        left = before[own]
        has = left >= 0
        target, ends = at[has] + left[has], reach[own[has]]
        if not len(target):
            continue
        # ``own`` ascends, so copies taken by the same suffix are neighbours.
        edge = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        copies = np.diff(np.append(edge, len(target)))
        target, ends = target[edge], ends[edge + copies - 1]
        reach[target] = ends
        row = target // width
        old = flat_group[target].astype(np.int64)
        key = ((wide[row] + old) << 20) + copies
        by = np.argsort(key, kind="stable")
        key, target, row, old = key[by], target[by], row[by], old[by]
        same = np.append(True, key[1:] != key[:-1])
        start = np.flatnonzero(same)
        size = np.diff(np.append(start, len(key)))
        whole = np.flatnonzero(np.append(True, (key[1:] >> 20) != (key[:-1] >> 20)))
        moved = np.diff(np.append(whole, len(key)))
        end = flat_tail[wide[row[whole]] + old[whole]]
        shift = np.repeat(end - moved - whole, moved)  # from place in this list to place in the order
        flat_group[target] = np.repeat(start + shift[start], size)
        place = wide[row[start]]
        flat_head[place + start + shift[start] + size] = start + shift[start]
        flat_tail[place + start + shift[start]] = start + shift[start] + size
        rest = end - moved > old[whole]
        place = wide[row[whole[rest]]]
        flat_head[place + (end - moved)[rest]] = old[whole[rest]]
        flat_tail[place + old[whole[rest]]] = (end - moved)[rest]

    free = np.zeros(rows * width, np.int32)
    free[:] = np.tile(np.arange(width), rows)
    after = np.repeat(wide, width) + reach
    waiting = np.argsort(after, kind="stable")
    n = np.bincount(after, minlength=rows * (width + 1))
    where = np.cumsum(n) - n
    out = np.zeros((rows, width), np.int32)
    flat_out, current = out.ravel(), np.full(rows, width)
    for place in range(width + 1):
        spot = wide + current
        count = n[spot]
        found = waiting[np.repeat(where[spot], count) + _ragged(count)]
        at = np.repeat(base, count)
        slot = at + flat_group[found]
        flat_out[at + free[slot]] = found - at
        free[slot] += 1
        if place < width:
            current = out[:, place]
    return out


class _Lanes:
    """Collects texts that share a hash, a lane for each hash, and finds windows that start earlier."""

    def __init__(self, window: int):
        self.window, self.lanes, self.size = window, [], 0

    def add(self, h: int, own: list[tuple[int, int, bytes]], split: bool) -> None:
        self.lanes.append((h, own, split))
        self.size += sum(len(x[2]) + 1 for x in own)

    def solve(self):
        """Yield (doc_id, start, n, h, w): n windows that start earlier or, of split hashes, one window to compare with other lanes."""
        self.lanes.sort(key=lambda x: sum(len(t) + 1 for *_, t in x[1]))
        at = 0
        while at < len(self.lanes):
            part = self.lanes[at : at + max(1, TOGETHER // LANE // 4)]
            yield from self._together(part)
            at += len(part)
        self.lanes, self.size = [], 0

    def _together(self, lanes):
        window = self.window
        joined = [b"".join(t + b"\0" for *_, t in own) for _, own, _ in lanes]
        width = max(map(len, joined))
        raw = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in joined), np.uint8).reshape(-1, width)
        symbols = raw.astype(np.int16) + 1
        texts = [(i, *x) for i, (_, own, _) in enumerate(lanes) for x in own]
        row, doc, start = (np.array([t[k] for t in texts]) for k in range(3))
        length = np.array([len(t[3]) for t in texts])
        place = np.cumsum(length + 1) - length - 1
        place -= place[np.searchsorted(row, row)]
        symbols[row, place + length] = 0
        n = length - window + 1
        step = _ragged(n)
        spot = np.repeat(row * width + place, n) + step
        text_of = np.full(raw.size, -1)
        text_of[spot] = np.repeat(np.arange(len(texts)), n)
        ranked = (suffix_arrays(symbols) + np.arange(len(raw))[:, None] * width).ravel()
        ranked = ranked[text_of[ranked] >= 0]
        views = np.lib.stride_tricks.sliding_window_view(raw.ravel(), window)
        new = np.ones(len(ranked), bool)
        for a in range(1, len(ranked), 1 << 16):
            b = min(len(ranked), a + (1 << 16))
            new[a:b] = (views[ranked[a:b]] != views[ranked[a - 1 : b - 1]]).any(axis=1)
        new[1:] |= ranked[1:] // width != ranked[:-1] // width
        text = text_of[ranked]
        ids, begin = doc[text], start[text] + ranked - row[text] * width - place[text]
        name = np.cumsum(new)
        by = np.lexsort((begin, ids, name))
        again = np.append(False, name[by][1:] == name[by][:-1])
        hashes = np.array([h for h, *_ in lanes])[row[text]]
        split = np.array([s for *_, s in lanes])[row[text]]
        gone = by[again]
        gone = gone[np.lexsort((begin[gone], text[gone]))]
        edge = np.flatnonzero(np.append(True, (text[gone][1:] != text[gone][:-1]) | (begin[gone][1:] != begin[gone][:-1] + 1))) if len(gone) else gone
        for i, count in zip(gone[edge], np.diff(np.append(edge, len(gone)))):
            yield int(ids[i]), int(begin[i]), int(count), None, None
        rest = by[~again]
        rest = rest[split[rest]]
        if len(rest):
            names = Prefixes(BYTE_VALUES[raw.ravel()]).every(window)[ranked[rest]].view(np.int64)
            yield from zip(ids[rest].tolist(), begin[rest].tolist(), [1] * len(rest), hashes[rest].tolist(), names.tolist())


def repeated_bytes(docs: DataFrame, window: int = 100, gram: int = 32, whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start. Texts count as UTF-8; overlapping repeats
    count, and strings are judged on the input, not on what is left. Runs of equal content are settled by counting. Suffix arrays
    settle the runs that agree in part, those around the ends of each repeated passage.

    Returns doc_id, kept (remaining bytes), n_bytes, n_removed, n_spans (maximal removed runs). With ``whole_characters`` a
    character goes only if all its bytes would, so that ``kept`` stays valid UTF-8. NULL and
    empty texts have no bytes; texts under ``window`` bytes stay whole. Rows without doc_id take no part; of rows that
    share one, the greatest text counts. Other columns are ignored.
    """
    let_workers_import(docs.sparkSession)
    rows = one_row_per_document(docs)

    def find(batches):
        for batch in (p for b in batches for p in pieces(b)):
            data, ends = flat(batch.column("text"))
            ids, first = np.asarray(batch.column("doc_id")), np.append(0, ends[:-1])
            for h, s, doc, place, n, twice in runs(BYTE_VALUES[data], ends, window, gram):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (h.view(np.int64), s.view(np.int64), ids[doc], place - first[doc], n.astype(np.int32), twice)],
                    ["h", "s", "doc_id", "start", "n", "twice"],
                )

    def texts(batches):
        for batch in (p for b in batches for p in pieces(b)):
            out = []
            for doc_id, text, held in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("open").to_pylist()):
                data = text.as_buffer().to_pybytes()
                out += [(x["h"], doc_id, x["start"], data[x["start"] : x["start"] + x["n"] + window - 1]) for x in held]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["h", "doc_id", "start", "data"])

    def compare(batches):
        lanes, now, own, size, split = _Lanes(window), None, [], 0, False

        def solved():
            found = list(lanes.solve())
            if found:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], ["doc_id", "start", "n", "h", "w"])

        for batch in batches:
            for h, doc_id, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                full = h == now and size + len(data) + 1 > LANE
                if h != now or full:
                    split = split or full
                    if own:
                        lanes.add(now, own, split)
                    split = full
                    now, own, size = h, [], 0
                own.append((doc_id, start, data))
                size += len(data) + 1
                if lanes.size > TOGETHER:
                    yield from solved()
        if own:
            lanes.add(now, own, split)
        yield from solved()

    def cut(batches):
        for batch in (p for b in batches for p in pieces(b)):
            out = []
            for doc_id, text, cuts in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("gone")):
                data, start = text.as_buffer().to_pybytes(), ()
                left, removed = data, 0
                if cuts.is_valid:
                    start, end = merged(np.asarray(cuts.values.field("start")), np.asarray(cuts.values.field("end")))
                    if whole_characters:
                        begins = np.flatnonzero((np.frombuffer(data + b"\n", np.uint8) & 0xC0) != 0x80)
                        start = begins[np.searchsorted(begins, start)]
                        end = begins[np.searchsorted(begins, end, side="right") - 1]
                    removed = int((end - start).sum())
                    left = b"".join(data[a:b] for a, b in zip(np.append(0, end), np.append(start, len(data))))
                out.append((doc_id, left, len(data), removed, len(start)))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = kept(repeated_runs(rows.mapInArrow(find, RUN_SCHEMA)), "byte-runs")
    part = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("h", "start", "n")).alias("open"))
    single = rows.join(part, "doc_id").mapInArrow(texts, "h long, doc_id long, start long, data binary")
    settled = kept(
        single.repartition("h").sortWithinPartitions("h", "doc_id", "start").mapInArrow(compare, "doc_id long, start long, n long, h long, w long"),
        "byte-windows",
    )
    order = Window.partitionBy("h", "w").orderBy("doc_id", "start")
    later = settled.where("w is not null").withColumn("place", F.row_number().over(order)).where("place > 1")
    reach = spans(F.col("start"), F.col("start") + F.col("n") + window - 1).alias("x")
    gone = (
        found.where("again").select("doc_id", reach)
        .union(settled.where("w is null").select("doc_id", reach))
        .union(later.select("doc_id", reach))
        .groupBy("doc_id").agg(F.collect_list("x").alias("gone"))
    )
    return rows.join(gone, "doc_id", "left").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What removal of repeated 100-byte strings leaves of each document."""
    left = repeated_bytes(table(spark, tables, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
