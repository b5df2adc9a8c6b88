"""Sparse document-term matrices over a dictionary of all words of a corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import kept, let_workers_import, one_row_per_document
from shoplens.llm.texts import flat, pieces, word_hashes

#: Text bytes whose documents form one shard.
SHARD = 4 << 20
#: Bytes that fail the filter for symbols.
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))


def _marked(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of marked bytes of each text."""
    return np.array([np.count_nonzero(marks[a:b]) for a, b in zip([0, *ends[:-1]], ends)], np.int64)


def _joined(words: pa.Array, ends: list[int]) -> pa.Array:
    """The words up to each of ``ends``, with a space between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), words), " ")


def _hashes(words: pa.Array) -> np.ndarray:
    data, ends = flat(words)
    return word_hashes(data, np.append(0, ends[:-1]), ends)


def _rows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a shard by their hash, and its matrix in compressed rows: where each row ends, the word of each entry and its count."""
    split = pc.ascii_split_whitespace(texts)
    values = split.flatten()
    coded = values.dictionary_encode()
    words, empty = coded.dictionary, coded.dictionary.index("").as_py()  # what the split finds before and after outer white space
    order = np.argsort(_hashes(words), kind="stable")
    order = order[order != empty]
    place = np.full(len(words), -1)
    place[order] = np.arange(len(order))
    place = place[np.asarray(coded.indices)]
    pairs = np.repeat(np.arange(len(texts)) << 32, np.asarray(split.value_lengths()))[place >= 0] | place[place >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    ends = np.searchsorted(pairs, np.arange(1, len(texts) + 1) << 32)
    return words.take(pa.array(order)), ends, pairs & 0xFFFFFFFF, counts


def term_shards(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the dictionary (word, code) of a corpus and its document-term matrix in shards.

    Words are the longest stretches without ASCII white space, compared exactly. Codes are unique, not negative, and have gaps.
    A shard holds the documents of some 4 MB of text in compressed sparse rows: ``doc_ids``, ``ends`` (where the
    entries of each document end), ``codes`` and ``counts``, all little-endian 64-bit integers but the counts, which have 32 bits. It also lists
    each document's number of characters (``n_chars``), capitals A-Z (``n_capitals``), whether it holds one of ``#$%&*|`` (``symbols``) and
    a 128-bit hash of its text (``prints``), as they come from the same read of the texts.

    First each shard has a dictionary of its own words; only these are coded over the whole corpus, dealt by their hash. So a word that
    all documents have meets itself once for each shard, not once for each document. A NULL or empty text is a row without entries.
    Rows without doc_id take no part; of rows that share one, the greatest text counts. Other columns are ignored.
    """
    let_workers_import(docs.sparkSession)

    def build(batches):
        for batch in (p for b in batches for p in pieces(b, size=SHARD)):
            if not len(batch):
                continue
            texts = batch.column("text")
            words, ends, entries, counts = _rows(texts)
            data, stops = flat(texts)
            ids = np.asarray(batch.column("doc_id")).astype("<i8")
            prints = b"".join(hashlib.blake2b(t.as_buffer(), digest_size=16).digest() for t in texts)
            chars, capitals = _marked((data & 0xC0) != 0x80, stops), _marked((data >= 65) & (data <= 90), stops)
            symbols = _marked(_SYMBOLS[data], stops) > 0
            parts = (ids, ends.astype("<i8"), entries.astype("<i4"), counts.astype("<i4"), chars, capitals, symbols)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])]), _joined(words, [len(words)]), *(pa.array([x.tobytes()], pa.binary()) for x in parts), pa.array([prints])],
                ["shard", "words", *binary],
            )

    def deal(batches):
        for batch in batches:
            for shard, words in zip(batch["shard"].to_pylist(), batch["words"]):
                words = pc.split_pattern(pa.array([words.as_py()]), " ").flatten()
                # A bucket is a range of hashes, and so a stretch of the shard's words.
                bucket = (_hashes(words) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                start = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[start].astype(np.int64)), pa.array([shard] * len(start)), pa.array(start),
                        _joined(words, [*start[1:].tolist(), len(words)]),
                    ],
                    ["bucket", "shard", "start", "words"],
                )

    def number(part: pa.Table) -> pa.Table:
        """Code the words of a bucket; a last row without shard lists them."""
        split = pc.split_pattern(part["words"].combine_chunks(), " ")
        coded, bucket = split.flatten().dictionary_encode(), part["bucket"][0].as_py()
        codes = np.asarray(coded.indices).astype("<i4")
        ends = np.cumsum(np.asarray(split.value_lengths()))
        codes = [codes[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        return pa.table({
            "of": pa.array([*part["shard"].to_pylist(), None], pa.int64()), "bucket": pa.array([bucket] * (len(codes) + 1), pa.int64()),
            "start": pa.array([*part["start"].to_pylist(), None], pa.int64()), "codes": pa.array([*codes, None], pa.binary()),
            "words": pa.concat_arrays([pa.nulls(len(codes), pa.string()), _joined(coded.dictionary, [len(coded.dictionary)])]),
        })

    def recode(left: pa.Table, right: pa.Table) -> pa.Table:
        own = sorted(zip(*(right[k].to_pylist() for k in ("start", "bucket", "codes"))))
        codes = np.concatenate([np.frombuffer(x, "<i4").astype("<i8") * buckets + bucket for _, bucket, x in own] or [np.zeros(0, "<i8")])
        entries = np.frombuffer(left["entries"][0].as_buffer(), "<i4")
        return left.drop_columns(["entries"]).append_column("codes", pa.array([codes[entries].tobytes()], pa.binary()))

    binary = ["doc_ids", "ends", "entries", "counts", "n_chars", "n_capitals", "symbols", "prints"]
    schema = ", ".join(["shard long", "words string", *(f"{x} binary" for x in binary)])
    own = kept(one_row_per_document(docs).mapInArrow(build, schema), "term-shards")
    buckets = own.count() // 4 + 1
    dealt = own.select("shard", "words").where("words <> ''").mapInArrow(deal, "bucket long, shard long, start long, words string")
    coded = dealt.groupBy("bucket").applyInArrow(number, "of long, bucket long, start long, codes binary, words string")
    coded = kept(coded, "terms")
    listed = coded.where("of is null").select("bucket", F.posexplode(F.split("words", " ")).alias("place", "word"))
    dictionary = listed.select("word", (F.col("place").cast("long") * buckets + F.col("bucket")).alias("code"))
    codes = coded.where("of is not null").select("of", "start", "bucket", "codes")
    final = ", ".join(["shard long", *(f"{x} binary" for x in binary if x != "entries"), "codes binary"])
    return dictionary, own.drop("words").groupBy("shard").cogroup(codes.groupBy("of")).applyInArrow(recode, final)
