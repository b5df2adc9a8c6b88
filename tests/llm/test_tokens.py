"""The codec against the tokenizers library, and packing against its limits."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.bpe import Codec, decode, encode, vocabulary
from shoplens.llm.packing import best_fit, pack, token_pieces
from shoplens.llm.tokens import encoder
from tests.llm.rows import COLUMNS, corpus

ODD = ["", " ", "  a", "a  b \n c", "it's they'll", "x" * 500, "ab" * 400, "é" * 90, "a\x1c!\x1cb\x85 c", "🙂" * 40, "<|endoftext|><|endoftext|> a", "　x \xa0y", "1234567890" * 20, "a" * 49 + "!" * 60]


def test_ids_and_text_match_the_library(spark, data_dir):
    rows = corpus() + [(1000 + i, t, 0, "") for i, t in enumerate(ODD)]
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    rows += [(2000 + r.doc_id, r.text, 0, "") for r in stored]
    library = Tokenizer.from_file(vocabulary())
    got = decode(encode(spark.createDataFrame(rows, COLUMNS), vocabulary()), vocabulary()).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_as_short_ones():
    codec = Codec(vocabulary())
    for word in (b"tiontionsthere" * 3, b"aaaaaaaaaaaaaaa", "ééaßa".encode() * 4):
        parts = [codec.single[b] for b in word]
        assert codec._heap(parts[:]) == codec._scan(parts[:])


def test_special_strings_can_be_plain_text():
    library = Tokenizer.from_file(vocabulary())
    library.encode_special_tokens = True
    ids = np.frombuffer(Codec(vocabulary(), special=False).encode("a <|endoftext|> b"), "<i4")
    assert list(ids) == library.encode("a <|endoftext|> b", add_special_tokens=False).ids


def test_pieces_and_sequences(spark):
    rows = corpus() + [(900, "long text, " * 900, 0, ""), (901, None, 0, "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = pack(token_pieces(docs, vocabulary(), longest=100), tokens=100).collect()
    library = Tokenizer.from_file(vocabulary())
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text, *_ in rows:
        ids, at = library.encode(text or "", add_special_tokens=False).ids + [0], 0
        own = sorted(by_doc.pop(doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 100)))
        assert all(r.length == 100 for r in own[1:])
        for r in own:
            assert r.start == at
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert not by_doc
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 100
    assert len(by_sequence) <= 1.03 * sum(r.length for r in got) / 100 + 1


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_capacity_holds(by):
    length = np.random.default_rng(3).integers(1, 60, 500).astype(float)
    demand = np.stack([length, np.ones(500), length**2], axis=1)
    capacity = np.array([100.0, 4, 4000])
    bins = best_fit(demand, capacity, np.array([1.0, 0.5, 0.5]), by)
    for k in range(3):
        assert np.bincount(bins, demand[:, k]).max() <= capacity[k]


def test_no_documents(spark):
    assert pack(token_pieces(spark.createDataFrame([], COLUMNS), vocabulary())).count() == 0


@pytest.mark.parametrize("special", [True, False])
def test_both_encoders_give_the_same_ids(special):
    path = vocabulary()
    texts = ["", "a<|endoftext|>b", " \n\t two  gaps ", "Ça va ½ 中文 😀", "x" * 500, "a" + " " * 20_000 + "b"]
    for text in texts:
        assert encoder(path, special).encode(text) == Codec.of(path, special).encode(text)
