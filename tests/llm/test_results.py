"""The stored-table forms of the corpus operators against brute-force versions, digests included."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from tokenizers import Tokenizer

from shoplens.llm import bpe, lines, substring, suffix, token_files
from shoplens.llm.repeats import SEGMENT
from tests.llm.rows import COLUMNS, corpus

WORD = r"[^\x20\x09-\x0D]+"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    periodic = ["one " * 23, "ab" * 60, "abc" * 50 + "x" * 130 + "abc" * 50, "a b c " * 30, "left right " * 300 + "end"]
    # Longer than one stretch of hashing, with repeats within and across stretches.
    long = "".join(pick.choice("ab ") for _ in range(SEGMENT - 300)) + "seam " * 150 + "".join(pick.choice("ab ") for _ in range(400))
    texts = [r[1] for r in corpus()] + periodic + [long, long[5000:5600], long[-500:]]
    return [(7 * i, t, i, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def without_repeats(items, size, seen):
    """Places of ``items`` (bytes or a list of words) that no window seen before covers."""
    gone = bytearray(len(items))
    for i in range(len(items) - size + 1):
        own = items[i : i + size] if isinstance(items, bytes) else " ".join(items[i : i + size])
        if own in seen:
            gone[i : i + size] = b"\1" * size
        seen.add(own)
    return gone


def test_repeated_strings(spark, tables, rows):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = without_repeats(data, 100, seen)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(b for b, g in zip(data, gone) if not g)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in suffix.repeated_strings(spark, tables).collect()}
    assert got == want


def test_repeated_word_windows(spark, tables, rows):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text or "")
        gone = without_repeats(words, 20, seen)
        want[doc_id] = (len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g).encode()))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring.repeated_word_windows(spark, tables).collect()}
    assert got == want


def test_repeated_lines(spark, tables, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    held, want = {}, {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            held.setdefault(key(line), set()).add(doc_id)
    for doc_id, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 10 or min(held[key(x)]) == doc_id]
        want[doc_id] = (len(own), len(own) - len(kept), sha("\n".join(kept).encode()))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in lines.repeated_lines(spark, tables).collect()}
    assert got == want


def test_tokens(spark, tables, rows):
    library = Tokenizer.from_file(bpe.vocabulary())
    want, plain = {}, {}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[doc_id] = (len(ids), sha(",".join(map(str, ids)).encode()), sha(library.decode(ids, skip_special_tokens=False).encode()))
        plain[doc_id] = len(ids)
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.round_trip(spark, tables).collect()}
    assert got == want
    counted = {r.doc_id: r.n_tokens for r in token_files.document_token_counts(spark, tables).collect()}
    special = {r[0] for r in rows if "<|endoftext|>" in (r[1] or "")}
    assert {k: v for k, v in counted.items() if k not in special} == {k: v for k, v in plain.items() if k not in special}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    for query in (suffix.repeated_strings, substring.repeated_word_windows, lines.repeated_lines, bpe.round_trip, token_files.document_token_counts):
        assert query(spark, str(tmp_path)).count() == 0
