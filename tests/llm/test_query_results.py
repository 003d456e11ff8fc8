"""The digests and counts that the text jobs return for whole tables, against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from solarchive.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, next_text string"


def made_up_texts() -> list[str | None]:
    """Invented words, a passage that several texts share, copies and odd texts."""
    draw = random.Random(13)
    words = lambda n: " ".join(draw.choice(["river", "Stone", "übermut", "17", "lamp", "don't", "—"]) + str(draw.randrange(90)) for _ in range(n))
    shared = words(60)
    texts = [f"{words(draw.randint(1, 60))} {shared}\n{words(9)}" if i % 4 == 0 else words(draw.randint(1, 90)) for i in range(24)]
    return [*texts, texts[1], None, "", "x", "漢字 🎈", "a  b \n\n ", "ab" * 300]


DOCS = dict(enumerate(made_up_texts(), 3))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "xx", "made up", "own", "own") for i, t in DOCS.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_encoded_and_decoded_documents(spark, tables):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in DOCS.items()}
    expected = {(i, len(x), digest(np.array(x, "<u4").tobytes()), digest((DOCS[i] or "").encode())) for i, x in ids.items()}
    assert set(map(tuple, jobs.encode_and_decode(spark, tables).collect())) == expected


def test_documents_without_repeated_substrings(spark, tables):
    texts, seen = {i: (t or "").encode() for i, t in DOCS.items()}, {}
    for i, t in texts.items():
        for k in range(len(t) - 199):
            seen.setdefault(t[k : k + 200], []).append((i, k))
    gone = {i: np.zeros(len(t), bool) for i, t in texts.items()}
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            gone[i][k : k + 200] = True
    spans = {i: int((np.diff(x.astype(int), prepend=0) == 1).sum()) for i, x in gone.items()}
    expected = {(i, len(t), int(gone[i].sum()), spans[i], digest(bytes(np.frombuffer(t, np.uint8)[~gone[i]]))) for i, t in texts.items()}
    assert sum(x[2] for x in expected) > 2000
    assert set(map(tuple, jobs.remove_repeated_substrings(spark, tables).collect())) == expected


def test_fingerprints_of_edited_documents(spark, tables):
    order = sorted(DOCS, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]], strict=True))
    edited = {}
    for i, t in DOCS.items():
        half = len(t or "") // 2
        edited[i] = (t or "")[: len(t or "") - half] + (DOCS[following[i]] or "")[:half]
    found = {r.doc_id: r for r in jobs.fingerprint_edits(spark, tables).collect()}
    assert {(r.doc_id, r.n_chars, r.edited_sha256) for r in found.values()} == {(i, len(t or ""), digest(edited[i].encode())) for i, t in DOCS.items()}
    prints: dict[str, set[str]] = {}
    for i, r in found.items():
        prints.setdefault(DOCS[i] or "", set()).add(r.fingerprint)
        prints.setdefault(edited[i], set()).add(r.edited_fingerprint)
        assert 0 <= r.near_next <= 1 and (r.near_next == 1) == ((DOCS[i] or "") == (DOCS[following[i]] or ""))
        assert 0 <= r.near_edited <= 1 and (r.near_edited == 1) == ((DOCS[i] or "") == edited[i])
    assert all(len(x) == 1 for x in prints.values()) and len({min(x) for x in prints.values()}) == len(prints)
