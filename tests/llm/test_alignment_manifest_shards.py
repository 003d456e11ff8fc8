"""Token alignment, the dataset manifest and interleaved shards against brute force, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from solarchive.llm import dataset_manifest, interleaved_shards, jobs, token_alignment

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, leaf string, place string, shard string"


def made_up_rows() -> list[tuple]:
    """One large source, some small ones, rows without a source, repeated rows and odd texts; all invented."""
    draw = random.Random(5)
    texts = [None, "", " ", "plain words", "Two  spaces", "  led by spaces", "tabs\tand\nlines ", "don't 12345 it's", "é 漢字 🎈 ß", "<s> </s> <unk> <0x41> <|endoftext|>", "a▁b", "nul \x00 byte", "x" * 3000, " " * 500]
    texts += [" ".join(draw.choice(["unusual", "Token", "ends", "meet", "rarely,", "xqzt", "überall"]) for _ in range(draw.randint(1, 80))) for _ in range(330)]
    rows = []
    for i, text in enumerate(texts):
        source = "large" if i % 20 else draw.choice(["é", "Z", "a", None])
        rows.append((i * 7 % 1000, text, draw.choice(["en", None]), source, None if text is None else len(text), "own", "own", "own", "own"))
    return rows + rows[3:5] + rows[3:4] + [(None, "no id", "en", "large", 5, "own", "own", "own", "own")]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_bytes():
    """Functions from a text to both sides' tokens as pairs of id and bytes, straight from the tokenizer libraries."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    words = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    words.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def a(text):
        found = words.encode(" " + text, add_special_tokens=False)
        return [(i, bytes(signs[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]

    def b(text):
        named = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in named]

    return a, b


def test_alignments_match_the_ends_of_both_tokenizers(spark, tables, empty_tables, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 40)  # also cuts the texts of this test
    side_a, side_b = token_bytes()
    found, counts = [], Counter()
    for doc_id, text, *_ in ROWS:
        a, b = (side_a(text), side_b(text)) if text else ([], [])
        if not a or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            found.append((doc_id, None))
            continue
        groups, links, ids, at, end_a = [], [], ([], []), 0, 0
        for i, x in a:
            ids[0].append(i)
            end_a += len(x)
            while at < len(b) and sum(len(y) for _, y in b[: at + 1]) <= end_a:
                ids[1].append(b[at][0])
                at += 1
            if sum(len(y) for _, y in b[:at]) == end_a:
                groups.append("|".join(",".join(map(str, side)) for side in ids))
                links.append((ids[0][-1], ids[1][-1]))
                ids = ([], [])
        counts.update(links)
        found.append((doc_id, (len(a), len(b), links, digest(";".join(groups)))))
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    expected = Counter(
        (i, 0, 0, 0, 0, 0, 0, "") if x is None else (i, x[0], x[1], len(x[2]), len(x[2]), sum(counts[k] == best[k[1]] for k in x[2]), sum(counts[k] for k in x[2]), x[3])
        for i, x in found
    )
    assert sum(x is None for _, x in found) == 3
    assert Counter(map(tuple, jobs.align_tokenizers(spark, tables).collect())) == expected
    assert jobs.align_tokenizers(spark, empty_tables).count() == 0


def test_common_ends_match_the_intersection():
    draw = random.Random(3)
    for _ in range(300):
        last = draw.randint(1, 60)
        a, b = (sorted({*draw.sample(range(last), draw.randint(0, last)), last}) for _ in range(2))
        at_a, at_b = token_alignment.common_ends(a, b)
        assert [a[i] for i in at_a] == [b[i] for i in at_b] == sorted(set(a) & set(b))


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings before and after it, level by level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // fanout * fanout :][:fanout]
            proofs[i].append(("".join(run[: k % fanout]), "".join(run[k % fanout + 1 :])))
        at = [k // fanout for k in at]
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def manifest(fanout: int, key=lambda row: row[0]) -> list[tuple]:
    """Each row with its leaf, subroot, root and proof."""
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda r: digest("".join(field(x) for x in (r[0], r[3], r[2], r[4], r[1])))
    sources = sorted({r[3] for r in ROWS}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(((r, leaf(r)) for r in ROWS if r[3] == s), key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1])) for s in sources]
    trees = [tree([x for _, x in m], fanout) for m in members]
    root, upper = tree([t[0] for t in trees], fanout)
    return [(r, x, t[0], root, [*p, *u]) for m, t, u in zip(members, trees, upper, strict=True) for (r, x), p in zip(m, t[1], strict=True)]


def test_manifest_matches_a_plain_tree(spark, tables, empty_tables):
    expected = Counter()
    for row, leaf, subroot, root, proof in manifest(16):
        folded = leaf
        if zlib.crc32(str("" if row[0] is None else row[0]).encode()) % 5 == 0 and row[1] is not None:
            text = re.sub("[A-Z]", lambda m: m[0].lower(), row[1])
            folded = digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (row[0], row[3], row[2], row[4], text)))
        for before, after in proof:
            folded = digest(before + folded + after)
        expected[row[0], leaf, subroot, root, digest("".join(b + a for b, a in proof)), folded, folded == root] += 1
    assert {x[-1] for x in expected} == {True, False}
    assert Counter(map(tuple, jobs.prove_membership(spark, tables).collect())) == expected
    assert jobs.prove_membership(spark, empty_tables).count() == 0


@pytest.mark.parametrize("fanout", [2, 3])
def test_blocks_swap_roots_over_several_rounds(spark, tables, fanout):
    # With a small fanout the large source has dozens of blocks, the last of them incomplete.
    docs = spark.read.parquet(f"{tables}/documents.parquet").drop("leaf")
    leaves = docs.withColumn("leaf", dataset_manifest.leaf_digest([docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    found = dataset_manifest.build_manifest(leaves, fanout).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r.row, r.place) for r in found) == Counter(
        (row[0], leaf, subroot, root, tuple(proof), "own", "own") for row, leaf, subroot, root, proof in manifest(fanout)
    )


def test_shards_have_equal_sizes_and_the_corpus_mixture(spark, tables, empty_tables):
    rows = jobs.shard_documents(spark, tables).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in ROWS)
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
    slots = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(16)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} == {len(ROWS) // 16, -(-len(ROWS) // 16)}
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    placed = interleaved_shards.shard_documents(docs, shards=7, seed=3)
    assert placed.columns == [*(c for c in docs.columns if c != "shard"), "shard", "slot"]
    mixture = Counter((r.source, r.shard) for r in placed.collect())
    for source in {r[3] for r in ROWS}:
        counts = [mixture[source, k] for k in range(7)]
        assert max(counts) - min(counts) <= 2
    assert jobs.shard_documents(spark, empty_tables).count() == 0
    few = interleaved_shards.shard_documents(docs.limit(3), shards=5)
    assert len({r.shard for r in few.collect()}) == 3
