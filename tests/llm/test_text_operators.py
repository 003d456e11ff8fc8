"""Text operators against brute force, on small made-up rows with nulls, empty and long texts, copies and repeated rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from solarchive.llm import byte_bpe, jaccard_join, language_id, line_dedup, merkle_fingerprint, pack_sequences, pii_extraction, repeated_substrings, secret_scan

SCHEMA = "doc_id long, text string, lang string, row_key string"


def made_up_texts() -> list[str | None]:
    """Random words in lines, near copies, shared passages and odd white space, all invented for these tests."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice(["ta", "ri", "Mo", "é", "lun", "ß", "ke"]) for _ in range(draw.randint(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n)) + "."
    shared, base = line(60), [word() for _ in range(120)]
    texts = ["\n".join(line(draw.randint(3, 40)) for _ in range(draw.randint(1, 5))) for _ in range(12)]
    texts += [f"{line(9)}\n{shared}\n{line(7)}" for _ in range(3)] + [" ".join(base)] * 2
    for _ in range(4):
        near = list(base)
        near[draw.randrange(120)] = "changed"
        texts.append(" ".join(near))
    small = [word() for _ in range(11)]
    texts += [" ".join(small), " ".join([*small, "more"]), "one two", "ONE  two", "x", "\t \n", "", None]
    texts += ["don't stop  　 now \n\n 12345 it's", "a  b   c   ", "ab" * 400, line(3000)]
    return texts


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rows = [(i, t, "xx", "clash") for i, t in enumerate(made_up_texts(), 1)]
    return [*rows, rows[0], rows[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df, *columns: str) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_similar_documents_match_all_pairs(rows, docs, nothing):
    for words, percent in ((4, 85), (5, 80)):
        sets = []
        for _, text, *_ in rows:
            w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
        group = list(range(len(rows)))
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and 100 * len(x & y) >= percent * len(x | y):
                    group = [group[j] if g == group[i] else g for g in group]
        least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in group}
        expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
        assert counted(jaccard_join.similar_documents(docs, words, percent), "doc_id", "n_shingles", "component_id") == expected
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_small_sets_that_differ_by_two_shingles_are_similar(spark):
    # All words are common, so that comparing subsets is cheaper than comparing all sets with a word.
    draw = random.Random(11)
    texts = []
    for i in range(120):
        longer = draw.sample([f"w{k}" for k in range(60)], 10 + i % 4)
        texts += [" ".join(longer), " ".join(longer[:-2])]
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=1, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_repeated_substrings_match_brute_force(rows, docs, nothing):
    texts = [(r[1] or "").encode() for r in rows]
    for threshold in (80, 200):
        seen = Counter(t[i : i + threshold] for t in texts for i in range(len(t) - threshold + 1))
        expected = Counter()
        for r, t in zip(rows, texts, strict=True):
            covered = {j for i in range(len(t) - threshold + 1) if seen[t[i : i + threshold]] > 1 for j in range(i, i + threshold)}
            expected[r[0], len(t), bytes(c for j, c in enumerate(t) if j not in covered)] += 1
        found = repeated_substrings.remove_repeats(docs, threshold)
        assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found.collect()) == expected
    assert repeated_substrings.remove_repeats(nothing).count() == 0


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(rows, docs, nothing):
    import numpy as np

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    plain = byte_bpe._encoding(ranks, byte_bpe.SPLIT)
    expected = Counter((r[0], np.array(plain.encode_ordinary(r[1] or ""), "<u4").tobytes(), (r[1] or "").encode()) for r in rows)
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found.collect()) == expected
    assert byte_bpe.decode(byte_bpe.encode(nothing, ranks), ranks).count() == 0


def test_packing_keeps_all_ids_and_fills_sequences(rows, docs, nothing):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    plain, expected, total = Tokenizer.from_file(path), Counter(), 0
    for doc_id, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        expected.update((doc_id, k, s, len(ids[s : s + 512]), zlib.crc32(ids[s : s + 512].tobytes())) for k, s in enumerate(range(0, len(ids), 512)))
    found = pack_sequences.pack_documents(docs, tokenizer, capacity=512)
    assert counted(found, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    sequences: dict[int, list] = {}
    for r in found.collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    assert len(sequences) <= -(-total // 512) + 1
    assert pack_sequences.pack_documents(nothing, tokenizer).count() == 0


def test_fullest_combination_leaves_the_least_room():
    assert pack_sequences.fullest_combination({7: 1, 5: 1, 3: 2, 2: 1}, 10) == [7, 3]
    assert pack_sequences.fullest_combination({6: 3, 5: 1, 3: 1}, 10) == [6, 3]
    assert pack_sequences.packing_patterns({4: 5}, 8) == [([4, 4], 2), ([4], 1)]


def test_line_runs_go_where_they_occur_again(spark, rows, docs, nothing):
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen: set[str] = set()
    for doc_id, text, *_ in sorted(set(rows), key=lambda r: r[0]):
        left = Counter((found[doc_id].text or "").split("\n"))
        for line in (text or "").split("\n"):
            if left[line]:
                left[line] -= 1
                assert len(line.split()) < 50 or line not in seen
            else:
                assert line in seen
            seen.add(line)
    assert found[1].row_key == "clash"
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_runs_longer_than_their_first_fingerprint_go_whole(spark):
    # Every first text of a group holds a line alone that the others share with the lines around it.
    draw = random.Random(9)
    line = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    texts, left = [], []
    for _ in range(40):
        before, common, after = line(24), line(30), line(3)
        own = [line(30), line(8), line(8)]
        texts += [f"{own[0]}\n{common}", f"{before}\n{common}\n{after}\n{own[1]}", f"{own[2]}\n{before}\n{common}\n{after}"]
        left.append(own[2])
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.doc_id)][2::3] == left


def test_fingerprints_tell_equal_near_and_other_texts(spark, rows, docs, nothing):
    prints = {(r.text or ""): r.fingerprint for r in merkle_fingerprint.fingerprint_documents(docs).collect()}
    assert len(set(prints.values())) == len({r[1] or "" for r in rows})
    texts = made_up_texts()
    near, other = (merkle_fingerprint.likeness(prints[texts[15]], prints[texts[i]]) for i in (17, 0))
    assert 0.7 < near < 1 and other < 0.2 and merkle_fingerprint.likeness(prints[""], prints[""]) == 1
    before = spark.createDataFrame([(1, "a\nb\n\nc\nd"), (2, "same")], "doc_id long, text string")
    after = spark.createDataFrame([(1, "a\nb\n\nc\nnew"), (2, "same")], "doc_id long, text string")
    changed = merkle_fingerprint.changed_paragraphs(*map(merkle_fingerprint.document_trees, (before, after)))
    assert [tuple(r) for r in changed.collect()] == [(1, 1, 1)]
    ordered = sorted({r[:2] for r in rows}, reverse=True, key=lambda r: r[0])
    followers = {(k, t or ""): ordered[(i + 1) % len(ordered)][1] or "" for i, (k, t) in enumerate(ordered)}
    plain = docs.dropDuplicates(["doc_id"]).withColumn("text", F.coalesce("text", F.lit("")))
    for parts in (1, 4):
        assert {(r.doc_id, r.text): r.next_text for r in merkle_fingerprint.with_next(plain, ["text"], parts).collect()} == followers
    assert merkle_fingerprint.with_next(nothing, ["text"], 4).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, nothing):
    draw = random.Random(3)
    parts = {"aa": ["sha", "ken", "tor", "mi"], "bb": ["ciu", "llo", "ez", "gra"], "cc": ["öft", "sch", "ung", "ei"]}
    made = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(draw.randint(5, 60)))
    rows = [(i, made(lang), lang, "") for i, lang in enumerate(list(parts) * 40)]
    model = language_id.fit(spark.createDataFrame([*rows[:60], (900, None, "aa", ""), (901, "x y", None, "")], SCHEMA))
    tested = spark.createDataFrame([*rows[60:], (902, None, None, ""), (903, "12 !?", "aa", "")], SCHEMA)
    found = language_id.predict(tested, model).collect()
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in found if r.doc_id < 900)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id > 900} == {("und", 0.0)}
    assert {r.lang_pred for r in language_id.predict(tested, language_id.fit(nothing)).collect()} == {"und"}


def test_secrets_are_found_by_pattern_and_by_format(spark, nothing):
    # All credentials here are made up.
    draw = random.Random(5)
    token = lambda: "".join(draw.choices("0123456789abcdef", k=20))
    texts = [f"é set password={token()} then" for _ in range(60)] + [f"key {token()} of", "Token = 'short' AKIA123 and deadbeef", "AKIA" + "A1B2" * 5, None, ""]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    automata = secret_scan.learn_formats(docs)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, automata).collect()}
    assert found[0] == [("assign", 6, 35)]
    assert found[60] == [("format", 4, 24)]
    assert found[61] == found[63] == found[64] == []
    assert found[62] == [("access", 0, 24)]
    clean = {r.doc_id: r.text for r in secret_scan.find_secrets(docs, automata, mark="[secret]").collect()}
    assert clean[0] == "é set [secret] then" and clean[61] == texts[61] and clean[63] is None and clean[64] == ""
    assert secret_scan.redact("abcdefgh", [(1, 3), (2, 4), (2, 3), (4, 5), (7, 8)], "*") == "a**fg*"
    assert secret_scan.find_secrets(nothing, secret_scan.learn_formats(nothing)).count() == 0


def test_personal_data_is_found_by_pattern_and_by_context(spark, nothing):
    # All persons and numbers here are made up.
    texts = [f"é write to mail box user{i}@mail.example.org today" for i in range(12)]
    texts += ["write to mail box user77(at)example today", "10.0.0.1.20.30.40.50 and 1.2.3.999", "4111 1111-1111 1111, 4111111111111112", "call +49 (30) 1234-567. or +1 2", "a@b.c..d@e.f%x@y.z", "1" * 5000, None, ""]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [tuple(s)[:3] for s in r.spans] for r in pii_extraction.extract_personal_data(docs).collect()}
    assert found[0] == [("email", 20, 42)]
    assert found[12] == [("context", 18, 35)]
    assert found[13] == [("ip", 0, 8), ("ip", 9, 20)]
    assert found[14] == [("card", 0, 19)]
    assert found[15] == [("phone", 5, 22)]
    assert found[16] == [("email", 0, 5), ("email", 5, 12), ("email", 12, 18)]
    assert found[17] == found[18] == found[19] == []
    assert pii_extraction.extract_personal_data(nothing).count() == 0


def test_contexts_are_learned_from_every_kind_of_personal_data(spark):
    # All persons and numbers here are made up.
    cards = ["4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881", "4222 2222 2222 2220"]
    texts = [f"please write to ({name}@mail.example.org) soon" for name in ("ann", "bob", "cleo", "dan")]
    texts += [f"charge my card {card} now" for card in cards] + [f"call her at +1 (743) 555-382{i} today" for i in range(4)]
    texts += ["please write to eve5(at)mail soon", "charge my card 4111x1111 now", "call her at 743/555-3829 today", "it was in 12345 then"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in pii_extraction.extract_personal_data(docs).collect()}
    assert [found[i] for i in range(12, 16)] == [[("context", "eve5(at)mail")], [("context", "4111x1111")], [("context", "743/555-3829")], []]


def plain_matches(text: str) -> list[tuple[str, int, int]]:
    """Personal data that the fixed patterns find, by Python's own search from left to right."""
    digits = lambda value: [int(c) for c in value if c.isdigit()]
    luhn = lambda d: sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v: all(int(x) < 256 for x in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m.group())]


def test_personal_data_in_long_texts_is_that_of_a_plain_search(spark):
    # All persons and numbers here are made up.
    draw = random.Random(3)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111", "+49 (30) 1234-567.", "me@x.example", "10.0.0.1", "the", "é call", "\n", "(", "12", "+", "1.2", "ab12345"]
    texts = [draw.choice([" ", "  ", "\t", ""]).join(draw.choices(parts, k=k)) for k in (2, 40, 900, 900, 900, 3000, 3000, 3000)]
    texts += [" ".join(f"user{i}@mail.example" for i in range(20000)), "1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {tuple(s)[:3] for s in r.spans if s.kind != "context"} for r in pii_extraction.extract_personal_data(docs).collect()}
    assert found == {i: set(plain_matches(t)) for i, t in enumerate(texts)}
