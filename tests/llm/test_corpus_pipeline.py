"""The corpus pipeline and its stages on small made-up documents."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest
from solarchive.llm import language_id, line_dedup

SCHEMA = "doc_id long, text string, lang string"
#: Names that the operators add or could use for themselves.
CLASHING = ["_letters", "_removed", "_kept", "_row_key", "row_key", "rest", "row", "runs", "kept", "letters", "first"]
ADDED = ["lang_pred", "score", "n_lines", "n_removed", "secrets"]


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(["ba", "lo", "mi", "tu", "ren", "sk"], k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def made_up():
    """Invented texts: unlike ones, a passage in two of them, a near copy, one with a made-up credential, and texts without letters."""
    draw = random.Random(29)
    plain = [sentence(draw, 80) for _ in range(4)]
    passage = "\n".join(sentence(draw, 10) for _ in range(8))
    return {
        1: plain[0],
        2: f"{plain[1]}\n{passage}",
        3: f"{passage}\n{plain[2]}",
        4: f"{plain[0]} more",
        5: f"{plain[3]}\npassword=k3j5h2k3j5 ends",
        6: "12 !?",
        7: "",
        8: None,
        9: passage,
    }


def test_an_unlabelled_table_keeps_every_text_with_a_letter(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "é", None), (3, "12 !?", None), (4, "", None), (5, None, None)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_texts_that_share_a_doc_id_or_have_none_stay_unless_alike(spark):
    texts = [(None, "one text about the sea"), (None, "another about high mountains"), (None, "One text about the sea"), (7, "rain on the roof tonight"), (7, "a train leaves at noon"), (8, "a train leaves at noon")]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in texts], SCHEMA)
    kept = [r.text.lower() for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept) == sorted({t.lower() for _, t in texts})


def test_each_stage_does_its_part_and_returns_all_other_columns_unchanged(spark, made_up):
    extra = [*CLASHING, *ADDED]
    own = {c: f"own {c}" for c in extra}
    schema = f"{SCHEMA}, n_chars long, " + ", ".join(f"`{c}` string" for c in extra)
    docs = spark.createDataFrame([(i, t, "xx", len(t or ""), *own.values()) for i, t in made_up.items()], schema)
    columns, texts = docs.columns, dict(made_up)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == columns
        rows = docs.collect()
        if name == "language ID":
            texts = {i: t for i, t in texts.items() if i not in (6, 7, 8)}
        elif name == "line dedup":
            texts[3] = texts[3].split("\n")[-1]
            del texts[9]
        elif name == "near duplicates":
            del texts[4]
        else:
            texts[5] = texts[5].replace("password=k3j5h2k3j5", "[secret]")
        assert {r.doc_id: r.text for r in rows} == texts, name
        assert all(r.n_chars == len(r.text) and {c: r[c] for c in extra} == own for r in rows), name


def test_the_whole_chain_packs_the_tokens_of_what_is_left(spark, made_up, tmp_path):
    from tokenizers import Tokenizer

    rows = [(i, t, "xx", len(t or "")) for i, t in made_up.items()]
    spark.createDataFrame(rows, f"{SCHEMA}, n_chars long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    left = {i: made_up[i] for i in (1, 2)} | {3: made_up[3].split("\n")[-1], 5: made_up[5].replace("password=k3j5h2k3j5", "[secret]")}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in left.items()}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.length for r in packed} == expected
    assert len({r.sequence_id for r in packed}) == 1


def test_operators_keep_columns_whatever_their_names(spark, made_up):
    docs = spark.createDataFrame([(i, t, "xx", *CLASHING) for i, t in made_up.items()], f"{SCHEMA}, " + ", ".join(f"`{c}` string" for c in CLASHING))
    for found in (language_id.predict(docs, language_id.fit(docs)), line_dedup.remove_repeated_lines(docs)):
        assert found.columns[: len(docs.columns)] == docs.columns
        rows = found.collect()
        assert len(rows) == len(made_up) and all(r[c] == c for r in rows for c in CLASHING)
