"""The text and vector operators applied to whole tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarchive.llm import byte_bpe, dataset_manifest, interleaved_shards, jaccard_join, language_id, line_dedup, merkle_fingerprint, nearest_neighbours, pack_sequences, pii_extraction, repeated_substrings, secret_scan, token_alignment
from solarchive.session import new_output_dir, send_package
from solarchive.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_package(spark)
    return read_table(spark, tables_dir, name)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into training sequences of at most 4096 tokens."""
    with open(tokenizer_path("word_bpe_49k.json", tokenizer_dir), encoding="utf-8") as f:
        tokenizer_json = f.read()
    return pack_sequences.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_json)


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike the document is to the copy and to its neighbour.

    The copy's second half is replaced by the beginning of the next document by descending doc_id.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return merkle_fingerprint.compare_edits(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a model that never saw the held-out third of the documents."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document: counts by kind and where they are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.learn_formats(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = secret_scan.span_text(F.filter("secrets", lambda s: s.kind.isin(*secret_scan.BASE_KINDS)))
    return found.select("doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(base, 256).alias("base_sha256"), secret_scan.span_text(F.col("secrets")).alias("spans"))


def extract_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind and where it is."""
    found = pii_extraction.extract_personal_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = secret_scan.span_text(F.filter("spans", lambda s: s.kind.isin(*pii_extraction.BASE_KINDS)))
    return found.select("doc_id", *map(count, pii_extraction.BASE_KINDS), F.sha2(base, 256).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"))


def remove_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    found = repeated_substrings.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids, and the text that they decode to, as counts and digests."""
    with open(tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir), "rb") as f:
        ranks = f.read()
    found = byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks, decoded=True)
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: four-word shingles, at least 85 of 100 in common."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"), words=4, percent=85).drop("row_key", "root")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE vocabulary and of a sentencepiece model meet in every document."""
    with open(tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir), "rb") as a, open(tokenizer_path("piece_bpe_32k.model", tokenizer_dir), "rb") as b:
        ranks, model = a.read(), b.read()
    folder = new_output_dir(spark, "alignments")
    token_alignment.align_documents(_table(spark, tables_dir, "documents"), ranks, model).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    return token_alignment.summarize(aligned, token_alignment.count_links(aligned))


def prove_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof under the corpus root, tried on the original and, for about a fifth of the documents, on an altered text."""
    docs = _table(spark, tables_dir, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = lambda text: dataset_manifest.leaf_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])
    altered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(altered, digest(F.translate("text", upper, upper.lower()))).alias("altered_leaf"))
    found = dataset_manifest.build_manifest(leaves)
    folded = found.withColumn("folded_root", dataset_manifest.fold(F.coalesce("altered_leaf", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(dataset_manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of equal mixture, whose numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleaved_shards.shard_documents(docs)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
