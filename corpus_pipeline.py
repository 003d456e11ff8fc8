"""From raw documents to packed training sequences: filter, deduplicate, clean and pack, one stage after the other.

Each stage takes the documents that the one before it kept and, but for the last, returns
them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarchive.llm import jaccard_join, jobs, language_id, line_dedup, pack_sequences, secret_scan
from solarchive.session import new_output_dir


def _limit_batches(spark: SparkSession) -> None:
    """Hands a Python task at most 1000 texts at once, because texts may be long. The setting stays with the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _carry(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and `lang`, with all columns but `text` in `rest`, where no operator's column can replace them."""
    return docs.select("doc_id", "text", "lang", F.struct("*").dropFields("text").alias("rest"))


def _restore(found: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of `docs` again, those named in `new` with other values."""
    values = {"text": F.col("text")} | new
    return found.select(*(values.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns))


def _length() -> Column:
    return F.length("text").cast("long")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language: those without a text or a letter."""
    _limit_batches(spark)
    model = language_id.fit(docs)
    if not model.languages:  # nothing is labelled, so any letter may belong to a language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(_carry(docs), model)
    return _restore(found.where(F.col("lang_pred") != language_id.UNDETERMINED), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of lines seen in earlier documents, and documents of which nothing is left."""
    _limit_batches(spark)
    found = line_dedup.remove_repeated_lines(_carry(docs))
    left = found.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return _restore(left, docs, n_chars=_length())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each group of near duplicates."""
    _limit_batches(spark)
    groups = jaccard_join.similar_documents(docs)
    group = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("row_key")).alias("group")
    first = groups.groupBy(group, F.col("n_shingles") > 0).agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    rows = docs.select(jaccard_join.row_key().alias("row_key"), F.struct("*").alias("row"))
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every credential in the texts by a mark."""
    _limit_batches(spark)
    clean = secret_scan.find_secrets(_carry(docs), secret_scan.learn_formats(docs), mark="[secret]")
    return _restore(clean, docs, n_chars=_length())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of at most 4096 tokens."""
    _limit_batches(spark)
    with open(jobs.tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        return pack_sequences.pack_documents(docs, f.read())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`; each one's result is stored and read again by the next."""
    jobs.send_package(spark)
    folder = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
