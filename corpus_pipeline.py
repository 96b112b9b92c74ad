"""A training corpus from raw documents: five stages, each over all that the one before kept.

``STAGES`` lists them by name; each takes (spark, docs, data_dir) and returns a DataFrame.
All but the last return the columns of ``documents``. Rows without a ``doc_id`` cannot be
judged and go in the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.benchmark_leaks import benchmark_leaks
from tickloom.llm.bpe import bpe_encode
from tickloom.llm.near_duplicates import near_duplicate_groups
from tickloom.llm.perplexity import judge_quality, trusted_documents
from tickloom.llm.repeated_passages import remove_repeated_passages
from tickloom.session import new_work_dir

# One whole UTF-8 character, or a run of ASCII, as the first group; else a stray byte. Each
# character of the searched string stands for one byte.
CHARACTER_OR_STRAY_BYTE = (
    r"([\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})|[\x80-\xFF]")


def _only(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    return docs.join(chosen.select(F.col("id").alias("doc_id")), "doc_id", how).select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return _only(docs, judge_quality(docs, trusted_documents(spark, data_dir)).where("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _only(docs, near_duplicate_groups(docs).where("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; halves of characters at a cut are dropped."""
    text = F.regexp_replace(F.decode("kept", "ISO-8859-1"), CHARACTER_OR_STRAY_BYTE, "$1")
    text = F.encode(text, "ISO-8859-1").cast("string")
    cut = remove_repeated_passages(docs)
    changed = F.size("removed") > 0
    return (cut.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _only(docs, leaks.where("contaminated"), "left_anti")


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text."""
    tokens = bpe_encode("text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", tokens.alias("tokens")).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``.

    What a stage keeps is written to a new folder under ``spark.checkpoint.dir`` and read
    back by the next one, so no stage repeats the work of those before it.
    """
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        if number:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
        docs = stage(spark, docs, data_dir)
    return docs
