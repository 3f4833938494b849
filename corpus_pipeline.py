"""From raw documents to training tokens, stage by stage.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the cluster's shared folder, so that a lost executor costs one stage
at most.

Rows without a ``doc_id``, and different rows with the same one, are documents of
their own in every stage.  Of repeated rows one stays, as of all near-duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import encode_documents
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.quality_rules import judge_documents
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.llm.suffix_dedup import remove_repeats
from ledgerlens.session import ensure_checkpoint_dir, run_folder


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique whole number for each row, in the order of ``doc_id``, and that column's name.

    It is ``doc_id`` itself unless ids are missing or repeated; then rows are
    numbered, those without an id first, and stored with their number.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(name, F.col("doc_id").cast("long")), name
    ensure_checkpoint_dir(docs.sparkSession)
    # the number of its present place tells rows with the same id apart
    dealt = docs.withColumn(name, F.monotonically_increasing_id()).repartitionByRange("doc_id", name)
    return dealt.sortWithinPartitions("doc_id", name).withColumn(name, F.monotonically_increasing_id()).checkpoint(), name


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows, key = with_row_key(docs)
    good = judge_documents(rows.select(key, "lang", "text")).filter("kept").select(key)
    return rows.join(good, key, "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    rows, key = with_row_key(docs)
    first = near_duplicate_groups(rows.select(key, "text"), key=key).filter(F.col(key) == F.col("component_id")).select(key)
    return rows.join(first, key, "left_semi").select(*docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without the passages of earlier ones; a character cut in two becomes U+FFFD."""
    rows, key = with_row_key(docs)
    left = remove_repeats(rows.select(key, "text"), key=key).select(
        key, F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    joined = rows.drop("text").join(left, key)
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more than by their size."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return encode_documents(docs, file.read()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", drop_repeated_text),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
