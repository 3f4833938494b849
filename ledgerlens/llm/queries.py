"""Jobs over the corpus tables: each reads whole tables and applies one operator with its defaults."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import encode_documents
from ledgerlens.llm.kneser_ney import judge_by_perplexity
from ledgerlens.llm.language_id import identify_languages
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.phrases import mine_phrases
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.quality_rules import judge_documents
from ledgerlens.llm.rare_features import compare_edits
from ledgerlens.llm.simhash import near_duplicate_groups
from ledgerlens.llm.suffix_dedup import remove_repeats
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.llm.warc import archive_pages
from ledgerlens.llm.whitening import fit_whitening, identity_error, usable, whiten
from ledgerlens.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _file_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digest of every document's token ids, and digest of the text they decode to.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to ``TOKENIZER_DIR``.
    """
    vocabulary = _file_text(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, repetition and divergence from the language's norm for every document, with a verdict."""
    return judge_documents(_table(spark, data_dir, "documents").select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    left = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more than by their size, in random order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str, max_examples: int = 10_000) -> DataFrame:
    """Toxicity of every document, learned from at most ``max_examples`` labels outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    chosen = (_table(spark, data_dir, "labels").filter(~held_out & F.col("toxic").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples).select("doc_id", "toxic"))
    examples = docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_toxicity(examples))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fingerprint of each document follows an edit of half its text."""
    compared = compare_edits(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def archived_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every page to seekable web archives and return what reading them back finds."""
    index = archive_pages(_table(spark, data_dir, "pages"), out_dir or run_folder(spark, "archives"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "file", "offset", "length")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under its language's model of text labelled good, with a verdict."""
    trusted = _table(spark, data_dir, "labels").filter("quality = 1")
    return judge_by_perplexity(_table(spark, data_dir, "documents").select("doc_id", "lang", "text"), trusted)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    return identify_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents").select("lang", "text"))


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digest of every document's piece ids, and digest of the text they decode to.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; it defaults to ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the eight leading components, each scaled to unit variance."""
    vectors = usable(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit_whitening(vectors)
    shares = F.lit((model.variances / (model.total_variance or 1)).tolist()).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, "at").alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"))


def bound_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of two to four words in each language."""
    return mine_phrases(_table(spark, data_dir, "documents").select("text", "lang"))
