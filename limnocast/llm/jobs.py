"""The corpus jobs with production parameters: ``(spark, root) -> DataFrame``.

``root`` is a folder with the Parquet tables ``documents``, ``labels``, ``pages`` and
``embeddings``.  Each job runs its operator over the whole table and returns one row
per row of it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnocast.llm import (
    alignment,
    bpe,
    divergence,
    hyperminhash,
    lattice,
    line_rules,
    mixture,
    ppm,
    repeats,
    resampling,
    sharding,
    url_filter,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 40 shards with row counts at most one apart, equal texts together
    where a shard has room.  ``size`` is the text's UTF-8 bytes plus 16 per row."""
    docs = _table(spark, root, "documents")
    facts = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )
    placed = sharding.balanced_shards(facts, "text_hash")
    return facts.join(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their distinct word pairs."""
    return hyperminhash.near_duplicates(_table(spark, root, "documents"), shingle_words=2, percent=80)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weights 5, 2 and 1 takes from each document."""
    mixed = mixture.mix_sources(_table(spark, root, "documents"))
    taken = mixed.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return (
        mixed.sizes.join(taken, "doc_id", "left")
        .join(mixed.sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all texts under the byte-level vocabulary in ``TOKENIZER_DIR``, with
    digests of the token ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, root, "documents"), vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    return bpe.decode_texts(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, root, "documents")
    found = ppm.identify_languages(docs, usable=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it stays."""
    return line_rules.clean_lines(_table(spark, root, "documents"), with_text=False)


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled as good."""
    wanted = F.col("quality") == 1
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "labels"), wanted)


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.93 or more."""
    return lattice.link_vectors(_table(spark, root, "embeddings"), cosine=0.93)


URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on the URL of every page, by ``URL_RULES`` or learned from them."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How each source's words differ from those of the other sources of its language."""
    return divergence.compare_sources(_table(spark, root, "documents"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses because 20 words in a row stood earlier in the
    corpus, with a digest of the rest."""
    cleaned = repeats.drop_repeats(_table(spark, root, "documents"), window_words=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of each document correspond under the byte-level and the piece vocabulary
    in ``TOKENIZER_DIR``; the token groups are given as a digest."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align_tokens(_table(spark, root, "documents"), *files)
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), *files[1:])
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
