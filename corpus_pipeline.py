"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnocast.llm import bpe, hyperminhash, line_rules, mixture, ppm
from limnocast.llm.columns import free_name
from limnocast.session import checkpoint_dir
from limnocast.sources.sinks import path_exists


def with_own_ids(docs: DataFrame) -> tuple[DataFrame, str | None]:
    """``docs`` with a ``doc_id`` that is unique and not NULL, and where the given ids went.

    If ids are missing or repeated, all are replaced by hashes of id and text, and the given
    ones move to a column of a new name; rows that agree in both become one.
    """
    if len(set(docs.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first())) == 1:
        return docs, None
    given = free_name(docs, "given_id")
    own = docs.withColumns({given: F.col("doc_id"), "doc_id": F.xxhash64("doc_id", "text")})
    return own.dropDuplicates(["doc_id"]), given


def with_given_ids(docs: DataFrame, given: str | None) -> DataFrame:
    """Undoes the renaming of ``with_own_ids``."""
    return docs.withColumn("doc_id", F.col(given)) if given else docs


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the lines that fail a quality rule, and documents that lose too much or fail as a whole."""
    judged = line_rules.clean_lines(docs, carried=[c for c in docs.columns if c != "text"]).where("kept")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return judged.select("row.*", F.col("cleaned").alias("text")).withColumn("n_chars", n_chars).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a recognisable language; ``lang`` becomes the recognised one.

    If no labelled text is there to learn languages from, all documents with a letter stay
    and ``lang`` is left as it was.
    """
    samples = ppm.training_texts(docs, F.lit(True))
    if not samples:
        return docs.where(F.col("text").rlike(ppm.LETTER))
    # In a struct, the documents' own columns can't be taken for the prediction's.
    others = F.struct(*[c for c in docs.columns if c not in ("text", "lang")]).alias("row")
    found = ppm.predict_languages(docs.select("text", others), samples)
    known = found.where((F.col("lang_pred") != ppm.UNKNOWN) & (F.col("score") >= 0.5))
    return known.select("row.*", "text", F.col("lang_pred").alias("lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    own, given = with_own_ids(docs)
    kept = hyperminhash.near_duplicates(own).where("kept").select("doc_id")
    return with_given_ids(own.join(kept, "doc_id", "left_semi"), given).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mixes the sources to their target weights; a row is a document's part of a block."""
    own, given = with_own_ids(docs)
    return with_given_ids(mixture.mixed_texts(own, mixture.mix_sources(own, block_words=1024)), given).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids under the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Applies all stages to the ``documents`` in ``root``.

    Results between stages go to ``folder``, by default a new one in the shared checkpoint
    folder.  A run that was stopped goes on from its last finished stage if it is given the
    same folder again; the caller deletes the folder once the result has been used.
    """
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = folder or f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        if not path_exists(spark, f"{folder}/{number}/_SUCCESS"):
            stage(spark, docs, root).write.mode("overwrite").parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
