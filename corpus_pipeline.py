"""Preparing a document corpus for language-model training, stage by stage.

    tokens = corpus_pipeline.run(spark, "/data/corpus")

Each stage takes the documents its predecessor kept and returns those it keeps
with the columns of ``documents``; the last returns them as tokens.  Between
stages documents are written as Parquet below the session's checkpoint folder,
so a stage restarts from files and never recomputes an earlier one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm import bpe, decontamination, language_id, secret_scan, simhash
from retailpulse.session import checkpoint_dir


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be identified, such as texts without letters.

    The languages are learned from the documents' own labels; without any
    label nothing can be told, and all documents stay.
    """
    model = language_id.train(docs)
    if not model.labels:
        return docs
    whole = docs.select("text", F.struct(*docs.columns).alias("_document"))
    marked = language_id.identify_languages(whole, model, keep=["_document"])
    return marked.where(language_id.is_identified()).select("_document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    checkpoint_dir(spark)
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a placeholder; every document stays."""
    redacted = secret_scan.redact_secrets(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; returns ids, packed tokens and their number, without the texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(docs, path, keep=[c for c in docs.columns if c not in ("text", "n_chars")])
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
