"""The corpus operators applied to a folder of tables with production parameters.

Each function takes a session and the folder holding ``documents``,
``benchmark``, ``pages``, ``labels`` and ``conversations`` as Parquet, runs one
operator over the whole table and reduces its output to counts and digests
that are cheap to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm import (
    bpe,
    decontamination,
    html_extraction,
    importance_resampling,
    language_id,
    license_scan,
    lm_scoring,
    personal_data,
    quality_rules,
    secret_scan,
    simhash,
    source_divergence,
)
from retailpulse.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; returns token counts and digests of both."""
    documents = _table(spark, folder, "documents")
    return bpe.token_digests(bpe.encode_texts(documents, _tokenizer_path(), keep=["doc_id"], decoded=True))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark passages of ten words that each document repeats."""
    found = decontamination.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return decontamination.contamination_digests(found)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and decide which to keep, with cutoffs proven safe per language."""
    checkpoint_dir(spark)
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document by pattern and by the names they are assigned to."""
    return secret_scan.secret_digests(secret_scan.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints link at four or fewer differing bits."""
    checkpoint_dir(spark)
    return simhash.fingerprint_digits(simhash.group_near_duplicates(_table(spark, folder, "documents")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from three folds of four and label every document; the fourth is held out."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    found = language_id.identify_languages(documents, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model learned from nine folds of ten; the tenth is held out."""
    checkpoint_dir(spark)
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    scored = lm_scoring.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _table(spark, folder, "pages")
    return html_extraction.extract_main_text(pages, keep=["page_id", "url"]).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence notices in every document; returns the best match and all licences named."""
    found = license_scan.find_licenses(_table(spark, folder, "documents"))
    best = F.try_element_at("licenses", F.lit(1))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), best["license"].alias("license"),
                        best["dice"].alias("dice"), "licenses")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents of at least 20 words, by likeness to the benchmark texts."""
    checkpoint_dir(spark)
    drawn = importance_resampling.resample(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the vocabulary of the sources of each language."""
    checkpoint_dir(spark)
    return source_divergence.audit_sources(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document by pattern and by context."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"), personal_data.train(), keep=["doc_id"])
    return personal_data.personal_data_digests(found)
