"""Small tables for the corpus operators."""

from __future__ import annotations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, texts, extra: str | None = None):
    """Documents with ids from 0, and optionally one more column of the given name."""
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, more string")
    return df.withColumnRenamed("more", extra) if extra else df.drop("more")


def by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
