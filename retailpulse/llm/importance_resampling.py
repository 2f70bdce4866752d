"""Drawing the documents that look most like a target collection.

Words and word pairs are hashed into buckets.  A bucket that is more common in
the target than in the documents has a positive gain, and a document's weight
is the mean gain of its features.  Adding Gumbel noise to the weights and taking
the highest sums draws documents without replacement, each in proportion to
the exponential of its weight.

Only bucket totals reach Spark's driver.  The lowest drawn sum is found without sorting
the documents: a quantile sketch gives a bracket, exact counts outside it
validate or widen it, and only a small bracket is sorted.
"""

from __future__ import annotations

import math
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import text_slices, with_text_columns

BUCKETS = 10_000
LONGEST_RUN = 2
#: A bracket of at most this many rows is sorted on Spark's driver.
SORTED_ROWS = 10_000
#: Half the width of a bracket, as a share of the rows; a sketch's error is a tenth of it.
BRACKET_SHARE = 0.001

# A-Z become a-z; other ASCII characters that are neither letters nor digits separate words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the buckets of all its runs of one and two words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    runs = [list(map(crc32, words))]
    for length in range(1, LONGEST_RUN):
        runs.append(list(map(crc32, words[length:], map(crc32, repeat(b" "), runs[-1]))))
    return len(words), np.fromiter(chain(*runs), np.uint32, sum(map(len, runs))) % np.uint32(BUCKETS)


def bucket_totals(df: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in text_slices(batch):
                found = [feature_buckets(t)[1] for t in piece.column(0).to_pylist()]
                counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(counts[bucket])], names=["bucket", "n"])

    parts = df.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's smoothed shares in the target and the source, in thousandths."""
    whole_source, whole_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * whole_source / ((s + 1) * whole_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh_texts(df: DataFrame, gains: np.ndarray, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a text's features (none: 0)."""
    new = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])

    def make():
        def weigh(texts):
            rows = []
            for text in texts:
                n_words, buckets = feature_buckets(text)
                rows.append((n_words, len(buckets), int(gains[buckets].sum()) // max(1, len(buckets))))
            return [list(column) for column in zip(*rows)]

        return weigh

    return with_text_columns(df, text_col, new, make, keep)


def gumbel_noise(key: Column, seed: int = 7) -> Column:
    """Standard Gumbel noise in thousandths, drawn by a hash of the seed and a row's key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def kth_smallest(df: DataFrame, column: str, k: int) -> tuple[int, int]:
    """The ``k``-th smallest value (from 1) of a column of whole numbers, and how many rows lie below it."""
    value = F.col(column)
    low, high, n = df.agg(F.min(value), F.max(value), F.count(value)).first()
    below = 0
    while low < high:
        inside = df.where(value.between(low, high))
        if n <= SORTED_ROWS:
            values = sorted(r[0] for r in inside.select(value).collect())
            found = values[k - below - 1]
            return found, below + values.index(found)
        place = (k - below) / n
        shares = [max(0.0, place - BRACKET_SHARE), min(1.0, place + BRACKET_SHARE)]
        # Offsets keep large numbers exact in the sketch.
        sketch = F.percentile_approx(value - F.lit(low), shares, int(10 / BRACKET_SHARE))
        start, stop = (low + int(v) for v in inside.select(sketch).first()[0])
        if start <= low and stop >= high:
            start, stop = low, (low + high) // 2
        under, within = inside.agg(F.count_if(value < start), F.count_if(value.between(start, stop))).first()
        if k - below <= under:
            high, n = start - 1, under
        elif k - below <= under + within:
            low, high, n, below = start, stop, within, below + under
        else:
            low, n, below = stop + 1, n - under - within, below + under + within
    return low, below


def smallest_rows(df: DataFrame, columns: list[str], k: int) -> Column:
    """A condition that holds for the first ``k`` rows by several columns of whole numbers."""
    taken, tied = F.lit(False), F.lit(True)
    for column in columns:
        if k <= 0:
            break
        cutoff, below = kth_smallest(df.where(tied), column, k)
        taken, tied, k = taken | (tied & (F.col(column) < cutoff)), tied & (F.col(column) == cutoff), k - below
    return taken | tied if k > 0 else taken


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number all rows from 1 by the given columns, with a distributed sort and the sizes of its partitions."""
    # The place holds the partition in its upper bits, and the row within it in the lower 33.
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    row = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("_part", part).join(starts, "_part").withColumn(
        name, F.col("_start") + row + 1).drop("_part", "_place", "_start")


def resample(df: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             text_col: str = "text", id_col: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Draw ``percent`` of the texts of at least ``least_words`` words, by likeness to the texts of ``target``.

    Returns every row with ``n_words``, ``n_features``, ``weight``, ``score`` (weight
    plus noise) and ``rank``, which is null for rows not drawn and else counts
    from 1 at the highest score.  Ties go to the smaller id, then to the
    earlier row; rows without an id come last and share their noise.  Null texts have no words.
    Repeated rows stay repeated.  Kept columns named like the new ones are replaced.  The id is a whole number.
    """
    gains = bucket_gains(bucket_totals(df, text_col), bucket_totals(target, text_col))
    new = ("n_words", "n_features", "weight", "score", "rank")
    carried = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    renamed = df.select(F.col(text_col).alias("_text"), F.col(id_col).cast("long").alias("_id"),
                        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("_kept"))
    weighed = weigh_texts(renamed, gains, "_text", ["_id", "_kept"]).withColumns({
        "score": F.col("weight") + gumbel_noise(F.col("_id"), seed),
        "_row": F.monotonically_increasing_id()}).withColumns({
        "_down": -F.col("score"), "_id": F.coalesce("_id", F.lit((1 << 63) - 1))}).checkpoint()
    eligible = F.col("n_words") >= least_words
    drawn = smallest_rows(weighed.where(eligible), ["_down", "_id", "_row"],
                          weighed.where(eligible).count() * percent // 100)
    ranked = number_rows(weighed.where(eligible & drawn), ["_down", "_id", "_row"], "rank")
    rest = weighed.where(~(eligible & drawn)).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("_kept.*", *new)
