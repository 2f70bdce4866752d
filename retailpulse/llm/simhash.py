"""Near-duplicate documents by SimHash and bit-sliced comparison.

A document's 64-bit fingerprint has the majority bits of its word shingles'
hashes.  Two documents link if few bits differ, and linked documents form
groups.

*Candidates.*  The 64 bits are cut into two blocks more than the radius, so
fingerprints within it agree on two whole blocks at least.  Each distinct
fingerprint goes to one bucket per pair of blocks; no pair is lost.  Large
buckets are cut into cells that cover all their pairs.

*Comparison.*  In a task, bit *k* of all fingerprints forms bit plane *k*.
One exclusive-or of a plane with itself, moved by *d* places, compares every
fingerprint with the one *d* rows on.  Carry-save counters add up the planes,
eight distances in a byte, and blocks whose distances all exceed the radius
are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from retailpulse.llm.batches import with_text_columns
from retailpulse.llm.components import components

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a part of a large bucket; a cell holds two parts.
PART_ROWS = 4096
#: Buckets are compared together until they hold so many fingerprints.
CHUNK_ROWS = 32768
PLANES_PER_LOOK = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII case and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(df: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash`` (bigint).  Texts without words get 0; a column of that name is replaced."""
    new = T.StructType([T.StructField("simhash", T.LongType())])
    return with_text_columns(
        df, text_col, new, lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]], keep)


class BitPlanes:
    """Fingerprints stored vertically, to compare each with the one ``d`` rows on."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        width = (self.n + 7) // 8 + 1
        bits = np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(-1, 64).T
        # A copy for each shift within a byte, so that any move is a whole number of bytes.
        self.shifted = np.zeros((8, 64, width), np.uint8)
        for s in range(min(8, self.n)):
            packed = np.packbits(bits[:, s:], axis=1)
            self.shifted[s, :, : packed.shape[1]] = packed

    def near(self, d: int, same: np.ndarray, radius: int) -> np.ndarray:
        """Rows ``i`` where ``same[i]`` holds and row ``i + d`` differs in ``radius`` bits at most."""
        open_ = np.packbits(same)
        blocks = np.flatnonzero(open_)
        open_ = open_[blocks]
        counters = [np.zeros(len(blocks), np.uint8) for _ in range(radius.bit_length())]
        for start in range(0, 64, PLANES_PER_LOOK):
            if not len(blocks):
                break
            here = self.shifted[0, start : start + PLANES_PER_LOOK][:, blocks]
            there = self.shifted[d & 7, start : start + PLANES_PER_LOOK][:, blocks + (d >> 3)]
            differ = here ^ there
            for a, b in zip(differ[::2], differ[1::2]):
                # Two planes and the ones counter make a sum and a carry.
                half = counters[0] ^ a
                carry = (counters[0] & a) | (half & b)
                counters[0] = half ^ b
                for k in range(1, len(counters)):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                open_ = open_ & ~carry  # the counters overflowed
            above, equal = np.zeros_like(open_), np.full_like(open_, 255)
            for k in reversed(range(len(counters))):
                if radius >> k & 1:
                    equal = equal & counters[k]
                else:
                    above = above | (equal & counters[k])
                    equal = equal & ~counters[k]
            open_ = open_ & ~above
            left = np.flatnonzero(open_)
            if len(left) < len(blocks):
                blocks, open_ = blocks[left], open_[left]
                counters = [c[left] for c in counters]
        rows, bit = np.nonzero(np.unpackbits(open_[:, None], axis=1))
        return blocks[rows] * 8 + bit


def link_rows(values: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row it is linked with through rows of its own bucket; buckets are contiguous."""
    root = np.arange(len(values))
    rows = np.arange(len(values))  # of buckets that are longer than d
    sizes = np.diff(np.append(np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1)), len(bucket)))
    longer = np.repeat(sizes, sizes)
    planes, d = BitPlanes(values), 1
    while len(rows) > d:
        same = bucket[rows[:-d]] == bucket[rows[d:]]
        if not same.any():
            break
        near = planes.near(d, same, radius)
        left, right = rows[near], rows[near + d]
        apart = root[left] != root[right]
        if apart.any():
            for a, b in zip(left[apart].tolist(), right[apart].tolist()):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while (root != (up := root[root])).any():
                root = up
        d += 1
        if (keep := longer[rows] > d).sum() < len(rows) // 2:
            rows = rows[keep]
            planes = BitPlanes(values[rows])
    return root


def _bucket_links(id_type: pa.DataType, radius: int):
    """A function for Arrow batches sorted by cell and id, which emits links to each group's first id."""

    def links(table: pa.Table) -> pa.RecordBatch:
        cell = table.column("cell").to_numpy()
        values = table.column("simhash").to_numpy().view(np.uint64)
        root = link_rows(values, cell, radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        ids = table.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))],
                                          schema=pa.schema([("a", id_type), ("b", id_type)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < CHUNK_ROWS:
                continue
            table = pa.Table.from_batches(waiting)
            cell = table.column("cell").to_numpy()
            whole = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
            if whole:
                yield links(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    return run


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links between ids of distinct fingerprints, enough to connect all within the radius.

    ``prints`` has one row per fingerprint: ``simhash`` and ``id``.
    """
    n = radius + 2
    edges = [64 * k // n for k in range(n + 1)]
    parts = [F.shiftrightunsigned("simhash", lo).bitwiseAND((1 << (hi - lo)) - 1)
             for lo, hi in zip(edges, edges[1:])]
    pairs = list(combinations(range(n), 2))
    buckets = [F.xxhash64(F.lit(k), parts[a], parts[b]) for k, (a, b) in enumerate(pairs)]
    keyed = prints.select("simhash", "id", F.explode(F.array(*buckets)).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # A part meets every other part in one cell, and so do all pairs of the bucket.
    cells = keyed.join(shared, "bucket").select("simhash", "id", "bucket", "parts", part.alias("part"),
                                                other.alias("other"))
    cells = cells.select("simhash", "id", F.when(F.col("parts") == 1, F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))).alias("cell"))
    placed = cells.repartition("cell").sortWithinPartitions("cell", "id")
    kind = prints.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    return placed.mapInArrow(_bucket_links(to_arrow_type(kind), radius), schema)


def group_near_duplicates(df: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each row's id, ``simhash`` and ``component_id``, the smallest id of its group.

    Words are split at ASCII white space, A-Z compared as a-z.  Texts without
    words share fingerprint 0 and are linked like any other.  Repeated rows
    stay repeated.  Rows with a null id join the group of their fingerprint,
    and have a null group if no row with an id shares that fingerprint.
    Fingerprints are checkpointed, so texts are read once.
    """
    marked = fingerprints(df.select(text_col, id_col), text_col, [id_col], shingle_words).checkpoint()
    prints = marked.where(F.col(id_col).isNotNull()).groupBy("simhash").agg(F.min(id_col).alias("id")).checkpoint()
    found = components(near_links(prints, radius))
    groups = prints.join(found, prints["id"] == found["node"], "left").select(
        "simhash", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "simhash", "left").select(id_col, "simhash", "component_id")


def drop_near_duplicates(df: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one row of each group, the one with the smallest id, with all its columns.

    Rows are judged by their fingerprints alone, so those with a null or a
    repeated id are grouped like any other.  A row with an id goes before rows
    without; among equal ids a digest of the text decides.
    """
    row = F.concat_ws(" ", F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256),
                      F.col(id_col).cast("string"))
    marked = fingerprints(df.select(text_col, id_col, row.alias("_row")), text_col, [id_col, "_row"], shingle_words)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    prints = marked.groupBy("simhash").agg(F.min(order).alias("first")).checkpoint()
    found = components(near_links(prints.select("simhash", F.col("simhash").alias("id")), radius))
    first = prints.join(found, prints["simhash"] == found["node"], "left").groupBy(
        F.coalesce("component", "simhash")).agg(F.min("first").alias("first")).select(F.col("first.row").alias("_row"))
    return df.withColumn("_row", row).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(df.columns)


def fingerprint_digits(groups: DataFrame) -> DataFrame:
    """The groups with fingerprints as 16 hexadecimal digits."""
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
