"""Auditing how the sources of a corpus differ in their vocabulary.

Terms are counted per language and source.  Within a task, terms are packed by
length: up to 8 bytes into one integer, up to 16 into two, and both are radix-sorted,
so equal terms lie side by side and are counted as runs.  Longer terms go to
buckets by length, each sorted as bytes.  Spark adds up the counts.

Two shares p and q of a term, in billionths, contribute floor((p - q)^2 / (p + q)).
The sum over all terms tells how far two sources differ (a triangular
discrimination); the largest contributions tell what marks a source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.llm.batches import text_slices

CHUNK_BYTES = 12_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARE_UNIT = 1_000_000_000
#: Kept counts that one task compares at a time, and cells of its table of terms and sources.
BLOCK_ROWS = 200_000
TABLE_CELLS = 2_000_000

# Letters become lower case, other ASCII characters separate terms; bytes of other scripts stay.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256)).lower()


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order by several 64-bit integers, the first being the most significant."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)[order]
            order = order[np.argsort(digit, kind="stable")]  # numpy sorts 16-bit integers by radix
    return order


def packed_terms(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort the terms in buckets by length: (place of each term, its order in the bucket, terms as bytes)."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    short = np.flatnonzero(sizes <= 16)
    for part, count in ((short[sizes[short] <= 8], 1), (short[sizes[short] > 8], 2)):
        packed = []
        for k in range(count):
            held = np.clip(sizes[part] - 8 * k, 0, 8).astype(np.uint64)
            spare = np.uint64(8) * (np.uint64(8) - held)
            packed.append(words[starts[part] + 8 * k].astype(np.uint64) >> spare << spare)
        if len(part):
            table = np.stack(packed, axis=1).astype(">u8")
            yield part, radix_order(packed), table.view(f"S{8 * count}")[:, 0]
    long = np.flatnonzero(sizes > 16)
    widths = np.ceil(np.log2(sizes[long])).astype(int)
    for width in np.unique(widths):
        part = long[widths == width]
        terms = np.array([data[a : a + n].tobytes() for a, n in zip(starts[part], sizes[part])], f"S{1 << width}")
        yield part, np.argsort(terms, kind="stable"), terms


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Count the terms of texts that are ordered by group: (group, term, occurrences, texts with the term)."""
    data = np.frombuffer(b"\0".join([b"", *texts]).translate(_FOLD) + bytes(17), np.uint8)
    edges = np.flatnonzero(np.diff(data != 0))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts)
    for part, order, terms in packed_terms(data, starts, ends - starts):
        # The order is stable, so a term's occurrences stay in the order of texts and groups.
        texts_sorted, terms = text_of[part[order]], terms[order]
        groups_sorted = groups[texts_sorted]
        new_term = np.append(True, terms[1:] != terms[:-1])
        new_run = new_term | np.append(True, groups_sorted[1:] != groups_sorted[:-1])
        new_text = new_term | np.append(True, texts_sorted[1:] != texts_sorted[:-1])
        runs = np.flatnonzero(new_run)
        yield groups_sorted[runs], terms[runs], np.diff(np.append(runs, len(terms))), np.add.reduceat(new_text.astype(int), runs)


def term_counts(df: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Partial counts: (lang, source, term, n, texts) per chunk of texts."""
    schema = "lang string, source string, term string, n long, texts long"
    names = ["lang", "source", "term", "n", "texts"]

    def counted(rows: list[tuple[str, str, bytes]]) -> Iterator[pa.RecordBatch]:
        rows.sort(key=lambda r: r[:2])
        keys = sorted({r[:2] for r in rows})
        number = {key: k for k, key in enumerate(keys)}
        langs, sources = (np.array(column, object) for column in zip(*keys))
        groups = np.array([number[r[:2]] for r in rows])
        for group, terms, n, texts in count_terms([r[2] for r in rows], groups):
            by_group = np.argsort(group, kind="stable")
            group = group[by_group]
            columns = [pa.array(langs[group], pa.string()), pa.array(sources[group], pa.string()),
                       pa.array(terms[by_group].tolist(), pa.binary()).cast(pa.string()),
                       pa.array(n[by_group]), pa.array(texts[by_group])]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for piece in text_slices(batch):
                texts = piece.column(0).cast(pa.binary()).to_pylist()
                rows += zip(piece.column(1).to_pylist(), piece.column(2).to_pylist(), texts)
                held += sum(map(len, texts))
                if held >= CHUNK_BYTES:
                    yield from counted(rows)
                    rows, held = [], 0
        if rows:
            yield from counted(rows)

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, lang_col, source_col)]
    return df.select(*[c.alias(name) for c, name in zip(columns, ("text", "lang", "source"))]).mapInArrow(run, schema)


def smoothed_share(n: Column, size: Column) -> Column:
    """1 + floor(billion * (n + 2) / size), exact for any counts."""
    grown = (n + 2).cast("decimal(20,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", grown, size.cast("decimal(20,0)"))


def contribution(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_sums(counts: DataFrame, groups: DataFrame, blocks: int) -> DataFrame:
    """Sum the contributions of all terms for every two sources of a language, as (lang, source, item, value).

    Terms are dealt into blocks; each block meets the list of its language's sources.
    """
    schema = "lang string, source string, item string, value long"

    def compare(rows: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources.column("source").to_pylist()
        place = {name: k for k, name in enumerate(names)}
        order = np.argsort(terms := rows.column("term").to_numpy(), kind="stable")
        number = np.empty(len(terms), int)
        number[order] = np.cumsum(np.append(False, terms[order][1:] != terms[order][:-1])) if len(terms) else 0
        column = np.array([place[s] for s in rows.column("source").to_pylist()], int)
        share = rows.column("p").to_numpy()
        absent = sources.column("absent").to_numpy()
        sums = np.zeros((len(names), len(names)), np.int64)
        height = max(1, TABLE_CELLS // len(names))
        for first in range(0, int(number.max(initial=-1)) + 1, height):
            here = np.flatnonzero((number >= first) & (number < first + height))
            table = np.tile(absent[:, None], (1, int(number[here].max()) - first + 1))
            table[column[here], number[here] - first] = share[here]
            for k in range(len(names) - 1):
                others = table[k + 1 :]
                sums[k, k + 1 :] += ((others - table[k]) ** 2 // (others + table[k])).sum(axis=1)
        a, b = np.triu_indices(len(names), 1)
        values, names = sums[a, b], np.array(names, object)
        lang = sources.column("lang")[0].as_py()
        columns = [[lang] * 2 * len(a), np.append(names[a], names[b]), np.append(names[b], names[a]), np.append(values, values)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()])],
                        names=["lang", "source", "item", "value"])

    rows = counts.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    lists = groups.select("lang", "source", "absent", F.explode(numbers).alias("block"))
    parts = rows.groupBy("lang", "block").cogroup(lists.groupBy("lang", "block")).applyInArrow(compare, schema)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(df: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the vocabulary of each language's sources.

    A language keeps the terms found in at least ten of its texts.  Returns
    (lang, source, part, item, value, rank), ranked within source and part by value,
    ties by item.  Part ``pair`` has each other source of the language and its
    distance; part ``term`` the ten terms that most mark the source against the
    whole language.  Null texts, languages and sources count as empty
    strings; a source without terms is compared like any other.  Repeated rows
    count as often as they occur, and columns not named are ignored.
    """
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(df, text_col, lang_col, source_col).repartition("lang", "term").groupBy(
        "lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    kept = counts.withColumns({
        "lang_n": F.sum("n").over(of_term), "texts": F.sum("texts").over(of_term),
        "first": (F.col("source") == F.min("source").over(of_term)).cast("long"),
    }).where(F.col("texts") >= LEAST_DOCUMENTS).select("lang", "source", "term", "n", "lang_n", "first").checkpoint()

    of_lang = Window.partitionBy("lang")
    named = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                        for c, name in ((lang_col, "lang"), (source_col, "source"))]).distinct()
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.sum("first").alias("terms"))
    size = F.coalesce("size", F.lit(0))
    terms = 2 * F.coalesce(F.sum("terms").over(of_lang), F.lit(0))
    groups = named.join(sums, ["lang", "source"], "left").select(
        "lang", "source", (size + terms).alias("whole"), (F.sum(size).over(of_lang) + terms).alias("lang_whole")).withColumn(
        "absent", F.when(F.col("whole") > 0, smoothed_share(F.lit(0), F.col("whole"))).otherwise(1)).checkpoint()

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", smoothed_share(F.col("n"), F.col("whole")).alias("p"),
        smoothed_share(F.col("lang_n"), F.col("lang_whole")).alias("q"))
    pairs = pair_sums(shares, groups, 1 + kept.count() // BLOCK_ROWS)
    marks = shares.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                         contribution(F.col("p"), F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    top = marks.withColumn("rank", place).where(F.col("rank") <= TOP_TERMS).withColumn("part", F.lit("term"))
    return pairs.withColumn("rank", place).withColumn("part", F.lit("pair")).select(columns).unionByName(top.select(columns))
