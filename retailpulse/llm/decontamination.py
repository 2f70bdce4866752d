"""Finding benchmark passages in training documents with sorted suffixes.

Documents are the shards of the search.  For each slice of documents a suffix
array is built over words: every position whose next words could start a
benchmark window, sorted by the words that follow.  Each benchmark suffix is
then binary-searched in it, which yields the range of places where its window
occurs; neighbouring windows join into the longest verbatim match.

Documents are never shuffled.  The benchmark is shipped to the executors in
blocks of at most ``BLOCK_BYTES`` of text, one pass over the documents each,
so its size is not limited.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import with_text_columns

WINDOW_WORDS = 10
BLOCK_BYTES = 32_000_000

MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
]))

# Bytes outside words become 0, A-Z become a-z; bytes of other scripts stay.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)).lower()
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, step in (("up", _STEP), ("down", _STEP_BACK)):
                powers = np.full(n, step, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up[:n], self.down[:n]


def hash_words(texts: list[str | None], powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in order, and the number of words per text."""
    raw = [(t or "").encode("utf-8", "surrogatepass").translate(_FOLD) for t in texts]
    joined = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
    edges = np.flatnonzero((joined[1:] != 0) != (joined[:-1] != 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = powers.upto(len(joined))
    sums = np.cumsum(joined * up, dtype=np.uint64)
    hashes = (sums[ends - 1] - sums[starts - 1]) * down[starts]
    limits = 1 + np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    return hashes, counts


class BenchmarkIndex:
    """The windows of a block of benchmark items, as packed sort keys.

    Words get small numbers from 1 on; 0 stands for any word outside the
    benchmark and for the end of a document.  As many numbers as fit are
    packed into each 63-bit key, so keys compare as the words do.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.powers, self.window = _Powers(), window
        self.item_ids = [i for i, _ in items]
        hashes, counts = hash_words([t for _, t in items], self.powers)
        self.vocabulary = np.unique(hashes)
        self.bits = max(1, int(len(self.vocabulary) + 1).bit_length())
        self.per_key = 63 // self.bits
        words = np.searchsorted(self.vocabulary, hashes) + 1
        windows: dict[tuple[int, ...], set[int]] = {}
        at = 0
        for item, n in enumerate(counts.tolist()):
            own = words[at : at + n].tolist()
            at += n
            for s in range(max(1, n - window + 1) if n else 0):
                windows.setdefault(tuple(own[s : s + window]), set()).add(item)
        self.sizes = np.array([len(w) for w in windows], np.int64)
        self.items = [sorted(s) for s in windows.values()]
        least, most = (np.full((window, len(windows)), pad, np.int64) for pad in (0, (1 << self.bits) - 1))
        for k, w in enumerate(windows):
            least[: len(w), k] = most[: len(w), k] = w
        self.least, self.most = self.pack(least), self.pack(most)
        # Only suffixes that begin as some window does can match; that is a pair of words if no window is shorter.
        self.lead = min(2, int(self.sizes.min(initial=window)))
        self.leads = np.unique([self.code(w[: self.lead]) for w in windows]) if windows else np.empty(0, np.int64)

    def code(self, words) -> np.ndarray | int:
        return words[0] if self.lead == 1 else (words[0] << self.bits) + words[1]

    def pack(self, words: np.ndarray) -> list[np.ndarray]:
        """Keys of word sequences given as one row per place in the sequence."""
        keys = []
        for first in range(0, len(words), self.per_key):
            key = np.zeros(words.shape[1], np.int64)
            for row in words[first : first + self.per_key]:
                key = (key << self.bits) + row
            keys.append(key)
        return keys

    def suffix_array(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The suffixes that can match, in order of their first words, with their keys."""
        padded = np.append(words, np.zeros(self.window, np.int64))
        code = self.code([padded[: len(words)], padded[1 : len(words) + 1]])
        near = np.searchsorted(self.leads, code)
        near[near == len(self.leads)] = 0
        places = np.flatnonzero(self.leads[near] == code)
        keys = self.pack(np.stack([padded[places + k] for k in range(self.window)]))
        order = np.lexsort(keys[::-1])
        return places[order], [k[order] for k in keys]

    @staticmethod
    def search(keys: list[np.ndarray], wanted: list[np.ndarray], after_equal: bool) -> np.ndarray:
        """Binary-search all wanted suffixes at once; the place before, or after, equal ones."""
        low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
        while (open_ := low < high).any():
            middle = np.minimum((low + high) >> 1, len(keys[0]) - 1)
            smaller, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for have, want in zip(keys, wanted, strict=True):
                value = have[middle]
                smaller |= equal & (value < want)
                equal &= value == want
            right = smaller | (equal & after_equal)
            low = np.where(open_ & right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    def find(self, texts: list[str | None]) -> tuple[list[int], list[list[tuple]]]:
        """For each text its number of words and its matches, by item and start."""
        hashes, counts = hash_words(texts, self.powers)
        matches: list[list[tuple]] = [[] for _ in texts]
        if not len(self.sizes) or not len(hashes):
            return counts.tolist(), matches
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        # One empty place after each text keeps matches inside it.
        text_of = np.repeat(np.arange(len(texts)), counts)
        words = np.zeros(len(hashes) + len(texts), np.int64)
        words[np.arange(len(hashes)) + text_of] = np.where(self.vocabulary[at] == hashes, at + 1, 0)
        places, keys = self.suffix_array(words)
        if not len(places):
            return counts.tolist(), matches
        first = self.search(keys, self.least, after_equal=False)
        last = self.search(keys, self.most, after_equal=True)
        found: dict[int, list[np.ndarray]] = {}
        for window in np.flatnonzero(last > first).tolist():
            where = places[first[window] : last[window]]
            for item in self.items[window]:
                found.setdefault(item, []).append(np.stack([where, where + self.sizes[window]]))
        begins = np.cumsum(counts + 1) - counts - 1
        for item in sorted(found, key=lambda i: self.item_ids[i]):
            start, end = np.concatenate(found[item], axis=1)
            order = np.argsort(start)
            start, end = start[order], end[order]
            fresh = np.flatnonzero(np.diff(start, prepend=-2) > 1)
            runs = zip(start[fresh].tolist(), end[np.append(fresh[1:], len(end)) - 1].tolist())
            owners = np.searchsorted(begins, start[fresh], side="right") - 1
            for text, (a, b) in zip(owners.tolist(), runs):
                matches[text].append((self.item_ids[item], a - int(begins[text]), b - int(begins[text])))
        return counts.tolist(), matches


def _blocks(benchmark: DataFrame, id_col: str, text_col: str):
    """The benchmark's items in lists of bounded text size, one at a time."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("i"),
                             F.col(text_col).cast("string").alias("t")).where("t is not null").distinct()
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    n = 1 + 2 * total // BLOCK_BYTES
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == k).collect()]


def covered_words(matches: Column) -> Column:
    """How many words lie inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans, start,
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["upto"]))).alias("n"),
            F.greatest(seen["upto"], s["end"]).alias("upto")),
        lambda seen: seen["n"].cast("long"))


def find_contamination(df: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "item_id",
                       benchmark_text_col: str = "text", window: int = WINDOW_WORDS,
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``matches``: the benchmark passages each document repeats.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter item; words are runs of letters, digits and non-ASCII characters,
    compared without regard to the case of A-Z.  ``matches`` holds the
    longest runs of such passages with their word positions, ``n_hit`` the
    number of words inside any.  Null and empty texts have no words and no
    matches; an item without words matches nothing; a null item id counts as
    an empty one.  Columns named like the new ones are replaced.
    """
    kept = [c for c in (keep if keep is not None else df.columns)
            if c.lower() not in ("n_words", "n_hit", "matches")]
    spark = df.sparkSession
    out = df.select(F.col(text_col).cast("string").alias("_searched"), *[F.col(f"`{c}`") for c in kept])
    parts: list[str] = []
    blocks = iter(_blocks(benchmark, id_col, benchmark_text_col))
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        part = f"_matches_{len(parts)}"
        shipped = spark.sparkContext.broadcast(block)

        def make(shipped=shipped):
            index = BenchmarkIndex(shipped.value, window)
            return lambda texts: list(index.find(texts))

        new = T.StructType([T.StructField("n_words", T.LongType()), T.StructField(part, MATCHES)])
        carry = kept + parts + ["_searched"] * (following is not None)
        out = with_text_columns(out, "_searched", new, make, carry)
        parts.append(part)
        block = following
    matches = F.concat(*parts)
    return out.select(*[F.col(f"`{c}`") for c in kept], "n_words", matches.alias("matches")) \
        .withColumn("n_hit", covered_words(F.col("matches")))


def remove_contaminated(df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that repeat no benchmark passage, with their own columns."""
    marked = find_contamination(df, benchmark, **options)
    return marked.where("n_hit = 0").select(*[F.col(f"`{c}`") for c in df.columns])


def contamination_digests(found: DataFrame) -> DataFrame:
    """Per document: word and hit counts, and a digest of the items found in it."""
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
