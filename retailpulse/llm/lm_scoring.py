"""Scoring texts with a log-bilinear language model trained on the corpus.

The model predicts a word from the two words before it.  Every word seen often
enough has vectors of its own; the end of a text has too, and all rarer words
share one unit, in which they are told apart by their smoothed frequency.  A
context is the sum of two word vectors, each scaled by its position.  Units are
grouped by frequency: the model first predicts the group, then the unit within
it, so a normalised probability takes two short matrix products in place of one
over the whole vocabulary.

Training is noise-contrastive estimation, spread over Spark tasks: in each
round every task continues from the same parameters on its own chunks, and the
results are averaged.  The rounds share out the tokens of each chunk, so the model
learns from every training token.  The vocabulary grows with the corpus.

Words are numbered per chunk of documents, so the corpus travels as integers.
A chunk asks for the corpus counts of its distinct words once, through a
shuffle by word; no dictionary of all words is ever held in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from retailpulse.llm.batches import text_slices

CHUNK_BYTES = 8_000_000
SMOOTHING = 0.1

#: Units: the end of a text, all rarer words, and words with vectors of their own.
END, OTHER, FIRST_WORD = 0, 1, 2
#: A word gets its own vectors if it occurs this often, counting chunks that hold it more than once.
LEAST_COUNT = 20
#: Bound of the table that every task holds: the most frequent words up to this number (about 5 MB).
MOST_WORDS = 1 << 15
#: The end of a text as a word; no word holds white space.
END_WORD = b"\n"

DIMENSIONS = 16
#: Noise rows that a batch shares, for the group and within each group.
NOISE = 12
BATCH = 1 << 14
ROUNDS = 3
#: Each round takes at least this many steps; a small corpus is gone through repeatedly.
STEPS = 100
RATE = 0.1
#: Chunk partitions that one training task reads, and trained models that are averaged at once.
PARTITIONS_PER_TRAINER = 4
AVERAGED = 16
#: Tokens whose probabilities are computed together, so that their scores stay in the processor's cache.
BLOCK = 1 << 11


def chunk_texts(df: DataFrame, text_col: str, id_col: str, train: Column) -> DataFrame:
    """One row per chunk of documents: its distinct words, and all texts as compressed numbers of these words."""
    id_type = df.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("train", T.ArrayType(T.BooleanType())), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("tokens", T.BinaryType()), T.StructField("words", T.BinaryType())])
    kinds = [to_arrow_type(f.dataType) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0

        def fresh():
            number: defaultdict[bytes, int] = defaultdict()
            number.default_factory = number.__len__
            number[END_WORD]
            return number, [], [], [], []

        def row():
            chunk = (TaskContext.get().partitionId() << 32) + made
            packed = pa.compress(b"".join(tokens), "zstd", asbytes=True)
            values = [chunk, ids, flags, sizes, packed, b" ".join(number)]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=schema.names)

        number, ids, flags, sizes, tokens = fresh()
        held = 0
        for batch in batches:
            for piece in text_slices(batch):
                for text, flag, key in zip(*(c.to_pylist() for c in piece.columns)):
                    raw = (text or "").encode("utf-8", "surrogatepass").lower().split()
                    raw.append(END_WORD)
                    tokens.append(np.fromiter(map(number.__getitem__, raw), "<i4", len(raw)).tobytes())
                    ids.append(key)
                    flags.append(bool(flag))
                    sizes.append(len(raw))
                    held += len(text or "")
                if held >= CHUNK_BYTES:
                    yield row()
                    made, held = made + 1, 0
                    number, ids, flags, sizes, tokens = fresh()
        if ids:
            yield row()

    return df.select(F.col(text_col).cast("string"), train, F.col(id_col)).mapInArrow(run, schema)


def _tokens(row: dict) -> np.ndarray:
    """A chunk's texts as places in its list of words."""
    return np.frombuffer(pa.decompress(row["tokens"], 4 * sum(row["sizes"]), "zstd", asbytes=True), "<i4")


def _training_tokens(row: dict) -> np.ndarray:
    return _tokens(row)[np.repeat(np.array(row["train"], bool), row["sizes"])]


def word_requests(chunks: DataFrame, least: int = 0) -> DataFrame:
    """Each chunk's distinct words with their training counts, as (chunk, place, word, n).

    Words that occur less than ``least`` times in a chunk's training texts are left out.
    """
    schema = "chunk long, place int, word binary, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                words = np.array(row["words"].split(b" "), object)
                own = _training_tokens(row)
                n = np.bincount(own, minlength=len(words))
                place = np.flatnonzero(n >= least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), row["chunk"])), pa.array(place.astype(np.int32)),
                     pa.array(words[place], pa.binary()), pa.array(n[place])], names=["chunk", "place", "word", "n"])

    return chunks.select("chunk", "train", "sizes", "tokens", "words").mapInArrow(run, schema)


def frequent_words(chunks: DataFrame) -> list[tuple[bytes, int]]:
    """The words with vectors of their own and their counts, most frequent first."""
    counts = word_requests(chunks, 2).where(F.col("word") != F.lit(END_WORD))
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    return [(bytes(r["word"]), r["n"]) for r in top.orderBy(F.desc("n"), "word").limit(MOST_WORDS).collect()]


def words_before(units: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the units two places and one place before it; texts begin after two ends."""
    before = np.concatenate([[END, END], units])
    two, one = before[:-2].copy(), before[1:-1].copy()
    starts = np.cumsum(sizes) - sizes
    two[starts] = one[starts] = END
    two[starts[sizes > 1] + 1] = END
    return two, one


def summed(rows: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the changes of each."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[starts], np.add.reduceat(changes[order], starts, axis=0)


class LogBilinearModel:
    """Vectors of units and groups, and position scales, fitted from the frequencies of all units.

    ``target`` holds a row per unit, then one per group; its last column is the bias.
    """

    def __init__(self, counts: np.ndarray, seed: int = 1):
        n = len(counts)
        groups = int(np.ceil(np.sqrt(n / 2)))
        self.edges = np.unique(np.round(n * (np.arange(groups + 1) / groups) ** 2).astype(np.int64))
        self.group = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        share = (counts + SMOOTHING) / (counts + SMOOTHING).sum()
        self.upto = np.concatenate([[0.0], np.cumsum(share)])
        of_groups = np.add.reduceat(share, self.edges[:-1])
        self.log_noise = np.log(np.concatenate([share / of_groups[self.group], of_groups])).astype(np.float32)
        self.context = np.random.default_rng(seed).normal(0, 0.3, (n, DIMENSIONS)).astype(np.float32)
        self.target = np.zeros((len(self.log_noise), DIMENSIONS + 1), np.float32)
        self.target[:, -1] = self.log_noise
        self.scale = np.ones((2, DIMENSIONS), np.float32)
        # The squared steps so far of each row, which slow down its next ones.
        self.squares = [np.full((len(p), 1), 1e-6, np.float32) for p in (self.context, self.target, self.scale)]

    def parameters(self) -> list[np.ndarray]:
        return [self.context, self.target, self.scale, *self.squares]

    def packed(self) -> bytes:
        return b"".join(p.tobytes() for p in self.parameters())

    def unpack(self, packed: bytes) -> LogBilinearModel:
        values, at = np.frombuffer(packed, np.float32), 0
        for p in self.parameters():
            p[:] = values[at : at + p.size].reshape(p.shape)
            at += p.size
        return self

    def expected(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        """The vector that each context predicts, with a one for the bias."""
        out = np.ones((len(one), DIMENSIONS + 1), np.float32)
        out[:, :-1] = self.context[one] * self.scale[0] + self.context[two] * self.scale[1]
        return out

    def _noise(self, rng: np.random.Generator, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Units drawn by frequency from the ranges ``low`` to ``high``, for each row."""
        drawn = self.upto[low][:, None] + rng.random((len(low), NOISE)) * (self.upto[high] - self.upto[low])[:, None]
        return np.clip(np.searchsorted(self.upto, drawn, side="right") - 1, low[:, None], high[:, None] - 1)

    def _contrast(self, expected: np.ndarray, own: np.ndarray, noise: np.ndarray, pull: np.ndarray) -> list[np.ndarray]:
        """Tell each context's own row from the noise rows; returns the changes of both, and adds the contexts' to ``pull``."""
        vectors, others, drawn = self.target[own], self.target[noise], np.float32(np.log(len(noise)))
        hit = np.einsum("ij,ij->i", expected, vectors) - (self.log_noise[own] + drawn)
        miss = (self.log_noise[noise] + drawn) - expected @ others.T
        # Below the bound exp() stays finite.
        hit = 1 / (1 + np.exp(np.minimum(hit, 30)))[:, None]
        miss = -1 / (1 + np.exp(np.minimum(miss, 30)))
        pull += hit * vectors[:, :-1] + miss @ others[:, :-1]
        return [hit * expected, miss.T @ expected]

    def fit(self, units: np.ndarray, sizes: np.ndarray, steps: int, rng: np.random.Generator,
            order: np.ndarray | None = None) -> LogBilinearModel:
        """Noise-contrastive steps for the group and for the unit within it, ``steps`` or more.

        They go through the tokens at the places ``order``, by default all in random order, at least once.
        """
        order = rng.permutation(len(units)) if order is None else order
        steps = max(steps, -(-len(order) // BATCH))
        two, one = words_before(units, sizes)
        n = len(self.context)
        for at in np.array_split(np.resize(order, max(len(order), steps * BATCH)), steps):
            at = at[np.argsort(self.group[units[at]].astype(np.int16), kind="stable")]
            word, near, far = units[at], one[at], two[at]
            group, expected = self.group[word], self.expected(far, near)
            pull = np.zeros((len(at), DIMENSIONS), np.float32)
            noise = n + self.group[self._noise(rng, np.array([0]), np.array([n]))[0]]
            rows, changes = [n + group, noise], self._contrast(expected, n + group, noise, pull)
            ends = np.searchsorted(group, np.arange(len(self.edges)))
            present = np.flatnonzero(np.diff(ends))
            for g, noise in zip(present, self._noise(rng, self.edges[present], self.edges[present + 1])):
                own = slice(ends[g], ends[g + 1])
                rows += [word[own], noise]
                changes += self._contrast(expected[own], word[own], noise, pull[own])
            scales = np.stack([(pull * self.context[near]).sum(0), (pull * self.context[far]).sum(0)])
            pulls = np.concatenate([pull * self.scale[0], pull * self.scale[1]])
            for p, q, at, change in zip(self.parameters(), self.squares,
                                        (np.concatenate([near, far]), np.concatenate(rows), np.arange(2)),
                                        (pulls, np.concatenate(changes), scales)):
                at, change = summed(at, change)
                q[at] += (change**2).mean(1, keepdims=True)
                p[at] += RATE * change / np.sqrt(q[at])
        return self

    def log_probabilities(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after its context, over all units."""
        out = np.empty(len(word))
        n, group = len(self.context), self.group[word]
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(len(self.edges)))

        def add(at: np.ndarray, first: int, last: int, own: np.ndarray) -> np.ndarray:
            scores = self.expected(two[at], one[at]) @ self.target[first:last].T
            np.clip(scores, -80, 80, out=scores)  # within reach of single precision
            found = scores[np.arange(len(at)), own - first]
            return found - np.log(np.exp(scores, out=scores) @ np.ones(last - first, np.float32))

        for start in range(0, len(word), BLOCK):
            at = np.arange(start, min(start + BLOCK, len(word)))
            out[at] = add(at, n, len(self.target), n + group[at])
        for g in np.flatnonzero(np.diff(ends)):
            for start in range(ends[g], ends[g + 1], BLOCK):
                at = order[start : min(start + BLOCK, ends[g + 1])]
                out[at] += add(at, self.edges[g], self.edges[g + 1], word[at])
        return out / np.log(10)


def averaged(models: DataFrame, count: int) -> DataFrame:
    """One row with the mean of ``count`` trained models (part, tokens, packed), weighted by their tokens."""

    def merge(group: pa.Table) -> pa.Table:
        weights = group.column("tokens").to_numpy()
        total = sum(np.frombuffer(p.as_py(), np.float32) * (w / weights.sum())
                    for p, w in zip(group.column("packed"), weights))
        return pa.table({"part": group.column("part")[:1], "tokens": pa.array([weights.sum()]),
                         "packed": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    while True:
        count = -(-count // AVERAGED)
        models = models.withColumn("part", F.col("part") % count).groupBy("part").applyInArrow(merge, models.schema)
        if count == 1:
            return models


def _chunk_units(row: dict, units: dict[bytes, int]) -> np.ndarray:
    """A chunk's training tokens as units."""
    return np.array([units.get(w, OTHER) for w in row["words"].split(b" ")])[_training_tokens(row)]


def unit_counts(chunks: DataFrame, units: dict[bytes, int]) -> np.ndarray:
    """How often each unit occurs in the training texts of all chunks."""
    shipped = chunks.sparkSession.sparkContext.broadcast(units)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(shipped.value) + 1, np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                n += np.bincount(_chunk_units(batch.slice(k, 1).to_pylist()[0], shipped.value), minlength=len(n))
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], names=["unit", "n"])

    counts = np.zeros(len(units) + 1)
    found = chunks.select("train", "sizes", "tokens", "words").mapInArrow(run, "unit long, n long")
    for row in found.groupBy("unit").agg(F.sum("n").alias("n")).collect():
        counts[row["unit"]] = row["n"]
    return counts


def train_model(chunks: DataFrame, frequent: list[tuple[bytes, int]]) -> LogBilinearModel:
    """Fit the model to all training texts of all chunks, in rounds of parallel training and averaging."""
    units = {END_WORD: END} | {w: k for k, (w, _) in enumerate(frequent, FIRST_WORD)}
    counts = unit_counts(chunks, units)
    model = LogBilinearModel(counts)
    in_training = chunks.where(F.exists("train", lambda t: t)).count()
    trainers = -(-chunks.rdd.getNumPartitions() // PARTITIONS_PER_TRAINER)
    source = chunks.select("chunk", "train", "sizes", "tokens", "words").coalesce(max(1, trainers))
    for number in range(ROUNDS if in_training else 0):
        shipped = chunks.sparkSession.sparkContext.broadcast((counts, units, model.packed()))

        def run(batches: Iterator[pa.RecordBatch], number=number, shipped=shipped) -> Iterator[pa.RecordBatch]:
            counts, units, packed = shipped.value
            own, seen = LogBilinearModel(counts).unpack(packed), 0
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1).to_pylist()[0]
                    tokens = _chunk_units(row, units)
                    if len(tokens):
                        # The same order in every round, of which each round takes its share.
                        order = np.random.default_rng(row["chunk"]).permutation(len(tokens))[number::ROUNDS]
                        own.fit(tokens, np.array(row["sizes"])[np.array(row["train"], bool)], -(-STEPS // in_training),
                                np.random.default_rng([number, row["chunk"]]), order)
                        seen += len(tokens)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([seen], pa.int64()),
                     pa.array([own.packed()], pa.binary())], names=["part", "tokens", "packed"])

        models = source.mapInArrow(run, "part long, tokens long, packed binary")
        model.unpack(averaged(models, max(1, trainers)).first()["packed"])
    return model


def score_texts(df: DataFrame, train: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Score every text by corpus frequency and by a model learned from the rows where ``train`` holds.

    Returns a row per text: its id, ``train``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens`` (all training
    tokens), ``base_score`` (log10 probability by smoothed frequency) and
    ``score`` (log10 probability by the model).  Words are split at ASCII white
    space, A-Z compared as a-z.  Null and empty texts hold only the end.
    Repeated rows stay repeated and count as often.
    """
    chunks = chunk_texts(df, text_col, id_col, F.coalesce(train, F.lit(False)).alias("train")).checkpoint()
    frequent = frequent_words(chunks)
    shipped = df.sparkSession.sparkContext.broadcast(train_model(chunks, frequent))
    units = df.sparkSession.createDataFrame(
        [(END_WORD, END)] + [(w, k) for k, (w, _) in enumerate(frequent, FIRST_WORD)], "word binary, unit long")

    by_word = Window.partitionBy("word")
    counted = word_requests(chunks).select(
        "chunk", "place", "word", F.sum("n").over(by_word).alias("c"),
        (F.col("chunk") == F.min("chunk").over(by_word)).alias("first")).join(F.broadcast(units), "word", "left").select(
        "chunk", "place", "c", "first", F.coalesce("unit", F.lit(OTHER)).cast("int").alias("unit"))
    schema = T.StructType([
        T.StructField(id_col, df.schema[id_col].dataType), T.StructField("train", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("n_other", T.LongType()), T.StructField("base", T.DoubleType()),
        T.StructField("other", T.DoubleType()), T.StructField("model", T.DoubleType()),
        T.StructField("distinct", T.LongType())])
    kinds = [to_arrow_type(f.dataType) for f in schema.fields]

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        place = words.column("place").to_numpy()
        c, kind = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        c[place], kind[place] = words.column("c").to_numpy(), words.column("unit").to_numpy()
        tokens, sizes = _tokens(row), np.array(row["sizes"], np.int64)
        own = kind[tokens]
        logs = np.log10(c + SMOOTHING)
        starts = np.cumsum(sizes) - sizes
        is_other = own == OTHER
        per_text = [np.add.reduceat(v, starts) for v in (
            (c > 0)[tokens].astype(np.int64), is_other.astype(np.int64), logs[tokens],
            np.where(is_other, logs[tokens], 0.0), shipped.value.log_probabilities(*words_before(own, sizes), own))]
        distinct = np.zeros(len(sizes), np.int64)
        distinct[0] = (words.column("first").to_numpy() & (words.column("c").to_numpy() > 0)).sum()
        columns = [row["ids"], row["train"], sizes, *per_text, distinct]
        return pa.Table.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds)], names=schema.names)

    parts = chunks.drop("words").groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(score, schema)
    parts = parts.checkpoint()
    total = parts.agg(F.sum(F.when(F.col("train"), F.col("n_tokens"))).alias("n"),
                      F.sum(F.when(F.col("train"), F.col("n_other"))).alias("other"),
                      F.sum("distinct").alias("distinct")).first()
    n, other, distinct = (total[k] or 0 for k in ("n", "other", "distinct"))
    log_all = float(np.log10(n + SMOOTHING * (distinct + 1)))
    # The words without vectors of their own; the end has some if any text was trained on.
    rest = max(0, distinct - len(frequent) - (n > 0))
    log_other = float(np.log10(other + SMOOTHING * (rest + 1)))
    return parts.select(
        id_col, "train", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * log_all).alias("base_score"),
        (F.col("model") + F.col("other") - F.col("n_other") * log_other).alias("score"))
