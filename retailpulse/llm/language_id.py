"""Language identification word by word, with a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its affixes and inner
n-grams (three and four bytes, word ends marked) and of the word itself, a
learned lexicon.  Learned transition weights say how readily a text changes
its language.  Forward and backward messages combine both into each word's
probabilities, so a text that switches languages is labelled part by part.  A
document's language is the one with the largest total probability.

Messages run over all words of a slice at once: the chain is folded into rows
that advance together, each carrying its transfer matrix, and the rows are
then joined.  A new text resets the chain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import with_text_columns

UNDETERMINED = "und"
FEATURES = 1 << 17

#: Bounds of the training sample: documents per language, and characters taken from each.
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARS = 6000
#: Documents are dealt by a hash of id and text into so many shares, to draw some of them.
SHARES = 1_000_000_007
#: Training texts are cut into pieces and mixed, so that transitions are seen.
PIECE_WORDS = 30
BATCH_PIECES = 400
EPOCHS = 4
WEIGHT_RATE = 0.15
CHANGE_RATE = 0.5

# Letters become lower case, other ASCII bytes 0; bytes of other scripts stay.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256)).lower()
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def word_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words of the texts: (word of each feature, feature, words per text)."""
    raw = [(t or "").encode("utf-8", "surrogatepass").translate(_FOLD) for t in texts]
    joined = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0\0\0\0", np.uint8)
    letter = joined != 0
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    word_at = np.cumsum(begins, dtype=np.int32) - 1
    starts = np.flatnonzero(begins)
    limits = 1 + np.cumsum([len(r) + 1 for r in raw])
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    n = len(joined) - 4
    terms = [joined[k : n + k] * _MIX[k] for k in range(4)]
    three = terms[0] + terms[1] + terms[2]
    owners, features = [], []
    for grams, inside in ((three, letter[1 : n + 1]),
                          (three + terms[3] + np.uint32(1), letter[1 : n + 1] & letter[2 : n + 2])):
        at = np.flatnonzero(inside)
        mixed = grams[at]
        mixed ^= mixed >> 15
        mixed *= np.uint32(0x2C1B3C6D)
        mixed ^= mixed >> 13
        owners.append(word_at[at + 1])
        features.append(mixed)
    # The sum of a word's three-byte features stands for the word as a whole.
    whole = np.add.reduceat(features[0], np.searchsorted(owners[0], np.arange(len(starts))),
                            dtype=np.uint32) if len(starts) else np.empty(0, np.uint32)
    owners.append(np.arange(len(starts), dtype=np.int32))
    features.append(whole * np.uint32(0x297A2D39))
    return np.concatenate(owners), np.concatenate(features) >> np.uint32(32 - 17), counts


def run_messages(evidence: np.ndarray, transfer: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """Forward messages of a chain, each summing to 1.

    ``evidence`` is (words, labels); where ``resets`` holds, a new chain begins.
    """
    n, labels = evidence.shape
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    padded = np.ones((rows * width, labels), np.float32)
    padded[:n] = evidence
    first = np.zeros(rows * width, bool)
    first[:n] = resets
    padded, first = padded.reshape(rows, width, labels), first.reshape(rows, width)
    products = np.empty((width, rows, labels, labels), np.float32)
    state = np.broadcast_to(np.eye(labels, dtype=np.float32), (rows, labels, labels))
    transfer = transfer.astype(np.float32)
    for k in range(width):
        state = np.where(first[:, k, None, None], state.sum(-1, keepdims=True), state @ transfer)
        state = state * padded[:, k, None, :]
        state = state / state.sum((1, 2), keepdims=True)
        products[k] = state
    incoming = np.full((rows, labels), 1.0 / labels, np.float32)
    for r in range(1, rows):
        message = incoming[r - 1] @ products[-1, r - 1]
        incoming[r] = message / message.sum()
    out = (incoming[:, None, :] @ products)[:, :, 0].swapaxes(0, 1).reshape(-1, labels)[:n]
    return out / out.sum(-1, keepdims=True)


class LanguageModel:
    """Weights of the random field, and its training."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((len(labels), FEATURES), np.float32)
        self.changes = np.eye(len(labels))

    def evidence(self, owners: np.ndarray, features: np.ndarray, words: int) -> np.ndarray:
        scores = np.stack([np.bincount(owners, w[features], words) for w in self.weights], axis=1)
        return np.exp(np.clip(scores - scores.max(1, keepdims=True), -30, 0)).astype(np.float32)

    def messages(self, evidence: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward messages, and backward ones that include each word's own evidence."""
        resets = np.zeros(len(evidence) + 1, bool)
        ends = np.cumsum(counts)
        resets[ends - counts] = True
        transfer = np.exp(self.changes)
        forward = run_messages(evidence, transfer, resets[:-1])
        last = np.zeros(len(evidence), bool)
        last[ends[counts > 0] - 1] = True
        backward = run_messages(evidence[::-1], transfer.T, last[::-1])[::-1]
        return forward, backward

    def label_words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of each language, and the words per text."""
        owners, features, counts = word_features(texts)
        if not counts.sum() or not self.labels:
            return np.zeros((0, len(self.labels))), counts
        evidence = self.evidence(owners, features, counts.sum())
        forward, backward = self.messages(evidence, counts)
        joint = forward * backward / evidence
        return joint / joint.sum(1, keepdims=True), counts

    def fit(self, texts: list[str], languages: list[str], seed: int = 1) -> LanguageModel:
        """Maximise the likelihood of the languages of mixed pieces of the texts."""
        rng = np.random.default_rng(seed)
        pieces = []
        for text, language in zip(texts, languages):
            words = text.split()
            pieces += [(" ".join(words[a : a + PIECE_WORDS]), self.labels.index(language))
                       for a in range(0, len(words), PIECE_WORDS)]
        squares, change_squares = np.full_like(self.weights, 1e-2), np.full_like(self.changes, 1e-2)
        for _ in range(EPOCHS if len(self.labels) > 1 else 0):
            order = rng.permutation(len(pieces))
            for at in range(0, len(order), BATCH_PIECES):
                batch = [pieces[k] for k in order[at : at + BATCH_PIECES]]
                owners, features, counts = word_features([p for p, _ in batch])
                n = int(counts.sum())
                if not n:
                    continue
                truth = np.repeat([label for _, label in batch], counts)
                evidence = self.evidence(owners, features, n)
                forward, backward = self.messages(evidence, np.array([n]))
                joint = forward * backward / evidence
                error = -joint / joint.sum(1, keepdims=True)
                error[np.arange(n), truth] += 1
                for label, w in enumerate(self.weights):
                    step = np.bincount(features, error[owners, label], FEATURES).astype(np.float32)
                    squares[label] += step**2
                    w += WEIGHT_RATE * step / np.sqrt(squares[label])
                pairs = forward[:-1, :, None] * np.exp(self.changes) * backward[1:, None, :]
                step = -(pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
                np.add.at(step, (truth[:-1], truth[1:]), 1)
                change_squares += step**2
                self.changes += CHANGE_RATE * step / np.sqrt(change_squares)
        return self

    def identify(self, texts: list[str | None]) -> list[list]:
        """For each text its language, that language's share, and the shares of all languages in it."""
        shares, counts = self.label_words(texts)
        ends = np.cumsum(counts)
        sums = np.concatenate([np.zeros((1, len(self.labels))), np.cumsum(shares, axis=0)])
        names, scores, mixes = [], [], []
        for text, a, b in zip(texts, (ends - counts).tolist(), ends.tolist()):
            if not self.labels or a == b or not has_letter(text):
                found = (UNDETERMINED, 0.0, [])
            else:
                mean = np.clip((sums[b] - sums[a]) / (b - a), 0, 1)
                best = int(mean.argmax())
                found = (self.labels[best], float(mean[best]),
                         [(self.labels[k], float(mean[k])) for k in np.argsort(-mean) if mean[k] >= 0.01])
            for column, value in zip((names, scores, mixes), found):
                column.append(value)
        return [names, scores, mixes]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def training_sample(df: DataFrame, text_col: str, lang_col: str, id_col: str) -> DataFrame:
    """At most ``SAMPLE_DOCUMENTS`` labelled documents of each language, chosen by a hash of id and text.

    Rows without an id are drawn like others; rows that repeat both id and text
    count once.  A share of each language that holds about three times as many
    is drawn first, so no task ranks a whole language.
    """
    place = F.pmod(F.xxhash64(id_col, text_col), F.lit(SHARES)).cast("double")
    labelled = df.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.substring(F.col(text_col), 1, SAMPLE_CHARS).alias("text"), F.col(lang_col).alias("lang"), place.alias("place"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("place").alias("_n"))
    drawn = labelled.join(F.broadcast(sizes), "lang").where(
        F.col("place") * F.col("_n") <= 3 * SAMPLE_DOCUMENTS * SHARES).dropDuplicates(["lang", "place"])
    chosen = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    return drawn.withColumn("_k", chosen).where(F.col("_k") <= SAMPLE_DOCUMENTS).select("text", "lang", "place")


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit the random field on a bounded sample of labelled documents."""
    rows = sorted(training_sample(labelled, text_col, lang_col, id_col).collect(), key=lambda r: (r[1], r[2], r[0]))
    model = LanguageModel(sorted({r["lang"] for r in rows}))
    return model.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(df: DataFrame, model: LanguageModel, text_col: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, its ``score`` between 0 and 1, and ``lang_shares``, the languages of the text's words.

    Null texts and texts without letters are undetermined (``und``, score 0).
    Columns named like the new ones are replaced.
    """
    shipped = df.sparkSession.sparkContext.broadcast((model.labels, model.weights, model.changes))

    def make():
        own = LanguageModel([])
        own.labels, own.weights, own.changes = shipped.value
        return own.identify

    share = T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())])
    new = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                        T.StructField("lang_shares", T.ArrayType(share))])
    return with_text_columns(df, text_col, new, make, keep)


def is_identified(least_score: float = 0.0) -> Column:
    """Whether a document has a language, which makes up at least the given share of its words.

    By default texts that switch between many languages count, too.
    """
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)
