"""Byte-pair encoding and decoding with the merges of a tokenizer file.

A word's merges follow a segment tree over its adjacent symbol pairs.  A leaf
holds the pair's merge rank and position, an inner node the smaller of its
children, so the root names the leftmost pair of lowest rank.  A merge changes
three leaves, each updated along one path to the root, until the root shows
that no pair can merge.

Most words are short: :class:`TreeForest` merges many of them at a time, one
tree per array row.  Longer ones go through :func:`merge_long`, the same tree
for a single word.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import with_text_columns

WORD_CACHE = 250_000
FOREST_SYMBOLS = 64
NO_PAIR = np.int64(1) << 62


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and the splitting rule of one tokenizer file.

    Supports the word-end byte-level kind: Unicode normalisation to NFC, lower
    case, white space dropped, and a suffix on each word's last symbol.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        ids = dict(model["vocab"])
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in (ids | self.specials).items()}
        suffix = model["end_of_word_suffix"]
        alphabet = byte_alphabet()
        self.inner = np.array([ids[c] for c in alphabet], np.int64)
        self.last = np.array([ids[c + suffix] for c in alphabet], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(self.token) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(-1))
        self.ranks = np.append(order, 0)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.rank_of = {int(k): r for r, k in enumerate(keys)}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where the pair never merges."""
        keys = left * self.size + right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def symbols(self, word: bytes) -> np.ndarray:
        raw = np.frombuffer(word, np.uint8)
        out = self.inner[raw]
        out[-1] = self.last[raw[-1]]
        return out


class TreeForest:
    """Merges words of at most ``leaves + 1`` symbols together, a segment tree in each row."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes], leaves: int):
        self.v, self.leaves, n = vocabulary, leaves, len(words)
        sizes = np.array([len(w) for w in words])
        raw = np.zeros((n, leaves + 1), np.uint8)
        raw[np.arange(leaves + 1) < sizes[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        self.symbol = self.v.inner[raw]
        rows = np.arange(n)
        self.symbol[rows, sizes - 1] = self.v.last[raw[rows, sizes - 1]]
        # Neighbours of each symbol; ``end`` stands for none on either side.
        self.end = leaves + 1
        self.alive = np.arange(leaves + 1) < sizes[:, None]
        places = np.arange(leaves + 1)
        self.next = np.where(places + 1 < sizes[:, None], places + 1, self.end)
        self.before = np.tile(np.where(places > 0, places - 1, self.end), (n, 1))
        ranks = self.v.pair_ranks(self.symbol[:, :-1], self.symbol[:, 1:])
        leaf = np.where((ranks >= 0) & (places[1:] < sizes[:, None]), ranks * leaves + places[:-1], NO_PAIR)
        self.tree = np.full((n, 2 * leaves), NO_PAIR)
        self.tree[:, leaves:] = leaf
        for node in range(leaves - 1, 0, -1):
            self.tree[:, node] = np.minimum(self.tree[:, 2 * node], self.tree[:, 2 * node + 1])

    def set_leaves(self, rows: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
        node = places + self.leaves
        self.tree[rows, node] = values
        while node.size and node[0] > 1:
            node = node >> 1
            self.tree[rows, node] = np.minimum(self.tree[rows, 2 * node], self.tree[rows, 2 * node + 1])

    def set_pairs(self, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        there = (left != self.end) & (right != self.end)
        rows, left, right = rows[there], left[there], right[there]
        ranks = self.v.pair_ranks(self.symbol[rows, left], self.symbol[rows, right])
        self.set_leaves(rows, left, np.where(ranks >= 0, ranks * self.leaves + left, NO_PAIR))

    def merge(self) -> list[bytes]:
        """Each word's token ids, packed."""
        rows = np.flatnonzero(self.tree[:, 1] < NO_PAIR)
        while rows.size:
            rank, left = np.divmod(self.tree[rows, 1], self.leaves)
            right = self.next[rows, left]
            after = self.next[rows, right]
            self.symbol[rows, left] = self.v.merged[rank]
            self.alive[rows, right] = False
            self.next[rows, left] = after
            linked = after != self.end
            self.before[rows[linked], after[linked]] = left[linked]
            gone = right < self.leaves  # the last symbol starts no pair
            self.set_leaves(rows[gone], right[gone], np.full(int(gone.sum()), NO_PAIR))
            # The merged pair's own leaf goes too where nothing follows.
            self.set_leaves(rows[~linked], left[~linked], np.full(int((~linked).sum()), NO_PAIR))
            self.set_pairs(rows, left, after)
            self.set_pairs(rows, self.before[rows, left], left)
            rows = rows[self.tree[rows, 1] < NO_PAIR]
        flat = self.symbol[self.alive].astype("<u4").tobytes()
        ends = (4 * np.cumsum(self.alive.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


def merge_long(vocabulary: Vocabulary, word: bytes) -> bytes:
    """Merge one word with a single segment tree over its pairs; returns its packed ids."""
    symbol = vocabulary.symbols(word).tolist()
    n, size, rank_of, none = len(symbol), vocabulary.size, vocabulary.rank_of, int(NO_PAIR)
    leaves = 1 << max(0, (n - 2).bit_length())
    following, before = [*range(1, n), -1], list(range(-1, n - 1))
    tree = [none] * (2 * leaves)

    def pair(left: int) -> int:
        right = following[left]
        rank = -1 if right < 0 else rank_of.get(symbol[left] * size + symbol[right], -1)
        return none if rank < 0 else rank * leaves + left

    def update(left: int, value: int) -> None:
        node = left + leaves
        tree[node] = value
        while node > 1:
            node >>= 1
            best = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                return
            tree[node] = best

    tree[leaves : leaves + n - 1] = [pair(i) for i in range(n - 1)]
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < none:
        rank, left = divmod(tree[1], leaves)
        right = following[left]
        symbol[left], symbol[right] = int(vocabulary.merged[rank]), -1
        following[left] = following[right]
        if following[left] >= 0:
            before[following[left]] = left
        if right < leaves:
            update(right, none)
        update(left, pair(left))
        if before[left] >= 0:
            update(before[left], pair(before[left]))
    return np.array([s for s in symbol if s >= 0], "<u4").tobytes()


class Encoder:
    """Encodes texts; remembers the ids of up to ``WORD_CACHE`` words."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.known: dict[str | int, bytes] = {}

    def split(self, text: str) -> list[str | int]:
        """The words of a text in order; a special token's own string is its id."""
        parts = self.v.special_split.split(text) if self.v.special_split else [text]
        out: list[str | int] = []
        for part in parts:
            if part in self.v.specials:
                out.append(self.v.specials[part])
            elif part:
                # Lower case goes character by character, so a final sigma has no form of its own.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                out += self.v.words.findall(plain.lower())
        return out

    def learn(self, words: list[str]) -> None:
        """Merge words not seen before, short ones together by tree size."""
        by_leaves: dict[int, list[str]] = {}
        for word in words:
            n = len(word) if word.isascii() else len(word.encode())
            by_leaves.setdefault(1 << max(0, (n - 2).bit_length()), []).append(word)
        for leaves, group in by_leaves.items():
            raw = [w.encode() for w in group]
            if leaves > FOREST_SYMBOLS:
                ids = [merge_long(self.v, w) for w in raw]
            else:
                ids = TreeForest(self.v, raw, leaves).merge()
            self.known.update(zip(group, ids, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        known = self.known
        if len(known) > WORD_CACHE:
            known.clear()
        known.update((i, np.array([i], "<u4").tobytes()) for i in self.v.specials.values())
        split = [self.split(t or "") for t in texts]
        self.learn(list(set().union(*split) - known.keys()))
        return [b"".join([known[w] for w in words]) for words in split]


class Decoder:
    """Turns packed ids back into text, a space between tokens as for any vocabulary without a decoder rule."""

    def __init__(self, vocabulary: Vocabulary):
        self.token = [vocabulary.token.get(i, "") for i in range(vocabulary.size)]

    def decode(self, packed: bytes) -> str:
        token = self.token
        return " ".join([token[i] for i in np.frombuffer(packed, "<u4").tolist()])


def _tokenizer(df: DataFrame, path: str):
    """The tokenizer file's text, read once on the driver and shipped once per executor."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, tokenizer_path: str, text_col: str = "text", keep: list[str] | None = None,
                 decoded: bool = False) -> DataFrame:
    """Add ``token_ids``: each text's ids, packed as little-endian unsigned 32-bit integers.

    With ``decoded`` it also adds ``decoded_text``, decoded from those ids.  A
    null or empty text has no ids.  Words of any length are encoded whole.
    Columns named like the new ones are replaced; repeated rows stay repeated.
    """
    shipped = _tokenizer(df, tokenizer_path)

    def make():
        vocabulary = Vocabulary(shipped.value)
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)

        def run(texts: list[str | None]) -> list[list]:
            packed = encoder.encode(texts)
            return [packed, [decoder.decode(p) for p in packed]] if decoded else [packed]

        return run

    new = [T.StructField("token_ids", T.BinaryType())] + [T.StructField("decoded_text", T.StringType())] * decoded
    return with_text_columns(df, text_col, T.StructType(new), make, keep)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Reduce encoded and decoded texts to counts and digests, for comparing two encodings of a corpus."""
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
