"""Finding personal data in texts: e-mail and IP addresses, card and phone numbers, and persons.

Fixed patterns find well-formed addresses and numbers.  A skip-chain conditional
random field adds what they miss.  It labels the words that hold a capital letter
or a digit by their form and their neighbours.  Adjacent words share a
potential, and so do distant ones that repeat each other or are alike: a name
introduced as ``Mrs Weber`` is still found where only ``Weber`` stands, and a number
written once with its country code also without it.  Messages pass along both
kinds of links in all texts of a slice at once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache, reduce
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import with_text_columns
from retailpulse.llm.personal_examples import made_up_documents

KINDS = ("email", "ip", "card", "phone", "person")
PATTERN_KINDS = KINDS[:4]
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("by_pattern", T.BooleanType()),
]))

# A run of name characters, or of digits, is read once, whether or not an address follows.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: What the random field tells apart; nothing, card, phone and person.
LABELS = (None, "card", "phone", "person")
FEATURES = 1 << 16
#: How many features each word has.
WORD_FEATURES = 12
#: How far messages travel, in links.
STEPS = 8
LEAST_BELIEF = 0.7
TRAINING_DOCUMENTS = 2500
BATCH_DOCUMENTS = 50
EPOCHS = 4
RATE = 0.2

SPACE, TELLING = 1, 2
OPENING, CLOSING = "\"'([{<«“‘„*_#¿¡", "\"')]}>»”’.,;:!?*_#…"
#: What may stand between two parts of one number.
NUMBER_GAP = re.compile(r"[ ().-]{1,3}")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans found by pattern, by kind and start."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if m[1] and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


@lru_cache(1)
def _character_classes() -> np.ndarray:
    """White space, and the characters that make a word worth labelling; the last entry stands for all rarer ones."""
    return np.array([SPACE if c.isspace() else TELLING if c.isupper() or c.istitle() or c.isdecimal() else 0
                     for c in map(chr, range(0x20000))] + [0], np.uint8)


def _feature(slot: int, value: str) -> int:
    return crc32(value.encode("utf-8", "surrogatepass"), slot) & (FEATURES - 1)


def _form(word: str) -> str:
    """The word's outline: letters as X and x, digits as 9, repeats once."""
    word = word[:40]
    if word.isalpha() and word[1:].islower():
        return "Xx" if word[0].isupper() else "x"
    out = ""
    for c in word:
        sign = "9" if c.isdecimal() else "X" if c.isupper() else "x" if c.isalpha() else c
        if not out.endswith(sign):
            out += sign
    return out


def _read_word(raw: str) -> tuple[int, int, str | None, tuple[int, ...]]:
    """Where the word lies within its token, what it repeats, and the features of its form."""
    word = raw.lstrip(OPENING)
    start = len(raw) - len(word)
    word = word.rstrip(CLOSING)
    lower = word.lower()
    digits = NOT_DIGIT.sub("", word)
    number = f"{len(digits)} {13 <= len(digits) <= 19 and passes_luhn(digits)}" if digits else ""
    key = None
    if len(digits) >= 4:
        key = digits[-7:]
    elif len(word) >= 3 and word[0].isupper() and not digits:
        key = lower.removesuffix("'s").removesuffix("’s").removesuffix("s")
    form = _form(word)
    return start, start + len(word), key, (
        _feature(1, lower), _feature(2, form), _feature(3, lower[-3:]), _feature(4, number), _feature(5, raw[start + len(word):][:2] + form))


_read_short_word = lru_cache(1 << 16)(_read_word)


@lru_cache(1 << 16)
def _neighbour(word: str) -> tuple[tuple[int, int], tuple[int, int]]:
    """The features a word gives to the word after it, and to the one before it."""
    lower, form = word.strip(OPENING + CLOSING).lower(), _form(word)
    return (_feature(6, lower), _feature(7, form)), (_feature(8, lower), _feature(9, form))


@lru_cache(1 << 16)
def _place(begins: bool, pattern: str, form: int, repeated: bool) -> tuple[int, int]:
    """The features of where a word stands: at a sentence's start, in a span found by pattern, beside itself."""
    return _feature(11, f"{begins} {pattern}"), _feature(12, f"{begins} {form} {repeated}")


@lru_cache(1 << 16)
def _ends_sentence(word: str) -> bool:
    """Whether a sentence, a line or a table cell ends after a word, whatever marks follow it."""
    word = word.rstrip("\"'’”»)]}*_#$%&|<>~^=+")
    return not word or word[-1] in ".!?:…"


class Tokens:
    """The words to label in a slice of texts, with their features and links."""

    def __init__(self) -> None:
        self.text_of: list[int] = []
        self.spans: list[tuple[int, int]] = []
        self.features: list[tuple[int, ...]] = []
        self.chain: list[tuple[int, int]] = []
        self.skips: list[tuple[int, int]] = []

    def add(self, number: int, text: str, found: list[tuple[str, int, int]]) -> None:
        classes = _character_classes()
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = classes[np.minimum(codes, len(classes) - 1)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kinds != SPACE, [False]])))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return
        chosen = np.flatnonzero(np.logical_or.reduceat(kinds == TELLING, starts))
        known = sorted((a, b, kind) for kind, a, b in found)
        known_starts = [s[0] for s in known]
        starts, ends = [0, 0, *starts.tolist(), len(text)], [0, 0, *ends.tolist(), len(text)]
        groups: dict[str, tuple[int, int]] = {}
        last = -1
        for k in (chosen + 2).tolist():
            a, b = starts[k], ends[k]
            raw, before, after = text[a:b], text[starts[k - 1]:ends[k - 1]], text[starts[k + 1]:ends[k + 1]]
            from_, to, key, own = (_read_short_word if b - a <= 40 else _read_word)(raw)
            begins = k == 2 or _ends_sentence(before[-40:]) or "\n" in text[ends[k - 1]:a]
            pattern = ""
            if known and (at := bisect_right(known_starts, b - 1)) and known[at - 1][1] > a:
                pattern = known[at - 1][2]
            node = len(self.spans)
            self.text_of.append(number)
            self.spans.append((a + from_, a + to))
            two = text[starts[k - 2]:ends[k - 1]] if ends[k - 1] - starts[k - 2] <= 80 else before[:40]
            self.features.append(own + _neighbour(before[:40])[0] + _neighbour(after[:40])[1] + (_feature(10, two.lower()),)
                                 + _place(begins, pattern, own[1], raw in (before, after)))
            if last == k - 1:
                self.chain.append((node - 1, node))
            last = k
            if key:
                first, previous = groups.get(key, (node, node))
                if previous < node - 1:
                    self.skips.append((previous, node))
                    if first < previous:
                        self.skips.append((first, node))
                groups[key] = (first, node)


def _table(rows: list[tuple[int, ...]], width: int) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.int64, width * len(rows)).reshape(-1, width)


def _shares(logs: np.ndarray) -> np.ndarray:
    """Each row's shares from their logarithms; rows are short, so whole columns are combined."""
    shares = np.exp(logs - reduce(np.maximum, logs.T)[:, None])
    return shares / reduce(np.add, shares.T)[:, None]


class SkipChainField:
    """Weights of the random field, its messages and its training."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, len(LABELS)), np.float32)
        self.beside = np.zeros((len(LABELS), len(LABELS)), np.float32)
        self.repeat = np.zeros((len(LABELS), len(LABELS)), np.float32)

    def infer(self, tokens: Tokens) -> tuple[np.ndarray, list[np.ndarray]]:
        """Beliefs of each word's label, and for links of both kinds those of their two labels."""
        n, labels = len(tokens.spans), len(LABELS)
        own = np.zeros((n, labels), np.float32)
        for features in _table(tokens.features, WORD_FEATURES).T:
            own += self.weights.take(features, axis=0)
        links = [_table(pairs, 2) for pairs in (tokens.chain, tokens.skips)]
        sources = [np.concatenate([pairs[:, 0], pairs[:, 1]]) for pairs in links]
        targets = [np.concatenate([pairs[:, 1], pairs[:, 0]]) for pairs in links]
        potentials = [np.exp(self.beside), np.exp(self.repeat)]
        # Each link has a message to either end; the second half holds those that run backwards.
        messages = [np.zeros((2 * len(pairs), labels), np.float32) for pairs in links]

        def gathered() -> np.ndarray:
            total = own.copy()
            for target, sent in zip(targets, messages):
                for label in range(labels):
                    total[:, label] += np.bincount(target, sent[:, label], n)
            return total

        def without_reply(total: np.ndarray, kind: int) -> np.ndarray:
            """What each end says of itself, leaving out what the other told it."""
            pairs, sent = links[kind], messages[kind]
            told = np.concatenate([sent[len(pairs):], sent[:len(pairs)]])
            return _shares(total.take(sources[kind], axis=0) - told)

        for _ in range(STEPS if len(links[0]) + len(links[1]) else 0):
            total = gathered()
            for kind, (pairs, potential) in enumerate(zip(links, potentials)):
                said, half = without_reply(total, kind), len(pairs)
                fresh = np.concatenate([said[:half] @ potential, said[half:] @ potential.T])
                fresh = np.log(fresh / reduce(np.add, fresh.T)[:, None])
                messages[kind] = fresh if kind == 0 else (messages[kind] + fresh) / 2
        total = gathered()
        joint = []
        for kind, (pairs, potential) in enumerate(zip(links, potentials)):
            said, half = without_reply(total, kind), len(pairs)
            both = said[:half, :, None] * potential * said[half:, None, :]
            joint.append(both / both.sum(axis=(1, 2), keepdims=True))
        return _shares(total), joint

    def fit(self, documents: list[tuple[str, list[tuple[str, int, int]]]], seed: int = 1) -> SkipChainField:
        """Maximise the likelihood of labelled texts, each with its spans (kind, start, end)."""
        rng = np.random.default_rng(seed)
        parameters = [self.weights, self.beside, self.repeat]
        squares = [np.full_like(p, 1e-2) for p in parameters]
        for _ in range(EPOCHS):
            order = rng.permutation(len(documents))
            for at in range(0, len(order), BATCH_DOCUMENTS):
                tokens, truth = Tokens(), []
                for number in order[at : at + BATCH_DOCUMENTS]:
                    text, spans = documents[number]
                    # Now and then the patterns are hidden, so that form and neighbours are learned, too.
                    tokens.add(number, text, pattern_spans(text) if rng.random() < 0.5 else [])
                    truth += [next((LABELS.index(kind) for kind, a, b in spans if a < end and start < b), 0)
                              for start, end in tokens.spans[len(truth):]]
                if not truth:
                    continue
                truth = np.array(truth)
                beliefs, joint = self.infer(tokens)
                error = -beliefs
                error[np.arange(len(truth)), truth] += 1
                step = np.zeros_like(self.weights)
                features = _table(tokens.features, WORD_FEATURES)
                for label in range(len(LABELS)):
                    step[:, label] = np.bincount(features.ravel(), np.repeat(error[:, label], features.shape[1]), FEATURES)
                steps = [step]
                for pairs, expected in zip((tokens.chain, tokens.skips), joint):
                    step = -expected.sum(axis=0)
                    ends = truth[np.array(pairs, np.int64).reshape(-1, 2)]
                    np.add.at(step, (ends[:, 0], ends[:, 1]), 1)
                    steps.append(step)
                for p, s, q in zip(parameters, steps, squares):
                    q += s**2
                    p += RATE * s / np.sqrt(q)
        return self

    def find(self, texts: list[str | None]) -> list[list[tuple[str, int, int, bool]]]:
        """All spans of each text by kind and start: those found by pattern, and those that the field adds beside them."""
        found = [pattern_spans(text or "") for text in texts]
        tokens = Tokens()
        for number, text in enumerate(texts):
            tokens.add(number, text or "", found[number])
        out = [[(*span, True) for span in spans] for spans in found]
        if tokens.spans:
            beliefs = self.infer(tokens)[0]
            label = np.where(beliefs.max(axis=1) >= LEAST_BELIEF, beliefs.argmax(axis=1), 0)
            parts: list[list] = []
            for node in np.flatnonzero(label).tolist():
                number, kind, (start, end) = tokens.text_of[node], LABELS[label[node]], tokens.spans[node]
                if parts and parts[-1][:2] == [number, kind]:
                    gap = texts[number][parts[-1][3] : start] if start - parts[-1][3] <= 3 else "\n"
                    if gap == " " and kind == "person" or kind == "phone" and NUMBER_GAP.fullmatch(gap):
                        parts[-1][3] = end
                        continue
                parts.append([number, kind, start, end])
            for number, kind, start, end in parts:
                if end > start and not any(a < end and start < b for _, a, b in found[number]):
                    out[number].append((kind, start, end, False))
        return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in out]


def train(documents: list[tuple[str, list[tuple[str, int, int]]]] | None = None) -> SkipChainField:
    """Learn from labelled texts; without any, from made-up ones."""
    return SkipChainField().fit(made_up_documents(TRAINING_DOCUMENTS) if documents is None else documents)


def find_personal_data(df: DataFrame, model: SkipChainField, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``personal_data``: the spans of personal data in each text, in code points, end exclusive, by kind and start.

    Null and empty texts have none.  Repeated rows stay repeated.  A column
    already called ``personal_data`` is replaced.
    """
    shipped = df.sparkSession.sparkContext.broadcast(model)
    new = T.StructType([T.StructField("personal_data", SPANS)])
    return with_text_columns(df, text_col, new, lambda: lambda texts: [shipped.value.find(texts)], keep)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Per document: spans found by pattern, counted by kind and as a digest, and all spans as text."""
    fixed = F.filter("personal_data", lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
                        F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("personal_data")).alias("spans"))
