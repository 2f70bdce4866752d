"""Quality rules whose cutoffs come with a guarantee on clean documents.

Each rule rejects documents whose measure (share of symbols, of repeated lines
or words, mean word length) lies beyond a cutoff.  Cutoffs are chosen per
stratum, such as a language, on labelled documents that nothing was fitted to.
All rules become stricter together, in fixed steps: each step is tested with
the exact binomial distribution and accepted only if the share of good
documents that its rules reject between them is shown to lie below the limit.
The first failure ends the sequence.  The allowed error is divided by the
number of strata, so all cutoffs hold together with the stated confidence.  A
stratum with too few labels gets no cutoff and rejects nothing; with four
strata, 217 good documents can be enough.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import with_text_columns

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Steps from the mildest cutoffs of all rules to the strictest.
STEPS = 40

#: Of all good documents of a stratum, at most this share may be rejected, with this confidence.
FALSE_REJECTION = 0.02
CONFIDENCE = 0.95

#: Candidate cutoffs of every rule, from mild to strict.  ``low_word_length`` rejects values below its cutoff.
CUTOFFS: dict[str, list[float]] = {
    "symbol_share": [3 * 0.85**k for k in range(40)],
    "dup_line_share": [1 - 0.025 * k for k in range(1, 38)],
    "repeat_share": [1 - 0.025 * k for k in range(1, 38)],
    "high_word_length": [30 * 0.96**k for k in range(45)],
    "low_word_length": [1 + 0.1 * k for k in range(40)],
}


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # at ASCII white space
    spaces = len(raw) - sum(map(len, words))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        upto = 0
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + WINDOW - max(at, upto)
                upto = at + WINDOW
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated)


def quality_measures(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the measures of each text as long columns.

    Null and empty texts measure 0 throughout.  Columns named like a measure
    are replaced.
    """
    new = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])
    return with_text_columns(df, text_col, new, lambda: lambda texts: list(zip(*map(measure, texts))), keep)


def rule_values() -> dict[str, Column]:
    """Each rule's value, arranged so that larger is worse; 0 for texts without words."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    length = F.col("word_chars") / words
    return {
        "symbol_share": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
        "high_word_length": length,
        "low_word_length": F.when(F.col("n_words") > 0, -length).otherwise(F.lit(float("-inf"))),
    }


def _worse_first(rule: str) -> list[float]:
    return [-c for c in CUTOFFS[rule]] if rule == "low_word_length" else CUTOFFS[rule]


def joint_cutoffs() -> list[dict[str, float]]:
    """The cutoffs of all rules at each step; whatever a step rejects, the next one rejects too."""
    rules = {rule: _worse_first(rule) for rule in CUTOFFS}
    return [{rule: c[round(k * (len(c) - 1) / (STEPS - 1))] for rule, c in rules.items()} for k in range(STEPS)]


def shown_below(rejected: int, total: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``total`` shows a true share below ``limit``, by the exact binomial tail."""
    if total == 0 or rejected >= total * limit:
        return False
    tail = math.fsum(
        math.exp(math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                 + k * math.log(limit) + (total - k) * math.log1p(-limit))
        for k in range(rejected + 1))
    return tail <= error


def select_step(good: Sequence[int], poor: Sequence[int], limit: float, error: float) -> int | None:
    """The step to use, given how many good and poor labelled documents each rejects.

    The last entry of ``good`` and ``poor`` counts all documents.  Of the
    steps proven safe, the one that rejects the most poor documents wins,
    after charging each good one rejected tenfold; the milder wins a tie.
    """
    best, value = None, 0
    for step, (g, p) in enumerate(zip(good[:-1], poor[:-1])):
        if not shown_below(g, good[-1], limit, error):
            break
        if p - 10 * g > value:
            best, value = step, p - 10 * g
    return best


def choose_cutoffs(measures: DataFrame, labels: DataFrame, stratum: str, id_col: str = "doc_id",
                   label_col: str = "quality", false_rejection: float = FALSE_REJECTION,
                   confidence: float = CONFIDENCE) -> list[tuple[str, str, float]]:
    """Cutoffs as (stratum, rule, cutoff), from all labelled documents.

    Only one row of counts per stratum reaches the driver.
    """
    steps, values, counts = joint_cutoffs(), rule_values(), []
    for k, cutoffs in enumerate(steps):
        beyond = reduce(or_, [values[rule] > cutoff for rule, cutoff in cutoffs.items()])
        counts += [F.count_if(beyond & F.col("_good")).alias(f"good_{k}"),
                   F.count_if(beyond & ~F.col("_good")).alias(f"poor_{k}")]
    labelled = measures.join(
        labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) == 1).alias("_good")), id_col)
    rows = labelled.groupBy(F.coalesce(F.col(stratum), F.lit("")).alias("_stratum")).agg(
        F.count_if("_good").alias("good"), F.count_if(~F.col("_good")).alias("poor"), *counts).collect()
    chosen = []
    for row in rows:
        good, poor = ([row[f"{kind}_{k}"] for k in range(len(steps))] + [row[kind]] for kind in ("good", "poor"))
        step = select_step(good, poor, false_rejection, (1 - confidence) / len(rows))
        if step is not None:
            chosen += [(row["_stratum"], rule, float(cutoff)) for rule, cutoff in steps[step].items()]
    return chosen


def apply_rules(measures: DataFrame, cutoffs: list[tuple[str, str, float]], stratum: str) -> DataFrame:
    """Add ``base_failed`` (too short, or largely repeated) and ``kept``."""
    values = rule_values()
    table = F.create_map(*[F.lit(x) for s, r, c in cutoffs for x in (f"{s}\0{r}", c)]) if cutoffs else None
    rejected = F.lit(False)
    if table is not None:
        own = F.coalesce(F.col(stratum), F.lit(""))
        for rule, value in values.items():
            cutoff = F.try_element_at(table, F.concat(own, F.lit(f"\0{rule}")))
            rejected = rejected | F.coalesce(value > cutoff, F.lit(False))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def judge_documents(df: DataFrame, labels: DataFrame, stratum: str = "lang", text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """Measure every document, choose cutoffs on the labelled ones and judge all.

    The measures are checkpointed, so texts are read once.  Documents with a
    null stratum form one of their own; unlabelled ones are only judged.
    """
    measures = quality_measures(df, text_col, keep=[id_col, stratum]).checkpoint()
    return apply_rules(measures, choose_cutoffs(measures, labels, stratum, id_col), stratum)
