"""Judge texts by rules whose outcomes are kept: measure once, decide as often as policies change.

Every text is measured once. Which rules it fails is stored as one bit for each
rule beside the measurements, in a ledger. A policy is a set of rules, hence a
mask over the bits, so another policy, or the question what a single rule
costs, needs no text again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recline.llm.words import in_small_batches

SPACES = " \t\n\v\f\r"
WORD = re.compile(f"[^{SPACES}]+")
SYMBOLS = "#*$%&|<>"
LETTER = re.compile(r"[^\W\d_]")

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words"]

# Each rule names what makes a text fail. The bit of a rule is its place here: append, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 70 * n_words",
}

POLICIES = {
    "basic": ["few_words", "repeated_words"],
    "standard": list(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The numbers named in ``MEASURES`` for one text; a null text counts as empty.

    Words are runs of characters other than ASCII white space. ``n_lines``
    counts lines with a word, ``n_dup_lines`` those equal to an earlier one.
    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice, the first time included. Words are numbered as they come, so a
    very long text costs eight bytes a word and its distinct words.
    """
    text = text or ""
    numbers: dict[str, int] = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, map(itemgetter(0), WORD.finditer(text))), np.int64)
    lettered = np.fromiter(map(bool, map(LETTER.search, numbers)), bool, len(numbers))
    repeated = 0
    if len(words) >= 3:
        pairs = np.unique(words[:-1] * len(numbers) + words[1:], return_inverse=True)[1]
        _, window, times = np.unique(pairs[:-1] * len(numbers) + words[2:], return_inverse=True, return_counts=True)
        again = times[window] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(again) + shift] |= again
        repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated, int(lettered[words].sum()))


def rule_ledger(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row for each document: its id, all measurements, and ``failures`` with a bit for each failed rule.

    A null or empty text measures 0 throughout. Repeated ids keep their rows,
    other columns are ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            numbers = np.array([measure(t) for t in batch["text"]], np.int64).reshape(len(batch), len(MEASURES))
            yield pd.DataFrame({"id": batch["id"], **dict(zip(MEASURES, numbers.T))})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    measured = in_small_batches(rows).mapInPandas(run, f"id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES))
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.select(F.col("id").alias(id_column), *MEASURES, failures.alias("failures"))


def mask(policy: str | list[str]) -> int:
    """The bits of a policy's rules; a policy is a name in ``POLICIES`` or a list of rules."""
    names = POLICIES[policy] if isinstance(policy, str) else policy
    return sum(1 << list(RULES).index(name) for name in set(names))


def fails(policy: str | list[str]) -> Column:
    """Whether a row of the ledger fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")) != 0


def ablation(ledger: DataFrame, policies: dict[str, list[str]] | None = None) -> DataFrame:
    """What each rule does in each policy: ``policy, rule, failed, rejected, only_this``.

    ``failed`` documents fail the rule, ``rejected`` ones fail the policy, and
    ``only_this`` would be kept without the rule. The ledger is first reduced to
    the number of documents for each combination of failures.
    """
    spark = ledger.sparkSession
    policies = POLICIES if policies is None else policies
    listed = spark.createDataFrame([(name, rule, mask(rules), 1 << list(RULES).index(rule))
                                    for name, rules in policies.items() for rule in rules],
                                   "policy string, rule string, mask long, bit long")
    sums = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    hit = F.col("failures").bitwiseAND(F.col("mask"))

    def number(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias

    return listed.join(sums, F.lit(True), "left").groupBy("policy", "rule").agg(
        number(F.col("failures").bitwiseAND(F.col("bit")) != 0)("failed"), number(hit != 0)("rejected"),
        number(hit == F.col("bit"))("only_this"))
