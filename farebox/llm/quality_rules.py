"""Quality rules for texts, run as a cascade that stops at the first failure.

Every rule is a condition that is true for texts to drop.  Which rule runs first
does not change the verdict, only its price.  So a sample tells how much each rule
costs and how many texts it rejects, and the rules run by rejections per cost.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.frames import written

#: Texts on which the rules are tried to find their order, and their length at most; the verdicts do not depend on them.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2_000, 20_000
#: Words in the windows that count as repeats.
WINDOW = 8

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    name: str
    #: SQL condition over measured texts (see with_measures).
    fails: str


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


#: Rules that prose of any language written with spaces passes.
RULES = (
    Rule("symbols", "n_symbols > n_words"),
    Rule("word_length", "word_chars not between 2 * n_words and 20 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 5 and 4 * n_dup_lines > size(split(text, '\\n'))"),
    Rule("few_letters", r"2 * length(regexp_replace(text, r'[^\p{L}\p{M}]+', '')) < word_chars"),
)


def by_rejections_per_cost(measured: DataFrame, candidates: Sequence[Rule]) -> list[Rule]:
    """The rules in the order in which a cascade of them is cheapest, judged on a written sample."""

    def tried(rule: Rule) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = measured.where(rule.fails).count()
        return time.perf_counter() - began, rejected

    tried(Rule("nothing", "length(text) < 0"))  # the first reading also opens the files
    value = {}
    for rule in candidates:
        (first, rejected), (second, _) = tried(rule), tried(rule)
        value[rule.name] = rejected / max(min(first, second), 1e-3)
    return sorted(candidates, key=lambda rule: (-value[rule.name], rule.name))


def any_fails(ordered: list[Rule]) -> Column:
    """Whether a rule fails; those after the first that does are not evaluated."""
    return F.coalesce(*[F.when(F.expr(rule.fails), F.lit(True)) for rule in ordered], F.lit(False))


def with_measures(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text; NULL texts are empty) with counts of their words, symbols and repeats.

    word_chars counts the characters in words.  n_dup_lines counts the lines with a word that
    equal an earlier line.  n_repeat_words counts the words that lie in a WINDOW of words
    found at least twice in the text.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text"))).withColumn("n_words", F.size("words").cast("long"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    rows = rows.withColumn("lines", lines)
    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))
    )
    rows = rows.select(
        "doc_id",
        "text",
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > WINDOW, windows).alias("windows"),
    )
    # Only texts with a repeated window sort their windows; equal ones then stand side by side.
    placed = F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    twice = F.filter(
        "placed",
        lambda x, i: (x["hash"] == F.get("placed", i - 1)["hash"]) | (x["hash"] == F.get("placed", i + 1)["hash"]),
    )
    rows = rows.withColumn("repeats", F.sort_array(F.transform(twice, lambda x: x["at"])))
    covered = F.transform(
        "repeats", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeats", i + 1) - at, F.lit(WINDOW)))
    )
    n_repeat_words = F.aggregate(covered, F.lit(0), lambda total, x: total + x)
    rows = rows.withColumn("n_repeat_words", F.coalesce(n_repeat_words, F.lit(0)).cast("long"))
    return rows.drop("windows", "placed", "repeats")


def _base_failed(measured: DataFrame) -> DataFrame:
    """``measured`` with base_failed: under 20 words, or over 30 % of the words in repeated windows."""
    return measured.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def _sample(documents: DataFrame) -> DataFrame:
    """Measured texts that reach the cascade.  Few rows are read, and each is measured once."""
    texts = documents.where(F.length("text") <= SAMPLE_CHARACTERS).select(F.lit(0).alias("doc_id"), "text").take(SAMPLE_TEXTS)
    rows = documents.sparkSession.createDataFrame(texts, "doc_id int, text string")
    # Stored before it is filtered: a filter would repeat the measures' long expressions.
    return written(_base_failed(with_measures(rows)), "rule-sample").where("not base_failed")


def judge(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) for every row of ``documents``.

    base_failed: under 20 words, or over 30 % of the words in repeated windows.  Other texts
    are kept if they pass the cascade.  NULL and empty texts fail; repeated rows are judged alike.
    """
    ordered = by_rejections_per_cost(_sample(documents), RULES)
    judged = _base_failed(with_measures(documents)).withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~any_fails(ordered)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
