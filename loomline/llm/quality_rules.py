"""Document quality from weak rules that vote good, bad or abstain.

Instead of rejecting a document as soon as one rule fails, every rule votes.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how often each rule is right on good and on bad documents, and a document is
kept when its posterior probability of being good is at least one half.

Counts of a text (null text counts as empty):

* words are runs of characters other than space and ``\\t \\n \\v \\f \\r``;
* ``n_repeat_words`` is the number of words inside three-word windows that occur
  twice or more in the text.  Windows are compared by their 64-bit hashes.

Everything runs as DataFrame expressions; only the vote patterns, of which there
are at most 3 to the power of the number of rules, reach Spark's driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.session import new_work_dir

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = "[^\\p{L}\\p{M}\\p{N}\\s]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A share of the text that votes bad above one bound and good up to another."""

    name: str
    share: str
    good_up_to: float
    bad_above: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.25),
    Rule("repeated_words", "n_repeat_words / n_words", 0.25, 0.45),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    Rule("capitals", "n_capitals / word_chars", 0.15, 0.4),
    Rule("punctuation", "n_punctuation / word_chars", 0.06, 0.08),
    Rule("punctuation_runs", "n_punctuation_runs / n_words", 0.02, 0.1),
    Rule("long_words", "word_chars / n_words", 12.0, 20.0),
)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules read to every row, keeping the row's own columns.

    Empty and null texts get zeros.  Rows are never dropped or merged.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(plain, F.lit(SPACE))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.struct(
            F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i")
        ),
    )
    repeated = F.filter(
        "_windows",
        lambda w, k: (w["h"] == F.get("_windows", k + 1)["h"]) | (w["h"] == F.get("_windows", k - 1)["h"]),
    )
    covered = F.array_distinct(F.flatten(F.transform("_repeated", lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))

    def dropped(characters: str) -> Column:
        return F.length(plain) - F.length(F.translate(plain, characters, ""))

    return (
        docs.withColumns(
            {
                "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
                    F.split(trimmed, "[ \\t-\\r]+")
                ),
                "_lines": F.filter(F.split(plain, "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
                "word_chars": (F.length(plain) - dropped(SPACE)).cast("long"),
                "n_symbols": dropped(SYMBOLS).cast("long"),
                "n_punctuation": F.regexp_count(plain, F.lit(PUNCTUATION)).cast("long"),
                "n_punctuation_runs": F.regexp_count(plain, F.lit(PUNCTUATION + "{2,}")).cast("long"),
                "n_capitals": F.regexp_count(plain, F.lit("\\p{Lu}")).cast("long"),
            }
        )
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_windows": F.when(F.size("_words") > 3, F.sort_array(windows)),
            }
        )
        .withColumn("_repeated", repeated)
        .withColumn("n_repeat_words", F.when(F.col("_repeated").isNull(), 0).otherwise(F.size(covered)).cast("long"))
        .drop("_words", "_lines", "_windows", "_repeated")
    )


def vote(rule: Rule) -> Column:
    """1 for good, 0 for bad, null to abstain (also where the share is undefined)."""
    parts = rule.share.split(" / ")
    share = F.try_divide(F.col(parts[0]).cast("double"), F.col(parts[1]))
    return F.when(share > rule.bad_above, 0).when(share <= rule.good_up_to, 1)


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule votes good given the class."""

    good_share: float
    good_if_good: tuple[float, ...]
    good_if_bad: tuple[float, ...]

    def log_odds(self, votes: list[Column]) -> Column:
        """Log odds that a document is good, from its votes."""
        terms = [F.lit(math.log(self.good_share / (1 - self.good_share)))]
        for column, g, b in zip(votes, self.good_if_good, self.good_if_bad, strict=True):
            terms.append(
                F.when(column == 1, math.log(g / b)).when(column == 0, math.log((1 - g) / (1 - b))).otherwise(0.0)
            )
        return reduce(lambda a, b: a + b, terms)


def fit_votes(patterns: list[tuple[tuple[int | None, ...], int]], n_rules: int, rounds: int = 60) -> VoteModel:
    """Expectation-maximisation over vote patterns and their document counts.

    Each rate carries a weak prior worth a hundredth of the documents (at least
    ten): rules rarely condemn good documents and catch half of the bad ones.  It
    ties the two classes to their meaning and decides alone for an empty corpus.
    """
    total = sum(n for _, n in patterns)
    prior = max(10.0, total / 100)
    share, good, bad = 0.9, [0.99] * n_rules, [0.5] * n_rules
    for _ in range(rounds):
        mass = [prior * 0.9, prior * 0.1]
        voted = [[[prior * 0.99, prior], [prior * 0.5, prior]] for _ in range(n_rules)]
        for votes, n in patterns:
            odds = math.log(share / (1 - share))
            for j, v in enumerate(votes):
                if v is not None:
                    odds += math.log(good[j] / bad[j]) if v else math.log((1 - good[j]) / (1 - bad[j]))
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            for side, weight in enumerate((p * n, (1 - p) * n)):
                mass[side] += weight
                for j, v in enumerate(votes):
                    if v is not None:
                        voted[j][side][0] += weight * v
                        voted[j][side][1] += weight
        share = mass[0] / sum(mass)
        good = [min(0.9999, v[0][0] / v[0][1]) for v in voted]
        bad = [min(0.999 * g, v[1][0] / v[1][1]) for g, v in zip(good, voted, strict=True)]
    return VoteModel(share, tuple(good), tuple(bad))


def judge(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept`` to counted documents.

    ``counted`` holds the columns of :func:`text_counts` and is read twice, so pass
    a stored table.  A document fails outright with fewer than 50 words or with
    more than half of its words in repeated windows; all others are kept when the
    votes make good at least as likely as bad.  Documents that fail outright take
    no part in the estimate.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    votes = [vote(rule) for rule in rules]
    names = [f"v{j}" for j in range(len(rules))]
    patterns = (
        counted.where(~failed)
        .select(*[v.alias(n) for v, n in zip(votes, names, strict=True)])
        .groupBy(*names)
        .count()
        .collect()
    )
    model = fit_votes([(tuple(row[n] for n in names), row["count"]) for row in patterns], len(rules))
    probability = 1 / (1 + F.exp(-model.log_odds(votes)))
    return counted.withColumns({"base_failed": failed, "good_probability": probability}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)
    )


def judged_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts and verdict per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    The counts are written once to the shared work folder; texts are read once.
    Repeated rows each get a verdict.
    """
    stored = new_work_dir(spark, "text-counts")
    text_counts(docs.select("doc_id", "text")).drop("text").write.parquet(stored)
    return judge(spark.read.parquet(stored))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judged_documents(spark, docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "good_probability",
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is judged good.

    Rows are matched by ``doc_id``; of rows that share a ``doc_id`` all stay if
    any of them is good.  Rows without a ``doc_id`` are dropped.
    """
    kept = judged_documents(spark, docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
