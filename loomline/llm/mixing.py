"""Weight documents so that domains reach target shares of the corpus's tokens.

A document seldom belongs to one domain alone, and most documents have no label.  So a
classifier learned from a labelled table gives every document a probability per domain, its
soft membership, and the document's tokens count towards each domain by that probability.
Every document then gets a rate, the expected number of times it enters the mix: the rates
that bring the expected domain totals to their targets, in the least-squares sense, while
they stay between zero and a maximum.  They are found by projected gradient steps; a step
needs only the domain totals under the present rates, which is one small aggregate.

Everything runs as DataFrame expressions and Spark's own learning library.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.session import new_work_dir

#: Labelled documents the classifier is fitted on at most.
TRAINING_DOCUMENTS = 4000
#: The learning library wants a bound on the vocabulary; its largest one leaves no word out.
ALL_WORDS = (1 << 31) - 1
STEPS = 25

#: Signs that count, and the word that stands for a text with more than one to ten characters.
SIGNS = "!#$%&*<>|"
MANY_SIGNS = "(many_signs)"


@dataclass(frozen=True)
class Mix:
    """Target weights of the domains, in the order of their labels 0, 1, 2, ...

    ``full`` names the domain that is used ``max_rate`` times in whole; it sets the size of
    the mix, and all others follow from their weights.
    """

    weights: tuple[float, ...]
    full: int = 0
    max_rate: float = 1.0


#: Clean text, toxic text, and text of low quality.
DOMAINS = ("clean", "toxic", "low_quality")
TRAINING_MIX = Mix((0.97, 0.02, 0.01))


def domain_label() -> Column:
    """The domain number of a row of the ``labels`` table; null where a label is missing."""
    return F.when(F.col("quality") == 0, 2).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 0)


def words_of(text: Column) -> Column:
    """The lower-case words of a text, in order, and a last one that tells whether it is full of signs."""
    plain = F.coalesce(text, F.lit(""))
    many = 10 * (F.length(plain) - F.length(F.translate(plain, SIGNS, ""))) > F.length(plain)
    words = F.split(F.concat(F.lower(plain), F.lit(" "), F.when(many, MANY_SIGNS).otherwise("")), r"[\s,.]+")
    return F.array_remove(words, "")


@dataclass(frozen=True)
class DomainModel:
    """A domain's score is its offset plus the weights of the chosen words that a text holds."""

    offsets: list[float]
    weights: dict[str, list[float]]

    def odds(self, words: Column) -> Column:
        """What each domain's probability is in proportion to, from the words of a text."""
        scores = F.array(*map(F.lit, self.offsets))
        if self.weights:
            # Words hold no space, so one text carries all of them and one all weights.  Spark makes a constant
            # of each, where an expression per number would fill the driver's memory with plans.
            n = len(self.offsets)
            chosen = F.split(F.lit(" ".join(self.weights)), " ")
            weights = F.split(F.lit(" ".join(repr(x) for w in self.weights.values() for x in w)), " ").cast("array<double>")
            scores = F.aggregate(
                F.array_intersect(words, chosen),
                scores,
                lambda total, word: F.zip_with(
                    total, F.slice(weights, (F.array_position(chosen, word) * n - (n - 1)).cast("int"), n), lambda a, b: a + b
                ),
            )
        return F.transform(scores, lambda x: F.exp(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), x))))


def fit_domains(docs: DataFrame, labelled: DataFrame, n_domains: int) -> DomainModel:
    """Learn the domains from at most ``TRAINING_DOCUMENTS`` labelled documents.

    ``labelled`` has ``doc_id`` and ``domain`` (0 to ``n_domains - 1``); rows with nulls are
    passed over.  The penalty leaves most words without weight.  With labels of fewer than
    two domains every document belongs to the one that was seen, or to the first.
    """
    chosen = (
        labelled.where("doc_id is not null and domain is not null")
        .select("doc_id", F.col("domain").cast("double").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "domain")
        .limit(TRAINING_DOCUMENTS)
    )
    folder = new_work_dir(docs.sparkSession, "training-words")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.array_distinct(words_of(F.col("text"))).alias("words"), "domain"
    ).coalesce(8).write.parquet(folder)
    training = docs.sparkSession.read.parquet(folder)
    seen = [int(row.domain) for row in training.select("domain").distinct().collect()]
    lone = DomainModel([40.0 * (i == (seen[0] if seen else 0)) for i in range(n_domains)], {})
    if len(seen) < 2 or training.select(F.explode("words")).isEmpty():
        return lone
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=ALL_WORDS, minDF=2, binary=True).fit(training)
    model = LogisticRegression(labelCol="domain", family="multinomial", regParam=3e-3, elasticNetParam=1.0, maxIter=40).fit(
        counter.transform(training)
    )
    table = model.coefficientMatrix.toArray()
    absent = [-50.0] * (n_domains - len(table))
    return DomainModel(
        [*map(float, model.interceptVector), *absent],
        {w: [*map(float, table[:, i]), *(0.0 for _ in absent)] for i, w in enumerate(counter.vocabulary) if table[:, i].any()},
    )


def memberships(docs: DataFrame, labelled: DataFrame, n_domains: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``shares``, the probability of each domain, for every row of ``docs``."""
    model = fit_domains(docs, labelled, n_domains)
    total = reduce(lambda a, b: a + b, [F.get("odds", F.lit(i)) for i in range(n_domains)])
    return (
        docs.select("doc_id", words_of(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_tokens"), model.odds(F.col("words")).alias("odds"))
        .withColumn("total", total)
        .select("doc_id", "n_tokens", F.transform("odds", lambda x: x / F.col("total")).alias("shares"))
    )


def rate(steps: list[list[float]], start: float, max_rate: float) -> Column:
    """A document's rate after some steps: each moves it along its shares, then back into bounds."""
    if not steps:
        return F.lit(start)
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    moved = lambda r, step: r + F.aggregate(F.zip_with("shares", step, lambda a, b: a * b), F.lit(0.0), lambda t, x: t + x)
    return F.aggregate(moves, F.lit(start), lambda r, step: F.least(F.lit(max_rate), F.greatest(F.lit(0.0), moved(r, step))))


def solve(matrix: list[list[float]], vector: list[float]) -> list[float]:
    """Gauss-Jordan elimination for a small positive definite system."""
    n = len(vector)
    rows = [[*matrix[i], vector[i]] for i in range(n)]
    for i in range(n):
        pivot = max(range(i, n), key=lambda r: abs(rows[r][i]))
        rows[i], rows[pivot] = rows[pivot], rows[i]
        for r in range(n):
            if r != i:
                factor = rows[r][i] / rows[i][i]
                rows[r] = [a - factor * b for a, b in zip(rows[r], rows[i], strict=True)]
    return [rows[i][n] / rows[i][i] for i in range(n)]


def document_rates(members: DataFrame, mix: Mix) -> DataFrame:
    """Add ``rate`` to the rows of :func:`memberships`, which are read repeatedly: pass a stored table.

    The gradient is scaled by the domains' token overlap, so that a token of a document moves
    its rate as much as one of any other and few steps suffice.  Steps end when no domain is
    off its target by a thousandth of the mix, or after ``STEPS`` steps if bounds keep the
    targets out of reach; the totals are then as close as the bounds allow.  An empty table
    stays empty.
    """
    n = len(mix.weights)
    share = [F.get("shares", F.lit(i)) for i in range(n)]

    def total(column: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.col("n_tokens") * column), F.lit(0.0)).alias(name)

    whole = members.agg(
        *[total(share[i], f"t{i}") for i in range(n)],
        *[total(share[i] * share[j], f"m{i}_{j}") for i in range(n) for j in range(n)],
    ).first()
    size = mix.max_rate * whole[f"t{mix.full}"] / mix.weights[mix.full]
    targets = [size * w for w in mix.weights]
    tokens = sum(whole[f"t{i}"] for i in range(n))
    overlap = [[whole[f"m{i}_{j}"] + (i == j) * (1 + 1e-6 * tokens) for j in range(n)] for i in range(n)]
    steps: list[list[float]] = []
    for _ in range(STEPS):
        now = rate(steps, mix.max_rate, mix.max_rate)
        totals = members.select("n_tokens", "shares", now.alias("r")).agg(*[total(F.col("r") * share[i], f"t{i}") for i in range(n)]).first()
        missing = [targets[i] - totals[f"t{i}"] for i in range(n)]
        if max(map(abs, missing)) <= 1e-3 * max(1.0, size):
            break
        steps.append(solve(overlap, missing))
    return members.withColumn("rate", rate(steps, mix.max_rate, mix.max_rate))


def mix_documents(docs: DataFrame, labelled: DataFrame, mix: Mix) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``shares``, ``rate`` and ``copies`` of every row of ``docs``.

    ``copies`` rounds the rate up or down at random, by a hash of ``doc_id``, so that it is
    right on average.  Null and empty texts have no tokens and follow the same rule.
    """
    folder = new_work_dir(docs.sparkSession, "memberships")
    memberships(docs, labelled, len(mix.weights)).write.parquet(folder)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return document_rates(docs.sparkSession.read.parquet(folder), mix).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("int")
    )


def domain_totals(rates: DataFrame, names: tuple[str, ...] = DOMAINS) -> DataFrame:
    """Expected tokens per domain in the mix and before it."""
    columns = [F.struct(F.lit(name).alias("domain"), F.get("shares", F.lit(i)).alias("share")) for i, name in enumerate(names)]
    return (
        rates.select("n_tokens", "rate", F.explode(F.array(*columns)).alias("d"))
        .groupBy("d.domain")
        .agg(F.sum(F.col("n_tokens") * F.col("d.share")).alias("tokens"), F.sum(F.col("n_tokens") * F.col("d.share") * F.col("rate")).alias("mixed_tokens"))
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rate of every document in a mix that is nearly all clean text."""
    labelled = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", domain_label().alias("domain"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rates = mix_documents(docs, labelled, TRAINING_MIX)
    named = [F.get("shares", F.lit(i)).alias(f"{name}_share") for i, name in enumerate(DOMAINS)]
    return rates.select("doc_id", "n_tokens", *named, "rate", "copies")


def apply_mix(docs: DataFrame, labelled: DataFrame, mix: Mix = TRAINING_MIX) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as its copies say."""
    copies = mix_documents(docs, labelled, mix).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, "doc_id")
    if mix.max_rate > 1:
        taken = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy")
    return taken.select(*docs.columns)
