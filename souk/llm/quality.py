"""Quality scores from a sparse ensemble of readable rules.

Statistics of each text are Spark expressions. Shallow trees fitted to
labelled documents suggest conjunctions of thresholds, one per path; a
logistic model with an absolute-value penalty keeps the few that matter, and
these compile back into one Spark column. Scoring is an ordinary projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.storage import read_table, stored
from souk.llm.toxicity import held_out

# Labelled documents that the model is fitted to, chosen by a hash of their id.
SAMPLE_DOCS = 20_000
TREES, DEPTH, PENALTY = 12, 3, 0.001


@dataclass
class RuleModel:
    """Rules as lists of ``(statistic, operator, threshold)`` with their weights."""

    rules: list[tuple[tuple[str, str, float], ...]]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, from the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.when(rule_column(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rule_column(rule: tuple[tuple[str, str, float], ...]) -> Column:
    holds = F.lit(True)
    for name, operator, threshold in rule:
        holds = holds & (F.col(name) <= threshold if operator == "<=" else F.col(name) > threshold)
    return holds


def text_statistics(text: str = "text") -> dict[str, Column]:
    """Statistics of a text; NULL counts as empty, and shares of nothing are 0."""
    value = F.coalesce(F.col(text), F.lit(""))
    size = F.greatest(F.length(value), F.lit(1))
    words = F.split(F.trim(value), r"\s+")
    count = F.greatest(F.size(words), F.lit(1))
    return {
        "log_chars": F.log1p(F.length(value)),
        "symbol_share": F.length(F.regexp_replace(value, r"[\p{L}\p{N}\s.,]+", "")) / size,
        "upper_share": F.length(F.regexp_replace(value, r"[^\p{Lu}]+", "")) / size,
        "digit_share": F.length(F.regexp_replace(value, r"[^0-9]+", "")) / size,
        "distinct_share": F.size(F.array_distinct(words)) / count,
        "word_length": F.length(value) / count,
        "line_length": F.length(value) / (F.length(F.regexp_replace(value, r"[^\n]+", "")) + 1),
    }


def tree_rules(description: str, names: list[str]) -> set[tuple[tuple[str, str, float], ...]]:
    """All paths of printed decision trees, from the root to every inner node and leaf."""
    rules, path = set(), []
    for line in description.splitlines():
        if match := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(match[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(match[2])], match[3], float(match[4]))))
            rules.add(tuple(sorted({step for _, step in path})))
        elif "Tree" in line:
            path = []
    return rules


def fit_rules(labelled: DataFrame, names: list[str]) -> RuleModel:
    """Fit to rows with the columns ``names`` and ``label`` (0 or 1).

    With a single label, or none, the model has no rules and scores its share.
    """
    labelled = labelled.select(*names, F.col("label").cast("double"))
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleModel([], [], 0.0 if share is None else 6.0 * (2 * share - 1))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="0.7").fit(rows)
    rules = sorted(tree_rules(forest.toDebugString, names))
    columns = [rule_column(rule).cast("double").alias(f"rule_{k}") for k, rule in enumerate(rules)]
    fired = labelled.select("label", *columns)
    fired = VectorAssembler(inputCols=[f"rule_{k}" for k in range(len(rules))], outputCol="features").transform(fired)
    sparse = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(fired)
    kept = [(rule, float(w)) for rule, w in zip(rules, sparse.coefficients.toArray(), strict=True) if w]
    return RuleModel([rule for rule, _ in kept], [w for _, w in kept], float(sparse.intercept))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``) with rules learned from ``labels``.

    Returns ``doc_id``, ``held_out``, ``score`` and the statistics. At most
    ``sample`` labelled rows outside the held-out fifth are learned from;
    repeated labels of a doc_id count once, as the larger.
    """
    statistics = text_statistics()
    measured = stored(docs.select("doc_id", *[c.cast("double").alias(n) for n, c in statistics.items()]), "statistics")
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .where(~held_out())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    labelled = stored(measured.join(F.broadcast(chosen), "doc_id").drop("doc_id").repartition(4), "labelled")
    model = fit_rules(labelled, list(statistics))
    return measured.select("doc_id", held_out().alias("held_out"), model.score().alias("score"), *statistics)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of ``folder``; 0.3 and more counts as good."""
    scored = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
