"""Text quality from a sparse ensemble of rules.

Shallow trees are grown on simple statistics of the texts; every path from a root to a node
is a rule, a conjunction of thresholds. A logistic regression with an L1 penalty keeps the
few rules that matter, and these are compiled into one column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; NULL counts as empty and gives zeros."""
    t = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(t), F.lit(1))
    words, lines = F.split(t, r"\s+"), F.split(t, "\n")
    left = lambda removed: F.length(F.regexp_replace(t, removed, "")) / chars
    return {
        "log_chars": F.log1p(F.length(t).cast("double")),
        "word_length": F.length(t) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.log1p((F.size(words) / F.size(lines)).cast("double")),
        "capitals": left(r"[^\p{Lu}]+"),
        "digits": left(r"[^\p{N}]+"),
        "symbols": left(r"[\p{L}\p{N}\s.,;:?'\"()-]+"),
        "stops": left(r"[^.,;:?]+"),
    }


@dataclass
class RuleModel:
    """Weighted rules; a rule is a tuple of (statistic, '<=' or '>', threshold)."""

    rules: list[tuple[tuple[Condition, ...], float]]
    intercept: float

    def score(self) -> Column:
        """The probability of label 1, over columns named as the statistics."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _holds(conditions: tuple[Condition, ...]) -> Column:
    met = F.lit(True)
    for name, side, threshold in conditions:
        met = met & (F.col(name) <= threshold if side == "<=" else F.col(name) > threshold)
    return met


def _rules_of(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path in the printed form of a forest, each set of conditions once."""
    rules: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, (names[int(found[2])], found[3], float(found[4]))))
            rules.setdefault(tuple(sorted({c for _, c in path})))
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(
    rows: DataFrame, label_col: str, names: list[str], trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleModel:
    """Fit on all labelled rows; ``names`` are their statistics, the label is 0 or 1.

    Rows with another or no label are ignored. With one label only, every text scores that
    label's share; without any labelled row, 0.5.
    """
    known = rows.where(F.col(label_col).isin(0, 1)).select(*names, F.col(label_col).cast("double").alias("label")).cache()
    try:
        seen = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        if len(seen) < 2:
            return RuleModel([], 30.0 * (1 if 1.0 in seen else -1) if seen else 0.0)
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, seed=seed, featuresCol="statistics", minInstancesPerNode=5
        ).fit(VectorAssembler(inputCols=names, outputCol="statistics").transform(known))
        rules = _rules_of(forest.toDebugString, names)
        if not rules:
            return RuleModel([], math.log(seen[1.0] / seen[0.0]))
        held = known.select("label", *[_holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
        data = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, standardization=False).fit(data)
        weights = fitted.coefficients.toArray()
        return RuleModel([(r, float(w)) for r, w in zip(rules, weights) if w], float(fitted.intercept))
    finally:
        known.unpersist()

