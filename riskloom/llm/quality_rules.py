"""Text quality as a sparse ensemble of rules over simple statistics.

Shallow trees propose rules: every path from a root to a node is a conjunction of
thresholds. A logistic regression with a lasso penalty keeps the few rules that matter, and
those become one Spark column expression, so scoring reads like a formula.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import staged

SAMPLE_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002

Rule = tuple[tuple[str, bool, float], ...]  # feature, whether at most (else above), threshold


def text_statistics(text: Column) -> dict[str, Column]:
    """The statistics that rules may use; an empty text has 0 for each."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    return {
        "words": F.log1p(F.size(words)),
        "word_length": share(F.length(text), F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "letters": share(F.length(F.regexp_replace(text, r"\P{L}+", "")), F.length(text)),
        "capitals": share(F.length(F.regexp_replace(text, r"\P{Lu}+", "")), F.length(text)),
        "digits": share(F.length(F.regexp_replace(text, r"\P{N}+", "")), F.length(text)),
    }


@dataclass
class RuleModel:
    """A log-odds value for each rule and one for every text."""

    weights: dict[Rule, float]
    offset: float

    def score(self) -> Column:
        """Probability of a good text, from the columns of ``text_statistics``."""
        odds = F.lit(self.offset)
        for rule, weight in self.weights.items():
            odds = odds + F.when(condition(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def condition(rule: Rule) -> Column:
    """A rule as a boolean column."""
    tests = [F.col(name) <= value if below else F.col(name) > value for name, below, value in rule]
    whole = tests[0]
    for test in tests[1:]:
        whole = whole & test
    return whole


def _paths(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """Conjunctions that lead to each node below a tree's root."""
    found = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, value = names[node.split().featureIndex()], float(node.split().threshold())
        found += _paths(node.leftChild(), names, (*path, (name, True, value)))
        found += _paths(node.rightChild(), names, (*path, (name, False, value)))
    return found


def learn_rules(rows: DataFrame, names: list[str], sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit rules on ``rows``: the statistics in ``names``, a ``label`` of 0 or 1, and an ``order``.

    Learns from at most ``sample_rows`` rows, those with the smallest ``order``; rows
    without a label are left out. If all have one label, or there are none, no rule is
    learned and every text scores alike: near 0 or 1, or one half.
    """
    sample = staged(rows.where("label in (0, 1)").orderBy("order").limit(sample_rows), "quality")
    counts = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel({}, {(): 0.0, (0,): -10.0, (1,): 10.0}[tuple(counts)])
    sample = sample.withColumn("label", F.col("label").cast("double"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7)
    trees = forest.fit(sample.withColumn("features", array_to_vector(F.array(*names)))).trees
    rules = sorted({p for tree in trees for p in _paths(tree._call_java("rootNode"), names)})
    if not rules:
        return RuleModel({}, math.log(counts[1] / counts[0]))
    held = array_to_vector(F.array(*(condition(rule).cast("double") for rule in rules)))
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, standardization=False, maxIter=100)
    fitted = lasso.fit(sample.select("label", held.alias("features")))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleModel(weights, float(fitted.intercept))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs`` as the labels mark good ones.

    ``labels`` has doc_id and label (1 for good). Only rows of ``docs`` for which
    ``learn_from`` holds are learned from. Returns one row per row of ``docs``: doc_id,
    learned_from, score (0 to 1) and predicted (1 from ``threshold`` on). Null texts count as
    empty and are scored like others.
    """
    statistics = text_statistics(F.col("text"))
    each = docs.select("doc_id", F.coalesce(learn_from, F.lit(False)).alias("learned_from"),
                       F.xxhash64("doc_id", "text").alias("order"), *(c.alias(n) for n, c in statistics.items()))
    each = staged(each, "quality")
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    model = learn_rules(each.where("learned_from").join(labels, "doc_id"), list(statistics))
    scored = each.select("doc_id", "learned_from", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
