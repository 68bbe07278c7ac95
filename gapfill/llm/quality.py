"""Quality classifier made of a few readable rules.

Text statistics are Spark expressions. Shallow random trees over them propose
rules: the path to each node is a conjunction of comparisons. A lasso logistic
regression keeps the rules that matter (rule ensembles, Friedman and Popescu,
2008), and the result is one Spark column expression that scores any number of
rows without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfill.llm.line_rules import words
from gapfill.llm.scratch import Scratch

#: Labelled rows used for fitting, at most. They are chosen by a hash of their id.
FIT_ROWS = 20_000

Rule = tuple[tuple[str, str, float], ...]


def with_statistics(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """``docs`` with numbers that describe its texts, and their names; all 0 for null and empty texts."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        """Share of the characters that the pattern, a class of the others, leaves."""
        return F.length(F.regexp_replace(text, pattern, "")) / size

    docs = docs.withColumn("_words", words(text))
    n = F.greatest(F.size("_words"), F.lit(1))
    lines = F.split(text, "\n")
    statistics = {
        "s_words": F.log1p(F.size("_words")),
        "s_word_length": F.length(F.array_join("_words", "")) / n,
        "s_distinct_words": F.size(F.array_distinct("_words")) / n,
        "s_distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "s_symbols": share(r"[^#*$%&|<>{}\[\]~^=_\\]+"),
        "s_marks": share(r"[^!?]+"),
        "s_stops": share(r"[^.,;:]+"),
        "s_capitals": share(r"\P{Lu}+"),
        "s_digits": share(r"[^0-9]+"),
    }
    docs = docs.withColumns({k: F.round(v.cast("double"), 6) for k, v in statistics.items()})
    return docs.drop("_words"), list(statistics)


def rule_column(rule: Rule) -> Column:
    """1.0 where all comparisons of the rule hold, else 0.0."""
    holds = F.lit(True)
    for name, sign, value in rule:
        holds = holds & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
    return holds.cast("double")


@dataclass
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of label 1, from statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + weight * rule_column(rule)
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The conjunctions that lead to every node below a tree's root."""
    out = [path] if path else []
    if node.numDescendants():
        split = node.split()
        name, value = names[split.featureIndex()], split.threshold()
        out += _paths(node.leftChild(), names, (*path, (name, "<=", value)))
        out += _paths(node.rightChild(), names, (*path, (name, ">", value)))
    return out


def fit(labelled: DataFrame, names: list[str], label_col: str, trees: int = 12, depth: int = 3, penalty: float = 0.0005) -> RuleEnsemble:
    """Fit the rules to rows with statistics ``names`` and a label of 0 or 1.

    Rows with a null label are left out. Without rows of both labels the score
    is the share of label 1, or 0.5 without any row.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(*names, F.col(label_col).cast("double").alias("label"))
    rows = Scratch(labelled.sparkSession, "quality").save(rows, "labelled")
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        share = (ones + 0.5) / (n + 1) if n else 0.5
        return RuleEnsemble(float(_logit(share)), {})
    rows = rows.coalesce(8).cache()
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt").fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), names)))
    held = rows.select("label", *(rule_column(rule).alias(f"r{k}") for k, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(held).select("label", "features").cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    rows.unpersist()
    held.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6}
    return RuleEnsemble(float(lasso.intercept), weights)


def _logit(p: float) -> float:
    from math import log

    return log(p / (1 - p))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """``docs`` with ``score``, the probability that its label is 1.

    ``labels`` has ``id_col`` and ``label_col``; at most ``fit_rows`` of its
    rows are used. Existing columns stay; one named ``score`` is replaced.
    """
    docs, names = with_statistics(docs.drop("score"), text_col)
    docs = Scratch(docs.sparkSession, "quality").save(docs, "statistics")
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_label").limit(fit_rows)
    model = fit(docs.select(F.col(id_col).alias("_id"), *names).join(F.broadcast(chosen), "_id"), names, "_label")
    return docs.withColumn("score", model.score()).drop(*names)
