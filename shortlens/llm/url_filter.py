"""URL filtering: allow or block pages using curated rules, falling back to gradient-boosted trees.

The model uses only lexical URL features. It is trained with MLlib on a bounded sample and compiled to a single SQL
expression, so inference is one pass of built-in functions, with no shuffle or Python worker.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract,
    replace,
    struct,
    substring_index,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
)

from shortlens.llm import urls
from shortlens.llm.blocks import temp_column_name
from shortlens.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname terms that indicate gambling, adult, pharmacy spam and advertising sites.
BLOCKED_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Pseudocount used to smooth each suffix's block rate towards 0.5.
_SUFFIX_PRIOR = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The concatenated host and path, e.g. ``example.org/en/``."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``host`` and ``path`` from ``url``, and add the name and ``verdict`` of the longest matching ``rule``.

    Ties are broken by rule order. If no rule matches, ``rule`` and ``verdict`` are null. Host and path are empty if the
    URL is null or lacks ``://``.
    """
    host, path = col("host"), col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matched_rule_attribute(attribute: str) -> Column:
        matches = (
            when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                value,
            )
            for rule in longest_first
            for value in [getattr(rule, attribute)]
        )
        return coalesce(*matches, lit(None).cast("string"))

    parsed = pages.withColumns(
        {"host": urls.host(col("url")), "path": urls.path(col("url"))}
    )
    return parsed.withColumns(
        {
            "rule": get_matched_rule_attribute("name"),
            "verdict": get_matched_rule_attribute("verdict"),
        }
    )


def label_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], terms: Sequence[str] = BLOCKED_TERMS
) -> DataFrame:
    """Generate weak ``blocked`` labels from the rules, falling back to whether the host has one of the ``terms``."""
    has_term = arrays_overlap(
        F.split("host", "[^a-z]+"), array(*map(lit, terms)).cast("array<string>")
    )
    return apply_rules(pages, rules).select(
        "url", coalesce(col("verdict") == BLOCK, has_term).alias("blocked")
    )


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(translate(text, characters, ""))


def _digit_ratio(text: Column) -> Column:
    return _count_chars(text, "0123456789") / greatest(F.length(text), lit(1))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits, or 0 for an empty string."""
    length = F.length(text)

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = (length - F.length(replace(text, character))) / length
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(F.split(text, "")), ""), lit(0.0), add_entropy_term
    )


def _suffixes() -> list[Column]:
    """Return the top-level domain and the file extension, which has a leading dot to distinguish the two."""
    return [
        F.right(substring_index("host", ".", -1), lit(24)),
        concat(lit("."), _extension()),
    ]


def _extension() -> Column:
    return lower(regexp_extract("path", r"\.(\w{1,8})$", 1))


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add features derived from ``url``, ``host`` and ``path``, returning the DataFrame and feature column names."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = urls.query_string(url)
    features = [
        *map(F.length, (url, host, path, query)),
        _count_chars(host, "."),
        _count_chars(host, "-"),
        _count_chars(path, "/"),
        _count_chars(query, "&") + (query != "").cast("int"),
        _count_chars(query, "="),
        _count_chars(url, "%@~!*$;"),
        *map(_digit_ratio, (url, host)),
        *map(entropy, (url, host)),
        array_max(transform(F.split(host, r"\."), F.length)),
    ]
    temp_cols = []
    for suffix in _suffixes():
        temp_cols.append(name := temp_column_name("suffix"))
        lookup_df = suffix_stats.select(struct("*").alias(name))
        parsed = parsed.join(broadcast(lookup_df), col(name).suffix == suffix, "left")
        features += [
            coalesce(col(name).block_rate, lit(0.5)),
            coalesce(col(name).examples, lit(0)),
        ]
    features_by_name = {
        temp_column_name("feature"): feature.cast("double") for feature in features
    }
    return parsed.withColumns(features_by_name).drop(*temp_cols), list(features_by_name)


def _tree_to_sql(node: JavaObject, weight: float) -> str:
    """Compile a fitted tree to a SQL template, with ``{i}`` as the placeholder for feature ``i``."""
    if node.numDescendants() == 0:
        return f"{weight * node.prediction()!r}D"
    split = node.split()
    left = _tree_to_sql(node.leftChild(), weight)
    right = _tree_to_sql(node.rightChild(), weight)
    return f"IF({{{split.featureIndex()}}} <= {split.threshold()!r}D, {left}, {right})"


@dataclass(frozen=True)
class UrlFilter:
    """A gradient-boosted URL classifier with per-suffix statistics (at most two small rows per training example)."""

    trees: Sequence[str]
    suffixes: DataFrame

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 20_000,
        num_trees: int = 12,
        max_depth: int = 4,
    ) -> "UrlFilter":
        """Train on at most ``max_examples`` distinct (``url``, ``blocked``) rows, dropping rows with nulls.

        With no training examples, the model allows every URL.
        """
        examples = (
            labelled.select("url", col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sample = materialize(
            apply_rules(
                examples.orderBy(xxhash64("url"), "label").limit(max_examples), []
            ),
            "urls",
        )
        block_rate = (F.sum("label") + _SUFFIX_PRIOR / 2) / (count("*") + _SUFFIX_PRIOR)
        suffix_stats = materialize(
            sample.select(explode(array(*_suffixes())).alias("suffix"), "label")
            .groupBy("suffix")
            .agg(block_rate.alias("block_rate"), count("*").alias("examples")),
            "suffixes",
        )
        if sample.isEmpty():
            return cls([], suffix_stats)
        features_df, feature_cols = _with_features(sample, suffix_stats)
        features = array_to_vector(array(*feature_cols)).alias("features")
        train_df = materialize(features_df.select(features, "label"), "features")
        model = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
        ).fit(train_df)
        roots = (tree._java_obj.rootNode() for tree in model.trees)
        return cls(list(map(_tree_to_sql, roots, model.treeWeights)), suffix_stats)

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify URLs, adding the columns from :func:`apply_rules` and the model's ``block_probability``.

        If no rule matches, ``verdict`` is ``block`` when that probability exceeds ``threshold`` and ``allow``
        otherwise. A null URL is treated as an empty string.
        """
        features_df, feature_cols = _with_features(
            apply_rules(pages, rules), self.suffixes
        )
        margin = reduce(
            Column.__add__,
            (expr(tree.format(*feature_cols)) for tree in self.trees),
            lit(0.0),
        )
        model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
            ALLOW
        )
        scored = features_df.withColumn(
            "block_probability", (1 + tanh(margin)) / 2
        ).drop(*feature_cols)
        return scored.withColumn("verdict", coalesce("verdict", model_verdict))
