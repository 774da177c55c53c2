"""URL filtering with explicit rules and a tree of path templates learned per host.

Paths are first normalized to *shapes*, with placeholders for numbers and identifiers. Each host's tree is then built
one level at a time. A segment gets its own branch if it is frequent and its labels differ significantly from its
siblings'; rare or statistically similar segments are merged into a wildcard, along with their subtrees. A template's
*purity* is its fraction of bad labels, smoothed towards its parent's. Templates with high purity are blocked.

The tree is built from per-shape counts using only aggregations and joins, so no task has to hold an entire host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import unused_column_name
from shelfcast.session import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Sentinel that ends every shape, to distinguish a directory's own page from its descendants. Paths never contain "#".
_END_MARKER = "#"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the template tree.

    A segment gets its own branch if it has at least ``min_urls`` URLs and its bad-label rate is more than ``min_z``
    standard errors from its siblings'. ``smoothing`` is the pseudo-count given to the parent's purity. Templates with
    a purity of at least ``reject_from`` are blocked. Anything after ``max_depth`` segments counts as one more segment.
    """

    min_urls: int = 5
    min_z: float = 2.0
    smoothing: float = 2.0
    reject_from: float = 0.8
    max_depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``template``, ``purity`` and ``verdict`` for each ``url``.

    The longest matching rule sets the verdict, with ties going to the first. If none matches, the template is used.
    The tree is trained on the boolean ``bad``, falling back to the rules' verdicts where it is null or omitted.

    A null URL, or one without ``://``, has an empty host and path. With no labels, every URL not blocked by a rule is
    allowed. Duplicate rows are counted separately. Existing columns with the output names are replaced, and empty
    input gives an empty result.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    label, match, leaf = (
        unused_column_name(pages, prefix) for prefix in ("label", "ruling", "leaf")
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns(
        {label: F.lit(bad).cast("boolean"), "host": host, "path": path}
    )
    parsed_df = parsed_df.withColumn(match, _longest_matching_rule(rules))

    shape = _path_shape(F.col("path"), settings.max_depth)
    examples = parsed_df.select(
        "host", shape, F.coalesce(label, F.col(match).verdict == BLOCK)
    )
    leaves_df = learn_templates(examples.toDF("host", "shape", "bad"), settings).select(
        F.struct("*").alias(leaf)
    )
    joined_df = parsed_df.join(
        leaves_df,
        (F.col("host") == F.col(leaf).host) & (shape == F.col(leaf).shape),
        "left",
    )
    template_verdict = F.when(
        F.col(leaf).purity >= settings.reject_from, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "rule": F.col(match).rule,
        "template": F.col(leaf).template,
        "purity": F.col(leaf).purity,
    }
    output_columns["verdict"] = F.coalesce(F.col(match).verdict, template_verdict)
    return joined_df.withColumns(output_columns).drop(label, match, leaf)


def learn_templates(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn the ``template`` and ``purity`` per ``host`` and ``shape`` from one row per URL with a ``bad`` label."""
    counts = F.count("*"), F.count("bad"), F.count_if("bad")
    shapes = examples.groupBy("host", "shape").agg(
        *(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS))
    )
    root_columns = {
        "template": F.lit(""),
        "purity": F.lit(0.0),
        "parent_labels": F.lit(0),
    }
    shapes = materialize(shapes.withColumns(root_columns), "url-shapes")
    depth = shapes.agg(F.max(F.size("shape"))).first()[0] or 0
    for level in range(depth):
        shapes = materialize(
            _extend_templates(_with_node_stats(shapes, settings), level, settings),
            "url-templates",
        )
    final_template = F.regexp_replace(
        "template", f"(?<=.)/{_END_MARKER}$|{_END_MARKER}$", ""
    )
    return _with_node_stats(shapes, settings).select(
        "host", "shape", final_template.alias("template"), "purity"
    )


def _with_node_stats(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each shape's ``node`` counts and replace the parent's purity with the node's. Roots use a prior of 0."""
    sums = F.struct(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    nodes = materialize(
        shapes.groupBy("host", "template").agg(sums.alias("node")), "url-nodes"
    )
    node = F.col("node")
    parent_labels = F.col("parent_labels")
    smoothed = (node.n_bad + settings.smoothing * F.col("purity")) / (
        node.n_labelled + settings.smoothing
    )
    # A node with all of its parent's labels adds no evidence, so it inherits the parent's purity.
    purity = F.when(
        (node.n_labelled == parent_labels) | (node.n_labelled == 0), F.col("purity")
    ).otherwise(smoothed)
    return shapes.join(nodes, ["host", "template"]).withColumns(
        {"purity": purity, "parent_labels": node.n_labelled}
    )


def _extend_templates(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the segment at ``level``, or a wildcard, to each template. Shapes with no more segments are unchanged."""
    shapes = shapes.withColumn("segment", F.get("shape", level))
    keys = ["host", "template", "segment"]
    branches = shapes.groupBy(*keys, "node").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    node = F.col("node")
    n_labelled = F.col("n_labelled")
    n_bad = F.col("n_bad")
    n_other = node.n_labelled - n_labelled
    p_pooled = F.try_divide(node.n_bad, node.n_labelled)
    rate_diff = F.try_divide(n_bad, n_labelled) - F.try_divide(
        node.n_bad - n_bad, n_other
    )
    std_error = F.sqrt(
        p_pooled
        * (1 - p_pooled)
        * F.try_divide(node.n_labelled, n_labelled.cast("double") * n_other)
    )
    # The z-test needs labels on both sides; without them, a branch is not treated as similar to its siblings.
    is_similar = F.coalesce(
        F.abs(rate_diff) <= settings.min_z * std_error, F.lit(False)
    )
    splits = branches.filter(
        (F.col("n_urls") >= settings.min_urls) & ~is_similar
    ).select(*keys, F.lit(True).alias("own"))
    segment = F.col("segment")
    next_segment = F.when(
        F.col("own") | (segment == _END_MARKER) | segment.isNull(), segment
    ).otherwise(WILDCARD)
    joined_df = shapes.join(materialize(splits, "url-branches"), keys, "left")
    return joined_df.withColumn(
        "template", F.concat_ws("/", "template", next_segment)
    ).drop("segment", "own", "node")


def _path_shape(path: Column, max_depth: int) -> Column:
    """Split the path into segments, replacing long hexadecimal identifiers with ``{id}`` and numbers with ``{n}``."""
    masked = F.regexp_replace(
        path,
        r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![A-Za-z])",
        "{id}",
    )
    masked = F.btrim(F.regexp_replace(masked, "[0-9]+", "{n}"), F.lit("/"))
    return F.array_append(
        F.array_remove(F.split(masked, "/+", max_depth + 1), ""), _END_MARKER
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` as text and its ``verdict``, or null if none matches."""

    def match_rule(rule: UrlRule) -> Column:
        match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule string, verdict string>"),
    )
