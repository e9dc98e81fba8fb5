"""Rule-based quality filtering: two fixed thresholds followed by per-group outlier detection.

Text statistics vary by language and source, so a robust mean and covariance are estimated for each
group. Low-quality texts do not inflate the estimate as long as they are well under half the group.
A text is rejected if its Mahalanobis distance from the group mean exceeds a threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from holdshort.llm.robust_covariance import (
    McdSettings,
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from holdshort.llm.text_statistics import COUNTS, text_counts
from holdshort.sources.scratch import materialize

# Maps each statistic (transformed to be roughly normal) to its smallest meaningful difference.
# Most high-quality texts have no symbols or repeats, so without these floors a single occurrence
# would make a text an outlier. Length is excluded because a long text is not a low-quality one.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
    "asin(sqrt(n_upper_words / n_words))": 0.08,
    "asin(sqrt(n_letterless_words / n_words))": 0.08,
}
# Candidate peer group keys, most specific first. JSON encoding makes the keys null-safe.
_SCOPES = ("to_json(array(lang, source))", "to_json(array(lang))", "'[]'")


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds, and the outlier check's expected pass rate on normally distributed data.

    A group needs at least `min_peers` texts that pass the fixed thresholds. Smaller groups fall
    back to the estimate for their language, then to the estimate for the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passing_share: float = 0.9999
    min_peers: int = 50


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `COUNTS` columns, `base_failed`, squared `distance` and `kept` per row.

    Texts that fail a fixed threshold, including null and empty ones, get a null distance and are
    excluded from the estimates. If even the whole corpus is too small, only the fixed thresholds
    apply. A null `lang` or `source` is grouped like any other value, and rows are not filtered or
    deduplicated by ID. Other columns are ignored.
    """
    base_failed_expr = (
        f"n_words < {max(rules.min_words, 1)}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed"
    )
    counts_df = docs_df.select(
        "doc_id", "lang", "source", text_counts("text").alias("counts")
    )
    stats_df = materialize(
        counts_df.selectExpr(
            "doc_id", "string(lang) lang", "string(source) source", "counts.*"
        )
        .selectExpr("*", base_failed_expr)
        .selectExpr("*", f"if(base_failed, NULL, array({', '.join(STATISTICS)})) AS x"),
        "statistics",
    )
    stats_df = stats_df.withColumn("scopes", expr(f"array({', '.join(_SCOPES)})"))
    threshold = chi_square_quantile(rules.passing_share, len(STATISTICS))
    return (
        stats_df.join(
            _peer_estimates(stats_df.filter("NOT base_failed"), rules), "scopes", "left"
        )
        .withColumn("distance", squared_distance(len(STATISTICS)))
        .select("doc_id", *COUNTS, "base_failed", "distance")
        .withColumn(
            "kept", expr(f"NOT base_failed AND (distance > {threshold}D) IS NOT TRUE")
        )
    )


def _peer_estimates(df: DataFrame, rules: QualityRules) -> DataFrame:
    """For each `scopes` array, fit an MCD estimate on its most specific group with enough rows."""
    scopes_df = (
        df.groupBy("scopes")
        .count()
        .selectExpr("*", "posexplode(scopes) AS (width, group)")
    )
    scopes_df = materialize(scopes_df, "scopes")
    group_sizes_df = scopes_df.groupBy("group").agg(F.sum("count").alias("peers"))
    peer_groups_df = (
        scopes_df.join(group_sizes_df.filter(col("peers") >= rules.min_peers), "group")
        .groupBy("scopes")
        .agg(min_by("group", "width").alias("group"))
    )
    peer_groups_df = materialize(peer_groups_df, "peers")
    members_df = df.selectExpr(
        "explode(scopes) AS group", "xxhash64(doc_id, x) AS draw", "x"
    )
    members_df = materialize(
        members_df.join(peer_groups_df, "group", "semi"), "members"
    )
    estimates_df = fit_mcd(members_df, McdSettings(floors=tuple(STATISTICS.values())))
    return materialize(peer_groups_df.join(estimates_df, "group"), "limits")
