"""Rule-based URL filtering, with a classifier as the fallback when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Gradients,
scores and rules are all Spark SQL expressions, and classifying a DataFrame requires no shuffle.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    exp,
    expr,
    flatten,
    format_string,
    get,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from holdshort.functions.expressions import constant_array
from holdshort.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Weights are rounded before being embedded in the query plan, to keep the plan small.
_DECIMALS = 3
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_RANKED_RULES_TYPE = "array<struct<rank int, verdict string, host string, path string>>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlSettings:
    """N-gram and training settings. Training uses a seeded sample of up to `max_examples` URLs."""

    orders: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 16
    steps: int = 20
    rate: float = 40.0
    momentum: float = 0.9
    penalty: float = 1e-5
    max_examples: int = 20_000
    seed: int = 7


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram bucket, followed by the intercept."""

    settings: UrlSettings
    weights: Sequence[float]

    def score(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""
        return self.chance(_features(host, path, self.settings))

    def chance(self, features: Column) -> Column:
        """Return the sigmoid of the weighted sum of (`bucket`, `value`) features."""
        weights = constant_array(
            (round(weight, _DECIMALS) for weight in self.weights), "double"
        )

        def compute_logit(coefs: Column) -> Column:
            return aggregate(
                features, lit(0.0), lambda acc, x: acc + coefs[x.bucket] * x.value
            )

        # Spark evaluates local relations before constant folding and would re-parse the weights
        # for every n-gram. Binding them to a lambda argument parses them at most once per row.
        return 1 / (1 + exp(-transform(array(weights), compute_logit)[0]))


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's `host` (ASCII-lowercased) and `path` (without query or fragment).

    Both are empty if the URL is null or has no `://`. No other normalisation is applied.
    """
    host, path = (
        coalesce(regexp_extract(url, _URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias(
        "path"
    )


def train_url_model(
    examples: DataFrame, settings: UrlSettings = UrlSettings()
) -> UrlModel:
    """Train on `url` and boolean `blocked` columns using gradient descent with momentum.

    Rows with a null label and duplicate rows are dropped. With no training examples, every URL
    scores 0.5 and is allowed at the default threshold.
    """
    sample_df = (
        examples.select(
            *host_and_path("url"), col("blocked").cast("double").alias("label")
        )
        .filter("label IS NOT NULL")
        .distinct()
        .orderBy(xxhash64(lit(settings.seed), "host", "path", "label"))
        .limit(settings.max_examples)
    )
    features = _features(col("host"), col("path"), settings).alias("features")
    # The sample size is bounded, so use a single partition to avoid a shuffle on every step.
    train_df = materialize(sample_df.select(features, "label"), "urls").coalesce(1)
    num_examples = train_df.count()
    weights = [0.0] * (settings.buckets + 1)
    velocity = [0.0] * (settings.buckets + 1)
    for _ in range(settings.steps if num_examples else 0):
        error = UrlModel(settings, weights).chance(col("features")) - col("label")
        exploded_df = train_df.withColumn("error", error).select(
            "error", inline("features")
        )
        gradients_df = exploded_df.groupBy("bucket").agg(
            expr("sum(error * value) AS slope")
        )
        (gradient_sums,) = gradients_df.selectExpr(
            "map_from_entries(collect_list((bucket, slope)))"
        ).first()
        for bucket, gradient_sum in gradient_sums.items():
            gradient = gradient_sum / num_examples + settings.penalty * weights[bucket]
            velocity[bucket] = (
                settings.momentum * velocity[bucket] - settings.rate * gradient
            )
            weights[bucket] += velocity[bucket]
    return UrlModel(settings, weights)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the model `score` and the `verdict` for each `url`.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    If no rule matches, a URL is blocked when its score exceeds the threshold. A null URL is treated
    as an empty host and path. No rows are dropped, and columns with the same names are overwritten.
    """
    host, path = col("host"), col("path")
    rule = _best_rule(host, path, rules)
    model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            dict(zip(("host", "path"), host_and_path("url"), strict=True))
        )
        .withColumns({"rule": rule, "score": model.score(host, path)})
        .withColumn("verdict", coalesce("rule.verdict", model_verdict))
        .withColumn("rule", concat("rule.host", "rule.path"))
    )


def _best_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the highest-priority matching rule, or null if there is none.

    Rules are hashed by host, so only the buckets for a URL's host and parent domains are searched.
    """
    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    buckets: list[list[dict]] = [[] for _ in range(len(ranked_rules) + 1)]
    for rank, rule in enumerate(ranked_rules):
        bucket_index = zlib.crc32(rule.host.encode()) % len(buckets)
        buckets[bucket_index].append({"rank": rank, **rule._asdict()})
    hash_table = constant_array(buckets, _RANKED_RULES_TYPE)

    def find_matching_rules(domain: Column) -> Column:
        bucket = hash_table[(crc32(domain.cast("binary")) % len(buckets)).cast("int")]
        return F.filter(
            bucket, lambda rule: (rule.host == domain) & path.startswith(rule.path)
        )

    depths = sorted({rule.host.count(".") + 1 for rule in rules}) or [1]
    domains = array(*(substring_index(host, ".", -depth) for depth in depths))
    return array_min(flatten(transform(domains, find_matching_rules)))


def _features(host: Column, path: Column, settings: UrlSettings) -> Column:
    """Build host and path n-gram features, each scaled to roughly unit norm, plus the intercept."""

    def extract_ngrams(part: Column, name: str) -> Column:
        # Index into a character array, since `substring` rescans a long string for every n-gram.
        def hash_ngrams(characters: Column) -> Column:
            value = (size(characters) * len(settings.orders)) ** -0.5

            def hash_ngrams_at(_: Column, index: Column) -> Column:
                window = [
                    get(characters, index + offset)
                    for offset in range(max(settings.orders))
                ]
                hashes = (
                    F.hash(lit(f"{name} {n}"), *window[:n]) for n in settings.orders
                )
                return array(
                    *(_feature(pmod(h, settings.buckets), value) for h in hashes)
                )

            return flatten(transform(characters, hash_ngrams_at))

        return flatten(
            transform(array(split(_normalise_url_part(part), "")), hash_ngrams)
        )

    intercept = array(_feature(lit(settings.buckets), lit(0.5)))
    return concat(extract_ngrams(host, "host"), extract_ngrams(path, "path"), intercept)


def _normalise_url_part(part: Column) -> Column:
    """Lowercase, pad with dots and collapse non-alphanumerics to a dot to mark word boundaries."""
    return regexp_replace(lower(format_string(".%s.", part)), r"[^\p{L}\p{N}]+", ".")


def _feature(bucket: Column, value: Column) -> Column:
    return struct(bucket.alias("bucket"), value.alias("value"))
