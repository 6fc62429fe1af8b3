"""Document quality rules and host-level filtering based on each host's failure rate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayhouse.llm.corpus import WORD_PATTERN, bind, pack_columns, words
from quayhouse.llm.steps import workspace
from quayhouse.operators.joins import join_skewed
from quayhouse.scratch import materialize_with_count

REPEAT_WINDOW = 5

# Each rule is a SQL predicate over the quality metrics that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
STYLE_RULES = {
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "shouting": "all_capitals",
}

# Bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_RANGE = (2.0, 1e6)

# Posterior standard deviations by which a host's rate must exceed the threshold (about 95% one-sided confidence).
CONFIDENCE_Z_SCORE = 1.645


@dataclass(frozen=True)
class BetaPrior:
    """Corpus-wide prior on a host's failure rate: Beta(mean * strength, (1 - mean) * strength)."""

    mean: float
    strength: float


@dataclass(frozen=True)
class QualityResult:
    documents: DataFrame
    hosts: DataFrame
    prior: BetaPrior


def extract_domain(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading `www.` or `m.`. Returns null if the URL has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www\d*|m)\.(?=.*\.)", ""
    )


def _count_repeated_words() -> str:
    """Build SQL that counts the `words` covered by duplicate n-grams. A hash check skips the sort for most texts."""
    start_indices = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    newly_covered = (
        f"transform(twice, (i, k) -> least({REPEAT_WINDOW}, i - get(twice, k - 1)))"
    )
    is_duplicate = "it.phrase IN (get(sorted, k - 1).phrase, get(sorted, k + 1).phrase)"
    repeated_word_count = bind(
        f"aggregate({newly_covered}, 0L, (n, new) -> n + new)",
        sorted=f"sort_array(transform({start_indices}, i -> struct(concat_ws(' ', {ngram_words}) AS phrase, i AS place)))",
        twice=f"sort_array(filter(sorted, (it, k) -> {is_duplicate}).place)",
    )
    distinct_hash_count = f"size(array_distinct(transform({start_indices}, i -> xxhash64({ngram_words}))))"
    return f"""CASE WHEN size(words) <= {REPEAT_WINDOW} THEN 0L
                    WHEN {distinct_hash_count} > size(words) - {REPEAT_WINDOW} THEN 0L
                    ELSE {repeated_word_count} END"""


def _quality_metrics() -> Column:
    """Compute all quality metrics for `text` as columns. Using a generator ensures they are evaluated only once."""
    metrics_sql = rf"""struct(
        bigint(size(words)) AS n_words,
        bigint(length(array_join(words, ''))) AS word_chars,
        bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines,
        {_count_repeated_words()} AS n_repeat_words,
        bigint(size(lines)) AS n_lines,
        coalesce(text NOT RLIKE r'[\p{{Ll}}\p{{Lo}}]' AND text RLIKE r'\p{{Lu}}', false) AS all_capitals)"""
    lines_sql = rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    return F.inline(
        F.array(F.expr(bind(metrics_sql, words=words("text"), lines=lines_sql)))
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the mean and variance of true host failure rates, given `documents` and `failures` counts.

    Uses the beta-binomial method of moments (Kleinman, 1973), which first subtracts the expected sampling variance.
    If there is no overdispersion, hosts are treated as identical and the prior gets the maximum strength.
    """
    num_hosts, num_docs, num_failures, weighted_sum_sq_rates, sum_sq_sizes = (
        host_counts.selectExpr(
            "count(1)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(failures, 2) / documents)",
            "sum(pow(documents, 2))",
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    mean = num_failures / num_docs if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == num_docs or mean in (0, 1):
        return BetaPrior(mean, max_strength)
    chi_squared = (weighted_sum_sq_rates - num_failures * mean) / (mean * (1 - mean))
    correlation = (chi_squared - (num_hosts - 1)) / (
        num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, round(min(max(strength, min_strength), max_strength), 6))


def evaluate_quality_by_host(
    docs: DataFrame,
    host: Column | str = "source",
    carry: Sequence[str] = ("doc_id",),
    rules: Mapping[str, str] = STYLE_RULES,
    max_host_rate: float = 0.5,
) -> QualityResult:
    """Apply the base rules and `rules` to each document's full `text`, then reject hosts with high failure rates.

    Each host's failure rate is shrunk towards an empirical beta prior, so a small host is not rejected over a few
    bad documents. A host is rejected if its rate is significantly above both `max_host_rate` and the corpus-wide
    rate. A document is `kept` if it passes every rule and its host is not rejected. The text is scanned once.

    `documents` has one row per input row: a `carried` struct of the pass-through columns in `carry`, the metrics,
    `failed_rules`, `base_failed`, `host`, `host_rate`, `host_rejected` and `kept`. `hosts` has one row per host.

    Null or empty text has no words and fails. Documents with a null host contribute to the prior but are evaluated
    only on their own text. Duplicate rows are counted separately, and a rate equal to the threshold passes. Other
    input columns may have any name. Empty input produces empty results.
    """
    failed_rules_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in {**rules, **BASE_RULES}.items()
    )
    # Wrap the host in a struct to make the join key null-safe.
    host_key = F.struct(
        (F.col(host) if isinstance(host, str) else host).alias("host")
    ).alias("host_key")
    doc_metrics = docs.select(pack_columns(carry, "carried"), host_key, "text").select(
        "carried", "host_key", _quality_metrics()
    )
    doc_metrics = doc_metrics.selectExpr(
        "*",
        f"array_compact(array({failed_rules_sql})) AS failed_rules",
        f"{' OR '.join(BASE_RULES.values())} AS base_failed",
    )
    with workspace(docs.sparkSession):
        doc_metrics = materialize_with_count(doc_metrics, "measures")
        host_counts = doc_metrics.rows.groupBy("host_key").agg(
            F.expr("count(1) AS documents"),
            F.expr("count_if(size(failed_rules) > 0) AS failures"),
        )
        host_counts = materialize_with_count(host_counts, "hosts")
    prior = fit_prior(host_counts.rows)
    posterior_rate = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    margin_of_error = CONFIDENCE_Z_SCORE * F.sqrt(
        posterior_rate
        * (1 - posterior_rate)
        / (F.col("documents") + prior.strength + 1)
    )
    is_rejected = F.isnotnull("host_key.host") & (
        posterior_rate - margin_of_error > max(max_host_rate, prior.mean)
    )
    hosts = host_counts.rows.withColumns(
        {"host_rate": posterior_rate, "host_rejected": is_rejected}
    )

    host_lookup = hosts.selectExpr(
        "host_key", "host_rate", "host_rejected", "documents AS uses"
    )
    documents = join_skewed(
        doc_metrics.rows, host_lookup, "host_key", host_counts.count, doc_metrics.count
    )
    documents = documents.selectExpr(
        "*", "host_key.host", "size(failed_rules) = 0 AND NOT host_rejected AS kept"
    )
    return QualityResult(
        documents.drop("host_key"),
        hosts.select("host_key.host", "*").drop("host_key"),
        prior,
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", **options
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_by_host`, with their original columns."""
    return (
        evaluate_quality_by_host(docs, host, docs.columns, **options)
        .documents.where("kept")
        .select("carried.*")
    )
