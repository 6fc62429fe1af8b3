"""Detect PII with weak supervision: labelers vote on candidate spans, and a classifier is trained on the votes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayhouse.llm import weak_labels
from quayhouse.llm.corpus import bind, pack_columns
from quayhouse.llm.pii_patterns import (
    VALIDATORS,
    RECOGNIZERS,
    LABELERS,
    TEXT_PREFILTERS,
    SPAN_FEATURES,
    Recognizer,
    case_by_kind,
)
from quayhouse.scratch import materialize

KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))

# Number of characters before a span that are available to labelers.
CONTEXT_CHARS = 48

# Minimum length of a card number candidate. Shorter matches are dropped before labeling.
_CARD_CHARACTERS = 15

# Training target for a candidate on which all labelers abstain.
_NO_VOTE_WEIGHT = 0.02


@dataclass(frozen=True)
class SpanModel:
    """Fitted parameters: each labeler's estimated accuracy, and the classifier weight for each SQL feature."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self) -> str:
        return f"1 / (1 + exp(-({' + '.join(f'{weight}D * {term}' for term, weight in self.weights.items())})))"


@dataclass(frozen=True)
class PiiResult:
    documents: DataFrame
    model: SpanModel


def _extract_matches(recognizer_id: int, recognizer: Recognizer) -> str:
    """Return SQL for a recognizer's matches in `text`. `advance` is the distance between consecutive match ends."""
    match_sql = f"""struct({recognizer_id} AS finder, i AS place, '{recognizer.kind}' AS kind, {recognizer.certain} AS certain, value,
        bigint(length(gaps[i]) + length(value)) AS advance,
        right(gaps[i], {CONTEXT_CHARS}) AS before, left(gaps[i + 1], 1) AS after)"""
    structs_sql = bind(
        f"transform(found, (value, i) -> {match_sql})",
        gaps=f"split(text, r'{recognizer.pattern}')",
    )
    matches_sql = bind(
        f"if(size(found) > 0, {structs_sql}, NULL)",
        found=f"regexp_extract_all(text, r'{recognizer.pattern}', 0)",
    )
    return f"if({recognizer.only_if}, {matches_sql}, NULL)"


def _apply_labelers(doc_matches: DataFrame, labelers: Mapping[str, str]) -> DataFrame:
    """Return one row per candidate span with its `votes` and `traits`.

    Each window partition holds at most one document's matches.
    """
    end_sql = "sum(advance) OVER (PARTITION BY row_id, finder ORDER BY place ROWS UNBOUNDED PRECEDING) AS end"
    spans = doc_matches.selectExpr("row_id", "inline(matches)").selectExpr("*", end_sql)
    spans = spans.where(f"kind != 'card' OR length(value) >= {_CARD_CHARACTERS}")
    votes_sql = ", ".join(
        f"coalesce(2 * int({labeler}) - 1, 0)" for labeler in labelers.values()
    )
    return spans.selectExpr("*", f"{case_by_kind(VALIDATORS)} AS valid").selectExpr(
        *(
            "row_id",
            "kind",
            "end - length(value) AS start",
            "end",
            "certain AND valid AS certain",
        ),
        f"array({votes_sql}) AS votes",
        f"array({', '.join(f'int({feature})' for feature in SPAN_FEATURES.values())}) AS traits",
    )


def _fit_span_model(candidates: DataFrame, labelers: Sequence[str]) -> SpanModel:
    """Fit the label model and the classifier on all candidates.

    At most kinds * 3 ** labelers * 2 ** traits counts are collected to the driver.
    """
    pattern_counts = sorted(
        candidates.groupBy("kind", "votes", "traits").count().collect()
    )
    terms = [
        *(f"votes[{i}]" for i in range(len(labelers))),
        "int(array_max(votes) = 0 AND array_min(votes) = 0)",
        *(f"traits[{i}]" for i in range(len(SPAN_FEATURES))),
        *(f"int(kind = '{kind}')" for kind in KINDS),
    ]
    feature_rows = [
        [
            *row.votes,
            not any(row.votes),
            *row.traits,
            *(row.kind == kind for kind in KINDS),
        ]
        for row in pattern_counts
    ]
    features = np.array(feature_rows, float).reshape(-1, len(terms))
    votes = features[:, : len(labelers)]
    counts = np.array([row["count"] for row in pattern_counts], float)

    reliabilities = weak_labels.fit_reliabilities(votes, counts)
    targets = np.where(
        votes.any(axis=1),
        weak_labels.compute_posteriors(votes, reliabilities),
        _NO_VOTE_WEIGHT,
    )
    priors = np.append(reliabilities, _NO_VOTE_WEIGHT)
    initial_weights = np.pad(
        np.log(priors / (1 - priors)), (0, len(terms) - len(priors))
    )
    weights = weak_labels.fit_classifier(features, targets, counts, initial_weights)
    return SpanModel(
        dict(zip(labelers, reliabilities.tolist())),
        dict(zip(terms, weights.round(6).tolist())),
    )


def _remove_overlaps(spans: DataFrame) -> DataFrame:
    """Keep all `certain` spans, and drop others that overlap a `certain` span or are contained in another span."""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_window = (
        f"OVER (PARTITION BY row_id ORDER BY start, end DESC, kind {preceding_frame})"
    )
    following_window = (
        "OVER (PARTITION BY row_id ORDER BY start DESC RANGE UNBOUNDED PRECEDING)"
    )
    covered_sql = f"""max(end) {preceding_window} >= end OR max(if(certain, end, NULL)) {preceding_window} > start
        OR min(if(certain, start, NULL)) {following_window} < end AS covered"""
    return spans.selectExpr("*", covered_sql).where("certain OR covered IS NOT TRUE")


def detect_pii(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    labelers: Mapping[str, str] = LABELERS,
    min_probability: float = 0.5,
) -> PiiResult:
    """Detect PII spans in `text`, reading the column once and using only built-in Spark functions.

    Regexes generate candidate spans, and `labelers` vote on them by format, checksum, gazetteers and context. Labeler
    reliabilities are estimated from all votes in the corpus. A logistic classifier is trained on the
    reliability-weighted votes and accepts spans scoring above `min_probability`. Email and IP addresses, card numbers
    and international phone numbers that pass validation are marked `certain` and always accepted.

    `documents` has one row per input row, with the `carry` columns in the struct `carried`, and `spans`: `kind`,
    `start`, `end` (in code points, end exclusive), `certain` and `probability`, sorted by `KINDS` order, then start.

    Null or empty text has no spans, and long text is never truncated. The probability threshold is exclusive. Every
    row gets its own result regardless of its id, and duplicate rows each contribute to the fit. Other columns may
    have any name. Empty input returns no rows and the prior reliabilities.
    """
    matches_sql = ", ".join(
        _extract_matches(i, recognizer) for i, recognizer in enumerate(RECOGNIZERS)
    )
    matches = F.expr(
        bind(f"flatten(array_compact(array({matches_sql})))", **TEXT_PREFILTERS)
    ).alias("matches")
    doc_matches = docs.select(pack_columns(carry, "carried"), "text").select(
        "carried", matches
    )
    doc_matches = materialize(
        doc_matches.withColumn("row_id", F.monotonically_increasing_id()), "matches"
    )
    candidates = materialize(_apply_labelers(doc_matches, labelers), "candidates")
    model = _fit_span_model(candidates, list(labelers))

    scored = candidates.selectExpr("*", f"{model.probability()} AS probability")
    accepted = _remove_overlaps(
        scored.where(F.col("certain") | (F.col("probability") > min_probability))
    )
    span_sql = f"struct(array_position(array{KINDS}, kind) AS rank, struct(kind, start, end, certain, probability) AS span)"
    spans = accepted.groupBy("row_id").agg(
        F.expr(f"sort_array(collect_list({span_sql})).span AS spans")
    )
    documents = doc_matches.join(spans, "row_id", "left").selectExpr(
        "carried", "coalesce(spans, array()) AS spans"
    )
    return PiiResult(documents, model)


def redact(text_col: str, spans_col: str = "spans") -> Column:
    """Replace each span in `text_col` with its kind in brackets. Overlapping spans are all fully redacted."""
    return F.expr(f"""aggregate(
        sort_array(transform({spans_col}, it -> struct(it.start AS start, it.end AS end, it.kind AS kind))),
        struct('' AS done, 0L AS end),
        (so_far, it) -> struct(
            concat(so_far.done, substring({text_col}, int(so_far.end + 1), int(it.start - so_far.end)),
                   '[', it.kind, ']') AS done,
            greatest(so_far.end, it.end) AS end),
        so_far -> concat(so_far.done, substring({text_col}, int(so_far.end + 1))))""")
