"""PII detection and redaction using weak supervision (Ratner et al. 2016) and native Spark SQL expressions.

Email addresses, IP addresses, card numbers and international phone numbers are detected by rules. No single
rule is reliable for secrets, names, street addresses, local phone numbers or ID numbers, so regex, gazetteer
and context labeling functions vote on high-recall candidates. Expectation-maximisation (EM) estimates each
labeling function's accuracy from vote agreement across the corpus, and the resulting soft labels train the
final classifier. In addition to the signals, the classifier uses lexical features (*traits*): a candidate's
word shape, tokens and context words. This lets it generalise beyond the labeling functions, for example to a
name that is missing from the gazetteers but appears in a typical context.
Aggregation runs in Spark; only the counts per signal combination and the most informative traits are collected
to the driver. Document text is never shuffled.
"""

from __future__ import annotations

import json
import operator
import zlib
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    desc,
    explode,
    from_json,
    getbit,
    inline,
    left,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
)

from pixflock.bounded import collect_bounded, create_small_dataframe
from pixflock.llm.arrays import sigmoid
from pixflock.llm.corpus import texts, wrap_rows, unwrap_rows_with_text
from pixflock.llm.expressions import CONTEXT_CHARS, let, matches, replace_spans
from pixflock.llm.pii_rules import (
    CANDIDATE_KINDS,
    SIGNALS,
    RULE_BASED_KINDS,
    CandidateKind,
    RuleBasedKind,
)
from pixflock.storage import write_scratch_table

THRESHOLD = 0.6
# Prior accuracy of each labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
RELIABILITY_RANGE = (0.55, 0.99)
RIDGE, EM_STEPS, NEWTON_STEPS = 1.0, 200, 50
# Trait selection: maximum number of traits, minimum count, minimum absolute weight, and weight clipping bound.
MAX_TRAITS = 20_000
LEAST_TRAIT_COUNT = 3
LEAST_WEIGHT = 0.25
MOST_WEIGHT = 3.0
_TRAIT_BUCKETS = 1024
# All other kinds are secrets or identifiers, whose tokens must not leak into the model.
_TEXTUAL_KINDS = ("name", "address")

# The last labeling function, "unsupported", votes against candidates that have no positive vote.
_FEATURES = [
    *(signal.name for signal in SIGNALS),
    "unsupported",
    *(kind.name for kind in CANDIDATE_KINDS),
]
_VOTES = np.array(
    [*(signal.vote for signal in SIGNALS), -1, *[0] * len(CANDIDATE_KINDS)]
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_CANDIDATE_FEATURES_TYPE = "array<struct<signature: bigint, traits: array<string>>>"


class SpanModel(NamedTuple):
    """Estimated labeling function accuracies and the parameters of the span classifier.

    A candidate's log-odds are the sum of its signal ``weights`` and the weights of its ``traits``. If all labeling
    functions abstain, the ``base_odds`` for its kind replace the signal weights.
    """

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]
    traits: Mapping[str, float]
    base_odds: Mapping[str, float]


def fit_span_model(docs: DataFrame, max_traits: int = MAX_TRAITS) -> SpanModel:
    """Estimate labeling function accuracies on all candidates in ``docs`` and train the span classifier.

    No labels are required. Null and empty texts yield no candidates, long texts are not truncated, and duplicate
    rows are each counted. Other columns are ignored. If there are no candidates, accuracies stay at the prior and
    the classifier reduces to a vote of the labeling functions. Ties in trait selection are broken by name.
    """

    def extract_features(kind: CandidateKind, kind_matches: Column) -> Column:
        return transform(
            kind_matches,
            lambda match: struct(
                _make_signature_encoder(kind)(match), _extract_traits(kind, match)
            ),
        ).cast(_CANDIDATE_FEATURES_TYPE)

    candidates = texts(docs).select(
        inline(
            _collect_matches(
                CANDIDATE_KINDS, _CANDIDATE_FEATURES_TYPE, extract_features
            )
        )
    )
    # Append an empty sentinel trait so the same aggregation also yields candidate totals per signature.
    trait_counts = candidates.select(
        "signature", explode(array_append("traits", "")).alias("trait")
    )
    trait_counts = write_scratch_table(
        trait_counts.groupBy("signature", "trait").count(), "traits"
    )
    max_signatures = sum(
        2 ** sum(kind.name in signal.patterns for signal in SIGNALS)
        for kind in CANDIDATE_KINDS
    )
    totals = collect_bounded(
        trait_counts.filter("trait = ''").drop("trait"),
        max_signatures,
        "combinations of signals",
    )
    signatures, counts = np.array(sorted(totals), np.int64).reshape(-1, 2).T
    features = signatures[:, None] >> np.arange(len(_FEATURES)) & 1

    reliabilities, soft_labels = estimate_reliabilities(features * _VOTES, counts)
    weights = _fit_classifier(
        features, soft_labels, counts, _VOTES * _log_odds(reliabilities)
    )
    reliability_by_name = {
        name: float(value)
        for name, value, vote in zip(_FEATURES, reliabilities, _VOTES)
        if vote
    }

    # Each candidate contributes to its more likely class, weighted by the confidence of its soft label.
    class_confidence = np.outer(2 * soft_labels - 1, [1, -1]).clip(0)
    kind_one_hot = features[:, -len(CANDIDATE_KINDS) :]
    positive_counts, negative_counts = (
        kind_one_hot.T * counts @ class_confidence + 1
    ).T
    positive_rates = positive_counts / (positive_counts + negative_counts)
    labels = zip(signatures, *class_confidence.T, kind_one_hot @ positive_rates)
    labels = create_small_dataframe(
        docs.sparkSession,
        labels,
        "signature bigint, personal double, harmless double, share double",
    )
    base_odds = _log_odds(np.minimum(positive_rates, 1 - PRIOR_RELIABILITY)).tolist()
    return SpanModel(
        reliability_by_name,
        dict(zip(_FEATURES, weights.tolist())),
        _fit_trait_weights(
            trait_counts.filter("trait != ''").join(broadcast(labels), "signature"),
            max_traits,
        ),
        {kind.name: odds for kind, odds in zip(CANDIDATE_KINDS, base_odds)},
    )


def _fit_trait_weights(labeled_counts: DataFrame, max_traits: int) -> dict[str, float]:
    """Return weights for the top traits: the smoothed log observed/expected ratio for PII minus that for non-PII."""
    count = col("count")
    confidence = col("personal") + col("harmless")

    def log_lift(class_col: str, base_rate: Column) -> Column:
        return log(
            (F.sum(count * col(class_col)) + 1)
            / (F.sum(count * confidence * base_rate) + 1)
        )

    weight = F.round(
        log_lift("personal", col("share")) - log_lift("harmless", 1 - col("share")), 6
    )
    traits = labeled_counts.groupBy("trait").agg(
        weight.alias("weight"), F.sum(count).alias("count")
    )
    informative_traits = traits.filter(
        (count >= LEAST_TRAIT_COUNT) & (F.abs("weight") >= LEAST_WEIGHT)
    )
    top_traits = informative_traits.orderBy(
        desc(F.abs("weight") * count), "trait"
    ).limit(max_traits)
    rows = collect_bounded(top_traits, max_traits, "traits")
    return {row.trait: min(max(row.weight, -MOST_WEIGHT), MOST_WEIGHT) for row in rows}


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, rule-based ``sure_spans`` and classifier-predicted ``learned_spans`` for each row.

    Spans have a ``kind``, ``start`` and ``end`` (code points, end exclusive), and are ordered by kind and start.
    Spans of different kinds may overlap. Each row is scanned independently and in full, so rows with null or
    duplicate ids are preserved. Null or empty text has no spans, other columns are ignored, and empty input
    returns no rows.
    """
    learned_spans = _predict_spans(model, threshold)
    return texts(docs).select(
        "doc_id",
        _find_rule_spans().alias("sure_spans"),
        learned_spans.alias("learned_spans"),
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``.

    All rows and columns are preserved. Null text stays null.
    """
    rows = wrap_rows(docs).withColumn(
        "spans", concat(_find_rule_spans(), _predict_spans(model, threshold))
    )
    return unwrap_rows_with_text(rows, replace_spans(col("text"), col("spans")))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy and the PII probability of each row of ``votes`` (-1, 0, 1).

    Uses EM and assumes independent errors (Dawid and Skene 1979). Row ``i`` occurs ``counts[i]`` times.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))
        correct_votes = counts * pii_probs @ (votes > 0) + counts * (1 - pii_probs) @ (
            votes < 0
        )
        accuracies = (correct_votes + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = accuracies.clip(*RELIABILITY_RANGE)
    return reliabilities, sigmoid(votes @ _log_odds(reliabilities))


def _fit_classifier(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit confidence-weighted logistic regression on thresholded soft labels, L2-regularised towards ``prior``.

    Candidates whose votes cancel out have zero sample weight, so their predictions depend on similar candidates.
    """
    weights = prior
    sample_weights = counts * np.abs(2 * targets - 1)
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = sample_weights * (predicted - (targets > 0.5)) @ features + RIDGE * (
            weights - prior
        )
        hessian = features.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ features + RIDGE * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
    return weights


def _find_rule_spans() -> Column:
    return _spans(
        RULE_BASED_KINDS, lambda kind: lambda match: kind.check(match["value"])
    )


def _predict_spans(model: SpanModel, threshold: float) -> Column:
    # Spark map lookups are linear scans, so bucket the traits by hash to keep each map small.
    buckets = [{} for _ in range(_TRAIT_BUCKETS)]
    for trait, weight in model.traits.items():
        buckets[zlib.crc32(trait.encode()) % _TRAIT_BUCKETS][trait] = weight
    buckets = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")
    weights = lit([model.weights[name] for name in _FEATURES])
    voting_mask = sum(1 << bit for bit, signal in enumerate(SIGNALS) if signal.vote)

    def sum_array(terms: Column) -> Column:
        return aggregate(
            terms, lit(0.0), lambda acc, term: acc + coalesce(term, lit(0.0))
        )

    def get_trait_weight(trait: Column) -> Column:
        return try_element_at(
            buckets[(crc32(trait) % _TRAIT_BUCKETS).cast("int")], trait
        )

    def score(kind: CandidateKind, match: Column) -> Column:
        def score_signals(signature: Column) -> Column:
            signal_score = sum_array(
                transform(weights, lambda weight, bit: weight * getbit(signature, bit))
            )
            return when(
                signature.bitwiseAND(voting_mask) == 0, model.base_odds[kind.name]
            ).otherwise(signal_score)

        return let(_make_signature_encoder(kind)(match), score_signals) + sum_array(
            transform(_extract_traits(kind, match), get_trait_weight)
        )

    return _spans(
        CANDIDATE_KINDS,
        lambda kind: lambda match: score(kind, match) >= float(_log_odds(threshold)),
    )


def _extract_traits(kind: CandidateKind, match: Column) -> Column:
    """Extract a candidate's word shape and context words as ``kind/trait=value`` strings.

    For names and addresses, also include the candidate's first and last words.
    """
    shape = left(match["value"], lit(CONTEXT_CHARS))
    for char_pattern, replacement in (
        (r"\p{Ll}++", "a"),
        (r"\p{Lu}++", "A"),
        ("[0-9]++", "9"),
    ):
        shape = regexp_replace(shape, char_pattern, replacement)
    word_patterns = {
        "before": ("before", r"(\p{L}++)\P{L}*+\z"),
        "two_before": ("before", r"(\p{L}++ \p{L}++)\P{L}*+\z"),
        "after": ("after", r"\A\P{L}*+(\p{L}++)"),
    }
    if kind.name in _TEXTUAL_KINDS:
        word_patterns |= {
            "first": ("value", r"(\p{L}++)"),
            "last": ("value", r"(?<!\p{L})(\p{L}++)\P{L}*+\z"),
        }
    values = {
        name: lower(regexp_extract(match[field], pattern, 1))
        for name, (field, pattern) in word_patterns.items()
    }
    traits = (
        concat(lit(f"{kind.name}/{name}="), value)
        for name, value in {"shape": shape, **values}.items()
    )
    return F.filter(array(*traits), lambda trait: ~trait.endswith("="))


def _spans(
    kinds: Sequence[RuleBasedKind | CandidateKind], make_predicate: Callable
) -> Column:
    """Return spans for the matches of each kind that satisfy ``make_predicate(kind)``."""

    def filter_to_spans(
        kind: RuleBasedKind | CandidateKind, kind_matches: Column
    ) -> Column:
        def to_span(match: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            )

        return transform(F.filter(kind_matches, make_predicate(kind)), to_span)

    return _collect_matches(kinds, _SPANS_TYPE, filter_to_spans)


def _collect_matches(
    kinds: Sequence[RuleBasedKind | CandidateKind], result_type: str, convert: Callable
) -> Column:
    """Concatenate ``convert(kind, matches)`` for all kinds, evaluating each distinct ``hint`` prefilter only once."""
    text = col("text")
    hints = list(dict.fromkeys(kind.hint for kind in kinds))

    def search(hint_flags: Column) -> Column:
        parts = (
            when(
                hint_flags[hints.index(kind.hint)],
                convert(kind, matches(text, kind.pattern)),
            )
            for kind in kinds
        )
        return concat(*(coalesce(part, array().cast(result_type)) for part in parts))

    return let(array(*map(text.rlike, hints)), search)


def _make_signature_encoder(kind: CandidateKind) -> Callable[[Column], Column]:
    """Return a function that encodes a candidate of this kind as a bitmask with one bit per feature."""
    bits = {name: 1 << bit for bit, name in enumerate(_FEATURES)}
    positive_vote_mask = sum(bits[signal.name] for signal in SIGNALS if signal.vote > 0)

    def flag_unsupported(signature: Column) -> Column:
        return signature + when(
            signature.bitwiseAND(positive_vote_mask) == 0, bits["unsupported"]
        ).otherwise(0)

    def encode_signature(match: Column) -> Column:
        signal_bits = (
            match[signal.field].rlike(signal.patterns[kind.name]).cast("bigint")
            * bits[signal.name]
            for signal in SIGNALS
            if kind.name in signal.patterns
        )
        return let(
            reduce(operator.add, signal_bits) + bits[kind.name], flag_unsupported
        )

    return encode_signature


def _log_odds(probability):
    return np.log(probability / (1 - probability))
