"""Detect PII using weak supervision (based on Ratner et al., "Data Programming", 2016).

Regex patterns extract candidate spans, and three labelers vote on each. Expectation-maximisation
estimates each labeler's reliability per entity type from their agreement, without manual labels.
The resulting soft labels train a logistic classifier on the votes plus shape and lexical features.

Text is processed only with built-in Spark functions. Training uses counts of the 27 vote patterns
per entity type, aggregated over all candidates, and a bounded sample of each pattern.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import spans
from wardlight.llm.pii_labelers import ENTITY_TYPES, LABELERS, EntityType, extract_words
from wardlight.llm.texts import text_or_empty
from wardlight.support.scratch import materialize

# Prior reliability of the regex, gazetteer and context labelers, and its weight as a pseudo-count.
PRIOR_RELIABILITY = (0.95, 0.75, 0.8)
PRIOR_VOTES = 20
# The soft label of a candidate on which every labeler abstains.
NO_VOTE_LABEL = 0.05
EM_STEPS = 500

N_LEXICAL_FEATURES = 4096
REGULARIZATION_STRENGTH = 0.1
GRADIENT_DESCENT_STEPS = 400

# Weight layout: an intercept and one weight per labeler for each entity type, then lexical features.
_FEATURES_PER_ENTITY_TYPE = 1 + len(LABELERS)
_LEXICAL_FEATURE_OFFSET = len(ENTITY_TYPES) * _FEATURES_PER_ENTITY_TYPE

VotePattern = tuple[int, tuple[int, ...]]


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies per entity type, and the span classifier's weights."""

    reliabilities: np.ndarray
    weights: np.ndarray


def detect_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Train on the candidates in `docs` and return the id and PII `spans` of each input row.

    Texts are read once. Null or empty texts have no spans, and identical texts get identical spans.
    """
    candidates_df = materialize(
        docs.select(id_col, extract_candidates(text_col).alias("candidates"))
    )
    model = train_pii_model(candidates_df.select(F.inline("candidates")))
    return candidates_df.select(
        id_col,
        classify_candidates(F.col("candidates"), model, min_score).alias("spans"),
    )


def extract_candidates(text: Column | str) -> Column:
    """Return an array of candidates: `start`, `end`, `rank` (type index), `votes`, `wording`."""
    prefilters = sorted({entity_type.clue for entity_type in ENTITY_TYPES})

    def extract_for_type(
        full_text: Column, prefilter_hits: Column, rank: int, entity_type: EntityType
    ) -> Column:
        candidates = F.transform(
            spans.find_matches(full_text, entity_type.pattern),
            lambda match: F.struct(
                match.alias("match"),
                F.lit(rank).alias("rank"),
                entity_type.votes(match["value"], match["before"]).alias("votes"),
            ),
        )
        return F.when(
            prefilter_hits[prefilters.index(entity_type.clue)], candidates
        ).otherwise(F.array())

    def extract_all_types(full_text: Column) -> Column:
        return spans.evaluate_once(
            F.array(*[full_text.rlike(prefilter) for prefilter in prefilters]),
            lambda prefilter_hits: F.concat(
                *[
                    extract_for_type(full_text, prefilter_hits, *entry)
                    for entry in enumerate(ENTITY_TYPES)
                ]
            ),
        )

    return F.transform(
        spans.evaluate_once(text_or_empty(text), extract_all_types),
        lambda candidate: F.struct(
            candidate["match"]["start"].alias("start"),
            candidate["match"]["end"].alias("end"),
            candidate["rank"].alias("rank"),
            candidate["votes"].alias("votes"),
            _hash_lexical_features(candidate["match"], candidate["rank"]).alias(
                "wording"
            ),
        ),
    )


def train_pii_model(candidates_df: DataFrame, rows_per_pattern: int = 200) -> PiiModel:
    """Fit the label model and the classifier on a DataFrame with one candidate per row.

    Reliabilities are estimated from all candidates. The classifier uses a hash-based sample of at
    most `rows_per_pattern` rows per entity type and vote pattern, so every rare pattern is covered.
    """
    count_rows = candidates_df.groupBy("rank", "votes").count().collect()
    pattern_counts = {(rank, tuple(votes)): n for rank, votes, n in count_rows}
    reliabilities = estimate_reliabilities(pattern_counts)
    sample_hash = F.xxhash64("start", "end", "wording")
    strata = candidates_df.groupBy(
        "rank", "votes", F.pmod(sample_hash, F.lit(rows_per_pattern))
    )
    sample_df = strata.agg(F.min_by("wording", sample_hash).alias("wording"))
    examples = sorted(sample_df.select("rank", "votes", "wording").collect())
    return PiiModel(reliabilities, _fit_classifier(examples, reliabilities))


def estimate_reliabilities(pattern_counts: Mapping[VotePattern, int]) -> np.ndarray:
    """Estimate each labeler's accuracy per entity type from (type index, votes) counts.

    The E-step computes a posterior for each pattern, and the M-step scores each labeler against
    those posteriors. Patterns with fewer than two votes say nothing about agreement and are skipped.
    """
    reliabilities = prior = np.tile(PRIOR_RELIABILITY, (len(ENTITY_TYPES), 1))
    multi_vote_patterns = [
        pattern for pattern in pattern_counts if np.count_nonzero(pattern[1]) > 1
    ]
    if not multi_vote_patterns:
        return reliabilities
    ranks, votes = map(np.array, zip(*sorted(multi_vote_patterns)))
    vote_counts = np.array(
        [pattern_counts[pattern] for pattern in sorted(multi_vote_patterns)]
    )[:, None] * (votes != 0)
    type_one_hot = np.eye(len(ENTITY_TYPES))[ranks].T
    for _ in range(EM_STEPS):
        posterior = compute_soft_labels(ranks, votes, reliabilities)[:, None]
        expected_correct = vote_counts * np.where(votes > 0, posterior, 1 - posterior)
        reliabilities = (type_one_hot @ expected_correct + PRIOR_VOTES * prior) / (
            type_one_hot @ vote_counts + PRIOR_VOTES
        )
    return reliabilities


def compute_soft_labels(
    ranks: np.ndarray, votes: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    """Return the probability that each candidate is PII, given only its entity type and votes."""
    log_odds = (votes * _logit(reliabilities)[ranks]).sum(axis=1)
    return np.where(votes.any(axis=1), _sigmoid(log_odds), NO_VOTE_LABEL)


def classify_candidates(
    candidates: Column, model: PiiModel, min_score: float = 0.5
) -> Column:
    """Return the candidates classified as PII: `start`, `end`, `kind`, `by_rule` and `score`.

    Well-formed e-mail and IP addresses, card and international phone numbers are reported by rule.
    The classifier adds candidates whose probability exceeds `min_score`, unless a span covers them.
    """
    weights = spans.constant_array(model.weights.tolist())
    type_names = F.lit([entity_type.name for entity_type in ENTITY_TYPES])
    rule_flags = F.lit([entity_type.is_rule for entity_type in ENTITY_TYPES])

    def score_candidate(candidate: Column) -> Column:
        rank = candidate["rank"]
        votes = candidate["votes"]
        terms = F.concat(
            F.transform(
                F.array_prepend(votes, 1),
                lambda x, i: x * weights[rank * _FEATURES_PER_ENTITY_TYPE + i],
            ),
            F.transform(
                candidate["wording"], lambda feature_index: weights[feature_index]
            ),
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        by_rule = rule_flags[rank] & (votes[0] == 1)
        return spans.make_span(
            candidate, rank, type_names[rank], by_rule, 1 / (1 + F.exp(-log_odds))
        )

    return spans.sort_and_prune_spans(
        F.filter(
            F.transform(candidates, score_candidate),
            lambda span: span["by_rule"] | (span["score"] > min_score),
        )
    )


def _hash_lexical_features(match: Column, rank: Column) -> Column:
    """Hash the span's shape, first word, last word and preceding word into feature indices."""
    shape = match["value"]
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    words = extract_words(match["value"])
    context_words = extract_words(match["before"])
    last_index = F.lit(-1)
    n_features = F.lit(N_LEXICAL_FEATURES)
    boundary_words = (
        F.get(words, 0),
        F.try_element_at(words, last_index),
        F.try_element_at(context_words, last_index),
    )
    return F.transform(
        F.array(shape, *boundary_words),
        lambda feature, i: F.pmod(F.hash(rank, i, feature), n_features)
        + _LEXICAL_FEATURE_OFFSET,
    )


def _fit_classifier(examples: list, reliabilities: np.ndarray) -> np.ndarray:
    """Fit L2 logistic regression on the soft labels. With no examples, return the vote-only prior."""
    vote_weights = np.pad(_logit(reliabilities), [(0, 0), (1, 0)], constant_values=-1.0)
    weights = prior = np.append(vote_weights, np.zeros(N_LEXICAL_FEATURES))
    if not examples:
        return weights
    ranks, votes, lexical_indices = map(np.array, zip(*examples))
    labels = compute_soft_labels(ranks, votes, reliabilities)
    feature_indices = np.hstack(
        [
            ranks[:, None] * _FEATURES_PER_ENTITY_TYPE
            + np.arange(_FEATURES_PER_ENTITY_TYPE),
            lexical_indices,
        ]
    )
    feature_values = np.hstack(
        [np.ones((len(ranks), 1)), votes, np.ones(lexical_indices.shape)]
    )

    def sum_by_feature(terms: np.ndarray) -> np.ndarray:
        return np.bincount(feature_indices.ravel(), terms.ravel(), len(prior))

    # An upper bound on the curvature makes Nesterov's steps safe without a line search.
    curvature = (
        sum_by_feature(np.abs(feature_values)) * feature_indices.shape[1] / 4
        + REGULARIZATION_STRENGTH
    )
    lookahead = weights
    for step in range(GRADIENT_DESCENT_STEPS):
        errors = (
            _sigmoid((lookahead[feature_indices] * feature_values).sum(axis=1)) - labels
        )
        gradient = sum_by_feature(
            errors[:, None] * feature_values
        ) + REGULARIZATION_STRENGTH * (lookahead - prior)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
