"""Detect credentials in text using regex rules and a character-level randomness model.

Two first-order Markov chains over characters are trained from labelled samples, one on random
strings and one on ordinary identifiers. A long token is reported if it is far likelier under the
first. Counting and scanning use built-in Spark functions only, and the scan needs no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import spans
from wardlight.llm.texts import text_or_empty

# Rules by kind: a value assigned to a credential keyword, a cloud access key, a long hex string.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_CHARS = 8
MODEL_KIND = "random"

# Valid token characters, grouped by class.
CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
]
ALPHABET = "".join(CHAR_CLASSES)

# Common identifier words, so that training covers code-like tokens even on a prose-only corpus.
IDENTIFIER_WORDS = """
    abstract access account action adapter add address application array async attribute auth
    backup base batch block buffer build cache callback change check class click client column
    command common component config connection container content context controller convert count
    create current customer data database default delete dependency directory display document
    download element enable encoding engine error event exception execute export factory field file
    filter find format frame function get global group handler header helper http image import index
    initialize input instance interface internal item java json key label layout length level
    library list listener load local log manager map max message method model module name network
    next node null number object offset option output package page parameter parse path plugin
    process project property provider public query queue read remove request resource response
    result row schema search server service session set size source start state status storage
    stream string support system table task template test thread time timeout transaction type
    update url user util validate value version view window with worker write xml zone
""".split()

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class SecretModel:
    """Flattened table of ln P(next | prev, random) - ln P(next | prev, ordinary).

    Rows (prev) and columns (next) follow `ALPHABET`; an extra final row is the start-of-token state.
    """

    log_ratios: tuple[float, ...]


def generate_labelled_samples(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_docs: int = 400,
    samples_per_doc: int = 25,
) -> DataFrame:
    """Generate synthetic (`value`, `is_random`) rows for callers without labelled samples.

    Ordinary values are numbers or three words joined in common identifier styles. The words come
    from up to `sample_docs` hash-sampled documents, and equally often from `IDENTIFIER_WORDS`.
    Random values are digests encoded in hex, base 36 and base 64.
    """
    sample_hash = F.xxhash64(id_col, text_col)
    words = F.regexp_extract_all(text_or_empty(text_col), F.lit("[A-Za-z]{2,20}"), 0)
    sampled_df = docs.filter(sample_hash % max(1, docs.count() // sample_docs) == 0)
    corpus_words_df = sampled_df.select(
        sample_hash.alias("draw"), F.slice(words, 1, 8 * samples_per_doc).alias("words")
    )
    identifier_words_df = docs.sparkSession.range(0, sample_docs, 1, 1).select(
        "id", F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    )
    word_lists_df = (
        corpus_words_df.orderBy("draw")
        .limit(sample_docs)
        .union(identifier_words_df)
        .filter("size(words) > 0")
    )
    word_triples_df = word_lists_df.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(samples_per_doc))).alias("n")
    ).selectExpr(
        "xxhash64(draw, n) AS draw",
        "transform(array(1, 2, 3), i -> lower(words[pmod(hash(draw, n, i), size(words))])) words",
    )
    sample_hash, words = F.col("draw"), F.col("words")
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    ordinary_variants = F.array(
        *[F.array_join(words, separator) for separator in ("", "_", "-", "/")],
        *[F.upper(F.array_join(words, separator)) for separator in ("", "_")],
        pascal_case,
        F.concat(words[0], pascal_case, F.pmod(sample_hash, F.lit(2100))),
        F.concat_ws("_", words[0], F.pmod(sample_hash, F.lit(99_991)), words[1]),
        F.pmod(sample_hash, F.lit(10**16 + 61)).cast("string"),
    )
    digest = F.sha2(sample_hash.cast("string"), 256)
    base36 = F.conv(digest.substr(1, 16), 16, 36)
    base64 = F.base64(F.unhex(digest)).substr(1, 42)
    random_variants = F.array(
        digest.substr(1, 24),
        F.upper(digest.substr(1, 12)),
        base36,
        F.lower(base36),
        base64,
        F.translate(base64, "+/", "-_"),
    )
    values = [
        variants[F.pmod(F.hash(sample_hash), F.size(variants))]
        for variants in (ordinary_variants, random_variants)
    ]
    labelled_df = word_triples_df.select(
        F.posexplode(F.array(*values)).alias("label", "value")
    )
    return labelled_df.select("value", (F.col("label") == 1).alias("is_random"))


def train_secret_model(samples: DataFrame, class_weight: float = 0.2) -> SecretModel:
    """Train both Markov chains from the character transitions in (`value`, `is_random`) rows.

    Each chain is interpolated with a character-class chain, weighted by `class_weight`, so that no
    transition has zero probability. Null values and labels, and characters outside `ALPHABET`, are
    ignored. Only the counts, at most two per character pair, are collected to the driver.
    """
    value = F.array_join(F.regexp_extract_all("value", F.lit(f"{_TOKEN_CHAR}+"), 0), "")
    transitions_df = samples.filter(value != "").select(
        "is_random", F.explode(_transition_indices(value))
    )
    counts = {True: Counter(), False: Counter(), None: Counter()}
    for is_random, transition, n in (
        transitions_df.groupBy(*transitions_df.columns).count().collect()
    ):
        counts[is_random][divmod(transition, len(ALPHABET))] = n
    random_probs, ordinary_probs = (
        _estimate_transition_probabilities(counts[label], class_weight)
        for label in (True, False)
    )
    return SecretModel(
        tuple(math.log(p / q) for p, q in zip(random_probs, ordinary_probs))
    )


def log_likelihood_ratio(token: Column, model: SecretModel) -> Column:
    """Return the natural log-likelihood ratio, random vs. ordinary, of a token over `ALPHABET`."""
    log_ratios = spans.constant_array(model.log_ratios)
    return F.aggregate(
        _transition_indices(token), F.lit(0.0), lambda acc, i: acc + log_ratios[i]
    )


def find_secret_spans(
    text: Column | str,
    model: SecretModel,
    min_chars: int = 16,
    min_log_ratio: float = 10.0,
) -> Column:
    """Return the secrets in a text as an array of `start`, `end`, `kind`, `by_rule` and `score`.

    Every rule match is reported, with a null score. The model adds, as kind `random`, tokens of
    at least `min_chars` whose log-likelihood ratio reaches `min_log_ratio`, unless another span
    covers them. Null or empty texts have no spans, and identical texts get identical spans.
    """

    def find_rule_spans(full_text: Column, rank: int, kind: str) -> Column:
        matches = spans.find_matches(full_text, RULES[kind])
        if kind == "assign":
            matches = F.filter(
                matches,
                lambda match: F.length(F.regexp_extract(match["value"], RULES[kind], 2))
                >= MIN_ASSIGNED_CHARS,
            )
        constant_fields = [F.lit(rank), F.lit(kind), F.lit(True), F.lit(None)]
        return F.transform(
            matches, lambda match: spans.make_span(match, *constant_fields)
        )

    def find_model_spans(full_text: Column) -> Column:
        constant_fields = [F.lit(len(RULES)), F.lit(MODEL_KIND), F.lit(False)]
        scored_spans = F.transform(
            spans.find_matches(full_text, f"{_TOKEN_CHAR}{{{min_chars},}}"),
            lambda match: spans.make_span(
                match, *constant_fields, log_likelihood_ratio(match["value"], model)
            ),
        )
        return F.filter(scored_spans, lambda span: span["score"] >= min_log_ratio)

    def find_all_spans(full_text: Column) -> Column:
        return F.concat(
            *[find_rule_spans(full_text, *rule) for rule in enumerate(RULES)],
            find_model_spans(full_text),
        )

    return spans.sort_and_prune_spans(
        spans.evaluate_once(text_or_empty(text), find_all_spans)
    )


def _transition_indices(token: Column) -> Column:
    """Return each character's index in the flattened (prev, next) transition table."""
    char_indices = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET)) - 1
    )
    start_state = F.lit(len(ALPHABET))
    return spans.evaluate_once(
        char_indices,
        lambda chars: F.transform(
            chars,
            lambda char, i: F.coalesce(F.get(chars, i - 1), start_state) * len(ALPHABET)
            + char,
        ),
    )


def _estimate_transition_probabilities(
    counts: Counter, class_weight: float
) -> list[float]:
    """Estimate P(next | prev) for all pairs, smoothing rare characters towards their class."""
    char_to_class = [
        class_index for class_index, chars in enumerate(CHAR_CLASSES) for _ in chars
    ] + [len(CHAR_CLASSES)]
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (prev_char, next_char), n in counts.items():
        char_totals[prev_char] += n
        class_totals[char_to_class[prev_char]] += n
        class_pair_counts[char_to_class[prev_char], char_to_class[next_char]] += n

    def estimate_probability(prev_char: int, next_char: int) -> float:
        prev_class = char_to_class[prev_char]
        next_class = char_to_class[next_char]
        backoff_prob = (class_pair_counts[prev_class, next_class] + 1) / (
            class_totals[prev_class] + len(CHAR_CLASSES)
        )
        backoff_prob = (0.99 * backoff_prob + 0.01 / len(CHAR_CLASSES)) / len(
            CHAR_CLASSES[next_class]
        )
        pair_count = counts[prev_char, next_char]
        alphabet_size = len(ALPHABET)
        char_prob = (pair_count + alphabet_size * backoff_prob) / (
            char_totals[prev_char] + alphabet_size
        )
        return class_weight * backoff_prob + (1 - class_weight) * char_prob

    chars = range(len(ALPHABET))
    return [
        estimate_probability(prev_char, char)
        for prev_char in range(len(ALPHABET) + 1)
        for char in chars
    ]
