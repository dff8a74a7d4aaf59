"""Tests for secret and PII scans: rule parity with reference regexes, and model-based detection.

All credentials, names, addresses and numbers in this file are synthetic.
"""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    physical_plan,
    uses_python_udf,
    load_documents,
)
from wardlight.llm import jobs, pii, secret_scan


def extract_digits(match) -> list[int]:
    return [int(char) for char in match[0] if char in string.digits]


def is_card(match) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_FRAGMENTS = [
    *"token PassWord api_key APIKEY ſecret passwd = : ' \" AKIA ABCDEFGH 0123 x é".split(),
    *["\U0001f9ea", "0123456789abcdef", "token=", "secret: ", " ", "\n"],
]
PII_FRAGMENTS = [
    *"a b.c @ @x.org . - + +1 ( ) 0 7 255 256 0001 1.2. 99999999999 % é \U0001f9ea ٣".split(),
    *["4111 1111 1111 1111", "1.2.3.4", "+44 20 7946", " ", " ", "\n"],
]
SCAN_CASES = {
    "secrets": (jobs.secret_findings, SECRET_RULES, SECRET_FRAGMENTS),
    "personal": (jobs.personal_data_findings, PII_RULES, PII_FRAGMENTS),
}


def reference_scan(text, rules) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [span for *_, span in sorted(matches)]


def assert_follows_rules(result, rows, rules) -> list[str]:
    """Assert that counts and digests match the reference scan, and return the model-only spans."""
    result = result.toArrow()
    expected = []
    rule_spans = {}
    for doc_id, text in rows:
        rule_spans[doc_id] = spans = reference_scan(text, rules)
        counts = [sum(span.startswith(kind) for span in spans) for kind in rules]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_rows(result.drop_columns("spans"), expected)
    model_spans = []
    for row in result.to_pylist():
        spans = set(filter(None, row["spans"].split(",")))
        assert spans >= set(rule_spans[row["doc_id"]])
        model_spans += spans - set(rule_spans[row["doc_id"]])
    return model_spans


def write_documents(spark, folder, rows) -> str:
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("scan", SCAN_CASES)
def test_rules_match_reference_regexes_on_fuzzed_text(spark, tmp_path, scan):
    job, rules, fragments = SCAN_CASES[scan]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=length)) for length in [30] * 500 + [30_000]
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), (4, "one"), (None, texts[0])]
    assert {span.split(":")[0] for span in reference_scan(texts[-1], rules)} == set(
        rules
    )
    assert_follows_rules(
        job(spark, write_documents(spark, tmp_path, rows)), rows, rules
    )


@pytest.mark.parametrize("scan", SCAN_CASES)
def test_clean_text_has_no_model_findings_and_plan_has_no_udf_or_shuffle(
    spark, sample_tables, scan
):
    job, rules, _ = SCAN_CASES[scan]
    rows = [(doc["doc_id"], doc["text"]) for doc in load_documents(sample_tables)]
    result = job(spark, sample_tables)
    assert assert_follows_rules(result, rows, rules) == []
    assert not uses_python_udf(result) and "Exchange" not in physical_plan(result)


@pytest.mark.parametrize("scan", SCAN_CASES)
def test_empty_input_has_no_findings(spark, tmp_path, scan):
    assert (
        SCAN_CASES[scan][0](spark, write_documents(spark, tmp_path, [])).collect() == []
    )


def test_long_repetitive_input_does_not_hang_or_overflow_regex_stack(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
    ]
    result = pii.detect_pii(make_documents_df(spark, enumerate(texts)))
    assert_rows(
        result.select("doc_id", "spans.end"),
        [(0, []), (1, []), (2, []), (3, [200_003])],
    )


def test_markov_models_distinguish_unseen_secrets_from_identifiers(
    spark, sample_tables
):
    rng = random.Random(1)
    base32 = string.ascii_uppercase + "234567"
    base62 = string.ascii_letters + string.digits
    alphabets = [base62, base32, "0123456789abcdef"]
    secrets = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in alphabets
        for _ in range(100)
    ]
    non_secrets = [
        name
        for module in (np, pytest, F, re)
        for name in dir(module)
        if len(name) >= 16
    ]
    non_secrets += [
        "internationalization",
        "AbstractSingletonProxyFactoryBean",
        "/usr/share/doc/python3",
    ]
    non_secrets += [
        "MAXIMUM_RETRY_ATTEMPTS",
        "1234567890123456789",
        "Donaudampfschifffahrt",
        "-" * 60,
    ]
    samples = secret_scan.generate_labelled_samples(
        jobs.read_documents(spark, sample_tables)
    )
    spans_col = secret_scan.find_secret_spans(
        "text", secret_scan.train_secret_model(samples)
    )
    texts_df = frame(
        spark, "text string", [(f"é {value}.",) for value in secrets + non_secrets]
    )
    flagged = {
        text[span.start : span.end]
        for text, spans in texts_df.select("text", spans_col).collect()
        for span in spans
    }
    assert len(flagged & set(secrets)) >= 0.95 * len(secrets)
    assert len(flagged - set(secrets)) <= 0.02 * len(non_secrets)


def test_markov_models_train_on_provided_labels(spark):
    rows = [
        ("abab" * 9, True),
        ("cdcd" * 9, False),
        (None, True),
        ("é", False),
        ("cd", None),
    ]
    model = secret_scan.train_secret_model(
        frame(spark, "value string, is_random boolean", rows)
    )
    ratio_cols = [
        secret_scan.log_likelihood_ratio(F.lit(token), model)
        for token in ("abab", "cdcd")
    ]
    random_ratio, non_random_ratio = spark.range(1).select(*ratio_cols).first()
    assert random_ratio > 5 and non_random_ratio == pytest.approx(-random_ratio)


def test_classifier_detects_pii_supported_by_labeling_functions(spark):
    cases = {
        "Please ask Dr. Okonkwo about it": ["Dr. Okonkwo"],
        "Dear Maria Garcia, thank you": ["Maria Garcia"],
        "call (212) 555-0142 today": ["(212) 555-0142"],
        "call +1 (212) 555-0142 today": ["+1 (212) 555-0142"],
        "her SSN is 123-45-6789.": ["123-45-6789"],
        "he was born on 1984-03-07": ["1984-03-07"],
        "she lives at 12 Maple Avenue now": ["12 Maple Avenue"],
        "write to jo [at] example [dot] org": ["jo [at] example [dot] org"],
        "released on 2019-05-01 under the Apache License": [],
        "order 4111 1111 1111 1112 has version 1.2.3.400": [],
        "part 000-12-3456 went to Lake Titicaca": [],
    }
    texts = list(cases)
    findings = pii.detect_pii(make_documents_df(spark, enumerate(texts))).collect()
    assert {
        texts[n]: [texts[n][s.start : s.end] for s in spans] for n, spans in findings
    } == cases


def test_expectation_maximisation_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.7, 0.95, 0.85])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 3)) < reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    vote_pattern_counts = Counter((2, tuple(row)) for row in votes.tolist())
    estimated = pii.estimate_reliabilities(vote_pattern_counts)
    assert estimated[2] == pytest.approx(reliabilities, abs=0.02)
    assert estimated[0] == pytest.approx(pii.PRIOR_RELIABILITY)
