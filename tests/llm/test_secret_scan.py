"""Tests for secret detection and masking. All credentials are fake."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, lit, split

from lakeferry.llm import queries
from lakeferry.llm.randomness import build_training_samples, train_randomness_model
from lakeferry.llm.secret_scan import MIN_BITS_PER_CHARACTER, find_secrets, mask_secrets
from lakeferry.runtime import create_local_dataframe
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

HEX_TOKEN = "0f3a9c1e77b24d58a6e0c9b1d2f4a783"
AWS_ACCESS_KEY = "AKIA" + "Q7ZX4MB9W2KJ5RT8"
RANDOM_TOKEN = "q8Zr2LxV0pWk7NfB3yTgJ5uH"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        build_training_samples(
            documents(spark, [(n, generate_text(n, 300)) for n in range(20)])
        )
    )


def find_regex_spans(text: str) -> list[str]:
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_pattern_spans_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        HEX_TOKEN,
        HEX_TOKEN[:23],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:19],
        RANDOM_TOKEN,
        "Token",
        "API_KEY",
        "paſſword",
    ]
    parts += ["=", " : ", '"', "abc", "😀", " "]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(60)]
    rows += [
        (100, f"passwd=short secret='longer1' é {HEX_TOKEN}\n" * 3000),
        *make_edge_case_rows(),
    ]

    def build_expected_row(doc_id, text):
        spans = find_regex_spans(text or "")
        kind_counts = Counter(span.split(":")[0] for span in spans)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            ",".join(spans),
        )

    result = queries.secret_spans(spark, write_documents(tmp_path, rows))
    pattern_spans = array_join(
        F.filter(split("spans", ","), lambda span: ~span.startswith("random")), ","
    )
    assert collect_multiset(result.withColumn("spans", pattern_spans)) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_model_separates_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    namespaces = (F, spark.sparkContext, spark.range(1), pytest)
    identifiers = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 20
    }
    tokens = create_local_dataframe(
        spark,
        [(token, token in keys) for token in (*keys, *identifiers)],
        "token string, key boolean",
    )
    is_flagged = (
        model.bits_per_character(col("token")) >= MIN_BITS_PER_CHARACTER
    ).cast("int")
    flag_rates = dict(tokens.groupBy("key").agg(avg(is_flagged)).collect())
    assert len(identifiers) > 30
    assert flag_rates[True] >= 0.97
    assert flag_rates[False] <= 0.03


def test_model_fits_training_labels(spark):
    rows = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("", False),
        ("ab", None),
    ] * 10
    trained_model = train_randomness_model(
        create_local_dataframe(spark, rows, "token string, is_random boolean")
    )
    bits = [trained_model.bits_per_character(lit(token)) for token in ("abab", "cdcd")]
    random_score, non_random_score = spark.range(1).select(bits).first()
    assert random_score > 1 > -1 > non_random_score


def test_detects_random_tokens_but_not_long_words(spark, model):
    text = f"é {RANDOM_TOKEN} getDefaultConnectionTimeout badefigokulamenipo_rusateviwo 1234567890123456 {HEX_TOKEN}"
    (row,) = find_secrets(documents(spark, [(1, text)]), model).collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
        ("random", RANDOM_TOKEN),
        ("hex", HEX_TOKEN),
    ]


def test_masking_replaces_each_value_once(spark, model):
    cases = {
        f'😀 token = "{HEX_TOKEN}" and {AWS_ACCESS_KEY}': '😀 token = "[SECRET]" and [SECRET]',
        f"{HEX_TOKEN} password: x.{HEX_TOKEN}.tail end": "[SECRET] password: [SECRET] end",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    masked = mask_secrets(documents(spark, enumerate(cases)), model)
    assert dict(masked.collect()) == dict(enumerate(cases.values()))
