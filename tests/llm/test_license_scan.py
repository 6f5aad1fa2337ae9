import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_min, col, raise_error

from lakeferry.llm import license_scan, queries
from lakeferry.llm.license_scan import scan_licenses
from lakeferry.llm.license_templates import (
    LICENSE_NAME_PHRASES,
    TEMPLATES,
    LicenseTemplate,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    write_documents,
)


def expected_license_summary(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    labels_by_start = {
        start: label
        for phrase, label in LICENSE_NAME_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(labels_by_start.values())))
    return (
        doc_id,
        len(words),
        len(labels_by_start),
        min(labels_by_start, default=None),
        max(labels_by_start, default=None),
        labels,
    )


def scan_labels(spark, texts, **options) -> list[set[str]]:
    rows = (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [{match.label for match in row.matches} for row in rows]


def test_license_name_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "under the ",
        "MIT\nLicense",
        "Apache_License, ",
        "version 2",
        "CC BY-",
        "nc",
        "é",
        ".0 ",
        " ",
        "cc ",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=150))) for n in range(80)]
    rows += [(100, "CC BY-NC " * 5000), *make_edge_case_rows()]
    result = queries.license_labels(spark, write_documents(tmp_path, rows))
    assert collect_multiset(result.drop("labels", "score")) == Counter(
        expected_license_summary(*row) for row in rows
    )
    for row in result.collect():
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_embedded_template_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(n, 60)} {template.text} {generate_text(-n, 60)}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert scan_labels(spark, [*texts, generate_text(99, 500)]) == [
        {template.label} for template in TEMPLATES
    ] + [set()]


def test_match_requires_word_alignment_and_key_phrases(spark):
    notice = "anyone may freely bake share sell these cakes provided every recipe names its baker"
    template = LicenseTemplate("cakes", notice, ("may freely",))
    scattered = "may freely " + f" {generate_text(1, 30)} ".join(notice.split())
    texts = [
        notice.upper(),
        notice.replace("sell these", "sell, in 2024, all these").replace(
            "every", "each"
        ),
        notice.replace("may freely", "may never freely"),
        scattered,
    ]
    assert scan_labels(spark, texts, templates=[template], phrases={}) == [
        {"cakes"},
        {"cakes"},
        set(),
        set(),
    ]


def test_typical_text_skips_per_character_lowercasing(spark, monkeypatch):
    monkeypatch.setattr(
        license_scan,
        "ascii_lower",
        lambda text: raise_error("Lowered character by character"),
    )
    texts = ["All Rights Reserved", "ÉDITIONS Ü. ALL RIGHTS RESERVED", "", None]
    assert scan_labels(spark, texts) == [{"all-rights-reserved"}] * 2 + [set()] * 2


@pytest.mark.parametrize("language", ["en", "tr"])
def test_lowercasing_and_word_delimiters_are_ascii_only_in_any_locale(
    spark, tmp_path, language
):
    characters = [
        *map(chr, range(0x250)),
        "\N{LINE SEPARATOR}",
        "\uffff",
        "\U0001f600",
        "\U0010ffff",
    ]
    rows = list(
        enumerate(f"É UNDER{character}THE MIT LICENSE" for character in characters)
    )
    rows += [(0, "UNDER THE MİT LICENSE"), rows[32]]
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag(language))
    try:
        actual = collect_multiset(
            queries.license_labels(spark, write_documents(tmp_path, rows)).drop(
                "labels", "score"
            )
        )
    finally:
        locale.setDefault(original_locale)
    assert actual == Counter(expected_license_summary(*row) for row in rows)


@pytest.mark.parametrize(
    ("notice", "same", "other"),
    [
        ("bake cakes", "BAKE CAKES", "BA\N{KELVIN SIGN}E CA\N{KELVIN SIGN}ES"),
        ("libre école", "LIBRE éCOLE", "LIBRE ÉCOLE"),
        ("Libre École", "LIBRE ÉCOLE", "libre école"),
    ],
)
def test_non_ascii_letters_are_case_sensitive(spark, notice, same, other):
    templates = [LicenseTemplate("own", notice, (notice,))]
    assert scan_labels(spark, [same, other], templates=templates, phrases={}) == [
        {"own"},
        set(),
    ]


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # Synthetic corrupted text.
    invalid_sequences = [
        b"\x80",
        b"\xc3",
        b"\xe2\x84",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
        b"\xc1\x8b",
        b"\xff",
    ]
    rows = [
        (n, b"A" + sequence + b" CC BY-NC " + sequence)
        for n, sequence in enumerate(invalid_sequences)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
    assert collect_multiset(
        scan_licenses(docs).select("n_words", array_min("places.start"))
    ) == {(5, 1): len(invalid_sequences)}


def test_aligns_only_texts_containing_key_phrases(spark, monkeypatch):
    captured_hits = []
    align = license_scan._alignments
    monkeypatch.setattr(
        license_scan,
        "_alignments",
        lambda hits, matching: captured_hits.append(hits) or align(hits, matching),
    )
    texts = ["a general license for public software", "all rights reserved", None]
    assert scan_labels(spark, texts) == [set(), {"all-rights-reserved"}, set()]
    assert sorted(row.word for row in captured_hits[0].collect()) == [
        "all",
        "reserved",
        "rights",
    ]


def test_key_phrases_are_optional_and_may_contain_unindexed_words(spark):
    phrases_by_label = {
        "none": (),
        "function words": ("as is",),
        "other words": ("cakes daily",),
        "order": ("cakes bake",),
    }
    templates = [
        LicenseTemplate(label, "bake cakes", key_phrases)
        for label, key_phrases in phrases_by_label.items()
    ]
    actual = scan_labels(
        spark,
        ["bake cakes", "bake cakes daily, as is", "as is"],
        templates=templates,
        phrases={},
    )
    assert actual == [{"none"}, {"none", "function words", "other words"}, set()]
    assert scan_labels(spark, ["bake cakes"], templates=templates[:1], phrases={}) == [
        {"none"}
    ]
