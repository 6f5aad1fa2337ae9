import random
import re
from collections import Counter

from lakeferry.llm import queries
from lakeferry.llm.quality_rules import STATISTICS, clean_documents
from lakeferry.sources.dataset import Dataset
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    COLUMNS,
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

WORD_PATTERN = "[^ \t-\r]+"


def expected_quality_stats(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force_counts(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "<😀>\t"], [8, 4, 2, 1], k=n)))
        for n in range(150)
    ]
    rows += [(200, "spam " * 20_000), *make_edge_case_rows()]
    verdicts = queries.quality_verdicts(spark, write_documents(tmp_path, rows))
    assert collect_multiset(
        verdicts.select("doc_id", *STATISTICS, "base_failed")
    ) == Counter(expected_quality_stats(*row) for row in rows)
    assert verdicts.filter("kept AND base_failed").isEmpty()


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, tmp_path
):
    footer = "Copyright {} by the Shop.  " + generate_text(0, 25, line_words=25)
    pages = [
        (n, f"{generate_text(n, 40)}\n\n{footer.format(2000 + n)}", "shop")
        for n in range(1, 9)
    ]
    uppercase_page = (
        10,
        f"{footer.format(1).upper()}\n{generate_text(10, 40)}",
        "shop",
    )
    boilerplate_page = (11, f"Sold out.\n{footer.format(7)}", "shop")
    other_host_page = (12, f"{generate_text(12, 40)}\n{footer.format(7)}", None)
    duplicates = [(20 + n, generate_text(20, 40), "shop") for n in range(10)]
    short_page = (40, "Too short.", "shop")
    rows = [
        *pages,
        uppercase_page,
        uppercase_page,
        boilerplate_page,
        other_host_page,
        *duplicates,
        short_page,
        (41, None, None),
    ]

    cleaned = clean_documents(
        Dataset(spark, write_documents(tmp_path, rows))["documents"]
    )

    expected = [(n, f"{generate_text(n, 40)}\n") for n in range(1, 9)] + [
        (10, generate_text(10, 40))
    ] * 2
    expected += [row[:2] for row in (other_host_page, *duplicates)]
    assert cleaned.columns == COLUMNS + CONFLICTING_COLUMNS
    assert collect_multiset(cleaned.select("doc_id", "text", "n_chars")) == Counter(
        (n, text, len(text)) for n, text in expected
    )


def test_frequent_line_is_boilerplate_regardless_of_host_size(spark, tmp_path):
    above_threshold = [
        (n, f"{generate_text(n, 24)}\nSign up today.", "portal") for n in range(101)
    ]
    at_threshold = [
        (n, f"{generate_text(n, 24)}\nTime will tell.", "portal")
        for n in range(101, 201)
    ]
    other_pages = [(n, generate_text(n, 24), "portal") for n in range(201, 12_000)]

    cleaned = clean_documents(
        Dataset(
            spark,
            write_documents(tmp_path, above_threshold + at_threshold + other_pages),
        )["documents"]
    )

    expected = [(n, generate_text(n, 24)) for n in range(101)] + [
        row[:2] for row in at_threshold + other_pages
    ]
    assert collect_multiset(cleaned.select("doc_id", "text")) == Counter(expected)
