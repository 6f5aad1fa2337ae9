"""Finds licence notices with a positional index of rare words. Built-in functions only.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Every row is scanned
whole and gets one result, so ids may be null or repeat. A null or empty text has no words and no labels.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    concat_ws,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    log1p,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lakeferry.llm.columns import ascii_lower, bind, fields, text_or_empty
from lakeferry.llm.license_templates import (
    LICENSE_NAME_PHRASES,
    STOP_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from lakeferry.runtime import (
    broadcast_if_small,
    broadcast_if_within_limit,
    materialize,
    create_local_dataframe,
)

# Java matches this class several times faster than the negated class of all separators.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
# The only characters beyond ASCII whose lower case has an ASCII letter.
_KELVIN = "\N{KELVIN SIGN}"
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"


@dataclass(frozen=True)
class MatchSettings:
    """How closely a text has to follow a template.

    Per template, the text's `rare_words` words with the highest IDF are looked up, ties in word order.
    Words agree in position if insertions have shifted them by no more than `slack` against each other.
    Agreeing words must carry `min_score` of the IDF that the template's own rarest words have.
    """

    rare_words: int = 16
    slack: int = 4
    min_score: float = 0.7


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_NAME_PHRASES,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Per row: `doc_id`, `n_words`, and two arrays.

    `places` has the `start` word and `label` of every occurrence of the exact `phrases`. `matches` has the
    `label`, `score` (0 to 1) and `start` of the best alignment with each template that the text follows and
    whose key phrases it holds. Texts are read once; only their licence words are shuffled.
    """
    digest = _digest(text_or_empty(), templates, phrases)
    files = materialize(
        docs.select("doc_id", fields(digest)).withColumn(
            "file", monotonically_increasing_id()
        )
    )

    rows = [
        (number, one.label, list(map(_normalize_phrase, one.key_phrases)))
        for number, one in enumerate(templates)
    ]
    rules = create_local_dataframe(
        docs.sparkSession, rows, "template int, label string, required array<string>"
    )
    index = broadcast_if_small(_build_postings(files, templates, matching.rare_words))
    hits = files.select("file", "key_phrases", inline("hits")).join(index, "word")
    verified = hits.join(
        broadcast_if_within_limit(rules, len(rows)), "template"
    ).filter(size(array_except("required", "key_phrases")) == 0)
    aligned = _alignments(verified, matching)
    matches = aligned.groupBy("file").agg(
        sort_array(collect_set(struct("label", "score", "start"))).alias("matches")
    )
    return files.join(matches, "file", "left").select(
        "doc_id", "n_words", "places", coalesce("matches", array()).alias("matches")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _normalize_phrase(phrase: str) -> str:
    return f" {' '.join(_tokenize(phrase))} "


def _lowercase_for_matching(text: Column, sought: Iterable[str]) -> Column:
    """`text` with A-Z lower-cased, and other letters too where that cannot change which `sought` words it holds.

    `lower` is far cheaper than `ascii_lower`. The collation keeps it independent of the JVM's locale.
    """
    if not all(map(str.isascii, sought)):
        return ascii_lower(text)
    all_lower = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return when(
        text.contains(_KELVIN) | text.contains(_DOTTED_I), ascii_lower(text)
    ).otherwise(all_lower)


def _digest(
    text: Column, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
) -> Column:
    """All that the scan needs of a text: its length, its licence words, and the phrases that it holds."""
    vocabulary = {
        word for one in templates for word in _tokenize(one.text)
    } - STOP_WORDS
    vocabulary |= {_tokenize(phrase)[0] for phrase in phrases}
    key_phrases = sorted(
        {_normalize_phrase(phrase) for one in templates for phrase in one.key_phrases}
    )

    def of_words(words: Column) -> Column:
        def places_at(start: Column) -> Column:
            def place(phrase: str, label: str) -> Column:
                in_a_row = reduce(
                    and_,
                    (
                        get(words, start + i) == word
                        for i, word in enumerate(_tokenize(phrase))
                    ),
                )
                return when(
                    in_a_row, struct(start.alias("start"), lit(label).alias("label"))
                )

            found = array(*(place(phrase, label) for phrase, label in phrases.items()))
            return array_compact(
                found.cast("array<struct<start: long, label: string>>")
            )

        def of_hits(hits: Column) -> Column:
            def held_phrases(spaced: Column) -> Column:
                def held(phrase: str) -> Column:
                    # The few hits rule out most phrases before the whole text is searched.
                    are_hit = [
                        array_contains(hits["word"], word)
                        for word in _tokenize(phrase)
                        if word in vocabulary
                    ]
                    return when(
                        reduce(and_, [*are_hit, spaced.contains(phrase)]), phrase
                    )

                return array_compact(
                    array(*map(held, key_phrases)).cast("array<string>")
                )

            spaced = concat_ws(" ", lit(""), words, lit(""))
            return struct(
                size(words).cast("long").alias("n_words"),
                flatten(transform(hits["position"], places_at)).alias("places"),
                hits.alias("hits"),
                when(size(hits) > 0, bind(spaced, held_phrases)).alias("key_phrases"),
            )

        def hit(word: Column, position: Column) -> Column:
            return when(
                word.isin(sorted(vocabulary)),
                struct(word.alias("word"), position.alias("position")),
            )

        return bind(array_compact(transform(words, hit)), of_hits)

    lowered = _lowercase_for_matching(text, [*vocabulary, *phrases, *key_phrases])
    return bind(regexp_extract_all(lowered, lit(_WORD_PATTERN), 0), of_words)


def _build_postings(
    files: DataFrame, templates: Sequence[LicenseTemplate], rare_words: int
) -> DataFrame:
    """Each template word with its offsets, its IDF over all files and templates, and the template's full weight."""
    rows = [
        (word, number, offset)
        for number, one in enumerate(templates)
        for offset, word in enumerate(_tokenize(one.text))
        if word not in STOP_WORDS
    ]
    postings = create_local_dataframe(
        files.sparkSession, rows, "word string, template int, offset int"
    )
    postings = postings.groupBy("word", "template").agg(
        collect_list("offset").alias("offsets")
    )
    holders = files.select(
        explode(array_distinct("hits.word")).alias("word")
    ).unionByName(postings.select("word"))
    rarity = holders.groupBy("word").agg(
        log1p((files.count() + len(templates)) / count("*")).alias("idf")
    )

    template = Window.partitionBy("template")
    rank = row_number().over(template.orderBy(desc("idf"), "word"))
    ranked = postings.join(rarity, "word").withColumn(
        "rare_idf", when(rank <= rare_words, col("idf"))
    )
    return ranked.withColumn("full_weight", F.sum("rare_idf").over(template)).drop(
        "rare_idf"
    )


def _alignments(hits: DataFrame, matching: MatchSettings) -> DataFrame:
    """Per file and template, the best score of words that agree on where the template starts.

    Those starts are binned twice, the second time half a bin on, so that nearby ones always share a bin.
    One shuffle by file serves every step.
    """
    pair = ("file", "template", "label")
    rank = dense_rank().over(
        Window.partitionBy("file", "template").orderBy(desc("idf"), "word")
    )
    rare = (
        hits.repartition("file")
        .withColumn("rank", rank)
        .filter(col("rank") <= matching.rare_words)
    )
    half_bin = floor((col("position") - col("offset")) / matching.slack)
    placed = rare.withColumn("offset", explode("offsets"))
    votes = placed.withColumn("bin", explode(array(half_bin, half_bin + 1)))
    words = votes.groupBy(*pair, "bin", "word").agg(
        F.max(col("idf") / col("full_weight")).alias("share"),
        F.min("position").alias("start"),
    )
    bins = words.groupBy(*pair, "bin").agg(
        least(F.round(F.sum("share"), 6), lit(1.0)).alias("score"),
        F.min("start").alias("start"),
    )
    return (
        bins.filter(col("score") >= matching.min_score)
        .groupBy(*pair)
        .agg(
            F.max("score").alias("score"),
            min_by("start", struct(-col("score"), "start")).alias("start"),
        )
    )
