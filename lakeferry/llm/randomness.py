"""Distinguish random strings from identifiers with two character-level Markov models. Uses built-in functions only."""

import json
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
)

from lakeferry.llm.columns import bind, text_or_empty

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-=",
)
ALPHABET = "".join(_CHARACTER_CLASSES)
# State 0 represents the start of a string and any character outside the alphabet.
_STATES = len(ALPHABET) + 1

# Words that are common in source code identifiers, regardless of the corpus language.
_PROGRAMMING_WORDS = """
    abstract access account adapter address allocate application argument array async attribute author backup
    balance base batch binary block body buffer build button cache callback change channel check child class
    client close cluster code collection column command commit common compile component config connection
    container content context control convert copy count create current custom data debug default delete
    deploy description development device directory display document download driver dynamic element enable
    engine entry environment error event example exception execute export extension factory field file filter
    find first format frame from function generate get global graph group handler hash header helper host http
    image implementation import index information initialize input instance interface internal item java job
    json key label language layout length level library limit link list load local lock log main manager
    mapping maximum memory message method minimum model module name network next node number object offset
    open option order output package page parameter parse path platform policy pool position private process
    product project property provider proxy public query queue range read record reference register release
    remove request resource response result retry row schema search security select server service session
    set size source start state storage stream string support system table target task template test thread
    timeout transaction type update user utility validate value version view window with worker write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each character transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def bits_per_character(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio (positive suggests random), or null if it is null or empty."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        bits = aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )
        return try_divide(bits, length(token))


def train_randomness_model(samples: DataFrame, backoff: float = 0.1) -> RandomnessModel:
    """Fit both Markov chains to rows of `token` and `is_random`. Rows with a null in either column are ignored.

    Only the transition counts are collected to the driver, at most two per pair of states. Each probability is
    interpolated with a character-class chain, weighted by `backoff`, to cover unseen pairs.
    """
    transitions = samples.dropna(subset=["token", "is_random"]).select(
        col("is_random").cast("int"), explode(_transitions(col("token"))).alias("step")
    )
    counts = np.zeros((2, _STATES * _STATES))
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, transition] = count
    identifier_probs, random_probs = (
        _estimate_transition_probabilities(table.reshape(_STATES, _STATES), backoff)
        for table in counts
    )
    return RandomnessModel(
        tuple(np.log2(random_probs / identifier_probs).round(3).ravel().tolist())
    )


def build_training_samples(
    docs: DataFrame, sample_documents: int = 200, n_synthetic: int = 20_000
) -> DataFrame:
    """Generate training rows for a corpus that has no hand-labelled secrets.

    Random strings are `n_synthetic` digests in common key encodings. Identifiers are words joined in common
    naming styles: `n_synthetic` built from programming words, plus more built from about `sample_documents`
    documents, so that long words in the corpus's own languages are not flagged as random.
    """
    ids = docs.sparkSession.range(n_synthetic)
    random_samples = ids.select(
        _generate_random_string(col("id")).alias("token"), lit(True).alias("is_random")
    )

    vocabulary = split(lit(" ".join(_PROGRAMMING_WORDS)), " ")
    sampled_words = [
        _pick(vocabulary, xxhash64("id", lit(position))) for position in range(3)
    ]
    sample_modulus = max(1, docs.count() // sample_documents)
    sampled_docs = docs.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    corpus_words = array_distinct(
        regexp_extract_all(lower(text_or_empty()), lit(r"\b[a-z]{2,}\b"), 0)
    )
    phrases = ids.select(array(*sampled_words).alias("words")).unionByName(
        sampled_docs.select(explode(bind(corpus_words, _word_trigrams)).alias("words"))
    )
    return random_samples.unionByName(
        phrases.select(
            _generate_identifier(col("words")).alias("token"),
            lit(False).alias("is_random"),
        )
    )


def _transitions(token: Column) -> Column:
    """Return each character's (previous state, current state) index into the flattened transition matrix."""
    states = transform(
        split(token, ""), lambda character: F.position(character, lit(ALPHABET))
    )

    def encode_transitions(path: Column) -> Column:
        return transform(
            path, lambda state, i: coalesce(get(path, i - 1), lit(0)) * _STATES + state
        )

    return bind(states, encode_transitions)


def _estimate_transition_probabilities(
    counts: np.ndarray, backoff: float
) -> np.ndarray:
    class_sizes = np.array([1, *map(len, _CHARACTER_CLASSES)])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_counts = membership.T @ counts @ membership + class_sizes
    class_probs = (
        membership
        @ (class_counts / class_counts.sum(axis=1, keepdims=True) / class_sizes)
        @ membership.T
    )
    character_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (1 - backoff) * character_probs + backoff * class_probs


def _pick(options: Column, seed: Column) -> Column:
    return get(options, pmod(seed, size(options)).cast("int"))


def _word_trigrams(words: Column) -> Column:
    trigrams = transform(
        words,
        lambda word, i: when(
            i % 3 == 0, array(word, get(words, i + 1), get(words, i + 2))
        ),
    )
    return array_compact(trigrams)


def _generate_random_string(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    url_safe = translate(base64, "+/=", "-_")
    return _pick(
        array(
            digest,
            upper(digest),
            base64,
            url_safe,
            base62,
            upper(base62),
            lower(base62),
        ),
        seed,
    )


def _generate_identifier(words: Column) -> Column:
    seed = xxhash64(words)
    snake_case = array_join(words, "_")
    pascal_case = replace(initcap(array_join(words, " ")), lit(" "))
    styles = array(
        snake_case,
        upper(snake_case),
        concat_ws("_", snake_case, pmod(seed, lit(100_000_007))),
        pascal_case,
        concat(lit("get"), pascal_case),
        array_join(words, ""),
        upper(array_join(words, "")),
        array_join(words, "-"),
        array_join(words, "/"),
    )
    return _pick(styles, seed)
