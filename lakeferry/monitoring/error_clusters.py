"""Cluster error messages by cause and classify each cause as transient or persistent.

1. Normalize each message to a *template* (`wording`) by masking numbers, quoted values and object names.
2. For each word, find its *leader*: the most frequent template that contains it. Link each template to the
   most similar of its words' leaders, if any meets the similarity threshold. This takes one comparison per
   word and avoids a quadratic all-pairs comparison.
3. A leader is always more frequent than the templates linked to it, so the links form trees, one per cause.

Whether a cause is transient is inferred from the retry outcomes of its failed loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    md5,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    try_divide,
    when,
)

from lakeferry.functions.aggregates import max_row
from lakeferry.model import FAILED, SUCCESS
from lakeferry.operators.combine import look_up
from lakeferry.operators.outcomes import FILE_KEY
from lakeferry.runtime import materialize

# Minimum Jaccard similarity between word sets required to link two templates.
MIN_SIMILARITY = 0.5
# A cause is transient if at least this fraction of its retried failures later succeeded.
TRANSIENT_RECOVERY_RATE = 0.5

# (pattern, placeholder) pairs for the parts of a message that vary between occurrences of the same error.
_MASKS = (
    (r"(?<!\w)'[^'\n]*'|\"[^\"\n]*\"", "<value>"),
    (r"\b[a-z0-9]++_\w+", "<name>"),
    (r"[0-9]+", "#"),
)


def wording(message: Column | str) -> Column:
    """Normalize a message to a masked template, deduplicating lines so that stack trace depth is ignored."""
    text = lower(message)
    for pattern, placeholder in _MASKS:
        text = regexp_replace(text, pattern, placeholder)
    lines = transform(
        split(text, r"\R"), lambda line: trim(regexp_replace(line, r"\s+", " "))
    )
    return array_join(array_distinct(array_remove(lines, "")), " | ")


def cluster_error_messages(templates_df: DataFrame) -> DataFrame:
    """Map each template to its `cause`, the most frequent template in its cluster.

    `templates_df` has one row per distinct `wording`, with its `failures` count.
    """
    words = array_distinct(
        regexp_extract_all("wording", lit(r"(?<![<\p{L}])\p{L}+"), 0)
    )
    nodes_df = materialize(
        templates_df.select(
            md5("wording").alias("id"), "wording", "failures", words.alias("words")
        )
    )
    node_words_df = nodes_df.select("id", "failures", explode("words").alias("word"))
    leaders_df = node_words_df.groupBy("word").agg(
        max_row("failures", "id")["id"].alias("leader")
    )
    candidates_df = (
        look_up(node_words_df, leaders_df, ["word"], "inner")
        .select("id", "leader")
        .filter("id != leader")
        .distinct()
    )

    jaccard = size(array_intersect("words", "leader_words")) / size(
        array_union("words", "leader_words")
    )
    edges_df = (
        candidates_df.join(nodes_df.select("id", "words"), "id")
        .join(
            nodes_df.select(
                col("id").alias("leader"), col("words").alias("leader_words")
            ),
            "leader",
        )
        .withColumn("similarity", jaccard)
        .filter(col("similarity") >= MIN_SIMILARITY)
        .groupBy("id")
        .agg(max_row("similarity", "leader")["leader"].alias("leader"))
    )
    causes_df = nodes_df.select(
        col("id").alias("leader"), col("wording").alias("cause")
    )
    return nodes_df.join(
        _resolve_roots(materialize(edges_df)).join(causes_df, "leader"), "id", "left"
    ).select("wording", coalesce("cause", "wording").alias("cause"))


def _resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping. Each iteration halves the longest remaining path."""
    while True:
        next_hop_df = edges_df.select(
            col("id").alias("leader"), col("leader").alias("next_leader")
        )
        if edges_df.join(next_hop_df, "leader").isEmpty():
            return edges_df
        joined_df = edges_df.join(next_hop_df, "leader", "left")
        edges_df = materialize(
            joined_df.select("id", coalesce("next_leader", "leader").alias("leader"))
        )


def summarize_failure_causes(load_results_df: DataFrame) -> DataFrame:
    """Summarize each cause's impact and retries, with a `verdict`: PASSING (transient), NEEDS_FIX or NOT_RETRIED.

    An empty cause corresponds to unmapped published tables, which fail without a message.
    """
    load_key = [*FILE_KEY, "conf_id"]
    latest_runs_df = load_results_df.groupBy(load_key).agg(
        F.max("run_id").alias("last_run"),
        F.max(when(col("status") == SUCCESS, col("run_id"))).alias("last_good_run"),
    )
    failed_df = (
        load_results_df.filter(col("status") == FAILED)
        .groupBy(*load_key, "run_id", "message")
        .agg(
            count("*").alias("records"),
            F.min("finished_at").alias("first"),
            F.max("finished_at").alias("last"),
        )
    )

    def count_records_before(run_col: str) -> Column:
        return F.sum(when(col("run_id") < col(run_col), col("records")).otherwise(0))

    # A load logs the same message for all of its files, so aggregate by message before masking.
    message_stats_df = materialize(
        look_up(failed_df, latest_runs_df, load_key)
        .groupBy("message", "source_system")
        .agg(
            F.sum("records").alias("failures"),
            count_records_before("last_run").alias("retried"),
            count_records_before("last_good_run").alias("recovered"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("wording", wording("message"))
    )
    causes_df = cluster_error_messages(
        message_stats_df.groupBy("wording").agg(F.sum("failures").alias("failures"))
    )
    recovery_rate = try_divide("recovered", "retried")
    category = (
        when(recovery_rate.isNull(), "NOT_RETRIED")
        .when(recovery_rate >= TRANSIENT_RECOVERY_RATE, "PASSING")
        .otherwise("NEEDS_FIX")
    )
    return (
        look_up(message_stats_df, causes_df, ["wording"], "inner")
        .groupBy("cause")
        .agg(
            F.min("message").alias("example"),
            count_distinct("wording").alias("wordings"),
            count_distinct("source_system").alias("sources"),
            *(F.sum(name).alias(name) for name in ("failures", "retried", "recovered")),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumns({"recovery_rate": recovery_rate, "verdict": category})
    )
