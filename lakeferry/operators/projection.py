"""Project published rows using the select lists stored in the mappings.

A select list is SQL text that may contain aliases, function calls and quoted commas, so Spark parses it
as a whole. It is wrapped in a single `struct(...)` expression so that multiple lists can share a scan.
Lateral column aliases do not resolve inside a struct, so a list that uses them runs as a separate SELECT.

A published table with exactly the target's columns is reordered to match the target. This makes `*` match
columns by name, even if partitioning has changed their order.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeferry.functions.predicates import in_slices
from lakeferry.functions.sql_text import quoted
from lakeferry.functions.text import as_text
from lakeferry.model import SLICE_COLUMN, Feed, LoadError, TableRef
from lakeferry.operators.combine import union_all
from lakeferry.runtime import (
    broadcast_if_within_limit,
    collect_bounded,
    create_local_dataframe,
)
from lakeferry.sources.lake import TableProvider


def _as_struct(select_list: str) -> Column:
    # The newline terminates any trailing SQL comment.
    return expr(f"struct({select_list}\n)")


def _get_schema_signature(schema: StructType, with_types: bool = True) -> list[str]:
    return [
        (field.simpleString() if with_types else field.name).lower() for field in schema
    ]


def check_select_list(
    spark: SparkSession,
    feed: Feed,
    source: StructType,
    target_schema: StructType,
    exact_types: bool = True,
) -> str | None:
    """Check that the feed's select list maps each source row to one target row. Return an error message or None.

    Only schemas are analysed; no data is read. If `exact_types` is false, only the column names must match.
    """
    if feed.select_list is None:
        return "The mapping has no select list"
    empty_df = _align_columns(create_local_dataframe(spark, [], source), target_schema)
    try:
        selected_df = _run_select_sql(empty_df, feed.source.name, feed.select_list)
    except PySparkException as error:
        return (
            f"The select list cannot be applied: {str(error).strip().splitlines()[0]}"
        )
    if not _is_projection_only(selected_df):
        return "The select list cannot be applied row by row"
    actual = _get_schema_signature(selected_df.schema, exact_types)
    expected = _get_schema_signature(target_schema, exact_types)
    if actual != expected:
        return f"The select list gives ({', '.join(actual)}) but {feed.target.name} has ({', '.join(expected)})"
    return None


def keeps_slice(
    spark: SparkSession, lake: TableProvider, source: TableRef, select_list: str
) -> bool:
    """Return whether the select list passes the slice column of `source` through, so no row can change slice."""
    empty_df = create_local_dataframe(spark, [], lake.schema(source))
    try:
        _run_select_sql(empty_df, source.name, select_list).select(
            empty_df[SLICE_COLUMN]
        )
    except PySparkException:
        return False
    return True


def _align_columns(published_df: DataFrame, target_schema: StructType) -> DataFrame:
    actual = _get_schema_signature(published_df.schema, with_types=False)
    expected = _get_schema_signature(target_schema, with_types=False)
    return (
        published_df.select(*map(quoted, target_schema.names))
        if actual != expected and set(actual) == set(expected)
        else published_df
    )


def _run_select_sql(
    published_df: DataFrame, table_name: str, select_list: str
) -> DataFrame:
    escaped_list = select_list.replace("{", "{{").replace("}", "}}")
    return published_df.sparkSession.sql(
        f"SELECT {escaped_list}\nFROM {{rows}} AS {quoted(table_name)}",
        rows=published_df,
    )


def _is_projection_only(selected_df: DataFrame) -> bool:
    """Return whether the logical plan only projects the table: no aggregate, window, generator, union or subquery."""
    plan = selected_df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project" and plan.subqueries().isEmpty():
        plan = plan.child()
    return plan.nodeName() == "SubqueryAlias"


def _is_struct_compatible(published_df: DataFrame, select_list: str) -> bool:
    try:
        published_df.select(_as_struct(select_list))
    except PySparkException:
        return False
    return True


def _project_via_sql(
    published_df: DataFrame,
    table_name: str,
    select_list: str,
    target_schema: StructType,
) -> DataFrame:
    selected_df = _run_select_sql(published_df, table_name, select_list)
    return selected_df.select(
        inline(array(_build_target_struct(selected_df, "*", target_schema)))
    )


def _project_via_struct(published_df: DataFrame, select_list: str) -> DataFrame:
    return published_df.select(_as_struct(select_list).alias("row")).select("row.*")


def _build_target_struct(
    published_df: DataFrame, select_list: str, target_schema: StructType
) -> Column:
    """Return the select list as a struct cast to the target schema. Nested values become JSON in string columns."""
    row, actual_schema = (
        _as_struct(select_list),
        _project_via_struct(published_df, select_list).schema,
    )
    if _get_schema_signature(actual_schema, with_types=False) != _get_schema_signature(
        target_schema, with_types=False
    ):
        raise LoadError(
            f"The select list gives ({', '.join(actual_schema.names)}), not ({', '.join(target_schema.names)})"
        )
    if _get_schema_signature(actual_schema) != _get_schema_signature(target_schema):
        values = [
            (
                as_text(row[field.name], field.dataType)
                if isinstance(target_field.dataType, StringType)
                else row[field.name]
            )
            for field, target_field in zip(actual_schema, target_schema, strict=True)
        ]
        row = struct(*values)
    return row.cast(target_schema.toNullable())


def project(
    lake: TableProvider,
    source: TableRef,
    conditions_by_list: Mapping[str, Column],
    target_schema: StructType,
) -> DataFrame:
    """Apply each select list to the published rows that match its condition.

    All struct-compatible lists share one scan. If they are semantically equivalent, the result is a plain
    projection, which allows column pruning and predicate pushdown.
    """
    published_df = _align_columns(lake.read(source), target_schema).alias(source.name)
    struct_compatible = {
        select_list: condition
        for select_list, condition in conditions_by_list.items()
        if _is_struct_compatible(published_df, select_list)
    }
    fallback_dfs = [
        _project_via_sql(
            published_df.filter(condition), source.name, select_list, target_schema
        )
        for select_list, condition in conditions_by_list.items()
        if select_list not in struct_compatible
    ]
    return union_all(
        [
            _project_in_single_scan(published_df, struct_compatible, target_schema),
            *fallback_dfs,
        ]
    )


def _project_in_single_scan(
    published_df: DataFrame,
    conditions_by_list: Mapping[str, Column],
    target_schema: StructType,
) -> DataFrame:
    published_df = published_df.filter(
        reduce(operator.or_, conditions_by_list.values(), lit(False))
    )
    projections = [
        _project_via_struct(published_df, select_list)
        for select_list in conditions_by_list
    ]
    if (
        projections
        and all(map(projections[0].sameSemantics, projections[1:]))
        and _get_schema_signature(projections[0].schema)
        == _get_schema_signature(target_schema)
    ):
        return projections[0].to(target_schema.toNullable())
    branches = [
        when(condition, _build_target_struct(published_df, select_list, target_schema))
        for select_list, condition in conditions_by_list.items()
    ]
    return published_df.select(
        inline(array(coalesce(*branches, lit(None).cast(target_schema.toNullable()))))
    )


def apply_mappings(
    published_df: DataFrame, routes_df: DataFrame, target_schema: StructType
) -> DataFrame:
    """Return one target row per route and published row in its slice, with the route's `source_system` prepended.

    `routes_df` must contain usable routes from this published table to one target; several may share a slice.
    """
    routes = collect_bounded(
        routes_df.select(
            "source_system", "source_table", SLICE_COLUMN, "source_columns"
        ).dropna(),
        "routes",
    )
    if routes:
        published_df = _align_columns(published_df, target_schema).alias(
            routes[0].source_table
        )
    is_compatible = {
        select_list: _is_struct_compatible(published_df, select_list)
        for select_list in {route.source_columns for route in routes}
    }
    fallback_dfs = [
        _project_via_sql(
            published_df.filter(in_slices([slice_name])),
            table_name,
            select_list,
            target_schema,
        ).select(lit(source_system).alias("source_system"), "*")
        for source_system, table_name, slice_name, select_list in routes
        if not is_compatible[select_list]
    ]
    compatible_routes = [
        route for route in routes if is_compatible[route.source_columns]
    ]
    return union_all(
        [
            _apply_mappings_in_single_scan(
                published_df, compatible_routes, target_schema
            ),
            *fallback_dfs,
        ]
    )


def _apply_mappings_in_single_scan(
    published_df: DataFrame, routes: Sequence[Row], target_schema: StructType
) -> DataFrame:
    slices_by_list = defaultdict(set)
    for route in routes:
        slices_by_list[route.source_columns].add(route[SLICE_COLUMN])
    index_by_list = {
        select_list: index for index, select_list in enumerate(slices_by_list)
    }
    route_lookup_df = create_local_dataframe(
        published_df.sparkSession,
        [
            (
                route.source_system,
                route[SLICE_COLUMN],
                index_by_list[route.source_columns],
            )
            for route in routes
        ],
        f"source_system string, {SLICE_COLUMN} string, select_list int",
    )
    # Project before the join so that `*` in a select list expands to the published columns only.
    projections = array(
        *(
            when(
                in_slices(slices),
                _build_target_struct(published_df, select_list, target_schema),
            )
            for select_list, slices in slices_by_list.items()
        )
    )
    return (
        published_df.filter(in_slices({route[SLICE_COLUMN] for route in routes}))
        .select(
            SLICE_COLUMN,
            posexplode(projections.cast(ArrayType(target_schema.toNullable()))).alias(
                "select_list", "shaped"
            ),
        )
        .join(
            broadcast_if_within_limit(route_lookup_df, len(routes)),
            [SLICE_COLUMN, "select_list"],
        )
        .select("source_system", "shaped.*")
    )
