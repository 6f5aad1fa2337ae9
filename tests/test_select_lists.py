"""Test how the select lists in mappings are validated and applied."""

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lakeferry.model import Feed
from lakeferry.operators.projection import apply_mappings, project, check_select_list
from lakeferry.runtime import create_local_dataframe
from lakeferry.sources.lake import FolderLake

VALID_SELECT_LISTS = [
    "*",
    "pub.*",
    "ID, pub.note",
    "id + 1 id,\n concat_ws(', ', note, ')', '{x}') AS `NOTE` -- a comment",
    "CAST(id AS BIGINT), note",
    "ALL id, note",
    "* EXCEPT (note), array_join(transform(array(1, 2), x -> x + id), ',') AS note",
]


def problem(spark, select_list: str | None) -> str | None:
    schema = StructType.fromDDL("id bigint, note string")
    return check_select_list(
        spark, Feed.between("pub", "tgt", select_list), schema, schema
    )


@pytest.mark.parametrize("select_list", VALID_SELECT_LISTS)
def test_accepts_valid_select_list(spark, select_list):
    assert problem(spark, select_list) is None


def test_sources_sharing_a_slice_use_their_own_select_lists(spark):
    published_df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3)], "data_src_nm string, n int"
    )
    routes_df = create_local_dataframe(
        spark,
        [
            ("x", "a", "*"),
            ("y", "a", "* EXCEPT (n), -n AS n"),
            ("z", "b", "pub.*"),
            ("none", None, "*"),
        ],
        "source_system string, data_src_nm string, source_columns string",
    ).withColumn("source_table", lit("pub"))
    rows = apply_mappings(published_df, routes_df, published_df.schema).collect()
    assert sorted(map(tuple, rows)) == [("x", "a", 1), ("y", "a", -1), ("z", "b", 2)]


def test_select_list_supports_lateral_column_aliases(spark, tmp_path):
    published_df = create_local_dataframe(
        spark, [("a", 1), ("b", 2)], "data_src_nm string, n int"
    )
    published_df.write.parquet(f"{tmp_path}/pub.parquet")
    target_schema = StructType.fromDDL("data_src_nm string, twice int, shown string")
    select_lists = {
        "a": "data_src_nm, 2 * pub.n AS twice, string(twice) AS shown",
        "b": "data_src_nm, n twice, '' shown",
    }
    feed = Feed.between("pub", "tgt", select_lists["a"])
    routes_df = create_local_dataframe(
        spark,
        [
            ("x", "pub", slice_name, select_list)
            for slice_name, select_list in select_lists.items()
        ],
        "source_system string, source_table string, data_src_nm string, source_columns string",
    )
    filters = {
        select_list: col("data_src_nm") == slice_name
        for slice_name, select_list in select_lists.items()
    }

    assert check_select_list(spark, feed, published_df.schema, target_schema) is None
    expected = [("a", 2, "2"), ("b", 2, "")]
    assert (
        sorted(
            project(
                FolderLake(spark, str(tmp_path)), feed.source, filters, target_schema
            ).collect()
        )
        == expected
    )
    assert (
        sorted(
            apply_mappings(published_df, routes_df, target_schema)
            .drop("source_system")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "select_list",
    [
        None,
        "",
        "id",
        "note, id",
        "id, note, note",
        "id, trim(note",
        "id, missing AS note",
        "id, upper(note)",
        "CAST(id AS INT) AS id, note",
        "DISTINCT id, note",
        "max(id) AS id, max(note) AS note",
        "sum(id) OVER () AS id, note",
        "explode(array(id, id)) AS id, note",
        "(SELECT max(id) FROM range(3)) AS id, note",
        "id, 'x' AS note FROM range(1) UNION ALL SELECT id, note",
    ],
)
def test_rejects_invalid_select_list_with_reason(spark, select_list):
    assert problem(spark, select_list)
