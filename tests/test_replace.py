"""Test that applying loads in a single pass matches applying them sequentially."""

from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lakeferry.functions.predicates import in_cells, in_slices
from lakeferry.jobs.loader import Loader
from lakeferry.model import FULL, INCR, INCR_PURGE, SliceBatch, Feed, Load
from lakeferry.operators.replace import (
    get_incoming_rows,
    replace_rows,
    build_delete_condition,
)
from lakeferry.runtime import create_local_dataframe
from lakeferry.sinks.warehouse import ParquetWarehouse
from lakeferry.sources.lake import FolderLake

SCHEMA = "data_src_nm string, batch_id string, del_flg string, origin string"
ALL_ROW_COMBINATIONS = (
    list(product(["a", "b", "c", None], ["1", "2", "3", None], ["0", "1", None])) * 2
)


class SingleTableLake:
    """Lake stub that returns the same DataFrame for every table name."""

    def __init__(self, rows):
        self.rows = rows

    def read(self, table):
        return self.rows


def load(origin: str, mode: str, slice_name: str | None, batch_id: str) -> Load:
    feed = Feed.between(
        f"pub_{origin[0]}",
        "tgt",
        f"data_src_nm, batch_id, del_flg, '{origin}' AS origin",
    )
    return Load(feed, mode, slice_name, batch_id, source_system=origin)


def apply_loads_sequentially(
    target_rows: list[tuple], published_rows: list[tuple], loads: list[Load]
) -> list[tuple]:
    for step in loads:

        def is_loaded(row: tuple, step: Load = step) -> bool:
            return (
                row[0] is not None
                and row[0] == step.slice_name
                and (step.mode == FULL or row[1] == step.batch_id)
            )

        def is_purged(row: tuple, step: Load = step) -> bool:
            return (
                row[0] is not None
                and row[0] == step.slice_name
                and step.mode == INCR_PURGE
                and row[2] == "1"
            )

        target_rows = [
            row for row in target_rows if not is_loaded(row) and not is_purged(row)
        ]
        target_rows += [
            (*row[:3], step.source_system) for row in published_rows if is_loaded(row)
        ]
    return target_rows


load_strategy = st.builds(
    load,
    st.sampled_from(["x1", "x2", "y1"]),
    st.sampled_from([FULL, INCR, INCR_PURGE, INCR_PURGE]),
    st.sampled_from(["a", "a", "a", "b", "c", None]),
    st.sampled_from(["1", "2", "3", "4"]),
)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(loads=st.lists(load_strategy, min_size=1, max_size=7))
@example(loads=[load("x1", FULL, "c", "1")])
@example(loads=[load("x1", INCR_PURGE, "a", "1")] * 2)
@example(
    loads=[
        load("x1", FULL, "a", "1"),
        load("x2", INCR_PURGE, "a", "2"),
        load("y1", INCR, "a", "2"),
    ]
)
@example(
    loads=[
        load("x1", INCR, "a", "1"),
        load("x1", INCR_PURGE, "a", "2"),
        load("x1", INCR, "a", "3"),
    ]
)
def test_combined_loads_match_sequential_loads(spark, loads):
    target_rows = [(*row, "old") for row in ALL_ROW_COMBINATIONS]
    published_rows = [(*row, "new") for row in ALL_ROW_COMBINATIONS if row[0] != "c"]
    target_df = create_local_dataframe(spark, target_rows, SCHEMA)

    incoming_df = get_incoming_rows(
        SingleTableLake(create_local_dataframe(spark, published_rows, SCHEMA)),
        loads,
        target_df.schema,
    )
    result = [
        tuple(row)
        for row in replace_rows(
            target_df, build_delete_condition(loads), incoming_df
        ).collect()
    ]

    assert sorted(result, key=repr) == sorted(
        apply_loads_sequentially(target_rows, published_rows, loads), key=repr
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    runs=st.lists(
        st.lists(load_strategy, min_size=1, max_size=3), min_size=2, max_size=4
    )
)
def test_target_table_matches_sequential_loads_after_each_run(
    spark, tmp_path_factory, runs
):
    expected = [(*row, "old") for row in ALL_ROW_COMBINATIONS]
    published_rows = [(*row, "new") for row in ALL_ROW_COMBINATIONS if row[0] != "c"]
    lake = SingleTableLake(create_local_dataframe(spark, published_rows, SCHEMA))
    warehouse = ParquetWarehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), "BASE"
    )
    target = warehouse.create("tgt", create_local_dataframe(spark, expected, SCHEMA))

    for loads in runs:
        warehouse.replace(
            loads[0].feed.target, loads, get_incoming_rows(lake, loads, target.schema)
        )
        expected = apply_loads_sequentially(expected, published_rows, loads)
        assert sorted(map(tuple, target.read().collect()), key=repr) == sorted(
            expected, key=repr
        )


def test_slice_batch_keys_do_not_collide_when_concatenated(spark):
    rows = [("📦a", "bc"), ("📦ab", "c"), ("📦a", "c"), ("📦ab", "bc")]
    slice_batches = [SliceBatch(*rows[0]), SliceBatch(*rows[2]), SliceBatch(*rows[3])]
    matched_df = create_local_dataframe(
        spark, rows, "data_src_nm string, batch_id string"
    ).filter(in_cells(slice_batches))
    assert sorted(map(tuple, matched_df.collect())) == sorted(slice_batches)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(names=st.lists(st.text(), min_size=2, max_size=30, unique=True))
@example(
    names=[
        "x' or 'a'='a",
        "x",
        "\\",
        "\\\\",
        "${spark.app.name}",
        "lakeferry",
        "a\n",
        "a",
        "--",
        "",
    ]
)
def test_slice_names_are_treated_as_literals(spark, names):
    df = create_local_dataframe(
        spark, [(name,) for name in [*names, None]], "data_src_nm string"
    )
    assert sorted(
        name for (name,) in df.filter(in_slices(names[::2])).collect()
    ) == sorted(names[::2])


@pytest.mark.parametrize(
    ("mode", "lacking"), [(FULL, ["batch_id", "del_flg"]), (INCR, ["del_flg"])]
)
def test_load_requires_only_columns_used_by_its_mode(spark, tmp_path, mode, lacking):
    def make_df(origin: str):
        return create_local_dataframe(
            spark, [(name, "1", "0", origin) for name in "ab"], SCHEMA
        ).drop(*lacking)

    make_df("new").write.parquet(f"{tmp_path}/pub.parquet")
    warehouse = ParquetWarehouse(spark, str(tmp_path), "BASE")
    target = warehouse.create("tgt", make_df("old"))
    loader = Loader(spark, FolderLake(spark, str(tmp_path)), warehouse, max_shrink=0)

    (result,) = loader.run_counting_deletes(
        [Load(Feed.between("pub", "tgt"), mode, "a", "1")]
    )

    assert (result.status, result.deleted_rows, result.appended_rows) == (
        "SUCCESS",
        1,
        1,
    ), result.message
    assert dict(target.read().select("data_src_nm", "origin").collect()) == {
        "a": "new",
        "b": "old",
    }


def test_incremental_load_requires_batch_id():
    with pytest.raises(ValueError, match="needs a batch"):
        Load(Feed.between("pub", "tgt"), INCR, "a")
