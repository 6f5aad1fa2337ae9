"""Check that every query handles empty tables, as found in a new installation."""

import pytest

from lakeferry.registry import get_all_queries
from tests.support import write_tables

# These queries return aggregate rows even when the input is empty.
FIXED_ROW_COUNTS = {"batch_progress": 1, "rollback_batch": 4}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", get_all_queries())
def test_query_on_empty_tables(spark, empty_folder, name):
    assert len(
        get_all_queries()[name](spark, empty_folder).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
