"""Check that every query with a SQL equivalent matches DuckDB's rows, columns and types."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from lakeferry.equivalent_sql import load_equivalent_sql, has_equivalent_sql
from lakeferry.registry import get_all_queries
from tests.support import assert_same_rows, connect

QUERIES = {
    name: query for name, query in get_all_queries().items() if has_equivalent_sql(name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, folder, name):
    expected = connect(folder).sql(load_equivalent_sql(name)).to_arrow_table()
    result = QUERIES[name](spark, folder)

    assert expected.num_rows > 0
    assert result.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    ]
    assert_same_rows(result, expected)
