"""Delimited exports must round-trip losslessly."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

from lakeferry.runtime import create_local_dataframe
from lakeferry.sinks.delimited import StagedExport
from lakeferry.sources.dataset import Dataset
from tests.support import assert_same_rows

NOTES_SCHEMA = "note string, data_src_nm string"


def test_special_character_combinations_round_trip(spark, tmp_path):
    tokens = [
        "",
        "\\",
        "N",
        "n",
        "134",
        "\t",
        "\n",
        "\r",
        '"',
        " ",
        "\x00",
        "\x85",
        "\u2028",
        "\ufeff",
        "📦",
    ]
    texts = sorted({"".join(parts) for parts in product(tokens, repeat=3)})
    df = create_local_dataframe(
        spark,
        [(text, "a") for text in [*texts, None]] + [("\ufeff", "alone in its file")],
        NOTES_SCHEMA,
    )
    export = StagedExport(spark, str(tmp_path))

    export.write(df)

    assert_same_rows(export.read(df.schema), df)


def test_non_string_types_round_trip(spark, tmp_path):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    df = create_local_dataframe(
        spark,
        [
            (
                "a",
                -(2**63),
                Decimal("-0.10"),
                0.1 + 0.2,
                True,
                date(1, 1, 1),
                timestamp,
                b"\t",
            ),
            (None,) * 8,
        ],
        "data_src_nm string, n bigint, d decimal(14,2), f double, b boolean, day date, at timestamp_ntz, raw binary",
    )
    export = StagedExport(spark, str(tmp_path))
    export.write(df)
    assert sorted(export.read(df.schema).collect(), key=repr) == sorted(
        df.collect(), key=repr
    )


def test_nested_columns_round_trip(spark, tmp_path, odd_folder):
    accounts = Dataset(spark, odd_folder)["pub_accounts"]
    export = StagedExport(spark, str(tmp_path))
    export.write(accounts)
    assert_same_rows(export.read(accounts.schema), accounts)


def test_manifest_describes_latest_export(spark, tmp_path):
    export = StagedExport(spark, str(tmp_path))
    export.write(
        create_local_dataframe(spark, [("old", "0042"), ("old", "gone")], NOTES_SCHEMA)
    )
    df = create_local_dataframe(
        spark, [("two\nlines", "0042"), (None, "0042"), ("", "a/b")], NOTES_SCHEMA
    )

    export.write(df)

    lines = {
        (entry.data_src_nm, entry.row_count): sorted(
            line
            for file in Path(entry.folder).glob("part-*")
            for line in file.read_text().splitlines()
        )
        for entry in export.manifest().collect()
    }
    assert lines == {
        ("0042", 2): ["\\N\t0042", "two\\nlines\t0042"],
        ("a/b", 1): ["\ta/b"],
    }
    assert_same_rows(StagedExport(spark, str(tmp_path)).read(df.schema), df)
