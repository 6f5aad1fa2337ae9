"""Generate small datasets with a high proportion of edge cases.

Values are sampled from short lists to produce key collisions, duplicate rows, slices and files shared
across sources, and nulls in every nullable column. All names and error messages are synthetic.
"""

import random
from datetime import date, datetime
from decimal import Decimal

SOURCES = ["ERP_NORTH", "CRM_NORTH", "Örebro", "hub"]
BATCHES = [
    "B20240320",
    "B20240321",
    "B20240327",
    "B20240328",
    "B20240328",
    "B20240329",
    "B'30",
]
SLICES = ["erp_north_feed", "erp_north_feed", "it's a/b=c", "0042", "süd📦"]
TIMES = [
    datetime(2024, 3, 30, 23, 59, 59, 999999),
    datetime(2024, 3, 31, 1, 0),
    datetime(2024, 3, 31, 2, 30, 0, 1),
    datetime(2024, 3, 31, 4, 0),
    datetime(1969, 12, 31, 23, 30),
]
TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    'say "hi", then\tleave',
    "a\r\nb\rc\n",
    "\\n\\",
    "Ünï 📦",
    "x",
    "X",
    "x ",
    None,
]

_LINEAGE_SELECT_LIST = "del_flg, data_src_nm, batch_id, file_id, published_at"
_VISIT_SELECT_TEMPLATE = "visit_id, account_id, {} AS channel, CAST(started_at AS DATE) AS Visit_Date, duration_min, {} AS summary, {}"
SELECT_LISTS = {
    "shipments": [
        "*",
        "shipment_id, line_no, account_id, product_code, ship_date, -quantity AS quantity, net_amount, "
        f"lot_number, {_LINEAGE_SELECT_LIST}",
    ],
    "accounts": ["*"],
    "visits": [
        _VISIT_SELECT_TEMPLATE.format("channel", "notes", _LINEAGE_SELECT_LIST),
        _VISIT_SELECT_TEMPLATE.format(
            "coalesce(channel, 'a, (b')",
            "concat_ws('{,}',\n rep_code, substr(notes, 1, 3))",
            _LINEAGE_SELECT_LIST,
        ),
        _VISIT_SELECT_TEMPLATE.format(
            "channel",
            "rep_code",
            _LINEAGE_SELECT_LIST.replace(
                "del_flg", "replace(del_flg, 'Y', '1') AS del_flg"
            ),
        ),
    ],
}
INVALID_SELECT_LISTS = [
    None,
    "",
    "trim(del_flg",
    "no_such_column",
    _LINEAGE_SELECT_LIST,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    def make_target_rows(published: list[dict], replacements: list[dict]) -> list[dict]:
        """Keep the first batch of `published`, sample the other batches, and change a value in a few rows."""
        rows = [
            row
            for row in published
            if row["batch_id"] == BATCHES[0] or rng.random() < 0.6
        ]
        for replacement in replacements:
            column = rng.choice(list(replacement))
            rows.append(
                rows.pop(rng.randrange(len(rows))) | {column: replacement[column]}
            )
        return rows

    sources = [*SOURCES * 4, "ERP_NORTH ", "erp_north", None]
    batches = [*BATCHES * 3, "B20240328 ", "", None]
    file_ids = [2**40 + number for number in range(60)]
    patterns = ["SHIP", "SHIP", "ACCT", "VISIT", "VISIT", "ship ", None]
    timestamps = [*TIMES, None]
    amounts = [Decimal("-0.01"), Decimal("999999999999.99"), Decimal("0.00"), None]
    lineage_values = {
        "del_flg": ["0", "0", "0", "1", "1", "1 ", "Y", "", None],
        "data_src_nm": [
            *SLICES * 4,
            "42",
            "ERP_NORTH_FEED",
            "erp_north_feed ",
            "",
            None,
        ],
        "batch_id": batches,
        "file_id": [*file_ids[:12], None],
        "published_at": timestamps,
    }
    shipment_values = {
        "shipment_id": [*range(2**33, 2**33 + 40), None],
        "line_no": [1, 1, 1, 2, 2, None],
        "account_id": [*range(30), None],
        "product_code": TEXTS,
        "ship_date": [date(2024, 2, 29), date(1999, 12, 31), None],
        "quantity": [2**31 - 1, -3, None],
        "net_amount": amounts,
        "lot_number": ["L1", "", None],
    }
    account_values = {
        "account_id": [*range(14), None],
        "account_name": ["Acme", "Acme", "Acme", "", None],
        "account_type": ["shop", "shop", None],
        "address": [
            None,
            {"street": None, "city": None},
            {"street": "a", "city": None},
            {"street": None, "city": "a"},
        ],
        "segments": [None, [], [None], [""], ["a", "b"], ["b", "a"]],
        "credit_limit": amounts[2:],
    }
    visit_values = {
        "visit_id": [*range(25), None],
        "account_id": [*range(40), None],
        "channel": TEXTS,
        "duration_min": [5, None],
    }

    files = generate_rows(
        220,
        file_id=file_ids,
        file_name=[
            " a.v2.csv ",
            "A.V2.CSV",
            "\ta.v2.csv",
            ".hidden",
            "no dot",
            "É.csv",
            "é.csv",
            "\xa0b.x",
            "",
            None,
        ],
        parent_batch_id=batches,
        source_system=sources,
        pattern_name=patterns,
        file_bytes=[10, 500, 2**35, 0, -1, None],
        received_at=timestamps,
    )
    ingestion_log = generate_rows(
        240,
        curated_status=["SUCCESS"] * 8 + [" SUCCESS ", "SUCCESS\t", "success", None],
        published_status=["SUCCESS"] * 9 + ["SUCCESS ", "FAILED", None],
        published_location=[
            "\xa0\t lake/a b\n\u2003",
            "lake/a b",
            "\u200bx",
            " ",
            None,
        ],
        published_at=timestamps,
        target_status=[
            None,
            None,
            None,
            "SUCCESS",
            " SUCCESS",
            "FAILED ",
            "",
            "success",
        ],
        target_location=["old", None],
        target_completed_at=[TIMES[1], None],
        target_record_count=[7, None],
        target_message=["it's old", None],
    )
    load_results = generate_rows(
        330,
        run_id=[2**34 + number for number in range(9)],
        conf_id=[1, 2, 2**33],
        publish_count=[0, 10, 250, 2**32],
        status=["SUCCESS"] * 4 + ["FAILED"] * 3 + ["success"],
        file_name=["a", None],
        s3_path=[""],
        message=[
            "",
            "done",
            "It's Row 12\t of  3 ",
            "it's row 7 of 44\r\nat step 2",
            "É 1\nx",
            "\n",
        ],
        target_table=["tgt_shipments", "tgt_shipments", "tgt_visits", "", None],
        write_seconds=[1.5, 2.25, 40.0, float("nan"), float("inf"), None],
        finished_at=TIMES,
    )
    eligible_files = [
        file
        for file in files
        if file["source_system"] and file["parent_batch_id"] is not None
    ][:70]

    mappings = [
        {
            "source_schema": "lake",
            "source_table": f"pub_{entity}",
            "target_schema": "SALES",
            "target_table": f"tgt_{entity}",
            "data_load_flag": "A",
            "source_system": source,
            "partition_column": rng.choice(SLICES),
            "truncate_load_flag": rng.choice(["y", "N", "", "Y "]),
            "del_flg": rng.choice(["Y", "y", "N", "1"]),
            "source_columns": rng.choice(select_lists),
        }
        for source in SOURCES
        for entity, select_lists in SELECT_LISTS.items()
    ]
    mapping_overrides = {
        "source_system": ["ERP_NORTH ", "retired", None],
        "source_table": ["pub_prices", "PUB_VISITS ", None],
        "target_schema": ["ARCHIVE", None],
        "target_table": ["tgt_old", "tgt_accounts", None],
        "data_load_flag": ["a", "A ", None],
        "partition_column": ["", "nothing here", None],
        "truncate_load_flag": ["Y", None],
        "del_flg": [None],
        "source_columns": INVALID_SELECT_LISTS,
    }
    for column, values in mapping_overrides.items():
        mappings.append(rng.choice(mappings) | {column: rng.choice(values)})
    for column in rng.sample(sorted(mapping_overrides), 3):
        rng.choice(mappings[:12])[column] = rng.choice(mapping_overrides[column])

    settings = generate_rows(
        24,
        configuration_id=[1, 2, 3, 2**33],
        file_name=["*.csv", None],
        domain=[" sales ", "sales", None],
        sub_domain=["eu ", None],
        curated_tablename=[" cur", "cur", "Cur", None],
        primary_key=[
            "shipment_id, LINE_NO",
            "account_id",
            "visit_id,batch_id",
            "address,segments",
            "",
            "nope,",
            None,
        ],
        full_or_incremental_load=["F", "I", None],
    )
    table_by_object = {
        "SHIP": "pub_shipments",
        "ACCT": "pub_accounts",
        "VISIT": "pub_visits",
    }
    routes = [
        {
            "source_system": source,
            "source_object_name": name,
            "publish_tablename": table,
            "active_flag": "A",
        }
        for source in SOURCES
        for name, table in table_by_object.items()
    ] + generate_rows(
        14,
        source_system=sources,
        source_object_name=patterns,
        publish_tablename=[
            *table_by_object.values(),
            *table_by_object.values(),
            "pub_prices",
            "Pub_Visits",
            None,
        ],
        active_flag=["A", "A", "A", "a", "A ", None],
    )

    shipments = generate_rows(400, **shipment_values, **lineage_values)
    accounts = generate_rows(160, **account_values, **lineage_values)
    runs = generate_rows(
        40,
        batch_id=batches,
        source_system=sources,
        process_name=["daily", "", None],
        vendor_bucket=["in"] * 5 + [None],
        publish_bucket=["out"] * 5 + [None],
        environment=["prod"] * 8 + ["PROD", "prod ", "", None],
        secret_name=["control-db"] * 5 + [None],
        run_state=["COMPLETED", "STOPPED", "ERROR"],
        started_at=TIMES,
    )
    return {
        "file_log": files,
        "ingestion_log": [
            row
            | {
                "file_id": file["file_id"],
                "batch_id": file["parent_batch_id"],
                "data_source": (
                    file["source_system"]
                    if rng.random() < 0.97
                    else rng.choice(sources)
                ),
            }
            for row, file in zip(
                ingestion_log, rng.choices(files, k=len(ingestion_log)), strict=True
            )
        ],
        "load_results": [
            row
            | {
                "source_system": file["source_system"],
                "batch_id": file["parent_batch_id"],
                "file_id": file["file_id"],
            }
            for row, file in zip(
                load_results,
                rng.choices(eligible_files, k=len(load_results)),
                strict=True,
            )
        ],
        "load_config": [
            route | setting for route, setting in zip(routes, settings, strict=True)
        ]
        * 2,
        "replicate_map": mappings,
        "workflow_runs": [
            run | {"run_id": 2**34 + index, "workflow_name": "wf"}
            for index, run in enumerate(runs)
        ],
        "pub_shipments": shipments,
        "pub_accounts": accounts,
        "pub_visits": generate_rows(
            160,
            **visit_values,
            rep_code=TEXTS,
            started_at=timestamps,
            notes=TEXTS,
            **lineage_values,
        ),
        "tgt_shipments": make_target_rows(
            shipments, generate_rows(40, **shipment_values, **lineage_values)
        ),
        "tgt_accounts": make_target_rows(
            accounts, generate_rows(12, **account_values, **lineage_values)
        ),
        "tgt_visits": generate_rows(
            100,
            **visit_values,
            visit_date=[date(2024, 3, 1), None],
            summary=TEXTS,
            **lineage_values,
        ),
    }
