"""Roll back a partially loaded or bad batch from the warehouse."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql.functions import col, lit

from lakeferry.jobs.deployment import Deployment
from lakeferry.model import INCR, INCREMENTAL_MODES, Load
from lakeferry.plans.loads import collect_loads
from lakeferry.plans.parameters import validate_required_parameters
from lakeferry.plans.routes import choose_routes
from lakeferry.runtime import run_in_parallel
from lakeferry.sinks.warehouse import Warehouse, get_rows_to_delete


@dataclass(frozen=True)
class RollbackReport:
    """The number of journal rows reopened, and the number of rows deleted per qualified target name."""

    reopened_rows: int
    deleted_rows: dict[str, int]


def roll_back(
    deployment: Deployment, source_system: str, batch_id: str, environment: str
) -> RollbackReport:
    """Reopen a source's batch in the journal and delete it from the source's incremental targets.

    The journal is updated first, so an interruption can leave rows of a pending file, which the next load
    replaces, but never a replicated file without its rows. Full-load slices are unchanged, and purged rows
    are not restored.
    """
    validate_required_parameters(
        source_system=source_system, batch_id=batch_id, environment=environment
    )
    warehouse = deployment.warehouse(environment)
    routes_df = choose_routes(deployment.control.mappings(source_system))
    batch_deletes_df = routes_df.filter(
        col("load_mode").isin(*INCREMENTAL_MODES)
    ).withColumns({"load_mode": lit(INCR), "batch_id": lit(batch_id)})
    loads_by_target = defaultdict(list)
    for load in collect_loads(batch_deletes_df):
        if warehouse.schema(load.feed.target) is not None:
            loads_by_target[warehouse.qualified_name(load.feed.target)].append(load)

    reopened_count = deployment.control.reopen(source_system, batch_id)
    delete_counts = run_in_parallel(
        deployment.spark,
        [
            partial(_delete_batch_rows, warehouse, loads)
            for loads in loads_by_target.values()
        ],
    )
    return RollbackReport(
        reopened_count, dict(zip(loads_by_target, delete_counts, strict=True))
    )


def _delete_batch_rows(warehouse: Warehouse, loads: Sequence[Load]) -> int:
    to_delete_df = get_rows_to_delete(warehouse, loads)
    delete_count = to_delete_df.count()
    if delete_count:
        warehouse.replace(loads[0].feed.target, loads, to_delete_df.filter(lit(False)))
    return delete_count
