"""Load all published history into the targets of a new environment."""

from pyspark.sql.functions import col, lit, when

from lakeferry.jobs.deployment import Deployment
from lakeferry.jobs.loader import LoadResult
from lakeferry.model import FULL, INVALID
from lakeferry.plans.loads import collect_loads
from lakeferry.plans.routes import choose_routes


def load_all_history(deployment: Deployment, environment: str) -> list[LoadResult]:
    """Run a full load for every mapping, regardless of its configured mode. The journal is neither read nor written.

    Invalid mappings are skipped and returned as failed results with the reason. If several mappings
    share a target slice, the last one ordered by source system and published table takes precedence.
    """
    mode = when(col("load_mode") == INVALID, INVALID).otherwise(FULL)
    routes_df = choose_routes(deployment.control.mappings())
    loads = collect_loads(
        routes_df.withColumns({"load_mode": mode, "batch_id": lit(None).cast("string")})
    )
    return deployment.loader(environment).run(loads)
