"""The control store, lake and warehouse used for replication."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from lakeferry.jobs.loader import Loader
from lakeferry.model import BASE_DATABASE
from lakeferry.plans.parameters import validate_required_parameters, get_target_database
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.control import ControlStore
from lakeferry.sources.lake import TableProvider


@dataclass(frozen=True)
class Deployment:
    """Control tables, published tables, and a factory that opens a warehouse database by name.

    `max_shrink` is the maximum fraction by which a load may shrink its slice. None disables the limit.
    """

    spark: SparkSession
    control: ControlStore
    lake: TableProvider
    # Excluded from repr because it may contain credentials.
    open_database: Callable[[str], Warehouse] = field(repr=False)
    base_database: str = BASE_DATABASE
    max_shrink: float | None = None

    def warehouse(self, environment: str) -> Warehouse:
        validate_required_parameters(environment=environment)
        return self.open_database(get_target_database(environment, self.base_database))

    def loader(self, environment: str) -> Loader:
        return Loader(
            self.spark, self.lake, self.warehouse(environment), self.max_shrink
        )
