"""Working copies of a dataset's targets and journal, so that jobs can run without modifying the originals."""

from collections.abc import Collection

from pyspark.sql import SparkSession

from lakeferry.jobs.deployment import Deployment
from lakeferry.jobs.setup import JOURNAL, Start, set_up
from lakeferry.model import TableRef
from lakeferry.plans.parameters import PRODUCTION, get_target_database
from lakeferry.runtime import make_scratch_path
from lakeferry.sinks.lake_control import LakeControlStore
from lakeferry.sinks.parquet_table import ParquetTable
from lakeferry.sinks.warehouse import ParquetWarehouse
from lakeferry.sources.dataset import Dataset
from lakeferry.sources.schemas import TARGET_SCHEMAS


class Sandbox:
    """A deployment under the shared folder, initialized with copies of the dataset's `tables`.

    As in the dataset, targets are resolved by table name only, ignoring the schema qualifier.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Collection[str] = (*TARGET_SCHEMAS, JOURNAL),
        environment: str = PRODUCTION,
        start: Start = Start.COPY,
    ):
        self.dataset = Dataset(spark, folder)
        self.root = make_scratch_path(spark, "sandbox")
        self.warehouse = self._open_database(get_target_database(environment))
        self.journal = ParquetTable(spark, f"{self.root}/{JOURNAL}")
        set_up(
            self.deployment(),
            self.dataset,
            environment,
            [TableRef(None, name) for name in tables],
            start,
        )

    def deployment(self) -> Deployment:
        """Return a new deployment over the stored tables, as a newly started job would see them."""
        control = LakeControlStore(self.dataset, self.journal)
        return Deployment(
            self.dataset.spark, control, self.dataset.lake(), self._open_database
        )

    def _open_database(self, name: str) -> ParquetWarehouse:
        return ParquetWarehouse(
            self.dataset.spark, self.root, name, ignore_schemas=True
        )
