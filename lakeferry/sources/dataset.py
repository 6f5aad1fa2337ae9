"""A read-only directory containing every table of one installation as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources import schemas
from lakeferry.sources.control import ControlTables
from lakeferry.sources.files import Folder
from lakeferry.sources.lake import FolderLake, is_plain_name, read_parquet


@dataclass(frozen=True)
class Dataset:
    """The control, history, published and target tables under `folder`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema from its files if none is declared."""
        return read_parquet(self.spark, self.path(name), schemas.SCHEMAS.get(name))

    def __contains__(self, name: str | None) -> bool:
        return is_plain_name(name) and Folder(self.spark, self.folder).exists(
            f"{name}.parquet"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def control(self) -> ControlTables:
        return ControlTables(**{name: self[name] for name in schemas.CONTROL_SCHEMAS})

    def published(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in schemas.PUBLISHED_SCHEMAS}

    def targets(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in schemas.TARGET_SCHEMAS}

    def pair(self, subject: str) -> tuple[DataFrame, DataFrame]:
        """Return the published and target tables for `subject`."""
        return self[f"pub_{subject}"], self[f"tgt_{subject}"]

    def pairs(self) -> dict[str, tuple[DataFrame, DataFrame]]:
        return {subject: self.pair(subject) for subject in schemas.SUBJECTS}

    def lake(self) -> FolderLake:
        """Return a provider that looks up published tables by the names in a mapping."""
        return FolderLake(self.spark, self.folder, schemas.PUBLISHED_SCHEMAS)

    def warehouse(self) -> FolderLake:
        """Return a read-only provider that looks up target tables by the names in a mapping."""
        return FolderLake(self.spark, self.folder, schemas.TARGET_SCHEMAS)
