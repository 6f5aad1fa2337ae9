"""A plain Parquet directory to which concurrent runs append their outcome records."""

from pyspark.sql import DataFrame

from lakeferry.sources.files import Folder


def log_outcomes(records: DataFrame, path: str) -> None:
    """Append `records` to the Parquet directory at `path`.

    Concurrent appends to one path share Spark's temporary directory, which the first job to finish deletes while
    the others are still using it. Each run therefore writes to its own hidden directory, then moves its files in.
    """
    log_dir = Folder(records.sparkSession, path)
    with log_dir.temporary("_run") as staging_dir:
        records.write.parquet(staging_dir.path)
        for name in staging_dir.glob("part-*"):
            if not staging_dir.rename(name, f"../{name}"):
                raise OSError(f"Could not add {name} to {path}")
