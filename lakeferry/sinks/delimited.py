"""Tab-delimited UTF-8 files for warehouse bulk loads.

The dialect is the text format that bulk loaders commonly accept: `\\N` is null, and a backslash
escapes itself, the delimiter and line breaks. Each row occupies one line, so large files are
splittable, unlike quoted multi-line CSV.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, replace, split
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from lakeferry.functions.partitions import folder_name, row_folder_name
from lakeferry.functions.text import as_text, from_text
from lakeferry.model import SLICE_COLUMN
from lakeferry.operators.layout import repartition_with_salting
from lakeferry.runtime import collect_bounded, create_local_dataframe
from lakeferry.sinks.parquet_table import ParquetTable

DELIMITER = "\t"
NULL = r"\N"
# Escape sequences for characters that would end a field, end a row or be stripped as a byte order mark.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": "\\\ufeff"}

MANIFEST_SCHEMA = f"{SLICE_COLUMN} string, row_count bigint, folder string"

_BACKSLASH = "\\"
_OCTAL_BACKSLASH = r"\134"


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _may_need_escapes(field: StructField) -> bool:
    return isinstance(field.dataType, StringType) or not isinstance(
        field.dataType, AtomicType
    )


def _encode(field: StructField) -> Column:
    text = as_text(col(field.name), field.dataType)
    if _may_need_escapes(field):
        text = _replace_all(text, [(_BACKSLASH, 2 * _BACKSLASH), *ESCAPES.items()])
    return coalesce(text, lit(NULL))


def _decode(encoded: Column, field: StructField) -> Column:
    # Replace escaped backslashes with a placeholder first, so the second backslash does not start an escape sequence.
    replacements = [
        (2 * _BACKSLASH, _OCTAL_BACKSLASH),
        *((escape, character) for character, escape in ESCAPES.items()),
        (_OCTAL_BACKSLASH, _BACKSLASH),
    ]
    text = nullif(encoded, lit(NULL))
    return from_text(
        _replace_all(text, replacements) if _may_need_escapes(field) else text,
        field.dataType,
    )


class StagedExport:
    """An export stored under `folder`, with a manifest listing each slice's location and row count."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._manifest = ParquetTable(spark, f"{self._folder}/manifest").create(
            StructType.fromDDL(MANIFEST_SCHEMA)
        )

    def write(self, df: DataFrame) -> None:
        """Export `df` partitioned by slice, replacing any previous export.

        Files are written to a new directory and the manifest is committed last, so a bulk load that reads
        the manifest never sees a partial export or a mix of two exports.
        """
        export_path = f"{self._folder}/files/{uuid.uuid4().hex}"
        row_counts = dict(
            collect_bounded(df.groupBy(SLICE_COLUMN).count(), "exported slices")
        )
        line = concat_ws(DELIMITER, *map(_encode, df.schema)).alias("value")
        lines_df = repartition_with_salting(df, SLICE_COLUMN, row_counts).select(
            line, row_folder_name(col(SLICE_COLUMN)).alias("slice")
        )
        lines_df.write.partitionBy("slice").text(export_path)

        entries = [
            (name, row_count, f"{export_path}/slice={folder_name(name)}")
            for name, row_count in row_counts.items()
        ]
        self._manifest.overwrite(
            create_local_dataframe(self._spark, entries, MANIFEST_SCHEMA).coalesce(1)
        )

    def manifest(self) -> DataFrame:
        return self._manifest.read()

    def read(self, schema: StructType) -> DataFrame:
        """Read the current export using `schema`."""
        paths = [
            row.folder for row in collect_bounded(self.manifest(), "exported slices")
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        fields_df = self._spark.read.text(paths, recursiveFileLookup=True).select(
            split("value", DELIMITER).alias("fields")
        )
        return fields_df.select(
            *(
                _decode(col("fields")[i], field).alias(field.name)
                for i, field in enumerate(schema)
            )
        )
