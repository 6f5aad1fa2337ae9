"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakeferry.runtime import create_local_dataframe

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """
    row doc host content line lines position hash keep_runs kept n_words file word hits score label serial
    digest node root keep bands spans ids part start length offset
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu an er ing ost é".split()


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate text from random syllables. Texts with different seeds share no lines or shingles."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]).capitalize() + "."
        for start in range(0, n_words, line_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, special characters, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\r\n "),
        (9004, "\n"),
        (9005, "one"),
        (
            9006,
            "İstanbul ΟΔΟΣ é 日本語の文 😀👩‍👩‍👧 no break  wide\x1c\x85 \x00 it's  <|endoftext|>.,\r\n",
        ),
        (9007, generate_text(9007, 30_000)),
        (9008, "x" * 20_000),
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9009, 40)),
        (9009, generate_text(9010, 50)),
        (None, generate_text(9011, 40)),
        (None, None),
        (-5, generate_text(9012, 25)),
        (2**62, generate_text(9013, 25)),
    ]


def write_documents(folder: Path, rows: Sequence[tuple]) -> str:
    """Write (id, text[, source]) rows as a two-file `documents` table that includes the conflicting columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    table = pa.table(
        columns
        | {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )
    (folder / "documents.parquet").mkdir()
    for index, part in enumerate((table[: len(rows) // 2], table[len(rows) // 2 :])):
        pq.write_table(part, folder / "documents.parquet" / f"part-{index}.parquet")
    return str(folder)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
