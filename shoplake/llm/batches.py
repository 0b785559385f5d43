"""Running Python code over the texts of a table in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20
#: Texts travel to Python in batches of so many bytes, or of one longer text. The session's own setting goes first.
BATCH_BYTES, BATCH_SETTING = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(table: DataFrame) -> DataFrame:
    """The table, after bounding its session's batches: by default they grow to 64 MB, several of which each task holds."""
    settings = table.sparkSession.conf
    if BATCH_SETTING not in settings.getAll:
        settings.set(BATCH_SETTING, BATCH_BYTES)
    return table


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the bytes of one column pass ``limit``; a longer single value is a slice of its own."""
    start = held = 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if held and held + (size or 0) > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def filter_texts(table: DataFrame, text: str, test: Callable[[list[str]], Sequence[bool]]) -> DataFrame:
    """The rows whose whole text passes ``test``, with all their columns; NULL counts as empty."""
    place = table.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                yield part.filter(pa.array(test([t or "" for t in part.column(place).to_pylist()]), pa.bool_()))

    return in_small_batches(table).mapInArrow(run, table.schema)


def map_texts(table: DataFrame, keep: Sequence[str], text: str, compute: Callable[[list[str], pa.RecordBatch], Sequence],
              made: Sequence[pa.Field]) -> DataFrame:
    """The ``keep`` columns of every row and the columns that ``compute`` makes of its text.

    ``compute`` gets a list of whole texts (NULL counts as empty) with the
    rows that hold them, and returns one sequence of values for each field of
    ``made``. A slice holds about a megabyte of text, so a task's memory
    depends on its longest text only.
    """
    schema = StructType([table.schema[c] for c in keep] + [StructField(f.name, from_arrow_type(f.type)) for f in made])
    names, types = schema.names, [f.type for f in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(keep)):
                columns = compute([t or "" for t in part.column(len(keep)).to_pylist()], part)
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(keep)] + [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names)

    return in_small_batches(table).select(*keep, F.col(text).alias("text to read")).mapInArrow(run, schema)
