"""Adding columns that Python computes from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text that are handled together, about; bounds a task's memory when texts are long.
BYTES_AT_ONCE = 8_000_000


def add_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[list], Sequence[Sequence]],
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the columns of ``schema`` appended, computed by ``compute``.

    ``compute`` takes a list of texts (``None`` for null) and returns one sequence of
    values per new column. A new column takes the place of an input column of the same
    name. Without ``keep_text`` the text itself is left out of the result, which spares
    its way back from Python. Rows stay in their partitions: there is no shuffle.
    """
    new = T._parse_datatype_string(schema)
    taken = {f.name.lower() for f in new.fields}
    kept = [f for f in docs.schema.fields
            if f.name.lower() not in taken and (keep_text or f.name.lower() != text.lower())]
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    slim = docs.select(quoted(text).cast("string").alias("text"), *[quoted(f.name).alias(f"c{i}") for i, f in enumerate(kept)])
    # Columns pass through Python under numbered names, whatever they are called.
    fields = [T.StructField(f"c{i}", f.dataType, f.nullable) for i, f in enumerate([*kept, *new.fields])]
    names = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new)
        for whole in batches:
            rows = max(1, whole.num_rows * BYTES_AT_ONCE // max(whole.column(0).nbytes, BYTES_AT_ONCE))
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                values = compute(batch.column(0).to_pylist())
                made = [pa.array(v, type=types.field(i).type) for i, v in enumerate(values)]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=names)

    return slim.mapInArrow(run, T.StructType(fields)).toDF(*[f.name for f in kept], *new.names)
