"""Run a small Python I/O function for each row on the executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Results such as pages or blocks of records are large, so they are returned in small batches.
RESULTS_PER_BATCH = 64


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    schema: str,
    batch_context: Callable[[], AbstractContextManager] = nullcontext,
) -> DataFrame:
    """Call `func` with each row's `input_cols` and emit a row for each tuple it yields.

    The output has the `passthrough_cols` followed by the columns in `schema`. Results are streamed,
    so unlike a Python UDTF, `func` may yield more than fits in memory. The calls for each Arrow
    batch run inside the context manager returned by `batch_context`.
    """
    result_schema = StructType.fromDDL(schema)
    result_types = to_arrow_schema(result_schema).types
    output_cols = [*passthrough_cols, *result_schema.names]

    def iter_results(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = [batch.column(name) for name in input_cols]
        for index in range(batch.num_rows):
            for result in func(*(column[index].as_py() for column in columns)):
                yield index, *result

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = iter_results(batch)
            with batch_context():
                while chunk := list(islice(results, RESULTS_PER_BATCH)):
                    row_indices, *values = zip(*chunk)
                    passthrough = [
                        batch.column(name).take(pa.array(row_indices))
                        for name in passthrough_cols
                    ]
                    yield pa.record_batch(
                        [*passthrough, *map(pa.array, values, result_types)],
                        names=output_cols,
                    )

    input_df = df.select(*dict.fromkeys([*passthrough_cols, *input_cols]))
    return input_df.mapInArrow(
        flat_map_batches,
        StructType([*(df.schema[name] for name in passthrough_cols), *result_schema]),
    )
