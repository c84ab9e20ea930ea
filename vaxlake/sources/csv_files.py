"""Write CSV files partitioned by year: UTF-8, comma-separated, CRLF, with a header in each file.

Spark's CSV writer requires the same header for all files and rewrites line breaks inside values.
Instead, each file's content is built with column expressions and staged by the task that holds it.
Once all files are staged, tasks move them to their final paths.
"""

import math
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from vaxlake.functions.delimited import LINE_END, format_record
from vaxlake.operators.row_tasks import flat_map_rows
from vaxlake.sources.files import commit_staged_file, stage_file
from vaxlake.sources.folders import Folder
from vaxlake.sources.lake import make_overwrite_writer
from vaxlake.workspace import repartition_across_cores, run_concurrently, scratch_tables

ROWS_PER_FILE = 200_000


def stage_texts(files: DataFrame, staging: Folder) -> DataFrame:
    """Write each `csv` value to `staging` and replace it with its `path`, preserving nulls."""
    staging_uri = staging.uri

    def stage_content(content: bytes | None) -> Iterator[tuple[str | None]]:
        yield (None if content is None else stage_file([content], staging_uri).path,)

    passthrough_columns = [name for name in files.columns if name != "csv"]
    encoded = files.withColumn("csv", col("csv").cast("binary"))
    return flat_map_rows(
        encoded, stage_content, ["csv"], passthrough_columns, "path string"
    )


def overwrite_year_partitions(staged: DataFrame, folder: Folder) -> None:
    """Overwrite each `ano=<ano>` partition with its staged files, moving each `path` to `name`."""
    spark, root_uri = staged.sparkSession, folder.uri

    def commit_file(path: str, year: int, name: str) -> Iterator[tuple[bool]]:
        commit_staged_file(path, f"{root_uri}/ano={year}/{name}")
        yield (True,)

    def clear_partition(year: int) -> None:
        # A partitioned write of an empty DataFrame leaves no data files.
        make_overwrite_writer(staged.limit(0)).partitionBy("ano").parquet(
            (folder / f"ano={year}").uri
        )

    years = [row.ano for row in staged.select("ano").distinct().collect()]
    run_concurrently(spark, [partial(clear_partition, year) for year in years])
    commits = flat_map_rows(
        repartition_across_cores(staged, "path"),
        commit_file,
        ["path", "ano", "name"],
        [],
        "done boolean",
    )
    commits.write.format("noop").mode("append").save()


def write_csv(
    df: DataFrame, folder: Folder, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write distinct rows partitioned by `ano`, in sorted files of up to about `rows_per_file`.

    Only the year partitions present in `df` are overwritten.
    """
    columns = [name for name in df.columns if name != "ano"]
    line = format_record(array(*(col(name).cast("string") for name in columns)))
    header = format_record(lit(columns))
    csv_text = concat_ws(LINE_END, header, sort_array(collect_list("line")), lit(""))
    with (
        scratch_tables(df.sparkSession) as materialize,
        folder.working_child(f"_staging-{uuid.uuid4().hex}") as staging,
    ):
        lines = materialize(df.select("ano", line.alias("line")))
        max_rows_per_year = (
            lines.groupBy("ano").count().agg(F.max("count")).first()[0] or 1
        )
        bucket = pmod(
            xxhash64("line"), lit(math.ceil(max_rows_per_year / rows_per_file))
        )
        file_name = format_string("part-%05d.csv", bucket).alias("name")
        files = lines.groupBy("ano", file_name).agg(csv_text.alias("csv"))
        overwrite_year_partitions(materialize(stage_texts(files, staging)), folder)
