"""Inspect published files before loading: duplicates, headers, previews and column profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    col,
    concat,
    count_if,
    desc,
    flatten,
    inline,
    length,
    lit,
    nvl,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from vaxlake.functions.delimited import field_at, split_record
from vaxlake.operators.joins import skew_join, with_group_aggregates
from vaxlake.sources.archives import Dialect, read_blocks, split_records
from vaxlake.sources.web import WebClient
from vaxlake.workspace import materialize

PREVIEW_ROWS = 5


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return each file's size and SHA-256, with the copy count and first URL for that hash."""
    digests = materialize(
        files.select(
            "url",
            length("payload").cast("bigint").alias("size"),
            sha2("payload", 256).alias("sha256"),
        )
    )
    duplicate_aggs = F.count("*").alias("n_copies"), F.min("url").alias("first_url")
    return with_group_aggregates(
        digests, ["sha256"], *duplicate_aggs, spread_by=["url"]
    ).select("url", "size", "sha256", "n_copies", "first_url")


def read_headers(files: DataFrame) -> DataFrame:
    """Return the `header` of every file with a readable CSV. Empty column names become null.

    Only the start of an archive member is decompressed, so later corruption is not detected.
    """
    header_blocks = read_blocks(files, row_limit=0, verify=False)
    return header_blocks.filter(col("problem").isNull()).select("url", "header")


def summarize_header_layouts(headers: DataFrame) -> DataFrame:
    """Count files per header layout and report how each differs from the most common layout."""
    names = col("names")
    standard = col("standard")
    layouts = materialize(
        headers.select(
            transform("header", lambda name: nvl(name, lit(""))).alias("names")
        )
        .groupBy(array_join(names, ";").alias("header"))
        .agg(F.count("*").alias("n_files"), F.min(names).alias("names"))
    )
    most_common = (
        layouts.orderBy(desc("n_files"), "header").limit(1).select(names).scalar()
    )

    def diff_columns(columns: Column, other: Column) -> Column:
        return array_join(
            F.filter(columns, lambda name: ~array_contains(other, name)), ";"
        )

    is_reordered = array_intersect(names, standard) != array_intersect(standard, names)
    return layouts.withColumn("standard", most_common).select(
        "header",
        "n_files",
        diff_columns(standard, other=names).alias("missing_columns"),
        diff_columns(names, other=standard).alias("added_columns"),
        is_reordered.alias("reordered"),
    )


def profile_columns(files: DataFrame) -> DataFrame:
    """Profile each column over all records whose field count matches their header."""
    value, count = col("value"), col("n_fields")
    first_occurrences = transform(
        "header",
        lambda name, index: when(array_position("header", name) == index + 1, name),
    )
    records = split_records(
        read_blocks(files).withColumn("names", first_occurrences), ["names"], outer=True
    ).select(
        "names",
        "fields",
        (size("fields") == size("names")).alias("fits"),
        (nvl("row_no", lit(1)) == 1).alias("opens_file"),
    )
    frequencies = (
        records.select("*", posexplode("names").alias("position", "column_name"))
        .filter(col("column_name").isNotNull())
        .withColumn(
            "value", when(col("fits"), field_at(col("fields"), col("position")))
        )
        .groupBy("column_name", "value")
        .agg(
            count_if("fits").alias("n_fields"), count_if("opens_file").alias("n_files")
        )
    )

    def count_fields_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, count)))

    return frequencies.groupBy("column_name").agg(
        F.sum("n_files").alias("n_files"),
        F.sum(count).alias("n_values"),
        count_fields_where(value.isNull()).alias("n_empty"),
        count_fields_where(value.rlike(r"\A-?[0-9]+\z")).alias("n_integer"),
        count_fields_where(value.rlike(r"\A0[0-9]+\z")).alias("n_leading_zero"),
        F.count(value).alias("n_distinct"),
        zeroifnull(F.max(length(value))).alias("max_length"),
    )


def preview_archives(
    web: WebClient, selected_files: DataFrame, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the archive at each dataset's `url` as rows of `kind`, `row_no`, `pos` and `value`.

    `kind` is 'member', 'column' or 'cell', or 'error' for an archive that can't be previewed.
    Only the previewed data is decompressed, and checksums are not verified.
    """
    selected_files = materialize(selected_files.select("dataset", "url"))
    urls = selected_files.select("url").dropna().distinct()
    files = (
        web.files(urls).filter(col("size").isNotNull()).join(urls, "url", "left_semi")
    )
    is_first_block = col("first_row_no") == 1
    is_zip = col("members").isNotNull()
    previews = read_blocks(files, row_limit=rows, verify=False).filter(
        is_first_block | is_zip
    )

    def build_entries(kind: str, row_no: Column, values: Column) -> Column:
        return transform(
            nvl(values, array()),
            lambda value, pos: struct(
                lit(kind).alias("kind"),
                row_no.alias("row_no"),
                pos.alias("pos"),
                value.alias("value"),
            ),
        )

    def build_cell_entries(record: Column, index: Column) -> Column:
        fields = split_record(record, Dialect().separator)
        values = transform("header", lambda _, pos: field_at(fields, pos))
        return build_entries("cell", col("first_row_no").cast("int") + index, values)

    fatal_error = (
        when(col("url").isNull(), "no_resource")
        .when(col("records").isNull(), "download_failed")
        .when(~is_zip | (col("problem") == "damaged"), "not_zip")
    )
    contents = concat(
        build_entries("member", lit(0), col("members")),
        build_entries("column", lit(0), when(is_first_block, col("header"))),
        flatten(transform("records", build_cell_entries)),
        build_entries("error", lit(0), array_compact(array("problem"))),
    )
    entries = when(fatal_error.isNull(), contents).otherwise(
        build_entries("error", lit(0), array(fatal_error))
    )
    return skew_join(
        selected_files, previews, ["url"], "left", spread_by=["dataset"]
    ).select("dataset", inline(entries))
