"""Read CSV files with schema drift in one scan, matching columns by header name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, regexp_extract_all

from holdshort.functions.expressions import aliased_columns, sql_string_literal
from holdshort.sources.scratch import materialize

# Matches a field and its trailing comma, either quoted (with "" as the escape) or unquoted. The
# possessive quantifiers keep matching linear on very long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files as lines, with a `line_no` that orders them within each file."""
    return spark.read.text(str(folder), recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS seq) line_no",
        "value AS line",
    )


def parse_lines_by_header(
    lines_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Parse `(file_name, line_no, line)` rows, using each file's first line as its header.

    `column_mapping` maps header names to output string columns. A value is null if the header
    lacks the column, the line has too few fields or the field is empty. Only header extraction
    groups by file; data lines are parsed in parallel, even within a very large file.
    """
    index_exprs = {
        f"at_{column}": f"int(array_position(names, {sql_string_literal(header)})) - 1"
        for header, column in column_mapping.items()
    }
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(*aliased_columns(header_no="min(line_no)", line="min_by(line, line_no)"))
        .withColumn("fields", _fields("line"))
        .withColumn(
            "names", expr(f"transform(fields, field -> {_unquote_sql('field')})")
        )
        .select("file_name", "header_no", *aliased_columns(**index_exprs))
    )
    return (
        lines_df.join(materialize(headers_df, "csv-headers"), "file_name")
        .filter("line_no > header_no AND line != ''")
        .withColumn("fields", _fields("line"))
        .selectExpr(
            "file_name",
            *[f"get(fields, at_{col}) AS {col}" for col in column_mapping.values()],
        )
        .selectExpr(
            "file_name",
            *[
                f"nullif({_unquote_sql(col)}, '') {col}"
                for col in column_mapping.values()
            ],
        )
    )


def _fields(line_column: str) -> Column:
    return regexp_extract_all(concat(line_column, lit(",")), lit(_FIELD_PATTERN))


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} LIKE '"%"', {unquoted}, {field})"""
