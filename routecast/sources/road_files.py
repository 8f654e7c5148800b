"""Read and parse road files: a header naming the columns, then one numeric line per vertex."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.functions.numbers import finite_or_null
from routecast.schemas import ROAD_FILES, require_columns

# Required columns, mapped to their header names in the VARIABLES line.
COLUMN_HEADERS = {
    "distance_km": "Distance (km)",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

# Glob for uploaded files, relative to the upload folder.
UPLOAD_GLOB = "route_id=*/*.dat"

_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_NON_DATA_LINE_PATTERN = r"^\s*(\z|#|TITLE|VARIABLES|ZONE)"
_FILE_COLUMNS = ["file_id", "route_id", "file_name", "uploaded_at"]


class ParsedRoads(NamedTuple):
    """The result of parsing road files.

    Attributes:
        vertices: file metadata columns, ``line_no``, ``vertex_no``, distance and coordinates.
        rejected_files: files with no valid vertices, each with a rejection ``reason``.
        malformed_lines: data lines that failed to parse, with the raw ``line`` and a ``reason``.
    """

    vertices: DataFrame
    rejected_files: DataFrame
    malformed_lines: DataFrame


def read_road_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files uploaded to ``<folder>/route_id=<id>/`` as a ``road_files`` DataFrame."""
    return (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.dat")
        .selectExpr(
            "xxhash64(path, modificationTime) AS file_id",
            "bigint(route_id) AS route_id",
            "substring_index(path, '/', -1) AS file_name",
            "modificationTime AS uploaded_at",
            "make_valid_utf8(string(content)) AS file_text",
        )
    )


def parse_road_files(files_df: DataFrame) -> ParsedRoads:
    """Parse road files into vertices, and report rejected files and malformed lines."""
    require_columns(files_df, "road_files", ROAD_FILES)
    file_window = Window.partitionBy("file_id").orderBy("line_no")
    lines_df = checkpoint(
        _parse_vertex_fields(_explode_lines_after_header(files_df)).withColumn(
            "vertex_no", (F.count_if("is_vertex").over(file_window) - 1).cast("int")
        )
    )
    return ParsedRoads(
        lines_df.filter("is_vertex").select(
            *_FILE_COLUMNS, "line_no", "vertex_no", *COLUMN_HEADERS
        ),
        lines_df.groupBy(*_FILE_COLUMNS, "file_fault")
        .agg(F.bool_or("is_vertex").alias("has_vertex"))
        .filter("NOT has_vertex")
        .selectExpr(*_FILE_COLUMNS, "coalesce(file_fault, 'no_vertices') AS reason"),
        lines_df.filter(f"line NOT RLIKE r'{_NON_DATA_LINE_PATTERN}'").select(
            *_FILE_COLUMNS, "line_no", "line", "reason"
        ),
    )


def _explode_lines_after_header(files_df: DataFrame) -> DataFrame:
    """Return one row per line after the VARIABLES line, or one null-line row if a file has none."""
    index_cols = [f"{name}_place" for name in COLUMN_HEADERS]
    file_error_expr = f"""CASE
        WHEN coalesce(file_text, '') = '' THEN 'no_text'
        WHEN header_no = 0 THEN 'no_variables_line'
        WHEN least({', '.join(index_cols)}) < 0 THEN 'missing_column' END"""
    data_lines_expr = (
        "if(file_fault IS NULL, slice(lines, header_no + 1, size(lines)), NULL)"
    )
    return (
        files_df.selectExpr("*", r"split(file_text, r'\r?\n') AS lines")
        .selectExpr(
            "*",
            """int(array_position(transform(lines, line -> startswith(line, 'VARIABLES')), true))
            AS header_no""",
        )
        .selectExpr(
            "*",
            """regexp_extract_all(get(lines, header_no - 1), '"([^"]*)"') AS titles""",
        )
        .selectExpr(
            "*",
            *(
                f"int(array_position(titles, '{header}')) - 1 AS {index_col}"
                for index_col, header in zip(index_cols, COLUMN_HEADERS.values())
            ),
        )
        .selectExpr(
            "*", f"{file_error_expr} AS file_fault", "array_size(titles) AS n_titles"
        )
        .selectExpr(
            *_FILE_COLUMNS,
            *index_cols,
            "file_fault",
            "n_titles",
            "header_no",
            f"posexplode_outer({data_lines_expr}) AS (after_header, line)",
        )
        .selectExpr("*", "header_no + after_header + 1 AS line_no")
    )


def _parse_vertex_fields(lines_df: DataFrame) -> DataFrame:
    """Parse distance and coordinates and add ``is_vertex``. Only non-vertex lines keep raw text."""

    def build_number_expr(name: str) -> str:
        token_expr = f"get(tokens, {name}_place)"
        return f"if({token_expr} RLIKE r'{_NUMBER_PATTERN}', double({token_expr}), NULL) AS {name}"

    all_parsed_expr = " AND ".join(f"{name} IS NOT NULL" for name in COLUMN_HEADERS)
    return (
        lines_df.selectExpr("*", r"regexp_extract_all(line, r'[^ \t]+', 0) AS tokens")
        .selectExpr(
            "*",
            "array_size(tokens) <=> n_titles AS fits",
            *map(build_number_expr, COLUMN_HEADERS),
        )
        .withColumns({name: finite_or_null(name) for name in COLUMN_HEADERS})
        .selectExpr("*", f"fits AND {all_parsed_expr} AS is_vertex")
        .selectExpr(
            *_FILE_COLUMNS,
            "file_fault",
            "line_no",
            "is_vertex",
            *COLUMN_HEADERS,
            "if(is_vertex, NULL, line) AS line",
            "if(is_vertex, NULL, if(fits, 'bad_number', 'wrong_token_count')) AS reason",
        )
    )
