"""Jobs that ingest uploaded road files and upsert their geometry into the stored roads."""

import logging
from typing import NamedTuple

from pyspark.sql import functions as F

from routecast.cluster import run_concurrently, prepare_lookup_table
from routecast.plans.roads import GEOMETRY_COLUMNS, newest_roads, renumber_vertices
from routecast.sources.inputs import Inputs
from routecast.sources.partitions import BY_ROUTE_BUCKET
from routecast.sources.road_files import ParsedRoads, parse_road_files
from routecast.sources.table import Table

log = logging.getLogger(__name__)


class RoadTables(NamedTuple):
    """Output tables of a road job: vertices, rejected files and malformed lines."""

    vertices: Table
    rejected_files: Table
    malformed_lines: Table


def load_road_files(inputs: Inputs, store: str) -> RoadTables:
    """Incrementally load the vertices of road files that have not been loaded yet.

    Loaded files are not parsed again, so the vertices are committed only after the error tables.
    """
    vertices_table = Table(inputs.spark, f"{store}/road_file_vertices")
    files_df = inputs.road_files
    if vertices_table.exists:
        loaded_ids_df = prepare_lookup_table(
            vertices_table.read().select("file_id").distinct()
        )
        files_df = files_df.join(loaded_ids_df, "file_id", "left_anti")
    parsed = parse_road_files(files_df)
    staged, error_tables = run_concurrently(
        inputs.spark,
        lambda: vertices_table.stage(parsed.vertices),
        lambda: _report_invalid_records(parsed, inputs, store),
    )
    vertices_table.commit(staged)
    return RoadTables(vertices_table, *error_tables)


def replace_roads(inputs: Inputs, store: str) -> RoadTables:
    """Replace each route's road in ``<store>/route_vertices`` with its latest valid upload.

    The table is initialised from the input vertices. It records the source upload of each road,
    so a late-arriving older file has no effect. All roads are replaced in one atomic commit.
    """
    roads_table = Table(inputs.spark, f"{store}/route_vertices", BY_ROUTE_BUCKET)

    def initialise_table() -> None:
        if not roads_table.exists:
            lineage_cols = {
                "file_id": F.expr("bigint(NULL)"),
                "uploaded_at": F.expr("timestamp(NULL)"),
            }
            roads_table.append(
                renumber_vertices(inputs.route_vertices).withColumns(lineage_cols)
            )

    parsed, _ = run_concurrently(
        inputs.spark, lambda: parse_road_files(inputs.road_files), initialise_table
    )
    uploaded_df = parsed.vertices.selectExpr(
        "route_id",
        "bigint(vertex_no) AS vertex_id",
        *GEOMETRY_COLUMNS,
        "file_id",
        "uploaded_at",
    )
    _, error_tables = run_concurrently(
        inputs.spark,
        lambda: roads_table.merge(
            roads_table.unseen(uploaded_df, ["route_id", "file_id"]), newest_roads
        ),
        lambda: _report_invalid_records(parsed, inputs, store),
    )
    return RoadTables(roads_table, *error_tables)


def _report_invalid_records(
    parsed: ParsedRoads, inputs: Inputs, store: str
) -> tuple[Table, Table]:
    rejected_table = Table(inputs.spark, f"{store}/rejected_road_files")
    malformed_table = Table(inputs.spark, f"{store}/malformed_road_lines")
    rejected_table.append_unseen(parsed.rejected_files, ["file_id"])
    malformed_table.append_unseen(parsed.malformed_lines, ["file_id"])
    if n_rejected := rejected_table.read().count():
        log.warning(
            "%d road files have been rejected; see %s", n_rejected, rejected_table.path
        )
    return rejected_table, malformed_table
