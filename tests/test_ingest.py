"""Tests for response and road file ingestion: stored rows, error reporting and restarts."""

import json
import logging
import random
from contextlib import suppress
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq

from routecast import Inputs
from routecast.jobs.ingest import import_route_history, ingest_feed
from routecast.jobs.roads import load_road_files, replace_roads
from routecast.plans.current import get_current_forecast
from routecast.plans.fetching import audit_response_bodies, parse_response_records
from routecast.queries import histories
from routecast.queries.histories_sql import IMPORTED_ROWS_WITHOUT_SEQUENCE
from routecast.sources.feeds import MET, SOLAR, SOLAR_LIVE
from routecast.sources.road_files import parse_road_files
from routecast.sources.table import Table
from tests.builders import at, body, place, road, table, write_tables
from tests.compare import assert_same_rows, run_duckdb_query, tuples
from tests.stops import run_with_commit_failures

PERIOD_END = "2026-11-01T01:00:00Z"
ROAD_FILE_HEADER = (
    'TITLE = "t"\nVARIABLES = "Distance (km)", "Latitude", "Longitude"\nZONE\n'
)


def make_record(dni, **fields):
    return {"period_end": PERIOD_END, "dni": dni, **fields}


# The error messages and malformed bodies in this module are synthetic test data.
PARTIALLY_VALID_BODY = body(
    make_record(1), make_record(2, period_end="soon"), make_record(3)
)
ATTEMPTS = [
    {"request_id": 1, "attempt": 1, "status": 429},
    {"request_id": 1, "attempt": 2, "body": PARTIALLY_VALID_BODY},
    {"request_id": 1, "attempt": 3, "body": body(make_record(99))},
    {"request_id": 2, "attempt": 2, "status": 500, "error_text": "earlier"},
    {"request_id": 2, "attempt": 3, "status": None, "error_text": "last"},
    {"request_id": 2, "attempt": 4, "body": body(make_record(99))},
    {"request_id": 3, "body": "<html>"},
    {
        "request_id": 4,
        "product": "live",
        "batch_at": at(90.9),
        "body": body(make_record(4)),
    },
]


def test_ingest_accounts_for_every_request_across_failures_and_reruns(
    spark, tmp_path, store
):
    inputs = Inputs(spark, write_tables(tmp_path / "input", responses=ATTEMPTS))
    run_with_commit_failures(lambda: ingest_feed(inputs, store, SOLAR))
    tables = ingest_feed(inputs, store, SOLAR)
    assert tuples(
        tables.history.read(), "request_id", "record_no", "dni", "prediction_date"
    ) == [
        (1, 0, 1, at(0)),
        (1, 2, 3, at(0)),
        (4, 0, 4, at(90)),
    ]
    assert tuples(tables.failed_requests.read(), "request_id", "error_text") == [
        (2, "last")
    ]
    bad_time, bad_json = tuples(
        tables.quarantine.read(), "request_id", "fault", "content"
    )
    assert bad_time[:2] == (1, "bad_time") and "soon" in bad_time[2]
    assert bad_json == (3, "bad_json", "<html>")


def test_incremental_ingest_parses_only_new_responses(spark, tmp_path, store, caplog):
    caplog.set_level(logging.INFO, "routecast")
    for n_landed in (3, len(ATTEMPTS)):
        folder = write_tables(tmp_path / str(n_landed), responses=ATTEMPTS[:n_landed])
        history = ingest_feed(Inputs(spark, folder), store, SOLAR).history
    assert history.read().count() == 3
    assert [message for message in caplog.messages if "new rows" in message] == [
        "solar feed: 2 new rows from 1 sites",
        "solar feed: 1 new rows from 1 sites",
    ]
    assert "1 requests failed" in caplog.text


def test_route_history_import_is_idempotent_and_queryable(spark, tmp_path, store):
    def write_partition(partition, **measures):
        rows = [
            {**place(10), "period_end": at(60).replace(tzinfo=None), "period": "PT5M"}
        ] * 2
        columns = pa.Table.from_pylist(rows).to_pydict() | measures
        (tmp_path / "dataset" / partition).mkdir(parents=True)
        pq.write_table(
            pa.table(columns), tmp_path / "dataset" / partition / "part.parquet"
        )

    write_partition(
        f"prediction_date={quote('2026-11-01 00:00:00')}",
        dni=[1.0, 2.0],
        dni10=[0.5, 0.5],
    )
    write_partition(
        "prediction_date=2026-11-01 00:30:00", dni=[3.0, 4.0], windSpeed=[5.0, 6.0]
    )
    for route_id in (1, 1, 2):
        history = import_route_history(
            spark, str(tmp_path / "dataset"), store, SOLAR, route_id
        )
    assert history.read().count() == 8
    current_df = get_current_forecast(
        history.read(), table(spark, "route_vertices", road())
    )
    assert tuples(
        current_df, "valid_time", "prediction_date", "dni", "dni10", "wind_speed"
    ) == [(at(57.5), at(30), 4, None, 6)]


def test_archives_are_appended_in_file_order_after_existing_rows(spark, folder, store):
    def run_import():
        return histories.import_route_history(spark, folder, store)

    run_with_commit_failures(run_import)
    imported_df = run_import()
    assert_same_rows(
        imported_df.drop("ingest_seq"),
        run_duckdb_query(folder, IMPORTED_ROWS_WITHOUT_SEQUENCE),
    )
    for feed in (SOLAR, MET):
        history_df = Table(spark, f"{store}/{feed.history}").read()
        new_rows = tuples(
            history_df.filter("row_id IS NOT NULL"), "file_id", "row_id", "ingest_seq"
        )
        existing_rows = tuples(history_df.filter("row_id IS NULL"), "ingest_seq")
        ingest_seqs = [existing_rows[-1][0], *(seq for *_, seq in new_rows)]
        assert ingest_seqs == sorted(set(ingest_seqs))
        assert len(existing_rows) == len(
            run_duckdb_query(folder, f"FROM {feed.history}")
        )
        rejected_df = (
            Table(spark, f"{store}/{feed.archive}_quarantine")
            .read()
            .dropna(subset="reason")
        )
        assert len(new_rows) + rejected_df.count() == len(
            run_duckdb_query(folder, f"FROM {feed.archive}")
        )


def test_live_rows_are_stored_without_band_columns_and_not_rewritten(
    spark, tmp_path, store
):
    inputs = Inputs(spark, write_tables(tmp_path / "input", responses=ATTEMPTS))
    (live_file,) = ingest_feed(inputs, store, SOLAR_LIVE).history.read().inputFiles()
    assert "dni10" not in spark.read.parquet(live_file).columns
    history_df = ingest_feed(inputs, store, SOLAR).history.read()
    assert live_file in history_df.inputFiles()
    assert tuples(history_df, "dni", "dni10") == [(1, None), (3, None), (4, None)]


def test_audit_accepts_only_strictly_valid_json(spark):
    valid_body = body(make_record(1))
    expected = {
        f"\n {valid_body} \r\n": "ok",
        '{"note": {"records": 1}, "records": [1]}': "ok",
        "\t ": "no_body",
        valid_body + " trailing": "bad_json",
        valid_body + valid_body: "bad_json",
        f"{valid_body},{valid_body}": "bad_json",
        valid_body + "]}": "bad_json",
        valid_body[:-1]: "bad_json",
        valid_body.replace('"', "'"): "bad_json",
        valid_body.replace(": 1", ": NaN"): "bad_json",
        valid_body.replace(": 1", ": 01"): "bad_json",
        valid_body.replace(": 1", ': {"a": oops}'): "bad_json",
        valid_body.replace("}]", "},]"): "bad_json",
        valid_body.replace("]}", '], "tail": [nope]}'): "bad_json",
        f"[{valid_body}]": "no_records",
        '{"records": {"a": 1}}': "no_records",
        '{"Records": [1]}': "no_records",
        "null": "no_records",
        "12": "no_records",
    }
    audit_df = audit_response_bodies(
        table(spark, "responses", [{"body": text} for text in expected])
    )
    actual = [verdict for _, verdict in tuples(audit_df, "response_id", "verdict")]
    assert dict(zip(expected, actual)) == expected


def test_parsing_fuzzed_bodies_matches_strict_json_parser(spark):
    rng = random.Random(9)
    valid_body = body(
        make_record(1.5, note="a b"),
        make_record("n/a", more={"a": [1]}),
        make_record(None),
        make_record(4),
    )
    fuzzed_bodies = []
    for _ in range(3000):
        start = rng.randrange(len(valid_body))
        insertion = rng.choice(["", "", *'{}[],:"\\ 0-.ex\n', "null", "[1],", "7,"])
        fuzzed_bodies.append(
            valid_body[:start]
            + insertion
            + valid_body[start + rng.choice([0, 1, 1, 2, 9]) :]
        )

    expected = []
    for response_id, text in enumerate(fuzzed_bodies, 1):
        with suppress(ValueError, LookupError, TypeError):
            records = json.loads(text)["records"] + []
            values = [
                record.get("dni") if isinstance(record, dict) else None
                for record in records
            ]
            expected += [
                (response_id, record_no, value if type(value) in (int, float) else None)
                for record_no, value in enumerate(values)
            ]
    parsed_df = parse_response_records(
        table(spark, "responses", [{"body": text} for text in fuzzed_bodies]), SOLAR
    )
    assert (
        tuples(parsed_df.dropna(subset="record_no"), "response_id", "record_no", "dni")
        == expected
    )


def test_invalid_measure_does_not_affect_other_fields(spark):
    invalid_values = ["n/a", "", "NaN", True, [1], {"a": [2]}, None]
    values = [
        {"temperature": invalid, "windSpeed": 2} for invalid in invalid_values
    ] + ["gone", [1]]
    text = body(*({"values": value, "period_end": PERIOD_END} for value in values))
    parsed_df = parse_response_records(table(spark, "responses", [{"body": text}]), MET)
    assert tuples(
        parsed_df, "record_no", "period_end", "temperature", "wind_speed"
    ) == [
        (record_no, at(60), None, 2 if record_no < len(invalid_values) else None)
        for record_no in range(len(values))
    ]


def test_rejected_road_files_and_malformed_lines_are_reported(spark, tmp_path, store):
    texts = [
        ROAD_FILE_HEADER + "0 1 2\n\n# note\n1,5 1 2\n1 2\r\n 3e0\t4  5 ",
        None,
        "0 1 2",
        ROAD_FILE_HEADER.replace("(km)", "(m)") + "0 1 2",
        ROAD_FILE_HEADER + "nan 1 2",
    ]
    folder = write_tables(
        tmp_path / "input", road_files=[{"file_text": text} for text in texts]
    )
    tables = run_with_commit_failures(
        lambda: load_road_files(Inputs(spark, folder), store)
    )
    vertices = tuples(tables.vertices.read(), "line_no", "vertex_no", "distance_km")
    assert vertices == [(4, 0, 0), (9, 1, 3)]
    assert tuples(tables.rejected_files.read(), "file_id", "reason") == [
        (2, "no_text"),
        (3, "no_variables_line"),
        (4, "missing_column"),
        (5, "no_vertices"),
    ]
    assert tuples(
        tables.malformed_lines.read(), "file_id", "line_no", "line", "reason"
    ) == [
        (1, 7, "1,5 1 2", "bad_number"),
        (1, 8, "1 2", "wrong_token_count"),
        (5, 4, "nan 1 2", "bad_number"),
    ]


def test_late_arriving_older_upload_is_ignored(spark, tmp_path, store):
    def apply_upload(minute, lines):
        upload = {
            "file_id": minute,
            "uploaded_at": at(minute),
            "file_text": ROAD_FILE_HEADER + lines,
        }
        vertices = road() + road(7, route_id=2)
        folder = write_tables(
            tmp_path / str(minute), road_files=[upload], route_vertices=vertices
        )
        return replace_roads(Inputs(spark, folder), store).vertices

    run_with_commit_failures(lambda: apply_upload(20, "1 0 0\n2 0 0"))
    apply_upload(10, "5 0 0\n6 0 0\n7 0 0")
    apply_upload(30, "unreadable")
    vertices_table = apply_upload(20, "1 0 0\n2 0 0")
    stored_df = Inputs(spark, route_vertices=vertices_table.path).route_vertices
    vertices = tuples(stored_df, "route_id", "vertex_id", "distance_km")
    assert vertices == [(1, 0, 1), (1, 1, 2), (2, 0, 7)]


def test_road_files_can_be_read_from_a_directory(spark, tmp_path):
    (tmp_path / "route_id=12").mkdir()
    (tmp_path / "route_id=12" / "road.dat").write_text(ROAD_FILE_HEADER + "0.5 1 2\n")
    vertices_df = parse_road_files(
        Inputs(spark, road_files=str(tmp_path)).road_files
    ).vertices
    assert tuples(vertices_df, "route_id", "file_name", "distance_km") == [
        (12, "road.dat", 0.5)
    ]
