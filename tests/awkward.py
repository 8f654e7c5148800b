"""A synthetic dataset covering edge cases that are rare in or missing from the sample data."""

import json
import math
import random
from datetime import datetime, timedelta

from routecast.schemas import QUANTILE_COLUMNS
from routecast.sources.feeds import MET, SOLAR, SOLAR_LIVE
from tests.builders import NAN, at, body

_ROUTES = [
    {
        "route_id": 1,
        "length_km": 100.0,
        "grid_sites": 9,
        "time_zone": "America/Chicago",
    },
    {"route_id": 2, "length_km": 60.0, "grid_sites": 1, "time_zone": "Asia/Kathmandu"},
    {
        "route_id": 3,
        "length_km": 130.0,
        "grid_sites": 70,
        "time_zone": "Pacific/Kiritimati",
    },
    {
        "route_id": -4,
        "length_km": 96.0,
        "grid_sites": 4,
        "met_accounts": 3,
        "site_prefix": "é x",
    },
    {
        "route_id": 5,
        "length_km": 100.0,
        "race_start": datetime(2026, 12, 1),
        "met_accounts": 0,
    },
    {"route_id": 6, "length_km": 100.0, "race_start": datetime(2026, 10, 25, 3, 20)},
    {"route_id": 7},
]
# Route 7 has no road vertices, and route 8 has no row in the routes table.
_ROUTE_IDS_WITH_ROAD = (1, 2, 3, -4, 5, 6, 8)

_ARCHIVE_FOLDERS = [
    "prediction_date=2026-11-01 00:00:00",
    "prediction_date=2026-10-31 23%3A05%3A00",
    "prediction_date=2026-11-01 00:00:00",
    "prediction_date=2026-02-30 00:00:00",
    "prediction_date=2026-11-01 00:00:00 ",
    "prediction_date=2026-11-01",
    "issued=2026-11-01 00:00:00",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    roads = {
        route_id: _generate_road_vertices(rng, route_id)
        for route_id in (*_ROUTE_IDS_WITH_ROAD, 7)
    }
    sites = [site for vertices in roads.values() for site in _sites(rng, vertices)]
    vertices = [
        vertex for route_id in _ROUTE_IDS_WITH_ROAD for vertex in roads[route_id]
    ]
    for index, vertex in enumerate(vertices):
        vertex["vertex_id"] = index * 9_000 - 500_000
    for vertex in rng.sample(vertices, 20):
        vertex[rng.choice(["distance_km", "latitude", "longitude"])] = rng.choice(
            [None, NAN]
        )
    runs = [
        {"route_id": route_id, "as_of": at(minute)}
        for route_id in roads
        for minute in rng.choices([-3000, -180, -60, -0.001, 0, 60, 75.5, 2000], k=5)
    ]
    return {
        "routes": _ROUTES,
        "route_vertices": vertices,
        "road_files": _generate_road_files(rng, roads),
        "responses": _add_ids_and_duplicates(
            rng, _generate_responses(rng, sites), "response_id"
        ),
        "solar_history": _add_ids_and_duplicates(
            rng, _generate_solar_history(rng, sites), "ingest_seq"
        ),
        "met_history": _generate_met_history(rng, sites),
        "build_runs": _add_ids_and_duplicates(rng, runs, "run_id"),
        "archive_files": [
            {"route_id": rng.choice(_ROUTE_IDS_WITH_ROAD), "folder": f}
            for f in _ARCHIVE_FOLDERS
        ],
        "solar_archive": _generate_archive_rows(
            rng, _generate_solar_history(rng, sites[:4])
        ),
        "met_archive": _generate_archive_rows(
            rng, _generate_met_history(rng, sites[:8])
        ),
    }


def _generate_archive_rows(rng, rows):
    """Assign random file IDs, including an orphan ID, and set some key columns to null or NaN."""
    missing_keys = [
        {"period_end": None},
        {"latitude": NAN},
        {"longitude": None},
        {"period": None},
    ]
    return [
        {
            **row,
            "file_id": rng.randint(0, len(_ARCHIVE_FOLDERS)),
            **rng.choice(missing_keys + [{}] * 20),
        }
        for row in rows
    ]


def _add_ids_and_duplicates(rng, rows, id_col):
    rng.shuffle(rows)
    rows_with_ids = [{**row, id_col: index - 5} for index, row in enumerate(rows)]
    return rows_with_ids + rng.choices(rows_with_ids, k=len(rows) // 5)


def _generate_road_vertices(rng, route_id):
    """Generate a curved road with offset, non-monotonic distances that ends on repeated points."""
    rows = [
        {
            "route_id": route_id,
            "distance_km": step * 2.0 + route_id % 3 + rng.choice([0, 0, 0, 0, -2, -3]),
            "latitude": round(route_id * 0.07 + 0.2 * math.sin(step / 6), 2),
            "longitude": round(step * 0.02 - 0.5, 2),
        }
        for step in range(48)
    ]
    return rows + [
        {**rows[-offset], "distance_km": 95.0 + offset} for offset in (1, 2, 3)
    ]


def _sites(rng, vertices):
    lat_offsets = (0, 0, 0, 0.0004, 0.03, 1.5)
    sampled = rng.sample(vertices, 5)
    return [
        {
            "route_id": vertex["route_id"],
            "latitude": vertex["latitude"] + offset,
            "longitude": vertex["longitude"],
        }
        for vertex, offset in zip([*sampled[:3], sampled[0], *sampled[3:]], lat_offsets)
    ]


def _generate_measure_values(rng, names):
    def generate_value(name):
        if rng.random() < 0.04:
            return rng.choice([None, NAN, 0.0, -3.0])
        if "irection" in name:
            return float(rng.choice([0, 10, 90, 180, 270, 350, 360, 999]))
        return round(rng.uniform(1, 90 if name == "zenith" else 400), 1)

    return {name: generate_value(name) for name in names}


def _generate_solar_history(rng, sites):
    """Generate forecasts with mixed period lengths, so that different periods share a midpoint."""
    rows = []
    for site in sites:
        for issue_minute, period_minutes in (
            (-1500, 60),
            (-180, 30),
            (-60, 30),
            (-30, 60),
            (0, 30),
            (300, 60),
        ):
            offset = 15 if period_minutes == 30 and site["route_id"] in (1, 2) else 0
            for end_minute in range(
                issue_minute // 60 * 60 - 120 + offset, 540, period_minutes
            ):
                row = {
                    **site,
                    "prediction_date": at(issue_minute),
                    "period_end": at(end_minute),
                }
                row |= {
                    "period": f"PT{period_minutes}M",
                    **_generate_measure_values(rng, SOLAR.fields),
                }
                if end_minute <= issue_minute or site["route_id"] == 3:
                    row |= dict.fromkeys(QUANTILE_COLUMNS)
                if rng.random() < 0.01:
                    row["period"] = "hourly"
                rows += [row, {**row, "dni": 7.0}][
                    : rng.choices([0, 1, 2], [3, 92, 5])[0]
                ]
    return rows


def _generate_met_history(rng, sites):
    rows = []
    for site in sites[1::2]:
        shifted_site = {
            **site,
            "longitude": site["longitude"] + rng.choice([0, 0, 0.04]),
        }
        for issue_minute in (-900, -60) if site["route_id"] == 2 else (-900, -60, 20.5):
            for end_minute in range(-780, 780, 60):
                row = {
                    **shifted_site,
                    "prediction_date": at(issue_minute),
                    "period_end": at(end_minute),
                }
                row |= _generate_measure_values(rng, MET.fields)
                rows += [row, row, {**row, "temperature": 1.0}][
                    : rng.choice([0, 1, 2, 2, 3])
                ]
    return rows


def _generate_responses(rng, sites):
    rows = []
    requests = [
        (site, product)
        for site in sites
        for product in ("forecast", "live", "met", "Met")
    ]
    for request_id, (site, product) in enumerate(requests):
        for attempt in rng.choices([1, 2, 3, 4], k=rng.randint(1, 4)):
            rows.append(
                {
                    **site,
                    "request_id": request_id,
                    "product": product,
                    "period": (
                        None if product == "met" else rng.choice(["PT60M"] * 9 + [None])
                    ),
                    "batch_at": at(rng.choice([-180, 100, 300]) + 0.7),
                    "received_at": at(rng.randint(0, 7))
                    + timedelta(microseconds=attempt // 4),
                    "attempt": attempt,
                    "status": rng.choice([200, 200, 200, 429, 429, 500, None]),
                    "error_text": rng.choice([None, "", " busy\n", "wait 90 seconds"]),
                    "body": _body(rng, product),
                }
            )
    return rows


def _body(rng, product):
    """Generate a JSON response body that is sometimes intentionally malformed."""
    feed = {"forecast": SOLAR, "live": SOLAR_LIVE}.get(product, MET)
    records = []
    for hour in rng.choices(range(1, 9), k=12):
        values = _generate_measure_values(rng, feed.fields.values())
        values = {
            name: "n/a" if value != value else value for name, value in values.items()
        }
        timestamp = f"2026-11-01T{hour:02}:00:00" + rng.choice(
            ["Z", "", ".0000000Z", "-01:00", "?"]
        )
        records.append(
            {
                "period_end": timestamp,
                **({"values": values} if feed.wrapper else values),
            }
        )
    payload = body(*records)
    malformed = [None, " \n", payload[:-9], payload + "}", "[1]", '{"records": 3}']
    malformed.append(body(1, None, *records))
    return rng.choice(
        [payload] * 12 + [json.dumps(json.loads(payload), indent=1)] + malformed
    )


def _generate_road_files(rng, roads):
    """Generate road files, some with intentionally malformed headers or lines."""
    headers = [
        'VARIABLES = "Latitude", "Distance (km)", "Longitude"',
        'VARIABLES="Latitude" "Distance (km)" "Longitude"',
        'VARIABLES = "Latitude", "Distance (km)", "Longitude", "Latitude"',
        'VARIABLES = "latitude", "Distance (km)", "Longitude"',
        "no header",
    ]
    noise = [
        "",
        "# note",
        "1,5 2,5 3,5",
        "1 2",
        "1e999 2 3",
        "+.5 1. -2E-1",
        "1d 2 3",
        "0x1 2 3",
    ]
    files = [
        {"route_id": 1, "file_text": text, "uploaded_at": at(99)} for text in (None, "")
    ]
    for route_id in (1, 1, 1, 1, 2, 2, 2, 3, 7, 7, 7):
        lines = [
            f" {v['latitude']}\t{v['distance_km']}  {v['longitude']}"
            for v in roads[route_id]
        ]
        text = [
            "TITLE",
            "1 2 3",
            headers[len(files) % 5],
            "ZONE",
            *rng.sample(lines + noise, 40),
        ]
        newline = rng.choice(["\n", "\r\n"])
        uploaded_at = at(rng.randint(0, 1))
        files.append(
            {
                "route_id": route_id,
                "file_text": newline.join(text),
                "uploaded_at": uploaded_at,
            }
        )
    return files
