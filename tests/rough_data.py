"""Generate a synthetic, deliberately corrupted and skewed copy of a data directory for tests.

Only the invariants the library relies on are preserved: required columns are non-null, ids are
unique, and rows that share a message or call id are exact duplicates.
"""

import json
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import append_parquet_file
from waypulse.functions.time import micros
from waypulse.sources.schemas import TABLE_SCHEMAS

REQUIRED_COLUMNS = {
    "discovery_runs": ["requested_at"],
    "map_nodes": ["lat", "lon"],
    "map_ways": [],
    "roads": ["road_name", "start_lat", "start_lon", "end_lat", "end_lon"],
    "weather_data": ["recorded_at"],
    "traffic_data": ["recorded_at"],
    "topic_messages": ["topic", "topic_partition", "topic_offset", "sent_at"],
    "provider_responses": ["kind", "attempt", "url", "fetched_at"],
    "log_records": ["logged_at", "level_name"],
    "log_payloads": ["kind", "received_at"],
    "log_entries": ["ts", "ts_ns", "ingested_at", "labels", "line"],
    "task_log_files": ["modified_at"],
    "trips": ["departs_at"],
    "database_roads": ["road_name", "start_lat", "start_lon", "end_lat", "end_lon"],
    "news_searches": ["searched_at"],
    "news_articles": ["link", "fetched_at"],
}
# A third of each table's rows get the same values in these columns.
SKEWED_COLUMNS = {
    "discovery_runs": ["latitude", "longitude"],
    "map_ways": ["tags"],
    "traffic_data": ["road_id", "latitude", "longitude", "weather_id"],
    "topic_messages": ["sent_at"],
    "provider_responses": ["fetched_at"],
    "log_payloads": ["body"],
    "log_entries": ["labels"],
    "trips": ["origin_lat", "origin_lon"],
    "database_roads": ["road_name"],
    "news_searches": ["place", "question", "hits"],
    "news_articles": ["link"],
}
REDELIVERED_TABLES = ["topic_messages", "provider_responses"]
JSON_COLUMNS = ["payload", "body", "line"]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "\tA\r\n",
    'é "q", \\ 🚗',
    "null",
    "x" * 60,
    "a - ERROR - b\rc",
]
EDGE_CASE_JSON_VALUES = [None, True, 7, "text", "", [], {}]


def write_fuzzed_copy(source_dir: str, target_dir: str, seed: int = 0) -> None:
    """Write a fuzzed copy of every table, with its rows shuffled across several files."""
    rng = random.Random(seed)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        skewed_values = {
            column: rows[len(rows) // 2][column]
            for column in SKEWED_COLUMNS.get(name, [])
        }
        for row in rows:
            for column in table.column_names[1:]:
                row[column] = _fuzz_value(
                    row[column], column, column in REQUIRED_COLUMNS[name], rng
                )
            if rng.random() < 1 / 3:
                row.update(skewed_values)
            if name == "log_entries":
                row["ts_ns"] = micros(row["ts"]) * 1000
        if name in REDELIVERED_TABLES:
            rows = list({row[table.column_names[0]]: row for row in rows}.values())
            rows += rng.sample(rows, len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
        rng.shuffle(rows)
        for part in range(3):
            append_parquet_file(
                target_dir, name, pa.Table.from_pylist(rows[part::3], table.schema)
            )


def _fuzz_value(
    value: object, column: str, is_required: bool, rng: random.Random
) -> object:
    draw = rng.random()
    if draw < 0.02 and not is_required:
        return None
    if isinstance(value, datetime) and draw < 0.3:
        return value.replace(minute=0, second=0, microsecond=0)
    if column in JSON_COLUMNS and value and draw < 0.3:
        return _corrupt_json(value, rng)
    if column in ("labels", "tags") and value and draw < 0.2:
        return [
            (key, rng.choice([text, text, None, *EDGE_CASE_STRINGS[:4]]))
            for key, text in reversed(value)
        ]
    if isinstance(value, str) and draw < 0.05 and not is_required:
        return rng.choice(EDGE_CASE_STRINGS)
    return value


def _corrupt_json(text: str, rng: random.Random) -> str:
    def corrupt_node(node: object) -> object:
        if not node or not isinstance(node, dict | list) or rng.random() < 0.1:
            return rng.choice(EDGE_CASE_JSON_VALUES)
        key = (
            rng.choice(list(node))
            if isinstance(node, dict)
            else rng.randrange(len(node))
        )
        node[key] = corrupt_node(node[key])
        return node

    if rng.random() < 0.1:
        return text + rng.choice(["}", "]", " x", " \n", text])
    try:
        return json.dumps(corrupt_node(json.loads(text)))
    except ValueError:
        return text
