"""Builders for synthetic test rows."""

import itertools
from datetime import datetime

from tests.support import NOON, to_json_text
from waypulse.functions.time import micros

_ids = itertools.count(1)


def road(
    road_id: int, name: str | None = None, created_at: datetime | None = NOON
) -> dict:
    endpoints = {"start_lat": 0.0, "start_lon": 0.0, "end_lat": 0.006, "end_lon": 0.0}
    return {
        "road_id": road_id,
        "road_name": f"Road {road_id}" if name is None else name,
        **endpoints,
        "created_at": created_at,
    }


def road_item(name: object, start_lat: object = 1.0) -> dict:
    return {
        "name": name,
        "start_lat": start_lat,
        "start_lon": 2.0,
        "end_lat": 3.0,
        "end_lon": 4,
    }


def message(
    message_id: int,
    topic: str,
    payload: object,
    sent_at: datetime = NOON,
    partition: int = 0,
) -> dict:
    position = {"topic_partition": partition, "topic_offset": message_id}
    return {
        "message_id": message_id,
        "topic": topic,
        **position,
        "sent_at": sent_at,
        "payload": to_json_text(payload),
    }


def poll(poll_id: int, road_id: int, sent_at: datetime = NOON) -> dict:
    return message(poll_id, "traffic-topic", {"road_id": road_id}, sent_at)


def response(
    kind: str, body: object = None, status: int | None = 200, **columns: object
) -> dict:
    defaults = {
        "call_id": next(_ids),
        "attempt": 1,
        "url": "https://provider.example/",
        "fetched_at": NOON,
    }
    return {
        **defaults,
        "kind": kind,
        "status": status,
        "body": to_json_text(body),
        **columns,
    }


def make_route_response(
    points: list[tuple[float, float]], length_m: int | None = None
) -> dict:
    leg = {
        "summary": {"lengthInMeters": length_m},
        "points": [{"latitude": y, "longitude": x} for y, x in points],
    }
    return {"routes": [{"legs": [leg]}]}


def route(
    road_id: int,
    latitudes: tuple[float, ...] = (0.0,),
    length_m: int | None = None,
    **columns: object,
) -> dict:
    return response(
        "route",
        make_route_response([(lat, 0.0) for lat in latitudes], length_m),
        road_id=road_id,
        **columns,
    )


def make_flow_response(speed: object = 40, free: object = 50, **fields: object) -> dict:
    return {"flowSegmentData": {"currentSpeed": speed, "freeFlowSpeed": free, **fields}}


def flow(
    poll_id: int,
    point_idx: int = 0,
    speed: object = 40,
    free: object = 50,
    **columns: object,
) -> dict:
    return response(
        "flow",
        make_flow_response(speed, free),
        poll_id=poll_id,
        point_idx=point_idx,
        **columns,
    )


def make_weather_response(text: object = "Sunny", temperature: object = 20.5) -> dict:
    return {
        "current": {"condition": {"text": text}, "temp_c": temperature, "humidity": 40}
    }


def weather(poll_id: int, text: object = "Sunny", **columns: object) -> dict:
    return response("weather", make_weather_response(text), poll_id=poll_id, **columns)


def reading(
    traffic_id: int,
    recorded_at: datetime = NOON,
    condition: str | None = "Moderate",
    **columns: object,
) -> dict:
    defaults = {
        "road_id": 1,
        "latitude": 0.0,
        "longitude": 0.0,
        "current_speed": 30,
        "free_flow_speed": 50,
    }
    return {
        **defaults,
        "traffic_id": traffic_id,
        "recorded_at": recorded_at,
        "traffic_condition": condition,
        **columns,
    }


def way(way_id: int, nodes: list[int | None] | None, **tags: str) -> tuple:
    return way_id, nodes, {"highway": "residential", **tags}


def log_entry(
    ts: datetime = NOON,
    line: str = "done",
    ingested_at: datetime | None = None,
    **labels: str,
) -> dict:
    timestamps = {
        "ts": ts,
        "ts_ns": micros(ts) * 1000,
        "ingested_at": ingested_at or ts,
    }
    default_labels = {"job": "road_ingest", "component": "consumer", "stage": "load"}
    return {
        "entry_id": next(_ids),
        **timestamps,
        "labels": {**default_labels, **labels},
        "line": line,
    }
