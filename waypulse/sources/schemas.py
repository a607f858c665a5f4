"""Explicit schemas for the input and stored tables. Schemas are never inferred."""

TABLE_SCHEMAS = {
    "discovery_runs": "run_id bigint, requested_at timestamp, latitude string, longitude string, radius_m double",
    "map_nodes": "node_id bigint, lat double, lon double",
    "map_ways": "way_id bigint, nodes array<bigint>, tags map<string, string>",
    "roads": """
        road_id bigint, road_name string, start_lat double, start_lon double, end_lat double, end_lon double,
        created_at timestamp""",
    "weather_data": """
        weather_id string, latitude double, longitude double, weather_conditions string, temperature double,
        humidity double, recorded_at timestamp""",
    "traffic_data": """
        traffic_id bigint, road_id bigint, road_name string, latitude double, longitude double,
        current_speed int, free_flow_speed int, current_travel_time int, free_flow_travel_time int,
        road_closure boolean, recorded_at timestamp, mapurl string, traffic_condition string, weather_id string""",
    "topic_messages": """
        message_id bigint, topic string, topic_partition int, topic_offset bigint, sent_at timestamp,
        payload string""",
    "provider_responses": """
        call_id bigint, kind string, run_id bigint, road_id bigint, poll_id bigint, point_idx int, attempt int,
        subject string, url string, status int, body string, fetched_at timestamp""",
    "log_records": """
        record_id bigint, logged_at timestamp, level_name string, job string, component string,
        service_name string, stage string, message string""",
    "log_payloads": "payload_id bigint, kind string, job string, received_at timestamp, body string",
    "log_entries": """
        entry_id bigint, ts timestamp, ts_ns bigint, ingested_at timestamp, labels map<string, string>,
        line string""",
    "task_log_files": "file_path string, modified_at timestamp, content string",
    "trips": """
        trip_id bigint, origin_lat double, origin_lon double, dest_lat double, dest_lon double,
        departs_at timestamp""",
    "database_roads": """
        db_road_id bigint, road_name string, start_lat double, start_lon double, end_lat double, end_lon double,
        created_at timestamp""",
    "news_searches": """
        search_id bigint, searched_at timestamp, place string, question string,
        hits array<struct<title: string, link: string>>""",
    "news_articles": "article_id bigint, link string, fetched_at timestamp, text string",
}

# In dependency order: traffic rows have foreign keys to roads and weather.
STORED_TABLES = ["roads", "weather_data", "traffic_data"]

QUARANTINE_SCHEMA = "source string, record_key string, reason string, payload string"

ROAD_COORDINATES = ["start_lat", "start_lon", "end_lat", "end_lon"]
WEATHER_KEY = ["latitude", "longitude", "recorded_at"]
WEATHER_VALUE_COLUMNS = ["weather_conditions", "temperature", "humidity"]
TRAFFIC_KEY = ["road_id", "recorded_at"]
SPOT_KEY = ["road_id", "latitude", "longitude"]
