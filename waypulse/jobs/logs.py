"""Ship application logs, write them to text files, and refresh the dashboards."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypulse.functions.time import timestamp_literal
from waypulse.operators.history import find_new_rows
from waypulse.operators.live_view import (
    application_panels,
    stage_counts_per_refresh,
    get_visible_time_span,
)
from waypulse.operators.log_payloads import (
    get_rejected_messages,
    split_messages,
    parse_viewer_entries,
)
from waypulse.operators.log_records import encode_push_payloads, format_records
from waypulse.operators.log_search import LogFilter
from waypulse.operators.panels import (
    build_dashboard_panels,
    extract_log_facts,
    pre_aggregate_facts,
)
from waypulse.operators.series import STEP, WINDOW, Steps
from waypulse.sources import folders
from waypulse.sources.datasets import read_table, table_path
from waypulse.sources.log_files import write_text_logs
from waypulse.sources.log_store import LogTable
from waypulse.sources.schemas import TABLE_SCHEMAS
from waypulse.sources.store import Quarantine
from waypulse.sources.tables import Snapshots, Table
from waypulse.workspace import materialize, run_concurrently

LIVE_RANGE = timedelta(minutes=5)


def ship_logs(spark: SparkSession, data_dir: str, output_dir: str) -> Table:
    """Append push payloads for unshipped records to the ``log_payloads`` table in ``output_dir``."""
    payloads = Table(
        spark,
        table_path(output_dir, "log_payloads"),
        f"{TABLE_SCHEMAS['log_payloads']}, record_ids array<bigint>",
    )
    shipped_ids = payloads.read().select(F.explode("record_ids").alias("record_id"))
    unshipped = find_new_rows(
        shipped_ids, read_table(spark, data_dir, "log_records"), ["record_id"]
    )
    payloads.append(encode_push_payloads(unshipped))
    return payloads


def file_logs(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write new records as text logs under ``output_dir``, and return the log directory.

    Text lines have no ids, so a tracking table first assigns the new records to a load. Text files
    are then written for every load that does not have them yet.
    """
    records = read_table(spark, data_dir, "log_records")
    tracking_table = Table(
        spark, table_path(output_dir, "filed_records"), "record_id bigint"
    )
    tracking_table.append_missing(records, ["record_id"])
    log_dir = f"{output_dir}/logs"
    for load in sorted(
        set(tracking_table.loads()) - set(folders.children(spark, log_dir, "load="))
    ):
        load_records = records.join(
            tracking_table.read_loads([load]), "record_id", "left_semi"
        )
        write_text_logs(format_records(load_records), f"{log_dir}/{load}")
    return log_dir


def split_job_messages(
    spark: SparkSession, data_dir: str, output_dir: str, job: str
) -> DataFrame:
    """Parse a job's messages from log server responses into time, level and text; quarantine incomplete ones."""
    responses = read_table(spark, data_dir, "log_payloads").filter(F.col("job") == job)
    parsed = materialize(split_messages(parse_viewer_entries(responses)))
    Quarantine(spark, output_dir).add(get_rejected_messages(parsed))
    return parsed.filter(F.isnotnull("error_message")).drop("raw_log")


def refresh_dashboards(
    spark: SparkSession, data_dir: str, output_dir: str, time_range: Steps
) -> dict[str, DataFrame]:
    """Write all panels to a new snapshot in ``output_dir``, and return the stored tables by name.

    The log store is read once, so all panels reflect the same state. They replace the
    previous panels atomically.
    """
    facts = materialize(
        pre_aggregate_facts(
            extract_log_facts(read_table(spark, data_dir, "log_entries"))
        )
    )
    panels = build_dashboard_panels(time_range)
    schemas = {}

    def write_panel(directory: str, name: str) -> None:
        rows = panels[name](facts)
        schemas[name] = rows.schema
        rows.write.parquet(table_path(directory, name))

    snapshot_dir = Snapshots(spark, output_dir).replace(
        lambda directory: run_concurrently(
            spark, *(partial(write_panel, directory, name) for name in panels)
        )
    )
    return {
        name: spark.read.schema(schemas[name]).parquet(table_path(snapshot_dir, name))
        for name in panels
    }


def refresh_live(
    logs: LogTable,
    as_of: datetime,
    period: timedelta = LIVE_RANGE,
    job: str | None = None,
    component: str | None = None,
    step: timedelta = STEP,
) -> dict[str, DataFrame]:
    """Compute the live dashboard's ``stages`` and panels from the entries ingested by ``as_of``.

    The store is read once, filtered to the job and the time span covering ``period`` and its first window. The cost
    of a refresh is therefore independent of the history length and of other jobs' log volume.
    """
    labels = {
        name: value
        for name, value in (("job", job), ("component", component))
        if value is not None
    }
    time_range = Steps(as_of - period, as_of, step, WINDOW, as_of)
    scan_span = get_visible_time_span(
        Steps(as_of, as_of, window=period + max(period, WINDOW), origin=as_of)
    )
    entries = materialize(
        logs.search(LogFilter(labels), scan_span).filter(
            F.col("ingested_at") <= timestamp_literal(as_of)
        )
    )
    panels = {
        name: panel(extract_log_facts(entries))
        for name, panel in application_panels(time_range).items()
    }
    return {
        "stages": stage_counts_per_refresh(
            entries, Steps(as_of, as_of, window=period, origin=as_of)
        ),
        **panels,
    }


def publish_panels(panels: dict[str, DataFrame], output_dir: str) -> str:
    """Atomically publish the panel tables as a new snapshot in ``output_dir``, and return its path."""
    spark = next(iter(panels.values())).sparkSession

    def write_panels(directory: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(rows.write.parquet, table_path(directory, name))
                for name, rows in panels.items()
            ),
        )

    return Snapshots(spark, output_dir).replace(write_panels)
