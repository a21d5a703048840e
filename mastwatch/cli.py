"""Command-line interface for plans, streaming jobs, table refreshes, dashboard pushes and model training."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import count, count_if

from mastwatch import catalog
from mastwatch.ml.jobs import export_complaint_model, scoring_job, train_complaint_model
from mastwatch.plans.registry import PLANS
from mastwatch.serving import pushes
from mastwatch.serving.delivery import DEFAULT_SENDERS
from mastwatch.serving.endpoints import Endpoint, HttpEndpoint, FakeEndpoint
from mastwatch.serving.feeds import TABLE_FEEDS
from mastwatch.session import build_session, cleanup_scratch
from mastwatch.sources.datasets import MAX_BATCH_BYTES
from mastwatch.sources.topics import EventHub, FolderTopic, KafkaTopic, Topic
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import ingest, medallion, monitoring, tracking
from mastwatch.streaming.runtime import StreamingJob

_TOPIC_KINDS = {"kafka": KafkaTopic, "event-hub": EventHub, "folder": FolderTopic}
_TOPIC_JOBS = {
    "bronze": ingest.telemetry_ingest_job,
    "strict-bronze": ingest.strict_ingest_job,
    "geo": ingest.geo_ingest_job,
    "star": medallion.star_schema_job,
    "legacy-gold": medallion.gold_kpi_job,
    "star-and-gold": medallion.star_and_gold_job,
}
_SILVER_JOBS = {
    "anomalies": monitoring.anomaly_job,
    "region-health": monitoring.region_health_job,
    "incidents": monitoring.incident_job,
    "alerts": monitoring.alert_job,
    "distinct-readings": tracking.resend_filter_job,
    "device-state": tracking.device_state_job,
    "closed-days": tracking.closed_days_job,
    "frequent-customers": tracking.frequent_customers_job,
}
# These jobs read the whole backlog in one micro-batch, which never splits a silver batch and preserves arrival order.
_ARRIVAL_ORDERED_JOBS = ("alerts", "closed-days")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--tables", required=True, help="folder of the warehouse tables"
    )
    warehouse_opts.add_argument(
        "--progress", required=True, help="folder in which streams save their progress"
    )
    warehouse_opts.add_argument(
        "--database",
        help="catalog database of the tables; by default named after their folder",
    )
    warehouse_opts.add_argument(
        "--format",
        default="parquet",
        help="format of new tables, such as parquet or orc",
    )
    topic_opts = argparse.ArgumentParser(add_help=False)
    topic_opts.add_argument(
        "--topic", required=True, type=Path, help="JSON file that describes the topic"
    )
    streaming_opts = argparse.ArgumentParser(add_help=False)
    streaming_opts.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    model_opts = argparse.ArgumentParser(add_help=False)
    model_opts.add_argument("--model", required=True, help="folder of the saved model")
    sample_opts = argparse.ArgumentParser(add_help=False)
    sample_opts.add_argument(
        "--max-rows",
        type=int,
        help="train on a sample of about this many readings, not on all",
    )

    parser = argparse.ArgumentParser(prog="mastwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("plans", _list_plans)
    plan_parser = add_command("plan", _run_plan)
    plan_parser.add_argument("name", choices=PLANS, metavar="name")
    plan_parser.add_argument(
        "--data", required=True, help="folder of the landed datasets"
    )
    plan_parser.add_argument(
        "--output",
        help="new folder for the whole result; without it, a few rows are shown",
    )
    add_command(
        "ingest", _ingest, warehouse_opts, topic_opts, streaming_opts
    ).add_argument("job", choices=_TOPIC_JOBS)
    add_command("watch", _watch, warehouse_opts, streaming_opts).add_argument(
        "job", choices=_SILVER_JOBS
    )
    add_command("refresh", _refresh, warehouse_opts).add_argument(
        "names", nargs="+", choices=catalog.DERIVED
    )
    push_parser = add_command("push", _push, warehouse_opts)
    push_parser.add_argument("feed", choices=[*TABLE_FEEDS, "composite"])
    push_parser.add_argument(
        "--senders",
        type=int,
        default=DEFAULT_SENDERS,
        help="how many tasks may talk to the endpoint at once",
    )
    destination = push_parser.add_mutually_exclusive_group(required=True)
    destination.add_argument(
        "--endpoint", type=Path, help="JSON file with the url and any headers"
    )
    destination.add_argument(
        "--rehearse", action="store_true", help="check the requests but send nothing"
    )
    add_command("train", _train, warehouse_opts, model_opts, sample_opts)
    add_command("export", _export, model_opts, sample_opts).add_argument(
        "table", help="catalog table of readings"
    )
    add_command("score", _score, warehouse_opts, topic_opts, model_opts, streaming_opts)
    add_command("tables", _list_tables, warehouse_opts)
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _get_session(), args.tables, args.progress, args.database, args.format
    )


def _build_topic(args: argparse.Namespace) -> Topic:
    """Build a topic from a JSON config file, which keeps secrets out of process listings and shell history."""
    config = json.loads(args.topic.read_text())
    return _TOPIC_KINDS[config.pop("kind")](**config)


def _build_endpoint(args: argparse.Namespace) -> Endpoint:
    return (
        FakeEndpoint()
        if args.rehearse
        else HttpEndpoint(**json.loads(args.endpoint.read_text()))
    )


def _run_job(job: StreamingJob, args: argparse.Namespace) -> None:
    if args.every:
        job.start(args.every).wait()
    else:
        job.drain()


def _list_plans(args: argparse.Namespace) -> None:
    """List the built-in plans."""
    for name, plan in PLANS.items():
        print(f"{name}: {plan.__doc__.splitlines()[0]}")


def _run_plan(args: argparse.Namespace) -> None:
    """Run a plan on a directory of landed datasets."""
    result_df = PLANS[args.name](_get_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    cleanup_scratch(_get_session())


def _ingest(args: argparse.Namespace) -> None:
    """Stream a topic into warehouse tables."""
    _run_job(_TOPIC_JOBS[args.job](_build_topic(args), _build_warehouse(args)), args)


def _watch(args: argparse.Namespace) -> None:
    """Stream the silver table into a monitoring table."""
    warehouse = _build_warehouse(args)
    max_bytes = None if args.job in _ARRIVAL_ORDERED_JOBS else MAX_BATCH_BYTES
    silver_df = catalog.as_readings(warehouse.stream(catalog.SILVER.name, max_bytes))
    _run_job(_SILVER_JOBS[args.job](silver_df, warehouse), args)


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild star or gold tables from the full silver table."""
    medallion.full_refresh(_build_warehouse(args), args.names)


def _push(args: argparse.Namespace) -> None:
    """Push pending rows of a table or the joined star schema to a dashboard. Fails if any request is undelivered."""
    warehouse = _build_warehouse(args)
    endpoint = _build_endpoint(args)
    if args.feed == "composite":
        receipts_df = pushes.push_composite(warehouse, endpoint, senders=args.senders)
    else:
        receipts_df = pushes.push_table(
            warehouse, args.feed, endpoint, senders=args.senders
        )
    delivered_count, sent_count = receipts_df.agg(
        count_if("delivered"), count("*")
    ).first()
    print(f"{delivered_count} of {sent_count} requests delivered")
    if delivered_count < sent_count:
        raise SystemExit(1)


def _train(args: argparse.Namespace) -> None:
    """Train, tune and save the complaint-type model from the silver table."""
    warehouse = _build_warehouse(args)
    silver_df = catalog.as_readings(warehouse.read(catalog.SILVER.name))
    run = train_complaint_model(
        silver_df, warehouse, args.model, max_rows=args.max_rows
    )
    print(f"reports are stored under run_id {run.run_id}")
    cleanup_scratch(warehouse.spark)


def _export(args: argparse.Namespace) -> None:
    """Train the default random forest on a catalog table and save it as an MLlib pipeline."""
    export_complaint_model(_get_session(), args.table, args.model, args.max_rows)
    cleanup_scratch(_get_session())


def _score(args: argparse.Namespace) -> None:
    """Score a topic's messages with a saved model."""
    _run_job(scoring_job(_build_topic(args), _build_warehouse(args), args.model), args)


def _list_tables(args: argparse.Namespace) -> None:
    """List the warehouse's tables with their tiers."""
    for table in _build_warehouse(args).describe().collect():
        print(
            f"{table.name} [{table.tier or 'no tier'}], {table.table_format}: {table.comment}"
        )
