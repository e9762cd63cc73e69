"""Run the shop's queries, batch jobs and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs import checkout, interventions, risk_model
from doorstep.jobs.chain import (
    PolicyPipeline,
    run_interventions_on_saved_scores,
    run_interventions_with_saved_model,
)
from doorstep.jobs.order_feed import OrderFeed
from doorstep.models.boosted import Boosting
from doorstep.plans.catalog import get_all_queries
from doorstep.plans.streams import SCORING_START
from doorstep.session import build_session
from doorstep.sources.order_csv import OrderExport, read_orders_csv
from doorstep.sources.tables import (
    EVENTS,
    EXPORT_LINES,
    ORDERS,
    PROFILES,
    REQUESTS,
    RETURN_REASONS,
    SCORES,
    register_views,
)
from doorstep.sources.versioned import publish_table
from doorstep.streaming.ingest import TelemetryIngest
from doorstep.streaming.job import StreamJob
from doorstep.streaming.monitors import AbandonmentStop, LatencyWatch
from doorstep.streaming.outcomes import DecisionOutcomes
from doorstep.streaming.refusers import RefusalReviewQueueJob
from doorstep.streaming.scoring import CheckoutScoringJob
from doorstep.streaming.session_log import LiveSessionLog

Outputs = Mapping[str, DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], Outputs]

EVENT_STREAMS = {
    "ingest": TelemetryIngest,
    "session-log": LiveSessionLog,
    "outcomes": DecisionOutcomes,
    "abandonment": AbandonmentStop,
    "latency": LatencyWatch,
}


def _read_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_orders_csv(spark, args.orders_csv)
        if args.orders_csv
        else ORDERS.read(spark, args.data)
    )


def _boosting_config(args: argparse.Namespace) -> Boosting:
    return Boosting(trees=args.trees, max_training_rows=args.max_training_rows)


def query(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run a named query and, with --out, write its result."""
    result = get_all_queries()[args.name](spark, args.data)
    return {args.name: publish_table(result, args.out) if args.out else result}


def sql(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run a Spark SQL query with the shop's tables as views and, with --out, write its result."""
    register_views(spark, args.data)
    result = spark.sql(args.text)
    return {args.text: publish_table(result, args.out) if args.out else result}


def merge_orders(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Merge the export lines into the orders table, which on the first run starts as a copy of the orders."""
    feed = OrderFeed(spark, args.out)
    feed.start_from(_read_orders(spark, args))
    feed.merge(EXPORT_LINES.read(spark, args.data))
    return {"orders": feed.orders.read(), "quarantine": feed.quarantine.read()}


def export_orders(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Write the orders as date-ordered CSV files."""
    export = OrderExport(spark, args.out)
    export.replace(_read_orders(spark, args))
    return {export.folder: export.read()}


def train(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Train, calibrate and compare both risk models, and score the test orders."""
    return risk_model.train_and_score(
        _read_orders(spark, args), args.out, _boosting_config(args)
    )


def ship(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Train and save the model that the score command uses."""
    risk_model.train_and_save_model(
        _read_orders(spark, args), args.out, _boosting_config(args)
    )
    return {}


def score(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Score all orders with the model that was shipped to --out."""
    return {
        "scores": risk_model.score_with_saved_model(_read_orders(spark, args), args.out)
    }


def explain(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Write every order's three leading risk factors, and the coefficients behind them."""
    return risk_model.publish_factors(_read_orders(spark, args), args.out)


def intervene(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Choose every order's intervention and compare policies, by a --model's scores, the live ones or the heuristic."""
    if args.model:
        return run_interventions_on_saved_scores(
            _read_orders(spark, args), args.model, args.out
        )
    scores = SCORES.read(spark, args.data) if SCORES.exists(spark, args.data) else None
    return interventions.run(_read_orders(spark, args), scores, args.out)


def production(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run ship, unless --out has a model already, then score and intervene for all orders."""
    return run_interventions_with_saved_model(
        _read_orders(spark, args), args.out, _boosting_config(args)
    )


def chain(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Run export, training and interventions, going on from the last complete hand-off, or just one --stage."""
    stages = PolicyPipeline(spark, args.out, _boosting_config(args))
    if args.stage is None:
        return {interventions.POLICY_COMPARISON: stages.run(_read_orders(spark, args))}
    if args.stage == "export":
        stages.export(_read_orders(spark, args))
    elif args.stage == "score":
        stages.score()
    else:
        stages.intervene()
    return {}


def decide(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Decide every checkout by the product rules, and list the restricted ones for review."""
    requests, events, profiles = (
        table.read(spark, args.data) for table in (REQUESTS, EVENTS, PROFILES)
    )
    return checkout.publish_decisions(requests, events, profiles, args.out)


def _build_stream_job(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[StreamJob, DataFrame]:
    if args.name == "scoring":
        scoring = CheckoutScoringJob(spark, args.out, PROFILES.read(spark, args.data))
        scoring.train_once(ORDERS.read(spark, args.data), args.train_before)
        return scoring, REQUESTS.stream(spark, args.data, args.files_per_batch)
    events = EVENTS.stream(spark, args.data, args.files_per_batch)
    if args.name == "refusers":
        return (
            RefusalReviewQueueJob(
                spark, args.out, RETURN_REASONS.read(spark, args.data)
            ),
            events,
        )
    return EVENT_STREAMS[args.name](spark, args.out), events


def stream(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    """Start or resume a streaming job; it stops once it has caught up unless --every is given."""
    job, source = _build_stream_job(spark, args)
    job.start(source, args.every).awaitTermination()
    return {args.name: job.read()}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--data", default=".", help="folder with the shop's Parquet tables"
        )
        options.add_argument(
            "--out", required=command not in (query, sql), help="folder to write to"
        )
        options.add_argument(
            "--show", type=int, default=20, help="rows to print of each result"
        )
        return options

    add(query).add_argument("name", choices=get_all_queries(), metavar="NAME")
    add(sql).add_argument("text")
    for command in (
        merge_orders,
        export_orders,
        train,
        ship,
        score,
        explain,
        intervene,
        production,
        chain,
    ):
        options = add(command)
        options.add_argument(
            "--orders-csv",
            help="read the orders from these CSV files instead of from --data",
        )
        if command in (train, ship, production, chain):
            options.add_argument("--trees", type=int, default=Boosting.trees)
            options.add_argument(
                "--max-training-rows",
                type=int,
                help="fit on a sample; all orders are still scored",
            )
        if command is intervene:
            options.add_argument(
                "--model",
                help="use the scores that the score command wrote to this folder",
            )
        if command is chain:
            options.add_argument("--stage", choices=("export", "score", "intervene"))
    add(decide)
    options = add(stream)
    options.add_argument("name", choices=(*EVENT_STREAMS, "refusers", "scoring"))
    options.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "1 minute"',
    )
    options.add_argument("--files-per-batch", type=int, default=1_000)
    options.add_argument(
        "--train-before",
        type=datetime.fromisoformat,
        default=SCORING_START,
        help="for scoring",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, named_query in get_all_queries().items():
            print(f"{name:<38}{inspect.getdoc(named_query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    for title, result in args.command(
        SparkSession.getActiveSession() or build_session(), args
    ).items():
        print(title)
        result.show(args.show, truncate=40)
