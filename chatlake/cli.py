"""Build and maintain the conversation lake. Every command is safe to run again."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chatlake.catalog.inventory import update_catalog
from chatlake.catalog.tree import catalog_folder, write_catalog
from chatlake.errors import DataQualityError
from chatlake.functions.messages import CUSTOMER_APPS
from chatlake.jobs import JOBS, TOPICS
from chatlake.operators.views import run_sql_query, register_views
from chatlake.plans.history import History
from chatlake.plans.landing import restore_delivery
from chatlake.plans.monthly import BLOCKING_CHECKS, run_month
from chatlake.plans.run import Run
from chatlake.quality.checks import CHECKS
from chatlake.session import build_session
from chatlake.sources.folders import list_folder
from chatlake.sources.json_files import records_of
from chatlake.sources.tables import BATCH_BYTES
from chatlake.storage.datasets import write_parquet
from chatlake.storage.workspace import materialize
from chatlake.streaming.input_folder import FolderIngest
from chatlake.streaming.live import LIVE_JOBS, build_live_job

log = logging.getLogger(__name__)

# The exit status when a data check fails, which tells a scheduler that trying again will not help.
EXIT_DATA_CHECK_FAILED = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatlake").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options)
    except DataQualityError as failure:
        log.error("%s", failure)
        return EXIT_DATA_CHECK_FAILED
    return 0


def _run_month(spark: SparkSession, options: Namespace) -> None:
    """Turn one delivery of JSON files into a dated lake folder, check it, and write the catalog."""
    run_month(
        spark,
        options.input,
        options.lake,
        options.run_date,
        catalog_dir=options.catalog,
        resume=options.resume,
        blocking_checks=options.blocking_checks,
        customer_apps=options.customer_apps,
    )


def _restore_inputs(spark: SparkSession, options: Namespace) -> None:
    """Copy a run's landed files to a folder under their delivered names, to mend them and run the month again."""
    restore_delivery(Run(spark, options.lake, options.run_date), options.to)


def _add_to_history(spark: SparkSession, options: Namespace) -> None:
    """Merge a run of the lake into the long-lived message, order and conversation tables."""
    run = Run(spark, options.lake, options.run_date)
    History(spark, options.history, options.customer_apps).add(run, options.restate)


def _catalog(spark: SparkSession, options: Namespace) -> None:
    """List a lake, and write its folder tree and its table of datasets per run."""
    folder = catalog_folder(spark, options.lake, options.catalog)
    listing = materialize(list_folder(spark, options.lake), "listing")
    write_catalog(listing, folder)
    update_catalog(listing, folder, options.changed_since)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Answer SQL over enhanced_messages, order_records, order_cities and conversation_mart."""
    if options.data:
        result = run_sql_query(spark, options.data, options.statement)
    elif options.history:
        History(spark, options.history).register_views()
        result = spark.sql(options.statement)
    else:
        lake_dir, _, run_date = options.run.rstrip("/").rpartition("/")
        run = Run(spark, lake_dir or ".", date.fromisoformat(run_date))
        register_views(
            run.read("enhanced"), records_of(run.read("orders")), run.read("mart")
        )
        result = spark.sql(options.statement)
    _write_or_show_result(result, options.output)


def _job(spark: SparkSession, options: Namespace) -> None:
    """Run a report, audit, model or backfill over the Parquet tables of a data folder."""
    job = JOBS[options.name]
    types = {
        name: parameter.annotation
        for name, parameter in inspect.signature(job).parameters.items()
    }
    arguments = {"output_dir": options.output} if "output_dir" in types else {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if types.get(name) not in _PARSERS:
            raise ValueError(
                f"{options.name} can set only {[name for name in types if types[name] in _PARSERS]}"
            )
        arguments[name] = _PARSERS[types[name]](text)
    _write_or_show_result(job(spark, options.data, **arguments), options.output)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table current from the files that arrive in a data folder."""
    job, streams = build_live_job(
        spark, options.name, options.data, options.state, options.batch_bytes
    )
    job.start(*streams, every=options.every).awaitTermination()
    _write_or_show_result(job.read(), options.output)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Take in JSON message files as they are moved into <input>/<run date>/messages/."""
    job = FolderIngest(spark, options.state, options.input)
    job.watch(options.every, options.batch_bytes)
    _write_or_show_result(job.summary(), options.output)


def _write_or_show_result(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        write_parquet(result, f"{output_dir}/result")
        log.info("Stored the result in %s/result", output_dir)
    else:
        result.show(truncate=60)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


_PARSERS = {date: date.fromisoformat, datetime: _moment, float: float, int: int}

_OPTIONS = {
    "--input": {"required": True, "help": "the folder of delivered files"},
    "--lake": {
        "required": True,
        "help": "the lake, which holds one folder per run date",
    },
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "names the run, as in 2024-07-01",
    },
    "--catalog": {"help": "where the catalog goes (default: <lake>_catalog)"},
    "--resume": {
        "action": "store_true",
        "help": "keep the datasets that an earlier attempt completed",
    },
    "--blocking-checks": {
        "nargs": "*",
        "choices": CHECKS,
        "default": BLOCKING_CHECKS,
        "help": "what fails a run",
    },
    "--customer-apps": {
        "nargs": "+",
        "default": CUSTOMER_APPS,
        "help": "the apps counted as the customer's",
    },
    "--to": {"required": True, "help": "the folder that receives the files"},
    "--history": {"required": True, "help": "the folder of the long-lived tables"},
    "--restate": {
        "action": "store_true",
        "help": "rebuild the tables if the run was mended after it was added",
    },
    "--changed-since": {
        "type": _moment,
        "help": "update only the runs with files modified since this UTC time",
    },
    "--data": {
        "required": True,
        "help": "the folder of input tables, each named <table>.parquet",
    },
    "--state": {
        "required": True,
        "help": "where the stream keeps its checkpoint and tables",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute' (default: catch up and stop)"
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most input that one micro-batch takes",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job",
    },
    "--output": {
        "help": "store the result in <output>/result, instead of showing its first rows"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, command: Callable[[SparkSession, Namespace], None], *flags: str
    ) -> argparse.ArgumentParser:
        texts = {"help": command.__doc__, "description": command.__doc__}
        subparser = commands.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **texts
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    run = ["--lake", "--run-date"]
    add(
        "run-month",
        _run_month,
        "--input",
        *run,
        "--catalog",
        "--resume",
        "--blocking-checks",
        "--customer-apps",
    )
    add("restore-inputs", _restore_inputs, *run, "--to")
    add(
        "add-to-history",
        _add_to_history,
        *run,
        "--history",
        "--restate",
        "--customer-apps",
    )
    add("catalog", _catalog, "--lake", "--catalog", "--changed-since")

    sql = add("sql", _sql, "--output")
    sql.add_argument("statement")
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("--run", help="one run's folder, <lake>/<run date>")
    source.add_argument("--history", help=_OPTIONS["--history"]["help"])
    source.add_argument("--data", help=_OPTIONS["--data"]["help"])

    job = add("job", _job, "--data", "--set", "--output")
    job.add_argument("name", choices=JOBS, metavar="name", help="one of the jobs below")
    job.epilog = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *[
                    f"  {each.__name__:31} {each.__doc__.splitlines()[0]}"
                    for each in jobs
                ],
            ]
        )
        for topic, jobs in TOPICS.items()
    )

    pace = ["--every", "--batch-bytes"]
    add("stream", _stream, "--data", "--state", *pace, "--output").add_argument(
        "name", choices=LIVE_JOBS
    )
    add("watch", _watch, "--input", "--state", *pace, "--output")
    return parser
