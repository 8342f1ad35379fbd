"""The command line. Run ``python -m ledgermark --help`` for its commands."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermark.catalog import QUERIES
from ledgermark.plans.analysis import analyse_orders, analyse_students
from ledgermark.plans.loading import load_orders, load_students
from ledgermark.session import get_or_create_session
from ledgermark.sources.export import write_csv
from ledgermark.sources.lines import read_text
from ledgermark.sources.outputs import read_output
from ledgermark.sources.store import Store
from ledgermark.sources.tables import get_batch_limit_options, create_views
from ledgermark.streaming.loading import OrderFileLoader
from ledgermark.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermark", description="Analyse order ledgers and exam records."
    )
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; by default spark-submit decides",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, run: Callable[[argparse.Namespace], None], purpose: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(run=run, refuse=options.error)
        return options

    command("list", _list_queries, "List the queries.")

    query = command("query", _run_query, "Run a query over a folder of tables.")
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of the names that 'list' shows",
    )
    query.add_argument(
        "data_dir",
        help="the folder that holds order_ledger.parquet and the other tables",
    )
    query.add_argument(
        "--store",
        help="where a job or stream keeps its tables; name it again to resume",
    )

    sql = command("sql", _run_sql, "Answer a question of your own in Spark SQL.")
    sql.add_argument(
        "statement", help="a query over order_ledger, exam_records and the other tables"
    )
    sql.add_argument("data_dir", help="the folder that holds the tables")

    for job in (analyse_orders, analyse_students, load_orders, load_students):
        delivery = command(
            job.__name__.replace("_", "-"), _process_delivery, _summary(job)
        )
        delivery.add_argument(
            "delivery",
            help="a folder of CSV files with headers, or a Parquet table of lines",
        )
        delivery.add_argument("store", help="the output folder")
        delivery.set_defaults(job=job)

    watch = command(
        "watch-orders",
        _watch_orders,
        "Load order CSV files as they arrive in a folder.",
    )
    watch.add_argument("inbox", help="the folder that the files arrive in")
    watch.add_argument("store", help="the output folder; name it again to resume")

    for stream in (query, watch):
        stream.add_argument(
            "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
        )
        stream.add_argument(
            "--files-per-batch", type=int, metavar="N", help="limit a stream's batches"
        )

    read = command("read", _read_output, "Read a table or report of a store.")
    read.add_argument("store", help="a job's output folder")
    read.add_argument("name", help="one of the names that 'outputs' shows")

    for has_result in (query, sql, read):
        target = has_result.add_mutually_exclusive_group()
        target.add_argument(
            "--csv", metavar="FOLDER", help="save the result as CSV in this new folder"
        )
        target.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="save the result as Parquet in this new folder",
        )
        target.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="print this many rows (default 40)",
        )

    outputs = command(
        "outputs", _list_outputs, "List the folders of a store's tables and reports."
    )
    outputs.add_argument("store", help="a job's output folder")
    outputs.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that are no longer needed instead",
    )
    return parser


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    return get_or_create_session(arguments.master)


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {_summary(query)}")


def _run_query(arguments: argparse.Namespace) -> None:
    query, options = QUERIES[arguments.name], {}
    accepted = inspect.signature(query).parameters
    if arguments.store:
        if "output" not in accepted:
            arguments.refuse(
                f"{arguments.name} stores nothing; save its result with --csv or --parquet"
            )
        options["output"] = arguments.store
    if arguments.every or arguments.files_per_batch:
        if "pace" not in accepted:
            arguments.refuse(f"{arguments.name} is not a stream")
        options["pace"] = Pace(arguments.files_per_batch, arguments.every)
    _show_or_save(
        query(_get_spark_session(arguments), arguments.data_dir, **options), arguments
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session(arguments)
    create_views(spark, arguments.data_dir)
    _show_or_save(spark.sql(arguments.statement), arguments)


def _read_output(arguments: argparse.Namespace) -> None:
    store = Store(_get_spark_session(arguments), arguments.store, read_only=True)
    if arguments.name not in store.outputs:
        arguments.refuse(
            f"{store.path} holds {', '.join(sorted(store.outputs)) or 'nothing'}"
        )
    _show_or_save(read_output(store, arguments.name), arguments)


def _show_or_save(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.csv:
        write_csv(result, arguments.csv)
    elif arguments.parquet:
        result.write.parquet(arguments.parquet)
    else:
        result.show(arguments.show, truncate=False)


def _process_delivery(arguments: argparse.Namespace) -> None:
    _print_outputs(
        arguments.job(
            _get_spark_session(arguments), arguments.delivery, arguments.store
        )
    )


def _watch_orders(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session(arguments)
    files = read_text(
        spark.readStream.options(
            **get_batch_limit_options(spark, arguments.files_per_batch)
        ),
        arguments.inbox,
    )
    OrderFileLoader(Store(spark, arguments.store)).run(files, arguments.every).show(
        truncate=False
    )


def _list_outputs(arguments: argparse.Namespace) -> None:
    store = Store(_get_spark_session(arguments), arguments.store, read_only=True)
    if not store.version:
        arguments.refuse(f"no job has published anything in {store.path}")
    if arguments.unused:
        for folder in store.unused_folders():
            print(folder)
    else:
        _print_outputs(store)


def _print_outputs(store: Store) -> None:
    for name in sorted(store.outputs):
        print(name, store.folder(name), sep="\t")
