"""Stage, validate and publish cancer-genomics studies on Spark."""

import argparse
import time
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.catalog import QUERIES, describe_queries
from cohortmill.dataset import open_dataset
from cohortmill.operators.materialize import checkpoint
from cohortmill.plans.importing import get_status_history, publish_area, validate_area
from cohortmill.publishing.events import IDENTITY_BY_ALLELE, IDENTITY_BY_SITE
from cohortmill.publishing.job import PublishRun
from cohortmill.publishing.model import CORE_MODEL, TABLES, DataModel
from cohortmill.publishing.production import ProductionDatabase
from cohortmill.publishing.replacement import replace_studies
from cohortmill.session import build_session
from cohortmill.sources.change_sets import only
from cohortmill.sources.uploads import NoDescriptorError
from cohortmill.staging.area import StagingArea
from cohortmill.staging.export import area_dataset
from cohortmill.staging.job import Strictness, stage_folders
from cohortmill.staging.routes import COMPANION_ROUTES, STANDARD_ROUTES
from cohortmill.streaming.files import read_status_log_stream
from cohortmill.streaming.followers import (
    publish_new_change_sets,
    screen_new_change_sets,
)
from cohortmill.validation.integrity import audit
from cohortmill.validation.job import ALL_RULES, BLANK_IDS, read_latest_findings

MAX_DISPLAY_ROWS = 50


def _show_report(title: str, report_df: DataFrame) -> bool:
    """Print the first rows of a report and return whether it is non-empty."""
    if report_df.isEmpty():
        return False
    print(title)
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return True


def _build_model(args: argparse.Namespace) -> DataModel:
    tables = TABLES if args.all_tables else CORE_MODEL.tables
    return DataModel.of(
        *tables,
        events=IDENTITY_BY_ALLELE if args.events_by_allele else IDENTITY_BY_SITE,
    )


def _report_publish(run: PublishRun) -> int:
    print(f"Published {run.change_set_count} change set(s).")
    return int(_show_report("Refused:", run.refusals()))


def _stage(spark: SparkSession, args: argparse.Namespace) -> int:
    """stage study folders as one change set"""
    area = StagingArea(spark, args.area)
    change_set_id = args.change_set or str(uuid.uuid4())
    routes = (
        (*STANDARD_ROUTES, *COMPANION_ROUTES) if args.companions else STANDARD_ROUTES
    )
    strictness = Strictness.WHOLE_CELLS if args.strict else Strictness.WHOLE_FILES
    try:
        run = stage_folders(area, {change_set_id: args.paths}, routes, strictness)
    except NoDescriptorError as error:
        print(error)
        return 1
    _show_report("Problems:", run.problems().drop("change_set_id", "meta_path"))
    failed = not run.change_sets.where("NOT accepted").isEmpty()
    print(f"Change set {change_set_id} {'failed' if failed else 'is staged'}.")
    return int(failed)


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """report the staged rows that are blank, impossible or would not be published"""
    area = StagingArea(spark, args.area)
    selected_ids = args.change_sets or None
    count = validate_area(area, open_dataset(spark, args.lookups), selected_ids)
    print(f"Validated {count} change set(s).")
    findings_df, blank_ids_df = (
        only(read_latest_findings(area, check), selected_ids)
        for check in (ALL_RULES, BLANK_IDS)
    )
    _show_report("Findings:", findings_df.orderBy(F.desc("violations")))
    _show_report("Blank ids:", blank_ids_df.orderBy(F.desc("blank_rows")))
    return 0


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """publish finished change sets into a production database"""
    area = StagingArea(spark, args.area)
    production = ProductionDatabase(spark, args.production)
    lookups = open_dataset(spark, args.lookups)
    run = publish_area(
        area, lookups, production, args.change_sets or None, _build_model(args)
    )
    return _report_publish(run)


def _follow(spark: SparkSession, args: argparse.Namespace) -> int:
    """screen and publish change sets as they finish staging"""
    area = StagingArea(spark, args.area)
    production = ProductionDatabase(spark, args.production)
    open_staged = partial(area_dataset, area, open_dataset(spark, args.lookups))
    status_stream = read_status_log_stream(area)
    while True:
        screen_new_change_sets(status_stream, open_staged, area)
        _report_publish(
            publish_new_change_sets(
                status_stream, open_staged, production, _build_model(args)
            )
        )
        if args.every is None:
            return 0
        time.sleep(args.every)


def _replace(spark: SparkSession, args: argparse.Namespace) -> int:
    """replace published studies by their newest full upload"""
    dataset = area_dataset(
        StagingArea(spark, args.area), open_dataset(spark, args.lookups)
    )
    replaced_df = replace_studies(dataset, ProductionDatabase(spark, args.production))
    if not _show_report("Replaced:", replaced_df):
        print("No published study has been uploaded again.")
    return 0


def _clone(spark: SparkSession, args: argparse.Namespace) -> int:
    """start a new database from an existing one, without copying its data"""
    print(
        f"Cloned to {ProductionDatabase(spark, args.production).clone(args.target).root}."
    )
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """merge the small files of many publishes"""
    ProductionDatabase(spark, args.production).compact()
    return 0


def _status(spark: SparkSession, args: argparse.Namespace) -> int:
    """show the latest entries of the status logs"""
    history_df = get_status_history(
        StagingArea(spark, args.area), ProductionDatabase(spark, args.production)
    )
    _show_report(
        "Latest statuses:", history_df.orderBy(F.desc("logged_at"), "change_set_id")
    )
    return 0


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """check that the keys of a database are unique, gap-free and resolvable"""
    report_df = checkpoint(audit(ProductionDatabase(spark, args.production).snapshot()))
    print(f"Made {report_df.count()} check(s).")
    return int(_show_report("Violations:", report_df.where("violations > 0")))


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """run a ready-made query on a dataset folder"""
    result_df = QUERIES[args.query](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


_OPTIONS = {
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of the names below"},
    "paths": {
        "nargs": "*",
        "default": ["."],
        "help": "study folders, or globs of meta_* files",
    },
    "change_sets": {
        "nargs": "*",
        "help": "change set ids; by default all that are pending",
    },
    "target": {"help": "folder of the new database"},
    "--area": {"required": True, "help": "folder of the staging area"},
    "--production": {"required": True, "help": "folder of the production database"},
    "--lookups": {
        "required": True,
        "help": "folder of gene.parquet and reference_genome.parquet",
    },
    "--data": {"required": True, "help": "folder of the dataset's Parquet tables"},
    "--out": {
        "help": "new folder for the whole result; by default its first rows are shown"
    },
    "--change-set": {"help": "id of the change set; by default a new one"},
    "--companions": {
        "action": "store_true",
        "help": "also stage annotations, resources and tags",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if a number cell holds something else",
    },
    "--all-tables": {
        "action": "store_true",
        "help": "also keep the optional production tables",
    },
    "--events-by-allele": {
        "action": "store_true",
        "help": "tell events apart by tumour allele",
    },
    "--every": {
        "type": float,
        "help": "seconds between passes; by default make one and stop",
    },
}
_PUBLISH_OPTIONS = (
    "--area",
    "--lookups",
    "--production",
    "--all-tables",
    "--events-by-allele",
)
_COMMANDS = {
    "stage": (_stage, ("paths", "--area", "--change-set", "--companions", "--strict")),
    "validate": (_validate, ("change_sets", "--area", "--lookups")),
    "publish": (_publish, ("change_sets", *_PUBLISH_OPTIONS)),
    "follow": (_follow, (*_PUBLISH_OPTIONS, "--every")),
    "replace": (_replace, ("--area", "--lookups", "--production")),
    "clone": (_clone, ("target", "--production")),
    "compact": (_compact, ("--production",)),
    "status": (_status, ("--area", "--production")),
    "audit": (_audit, ("--production",)),
    "query": (_query, ("query", "--data", "--out")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if staging or an audit fails or a publish is rejected."""
    parser = argparse.ArgumentParser(prog="cohortmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if "query" in options:
            subparser.epilog = describe_queries()
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    args = parser.parse_args(argv)
    return args.handler(build_session(), args)
