"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from tabmine.plans import (
    cleaning,
    prediction,
    reducers,
    rules,
    segments,
    sequences,
    stacks,
)
from tabmine.session import build_session
from tabmine.sources.deliveries import Layout
from tabmine.sources.runs import JobResult

JOBS: list[Callable[..., JobResult]] = [
    cleaning.load_deliveries,
    cleaning.clean_table,
    cleaning.audit_outlier_removal,
    segments.segment_customers,
    segments.refresh_segments,
    segments.cluster_two_ways,
    prediction.tune_tree,
    prediction.fill_then_classify,
    prediction.price_regressions,
    prediction.nearest_row_holdout,
    prediction.gaussian_holdout,
    prediction.flag_holdout,
    prediction.train_scorer,
    prediction.score_table,
    reducers.compare_reducers,
    reducers.compare_reducers_in_sample,
    rules.mine_readable_rules,
    rules.mine_strong_rules,
    sequences.decode_from_cooccurrence,
    sequences.decode_with_models,
    stacks.stack_on_clusters,
    stacks.stack_on_mixed_columns,
]

_OPTION_HELP = {
    "source": "CSV or Parquet file or folder, or catalog table",
    "output": "folder in which this run gets a subfolder",
    "schema": "column types as DDL, such as 'age int, bmi double'; inferred from CSV if absent",
    "key": "integer column that identifies a row; rows are numbered if absent",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from the jobs' signatures and docstrings so that options and help text stay in sync."""
    parser = argparse.ArgumentParser(
        prog="tabmine", description="Data mining for large tables on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = (
                parameter.default is parameter.empty or parameter.name == "output"
            )
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=argparse.SUPPRESS,
                help=_OPTION_HELP.get(
                    parameter.name,
                    (
                        None
                        if required or not parameter.default
                        else f"default: {parameter.default}"
                    ),
                ),
                **_argparse_options(parameter.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its output directory."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tabmine").setLevel(logging.INFO)
    try:
        result = options.pop("job")(build_session(), **options)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(1, f"tabmine: {exc}\n")
    print(result.folder)


def _argparse_options(annotation) -> dict:
    """Map a type annotation to argparse options. Flat lists take multiple arguments and nested types take JSON."""
    if annotation is Layout:
        return {"type": lambda text: Layout(**json.loads(text)), "metavar": "JSON"}
    if get_origin(annotation) is Sequence and get_args(annotation)[0] in (
        str,
        int,
        float,
    ):
        return {"type": get_args(annotation)[0], "nargs": "+"}
    if get_origin(annotation) in (Sequence, Mapping):
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation if annotation in (int, float) else str}
