"""Command-line interface. Each job is a subcommand, and its keyword-only parameters are the options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from headword.jobs import corpus, dictionaries, learning, lemmatizing, requests, tables
from headword.queries import by_name
from headword.sources.table import Table
from headword.streaming import lemmatizing as lemmatizing_streams
from headword.streaming import requests as request_streams
from headword.streaming import vocabulary as vocabulary_streams

JOBS = (
    lemmatizing.lemmatize_texts,
    lemmatizing.lemmatize_fetching,
    lemmatizing.lemmatize_keyed,
    lemmatizing.lemmatize_lines,
    lemmatizing.lemmatize_term_counts,
    lemmatizing.lemmatize_ngram_counts,
    lemmatizing.lemmatize_files,
    lemmatizing.save_stages,
    lemmatizing.apply_stages,
    requests.screen_requests,
    requests.answer_requests,
    requests.export_lines,
    requests.export_term_counts,
    dictionaries.import_dictionaries,
    dictionaries.import_dictionary_files,
    dictionaries.upgrade_dictionaries,
    dictionaries.relemmatize,
    learning.train_dictionaries,
    learning.extend_dictionaries,
    learning.learn_inflection,
    learning.guess_lemmas,
    learning.learn_context,
    learning.choose_lemmas,
    corpus.count_batches,
    corpus.index_lemmas,
    corpus.link_lemmas,
    corpus.summarize_days,
    lemmatizing_streams.stream_texts,
    lemmatizing_streams.stream_keyed_texts,
    lemmatizing_streams.stream_lemma_totals,
    vocabulary_streams.stream_daily_counts,
    vocabulary_streams.stream_unknown_forms,
    request_streams.serve_requests,
    request_streams.stream_request_health,
    tables.compact,
    by_name.query,
)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is bool:
        subparser.add_argument(flag, action="store_true")
        return
    if NoneType in get_args(param_type):
        param_type = get_args(param_type)[0]
    kwargs = (
        {"choices": get_args(param_type)}
        if get_origin(param_type) is Literal
        else {"type": param_type}
    )
    if parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, **kwargs)
    else:
        subparser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _add_command(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    subparser.set_defaults(job=job)
    type_hints = get_type_hints(job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            _add_option(subparser, parameter, type_hints[parameter.name])


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="headword", description="Multilingual lemmatization on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its output table's directories, or the items it returns."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("headword").setLevel(logging.INFO)
    result = job(
        SparkSession.builder.appName(f"headword {job.__name__}").getOrCreate(),
        **options,
    )
    if isinstance(result, Table):
        result = result.current_folders() if result.exists() else []
    for line in result or []:
        print(line)
