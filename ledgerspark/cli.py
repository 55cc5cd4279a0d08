"""Command-line interface: ``ledgerspark JOB --inputs FOLDER --output FOLDER [options]``.

Each job is a function that takes a workspace as its first argument. Its remaining parameters map to
CLI options (see ``_OPTIONS``), and its docstring is used as the help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from ledgerspark.domain import BANK_LABEL
from ledgerspark.functions.times import utc_now
from ledgerspark.ml import evaluation
from ledgerspark.ml.examples import filter_labelled_rows
from ledgerspark.operators import dashboards, duplicates, ledger, ledger_audit
from ledgerspark.operators.review import DEFAULT_LINK
from ledgerspark.plans import audits, classifier, forms, mail, training, writer
from ledgerspark.queries.catalog import QUERIES
from ledgerspark.session import get_session
from ledgerspark.sources.files import write_training_csv
from ledgerspark.sources.inputs import Inputs
from ledgerspark.sources.models import ModelStore
from ledgerspark.sources.workspace import CLASSIFIED, TRANSACTIONS, Workspace
from ledgerspark.streaming import consumers, corrections, flows, monitors, producers

_POLICIES = {
    "by-source": ledger.BY_SOURCE,
    "insert": ledger.INSERT_IF_ABSENT,
    "patch": ledger.PATCH,
    "upsert": ledger.UPSERT,
}
_PREDICTORS = {
    "newest": classifier.by_newest_weights,
    "in-force": classifier.by_weights_in_force,
    "word-order": classifier.by_newest_pairs,
}
_AUDITS = {
    "mailboxes": audits.mailbox_states,
    "responses": audits.response_states,
    "reviews": audits.review_states,
}
_REPORTS = {
    "spending": dashboards.monthly_totals,
    "agreement": dashboards.agreement_by_month,
    "cash-flow": dashboards.cash_flow,
    "top-merchants": dashboards.top_merchants,
    "frequent-merchants": dashboards.frequent_merchants,
    "distinct-merchants": dashboards.distinct_merchants,
    "amounts": dashboards.amount_quantiles,
    "duplicate-charges": duplicates.duplicate_charge_groups,
    "repeated-entries": duplicates.manual_entries_matching_alerts,
}
# The input table that holds each topic's backlog.
_BACKLOGS = {TRANSACTIONS: "txn_topic", CLASSIFIED: "classified_topic"}

_KeyValuePairs = list[tuple[str, str]]


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _key_value_option(help_text: str) -> dict:
    return {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": help_text,
    }


_OPTIONS = {
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC time that records are stamped with (default: now)",
    },
    "--interval": {
        "help": 'keep running, with a batch every INTERVAL, such as "1 second" (default: drain and stop)'
    },
    "--backlog": {
        "action": "store_true",
        "help": "read the topic's table among the inputs, not the live topic",
    },
    "--save": {
        "help": "write the result to this new Parquet folder (default: print its first rows)"
    },
    "--label": {"default": BANK_LABEL, "help": "the label of the mail to fetch"},
    "--start-id": _key_value_option(
        "a mailbox and the change log record to start at (default: the bookmarks)"
    ),
    "--model": {"choices": _PREDICTORS, "default": "newest"},
    "--policy": {"choices": _POLICIES, "default": "by-source"},
    "--totals": {"action": "store_true", "help": "keep the monthly totals current"},
    "--retraining": {
        "action": "store_true",
        "help": "publish a new model whenever a training row changes",
    },
    "--link": {
        "default": DEFAULT_LINK,
        "help": "address of a review form, with {id} for its id",
    },
    "--topic": {"choices": _BACKLOGS, "default": TRANSACTIONS},
    "--start": {
        "choices": consumers.START_POSITIONS,
        "default": "earliest",
        "help": "where a new group begins",
    },
    "--table": {
        "help": "Parquet table with an id column to learn from (default: the ledger)"
    },
    "--description-column": {"default": "description"},
    "--category-column": {"default": "category"},
    "--seed": {"type": int, "default": 42},
    "--models": {
        "help": "folder to publish in (default: the one that the classifier reads)"
    },
    "report": {"choices": _REPORTS},
    "subject": {"choices": _AUDITS},
    "ids": {"nargs": "+"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "statement": {"help": 'SQL over the table "ledger", with :name for each parameter'},
    "--parameter": _key_value_option(
        "a parameter and its value, as JSON or else as text"
    ),
    "folder": {},
    "group": {"help": "name of the consumer group"},
}
_JOBS: dict[str, Callable] = {}


def _job(function: Callable) -> Callable:
    _JOBS[function.__name__.strip("_").replace("_", "-")] = function
    return function


@_job
def _mail_to_ledger(workspace: Workspace, run_time: datetime, link: str) -> None:
    """Extract transactions from new bank mail, classify them, write them to the ledger and request reviews."""
    flows.mail_to_ledger(workspace, run_time, link)


@_job
def _forms_to_ledger(workspace: Workspace, run_time: datetime, link: str) -> None:
    """Publish the manual entries referenced by notifications, classify them and write them to the ledger."""
    flows.forms_to_ledger(workspace, run_time, link)


@_job
def _cycle(workspace: Workspace, run_time: datetime, link: str) -> None:
    """Load both backlogs, mail and manual entries into the ledger, apply corrections, and retrain."""
    flows.full_cycle(workspace, run_time, link)


@_job
def _ingest_mail(workspace: Workspace, run_time: datetime) -> None:
    """Publish transactions from mail received since each bookmark, then advance the bookmarks."""
    mail.ingest_mail(workspace, run_time)


@_job
def _stream_mail(workspace: Workspace, interval: str | None) -> None:
    """Publish transactions from mail as it arrives."""
    producers.stream_mail(workspace, interval=interval)


@_job
def _backfill_mail(workspace: Workspace, run_time: datetime) -> None:
    """Backfill all alerts missing from the ledger, regardless of label or age."""
    mail.save_mail_to_ledger(workspace, run_time)


@_job
def _fetch_mail(
    workspace: Workspace, run_time: datetime, label: str, start_id: _KeyValuePairs
) -> None:
    """Store the text of new mail listed in the change logs, then advance their bookmarks."""
    rows = [
        (int(mailbox_id), int(record_id))
        for mailbox_id, record_id in dict(start_id).items()
    ]
    start_ids_df = (
        workspace.spark.createDataFrame(rows, "mailbox_id bigint, start_id bigint")
        if rows
        else None
    )
    mail.fetch_added_mail(workspace, run_time, label, start_ids_df)


@_job
def _load_mail(workspace: Workspace, folder: str) -> None:
    """Load a folder of mail exported as JSON Lines."""
    mail.load_mail_export(workspace, folder)


@_job
def _publish_entries(workspace: Workspace, run_time: datetime) -> None:
    """Publish the manual entry referenced by each notification."""
    forms.publish_manual_entries(workspace, run_time)


@_job
def _stream_entries(workspace: Workspace, interval: str | None) -> None:
    """Publish manual entries as form responses arrive."""
    producers.stream_manual_entries(workspace, interval=interval)


@_job
def _classify(
    workspace: Workspace, model: str, backlog: bool, interval: str | None
) -> None:
    """Predict a category for each pending transaction and publish the result."""
    stream_df, group = _get_stream_and_group(
        workspace, TRANSACTIONS, "classifier", backlog
    )
    consumers.classify(
        workspace,
        stream_df,
        _PREDICTORS[model],
        may_repeat=backlog,
        group=group,
        interval=interval,
    )


@_job
def _write(
    workspace: Workspace,
    link: str,
    totals: bool,
    retraining: bool,
    backlog: bool,
    interval: str | None,
) -> None:
    """Write classified records to the ledger, creating a review form and a notice for each new mail row."""
    stream_df, group = _get_stream_and_group(workspace, CLASSIFIED, "writer", backlog)
    optional_hooks = {
        consumers.keeping_totals: totals,
        consumers.retraining: retraining,
    }
    hooks = consumers.build_review_hooks(workspace, link)
    hooks += [
        build_hook(workspace)
        for build_hook, enabled in optional_hooks.items()
        if enabled
    ]
    consumers.write_ledger(workspace, stream_df, hooks, group=group, interval=interval)


@_job
def _apply(workspace: Workspace, policy: str) -> None:
    """Apply the backlog of classified records to the ledger in one batch."""
    writer.write_messages(
        workspace,
        workspace.inputs.read("classified_topic"),
        _POLICIES[policy],
        outcomes=True,
    )
    writer.report_outcomes(workspace)


@_job
def _request_reviews(workspace: Workspace, run_time: datetime, link: str) -> None:
    """Create a form and post a notice for every review request that is missing them."""
    writer.open_review_forms(workspace, workspace.reviews.read(), run_time)
    writer.post_notices(workspace, workspace.reviews.read(), link)


@_job
def _correct(workspace: Workspace) -> None:
    """Patch the ledger from the review forms referenced by notifications, then retire those forms."""
    forms.apply_corrections(workspace)


@_job
def _stream_corrections(workspace: Workspace, interval: str | None) -> None:
    """Patch the ledger as review responses arrive."""
    corrections.stream_corrections(workspace, interval)


@_job
def _retrain(
    workspace: Workspace,
    table: str | None,
    description_column: str,
    category_column: str,
    seed: int,
    models: str | None,
) -> None:
    """Train token weights on labelled rows and publish the model."""
    df = workspace.spark.read.parquet(table) if table else workspace.read_ledger()
    training.retrain(
        workspace,
        df,
        description_column,
        category_column,
        seed=seed,
        models=_get_model_store(workspace, models),
    )


@_job
def _train_on_examples(workspace: Workspace, seed: int, models: str | None) -> None:
    """Train token weights on the hand-labelled examples and publish the model."""
    training.train_on_csv(workspace, seed, _get_model_store(workspace, models))


@_job
def _train_word_order(workspace: Workspace, seed: int) -> None:
    """Train unigram and bigram weights on the ledger and publish the model."""
    training.train_with_word_order(workspace, seed)


@_job
def _cross_validate(workspace: Workspace, seed: int, save: str | None) -> None:
    """Cross-validate the token weights on five folds of the hand-labelled examples."""
    _write_or_show(
        evaluation.cross_validate(
            training.read_labelled_examples(workspace), seed=seed
        ).orderBy("fold"),
        save,
    )


@_job
def _holdout_test(workspace: Workspace, seed: int, save: str | None) -> None:
    """Train the token weights on 60% of the hand-labelled examples, then validate and test them."""
    _write_or_show(training.holdout_test(workspace, seed), save)


@_job
def _reclassify(workspace: Workspace) -> None:
    """Backfill the ledger with the latest model's predictions, preserving user-assigned categories."""
    classifier.reclassify_ledger(workspace)


@_job
def _export_ledger(workspace: Workspace, run_time: datetime) -> None:
    """Publish the ledger as JSON records."""
    writer.export_ledger(workspace, run_time)


@_job
def _export_examples(workspace: Workspace, folder: str) -> None:
    """Write the ledger's training set to a new folder of CSV files."""
    write_training_csv(filter_labelled_rows(workspace.read_ledger()), folder)


@_job
def _import_examples(
    workspace: Workspace, folder: str, seed: int, models: str | None
) -> None:
    """Import a folder of hand-labelled CSV files, retrain on all examples and publish the model."""
    training.import_and_train(
        workspace, folder, seed, _get_model_store(workspace, models)
    )


@_job
def _drain(
    workspace: Workspace,
    group: str,
    topic: str,
    start: str,
    backlog: bool,
    save: str | None,
) -> None:
    """Consume a consumer group's unread messages from a topic and report the offsets."""
    _write_or_show(
        consumers.drain(
            workspace,
            *_get_stream_and_group(workspace, topic, f"{topic}-{group}", backlog),
            start,
        ),
        save,
    )


@_job
def _monitor(workspace: Workspace, interval: str | None) -> None:
    """Update the monitoring tables for redelivered records, hourly requests and trigger matches."""
    monitors.track_deliveries(
        workspace, workspace.topic(TRANSACTIONS).stream(), interval
    )
    monitors.count_requests(workspace, interval)
    monitors.match_triggers(
        workspace, workspace.topic(CLASSIFIED).stream(), interval=interval
    )


@_job
def _report(workspace: Workspace, report: str, save: str | None) -> None:
    """Run a report over the current ledger."""
    _write_or_show(_REPORTS[report](workspace.read_ledger()), save)


@_job
def _sql(
    workspace: Workspace, statement: str, parameter: _KeyValuePairs, save: str | None
) -> None:
    """Run SQL over the current ledger."""
    sql_params = {name: _parse_json_or_text(value) for name, value in parameter}
    _write_or_show(
        ledger_audit.run_sql(workspace.read_ledger(), statement, sql_params), save
    )


@_job
def _query(workspace: Workspace, query: str, save: str | None) -> None:
    """Run a predefined query on the current ledger, bookmarks, catalogue and models without modifying them."""
    _write_or_show(QUERIES[query](workspace.spark, workspace.as_inputs()), save)


@_job
def _find(workspace: Workspace, ids: list[str], save: str | None) -> None:
    """Look up current ledger rows by id, reading only the matching buckets."""
    ids_df = workspace.spark.range(1).select(explode(lit(ids)).alias("id"))
    _write_or_show(
        ledger_audit.find_by_id(
            workspace.ledger.latest().candidates(ids_df).drop("lineage"), ids_df
        ),
        save,
    )


@_job
def _audit(workspace: Workspace, subject: str, save: str | None) -> None:
    """Show the processing status of each mailbox, form response or review request."""
    _write_or_show(_AUDITS[subject](workspace), save)


@_job
def _compact(workspace: Workspace) -> None:
    """Rewrite the entire ledger with one bucket per shuffle partition of the session."""
    snapshot = workspace.ledger.latest()
    snapshot.replace(snapshot.rows())


def _get_model_store(workspace: Workspace, folder: str | None) -> ModelStore:
    return ModelStore(workspace.spark, folder) if folder else workspace.models


def _get_stream_and_group(
    workspace: Workspace, topic: str, group: str, backlog: bool
) -> tuple[DataFrame, str]:
    """Return a topic's stream and the consumer group that tracks its offsets."""
    if backlog:
        return workspace.inputs.stream(_BACKLOGS[topic]), f"{group}-backlog"
    return workspace.topic(topic).stream(), group


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerspark", description="Bank alert mail and forms to a ledger."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--inputs",
            required=True,
            help="folder of the input tables, which are only read",
        )
        subparser.add_argument(
            "--output", required=True, help="folder in which the jobs keep their tables"
        )
        subparser.add_argument(
            "--location",
            **_key_value_option("an input table that lies elsewhere, and its path"),
        )
        subparser.add_argument(
            "--kafka",
            **_key_value_option(
                "a Kafka connector option; with any, topics are not folders"
            ),
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            option = (
                parameter
                if parameter in _OPTIONS
                else f"--{parameter.replace('_', '-')}"
            )
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "run_time" in options:
        options["run_time"] = options["run_time"] or utc_now()
    job_name = options.pop("job")
    spark = get_session(f"ledgerspark {job_name}")
    inputs = Inputs(spark, options.pop("inputs"), dict(options.pop("location")))
    workspace = Workspace(inputs, options.pop("output"), dict(options.pop("kafka")))
    _JOBS[job_name](workspace, **options)
    if options.get("interval"):
        spark.streams.awaitAnyTermination()
