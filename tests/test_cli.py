"""Tests for the CLI, run on the shared test Spark session."""

import pytest

from ledgerspark import cli
from ledgerspark.plans.writer import read_totals
from tests.rows import (
    card,
    make_entry_answers,
    make_ledger_row,
    mailbox,
    make_topic_message,
    make_notification,
    make_form_response,
    weights,
)
from tests.support import tuples


@pytest.fixture
def run(site):
    return lambda *args: cli.main(
        [*args, "--inputs", str(site.inputs), "--output", str(site.output)]
    )


def test_stages_run_in_sequence_with_newly_trained_model(site, spark, run, tmp_path):
    site.add(
        ledger=[make_ledger_row("old", description="hotel", category="Travel")],
        mailboxes=[mailbox()],
        mail_messages=[card("m", where="Grand Hotel")],
    )
    run("retrain")
    run("ingest-mail", "--run-time", "2024-07-01")
    run("classify")
    run("write", "--totals")
    run("request-reviews", "--link", "https://forms.example/{id}")
    run("report", "spending", "--save", str(tmp_path / "report"))
    statement = (
        "SELECT category FROM ledger WHERE amount > :least AND description = :name"
    )
    run(
        "sql",
        statement,
        "--parameter",
        "least=10",
        "--parameter",
        "name=Grand Hotel",
        "--save",
        str(tmp_path / "sql"),
    )

    assert tuples(spark.read.parquet(str(tmp_path / "sql"))) == [("Travel",)]
    assert tuples(spark.read.parquet(str(tmp_path / "report"))) == tuples(
        read_totals(site.workspace)
    )
    assert (
        site.workspace.outbox.read().count()
        == site.workspace.catalogue.read().count()
        == 1
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("stream-mail", "topics/transactions"),
        ("backfill-mail", "ledger"),
        ("fetch-mail --label INBOX --start-id 1=5", "fetched_mail"),
        ("load-mail {inputs}/bookmarks.parquet", "mail_messages"),
        ("publish-entries", "topics/transactions"),
        ("stream-entries", "topics/transactions"),
        ("classify --backlog --model in-force", "topics/writer_triggers"),
        ("write --backlog --retraining", "models"),
        ("correct", "drive_files"),
        ("stream-corrections", "ledger"),
        (
            "retrain --table {inputs}/ledger.parquet --models {output}/elsewhere --seed 7",
            "elsewhere",
        ),
        ("train-on-examples", "models"),
        ("train-word-order", "pair_models"),
        ("cross-validate --save {output}/folds", "folds"),
        ("holdout-test", "holdout_quality"),
        ("reclassify", "ledger"),
        ("export-ledger", "topics/ledger_export"),
        ("export-examples {output}/csv", "csv"),
        (
            "import-examples {inputs}/bookmarks.parquet --models {output}/learned",
            "learned",
        ),
        ("drain nightly --backlog", "consumed"),
        ("monitor", "hourly_requests"),
        ("query predict_category --save {output}/predicted", "predicted"),
        ("find a b --save {output}/found", "found"),
        ("audit mailboxes --save {output}/audited", "audited"),
        ("compact", "ledger"),
    ],
)
def test_command_accepts_options_and_writes_output_table(site, run, command, written):
    site.add(
        ledger=[make_ledger_row("a", description="hotel", category="Travel")],
        mailboxes=[mailbox()],
        mail_messages=[card("m")],
        txn_topic=[make_topic_message(0, {"id": "b"})],
        form_responses=[make_form_response("r", "f", 0, make_entry_answers())],
        push_envelopes=[make_notification(1, "manual_entry", "f")],
        model_weights=weights(),
    )
    run(
        *[arg.format(inputs=site.inputs, output=site.output) for arg in command.split()]
    )
    assert any((site.output / written).rglob("_SUCCESS"))


def test_query_reads_tables_written_by_jobs(site, spark, run, tmp_path):
    site.add(mail_messages=[card("m")])
    run("backfill-mail")
    run("query", "mail_ledger_reconciliation", "--save", str(tmp_path / "compared"))
    assert tuples(spark.read.parquet(str(tmp_path / "compared")), "status") == [
        ("same",)
    ]


def test_location_option_overrides_table_path(site, run):
    site.add(txn_topic=[make_topic_message(0, {"id": "a"})])
    run(
        "apply",
        "--policy",
        "upsert",
        "--location",
        f"classified_topic={site.inputs}/txn_topic.parquet",
    )
    assert tuples(site.workspace.read_ledger(), "id") == [("a",)]


def test_rejects_malformed_option(run, capsys):
    with pytest.raises(SystemExit):
        run("write", "--kafka", "localhost")
    assert "KEY=VALUE" in capsys.readouterr().err
