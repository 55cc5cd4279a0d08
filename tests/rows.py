"""Input row builders. All names, addresses, emails and amounts are synthetic test data."""

import base64
import json
import uuid
from datetime import datetime, timedelta

from ledgerspark.domain import (
    BANK_LABEL,
    CATEGORIES,
    ENTRY_QUESTIONS,
    FORM_TYPE,
    SOURCE_MAIL,
)
from ledgerspark.operators.extraction import CARD_SUBJECT, DEPOSIT_SUBJECT
from ledgerspark.schemas import LEDGER_COLUMNS

START = datetime(2024, 6, 7, 12)
RUN_TIME = datetime(2024, 7, 1)


def minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def ledger_id_for(message_id: str) -> str:
    """Return the deterministic ledger ID for a message ID."""
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, message_id))


def base64url(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode()


def mailbox(mailbox_id=1, watch_labels=BANK_LABEL) -> dict:
    return {
        "mailbox_id": mailbox_id,
        "address": f"owner{mailbox_id}@post.example",
        "watch_labels": watch_labels,
    }


def mail(
    message_id, subject="Hello", body="", received: float | None = 0, **columns
) -> dict:
    """Build a text email in mailbox 1 with the bank label. ``received`` is in minutes after ``START``."""
    headers = []
    if received is not None:
        timestamp = (
            f"{minute(received) - timedelta(hours=7):%a, %d %b %Y %H:%M:%S} -0700 (PDT)"
        )
        headers.append(
            {"name": "Received", "value": f"by mx.post.example; {timestamp}"}
        )
    return {
        "message_id": message_id,
        "mailbox_id": 1,
        "thread_id": message_id,
        "list_pos": 0,
        "label_ids": [BANK_LABEL],
        "payload": {"headers": headers, "body": {"data": base64url(body.encode())}},
        "raw_mime": base64url(
            f"Subject: {subject}\nContent-Type: text/html; charset=utf-8\n\n{body}".encode()
        ),
        **columns,
    }


def card(
    message_id, where="CORNER CAFE", amount="12.50", date="June 07, 2024", **columns
) -> dict:
    return mail(
        message_id,
        CARD_SUBJECT,
        f"Amount: *${amount}*\nDate: *{date}*\nWhere: *{where}*\n",
        **columns,
    )


def transfer(
    message_id, note="Rent", amount="41.00", recipient="Ona Tamm", **columns
) -> dict:
    subject = f"You sent ${amount} to {recipient}"
    return mail(
        message_id,
        subject,
        f"<td>{subject}\n </td><td>Your message</td><td><b>\n {note} </b></td>",
        **columns,
    )


def deposit(
    message_id, sender="MILL WAGES", amount="1,101.00", date="March 19, 2024", **columns
) -> dict:
    cells = [
        "Amount:",
        " $ ",
        f"\n{amount}\n",
        "On:",
        f" {date} ",
        "From:",
        f"\n{sender} ",
    ]
    return mail(
        message_id,
        DEPOSIT_SUBJECT,
        "\n".join(f'<td class="x">{cell}</td>' for cell in cells),
        **columns,
    )


def bookmark(mark, at=0, kind="message", mailbox_id=1, **columns) -> dict:
    row = {
        "mailbox_id": mailbox_id,
        "kind": kind,
        "mark": mark,
        "updated_at": minute(at),
    }
    return {"id": f"{mailbox_id}-{mark}-{at}", **row, **columns}


def make_ledger_row(record_id, **columns) -> dict:
    return dict.fromkeys(LEDGER_COLUMNS) | {"id": record_id, "mailbox_id": 1, **columns}


def make_topic_message(
    offset, doc: dict | str | None, at: float | None = None, **columns
) -> dict:
    """Build a topic message, produced ``offset`` minutes after ``START`` by default."""
    return {
        "log_offset": offset,
        "log_partition": 0,
        "produced_at": minute(offset if at is None else at),
        "mailbox_id": 1,
        "doc": json.dumps(doc) if isinstance(doc, dict) else doc,
        **columns,
    }


def make_ingested_record(record_id, **fields) -> dict:
    """Build a record in the format published by mail ingestion."""
    return {"id": record_id, "pipeline_source": SOURCE_MAIL, **fields}


def make_entry_form(form_id, mailbox_id=1) -> dict:
    row = {
        "file_id": form_id,
        "mailbox_id": mailbox_id,
        "mime_type": FORM_TYPE,
        "created_at": START,
    }
    return row | {"watch_endpoint": "manual_entry"}


def make_review_form(form_id, record_id, mailbox_id=1) -> dict:
    questions = [
        {
            "question_id": "q",
            "title": f'Pick one.\tRecord ID: "{record_id}"; Amount: "1.0"',
        }
    ]
    return make_entry_form(form_id, mailbox_id) | {
        "watch_endpoint": "correction",
        "questions": questions,
    }


def make_form_response(
    response_id, form_id, at: float, values: dict, **columns
) -> dict:
    answers = {
        question: {"textAnswers": {"answers": [{"value": value}]}}
        for question, value in values.items()
    }
    return {
        "response_id": response_id,
        "form_id": form_id,
        "list_pos": 0,
        "last_submitted": f"{minute(at).isoformat()}Z",
        "answers": json.dumps(answers),
        **columns,
    }


def make_entry_answers(**overrides) -> dict:
    """Build the answers for a complete manual entry."""
    defaults = {
        "transaction_type": "credit",
        "amount": "9.5",
        "transaction_date": "2024-06-07",
        "description": "taxi",
    }
    return {
        ENTRY_QUESTIONS[field]: value
        for field, value in {**defaults, "category": "", **overrides}.items()
    }


def make_envelope(request_id, endpoint, body: dict | str | None, at: float = 0) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_id": request_id,
        "endpoint": endpoint,
        "arrived_at": minute(at),
        "body": text,
    }


def make_notification(request_id, endpoint, form_id, at: float = 0) -> dict:
    return make_envelope(
        request_id, endpoint, {"message": {"attributes": {"formId": form_id}}}, at
    )


def trigger(request_id, record_id, at: float) -> dict:
    data = base64.b64encode(
        json.dumps({"transaction_id": record_id, "category": "Food"}).encode()
    ).decode()
    return make_envelope(request_id, "writer", {"message": {"data": data}}, at)


def weights(at: float = -60, **category_by_token) -> list[dict]:
    """Build the weight rows for a model version in which each token predicts one category."""
    token_categories = category_by_token or {
        "cafe": "Food",
        "taxi": "Transportation",
        "hotel": "Travel",
    }
    return [
        {
            "published_at": minute(at),
            "token": token,
            "class_num": CATEGORIES.index(category),
            "weight": 2000,
        }
        for token, category in token_categories.items()
    ]
