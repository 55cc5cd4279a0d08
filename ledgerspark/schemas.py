"""Schemas for the input and stored tables. All timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
STRINGS = ArrayType(STRING)


def struct(key: str | None = None, /, **fields: DataType) -> StructType:
    """Build a struct of nullable fields, marking ``key`` as the primary key."""
    return StructType(
        [
            StructField(
                name, data_type, metadata={"primary_key": True} if name == key else None
            )
            for name, data_type in fields.items()
        ]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *struct(**fields)])


def primary_key(schema: StructType) -> str:
    """Return the name of the first column marked as a primary key in ``schema``."""
    for field in schema:
        if field.metadata.get("primary_key"):
            return field.name
    raise ValueError(f"no primary key among {schema.names}")


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(struct(**fields))


MAILBOXES = struct("mailbox_id", mailbox_id=LONG, address=STRING, watch_labels=STRING)

MAIL_MESSAGES = struct(
    message_id=STRING,
    mailbox_id=LONG,
    thread_id=STRING,
    list_pos=LONG,
    label_ids=STRINGS,
    payload=struct(
        mime_type=STRING,
        headers=_array_of_structs(name=STRING, value=STRING),
        body=struct(data=STRING),
        mime_parts=_array_of_structs(mime_type=STRING, body=struct(data=STRING)),
    ),
    raw_mime=STRING,
)

_CHANGED_MESSAGE = struct(id=STRING, thread_id=STRING, label_ids=STRINGS)
MAIL_HISTORY = struct(
    "fetch_id",
    fetch_id=LONG,
    mailbox_id=LONG,
    history=_array_of_structs(
        id=STRING,
        messages=_array_of_structs(id=STRING, thread_id=STRING),
        messages_added=_array_of_structs(message=_CHANGED_MESSAGE),
        messages_deleted=_array_of_structs(message=_CHANGED_MESSAGE),
        labels_added=_array_of_structs(message=_CHANGED_MESSAGE, label_ids=STRINGS),
        labels_removed=_array_of_structs(message=_CHANGED_MESSAGE, label_ids=STRINGS),
    ),
    next_page_token=STRING,
    history_id=STRING,
)

BOOKMARKS = struct(
    "id", id=STRING, mailbox_id=LONG, kind=STRING, mark=STRING, updated_at=TIME
)
# Received time of each mailbox's most recently bookmarked message.
ANCHORS = struct("mailbox_id", mailbox_id=LONG, message_id=STRING, anchor_at=TIME)

LEDGER = struct(
    "id",
    id=STRING,
    mailbox_id=LONG,
    message_id=STRING,
    transaction_type=STRING,
    amount=DOUBLE,
    transaction_date=TIME,
    description=STRING,
    category_ml=STRING,
    category=STRING,
    updated_at=TIME,
    pipeline_source=STRING,
)
LEDGER_COLUMNS = tuple(LEDGER.names)
# The keys of a JSON record, and the subset that a record can overwrite.
RECORD_KEYS = tuple(name for name in LEDGER_COLUMNS if name != "mailbox_id")
VALUE_KEYS = tuple(name for name in RECORD_KEYS if name != "id")

TOPIC = struct(
    log_offset=LONG, log_partition=LONG, produced_at=TIME, mailbox_id=LONG, doc=STRING
)
MESSAGE_KEY = ("log_partition", "log_offset")
# Sort key for messages in a topic; structs are compared field by field.
POSITION = struct(produced_at=TIME, log_partition=LONG, log_offset=LONG)

# A streamed review answer's ``forms.recency_key``, and whether streamed answers inserted the row.
_ANSWER = struct(
    recency=struct(last_submitted=STRING, listed_early=LONG, named_early=STRING),
    inserted=BOOLEAN,
)

# Each stored row tracks which message inserted it, which one last patched each column, and which
# answer corrected it. This lets jobs apply late or duplicate input in the correct order.
LINEAGE = struct(
    inserted_by=POSITION,
    inserter_patches=BOOLEAN,
    **dict.fromkeys(VALUE_KEYS, POSITION),
    answer=_ANSWER,
)
STORED_LEDGER = extend_schema(LEDGER, lineage=LINEAGE)

WRITE_OUTCOMES = struct(log_partition=LONG, log_offset=LONG, id=STRING, status=STRING)

REVIEW_REQUESTS = struct(
    "id",
    id=STRING,
    mailbox_id=LONG,
    subject=STRING,
    question=STRING,
    choices=STRING,
    notice=STRING,
)

NOTICES = struct("id", id=STRING, recipient=STRING, subject=STRING, body=STRING)

DRIVE_FILES = struct(
    "file_id",
    file_id=STRING,
    mailbox_id=LONG,
    file_name=STRING,
    mime_type=STRING,
    created_at=TIME,
    watch_endpoint=STRING,
    questions=_array_of_structs(question_id=STRING, title=STRING),
)

RETIRED_FORMS = struct(
    "form_id", form_id=STRING, record_id=STRING, response_id=STRING, category=STRING
)

FORM_RESPONSES = struct(
    response_id=STRING,
    form_id=STRING,
    list_pos=LONG,
    last_submitted=STRING,
    answers=STRING,
)

PUSH_ENVELOPES = struct(
    "request_id", request_id=LONG, endpoint=STRING, arrived_at=TIME, body=STRING
)

TRAINING_LINES = struct("line_id", line_id=LONG, file_name=STRING, csv_text=STRING)

IMPORTED_RECORDS = struct(
    "record_id",
    record_id=STRING,
    file=STRING,
    line_number=LONG,
    import_number=INT,
    status=STRING,
    description=STRING,
    category=STRING,
    class_num=INT,
)

MODEL_WEIGHTS = struct(published_at=TIME, token=STRING, class_num=INT, weight=INT)

VOCABULARY = struct("token_id", token_id=LONG, token=STRING, occurrences=LONG)

INPUT_SCHEMAS = {
    "mailboxes": MAILBOXES,
    "mail_messages": MAIL_MESSAGES,
    "mail_history": MAIL_HISTORY,
    "bookmarks": BOOKMARKS,
    "ledger": LEDGER,
    "txn_topic": TOPIC,
    "classified_topic": TOPIC,
    "drive_files": DRIVE_FILES,
    "form_responses": FORM_RESPONSES,
    "push_envelopes": PUSH_ENVELOPES,
    "training_lines": TRAINING_LINES,
    "model_weights": MODEL_WEIGHTS,
}

# Schema and key columns of each job's quarantine table.
QUARANTINES = {
    "mail": (
        struct(
            message_id=STRING,
            mailbox_id=LONG,
            kind=STRING,
            reason=STRING,
            missing=STRING,
            raw_mime=STRING,
        ),
        ["message_id"],
    ),
    "mail_export": (struct(file=STRING, line=STRING), ["file", "line"]),
    "envelopes": (
        struct(
            request_id=LONG,
            endpoint=STRING,
            arrived_at=TIME,
            status=STRING,
            body=STRING,
        ),
        ["request_id"],
    ),
    "entry_responses": (extend_schema(FORM_RESPONSES, reason=STRING), ["response_id"]),
    "review_responses": (extend_schema(FORM_RESPONSES, reason=STRING), ["response_id"]),
    "review_forms": (
        struct(form_id=STRING, record_id=STRING, response_id=STRING, status=STRING),
        ["form_id", "status"],
    ),
    "classifier": (extend_schema(TOPIC, status=STRING), MESSAGE_KEY),
    "writer": (extend_schema(TOPIC, status=STRING), MESSAGE_KEY),
    "training_lines": (extend_schema(TRAINING_LINES, status=STRING), ["line_id"]),
    "training_rows": (
        struct(id=STRING, description=STRING, category=STRING, reason=STRING),
        ["id", "reason"],
    ),
    "csv_files": (
        struct(
            record_id=STRING,
            file=STRING,
            line_number=LONG,
            csv_text=STRING,
            status=STRING,
        ),
        ["record_id"],
    ),
}
