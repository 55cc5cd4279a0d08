"""Domain constants shared by mail, forms, topics and the ledger."""

# Spending categories. A category's index in this tuple is its class number.
CATEGORIES = (
    "Food",
    "Personal & Miscellaneous",
    "Savings & Investments",
    "Entertainment",
    "Education",
    "Living Expenses",
    "Transportation",
    "Healthcare",
    "Travel",
)
CLASSES = range(len(CATEGORIES))

# Values of transaction_type. They refer to the card type used, not to accounting credits and debits.
SPENT = "credit"
RECEIVED = "debit"

# Values of pipeline_source: the job that last wrote a record.
SOURCE_MAIL = "parse_email"
SOURCE_MANUAL = "log_transaction_form_submission"
SOURCE_CORRECTION = "process_transaction_categorization_form_submission"

# Per-message outcomes reported by the ledger writer.
INSERTED = "inserted"
DUPLICATE = "failed to insert duplicate record"
UPDATED = "updated"
FAILED = "error"

# Endpoints targeted by push notifications.
ENDPOINT_WRITER = "writer"
ENDPOINT_MANUAL = "manual_entry"
ENDPOINT_CORRECTION = "correction"

# Reason code for a pending response whose form is not in the catalogue yet.
UNKNOWN_FORM = "unknown_form"

# Bookmark types: a message id or a change log record id.
MESSAGE_BOOKMARK = "message"
HISTORY_BOOKMARK = "history"

# Maps each manual transaction field to its question id in the entry form.
ENTRY_QUESTIONS = {
    "transaction_type": "5a01c7e2",
    "amount": "0d94b6f3",
    "transaction_date": "63e8a1b4",
    "category": "2f7c09d5",
    "description": "4b36e8a6",
}

# The MIME type of a form in the file catalogue.
FORM_TYPE = "application/x-form"

# The label that marks mail from a bank.
BANK_LABEL = "Label_11"
