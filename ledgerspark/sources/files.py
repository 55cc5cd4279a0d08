"""Readers and writers for files exchanged with other tools: CSV training sets and JSON mail exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from ledgerspark.functions.binding import compute_once
from ledgerspark.functions.documents import parse_json_object
from ledgerspark.functions.patterns import CSV_FIELD_PATTERN, CSV_UNCLOSED_FIELD_PATTERN
from ledgerspark.operators.ordered import Running, Timeline
from ledgerspark.schemas import MAIL_MESSAGES

# RFC 4180 quoting that preserves whitespace and line endings inside fields.
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so each must be small enough for one task.
_CSV_RECORDS_PER_FILE = 2_000_000
_COMPLETE_RECORD = rf"\A(?:{CSV_FIELD_PATTERN},)*+{CSV_FIELD_PATTERN}\z"
_UNCLOSED_QUOTE = rf"\A(?:{CSV_FIELD_PATTERN},)*+{CSV_UNCLOSED_FIELD_PATTERN}\z"
_TRAILING_CR = r"\r\z"


def write_training_csv(examples: DataFrame, path: str, min_files: int = 4) -> None:
    """Write descriptions and categories to a new folder of CSV files, each with a header."""
    records = examples.select("description", "category")
    if records.rdd.getNumPartitions() < min_files:
        records = records.repartition(min_files)
    records.write.options(**_CSV, maxRecordsPerFile=_CSV_RECORDS_PER_FILE).csv(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read training CSV files. CSV has no null, so empty descriptions are read as empty strings."""
    reader = spark.read.schema("description string, category string")
    return (
        reader.options(**_CSV, multiLine=True, mode="FAILFAST")
        .csv(path)
        .fillna("", ["description"])
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV records under ``path``, even malformed ones, as ``file``, first ``line_number`` and ``csv_text``.

    A record ends at a line break unless the break is inside a quoted field. If that field never closes properly,
    only the record's first line is used and parsing resumes on the next, so a stray quote corrupts only one record.

    Files are read in splits. Whether a line starts inside a record depends on the previous line, which
    either resets, propagates or toggles that state, so it can be computed with running aggregates.
    """
    text = regexp_replace("value", _TRAILING_CR, "")
    quote_prefixed = concat(lit('"'), text)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("place"),
        "value",
        text.rlike(_UNCLOSED_QUOTE).alias("opens"),
        quote_prefixed.rlike(_UNCLOSED_QUOTE).alias("continues"),
        quote_prefixed.rlike(_COMPLETE_RECORD).alias("closes"),
    )
    starts_multiline = "(opens AND stop.closes IS TRUE)"
    state_reset = f"if({starts_multiline} = continues, struct(place, int(continues) + reversals AS phase), NULL)"
    in_record = "(coalesce(settled.phase, 0) + reversals) % 2 = 1"
    joined = expr(
        "array_join(sort_array(collect_list(struct(line_number, value))).value, '\\n')"
    )
    return (
        Timeline.of(lines, ["file"], ["place"])
        .with_running(
            line_number=Running(F.sum, lit(1)),
            stop=Running(
                F.min,
                expr("if(continues, NULL, struct(place, closes))"),
                backwards=True,
                inclusive=False,
            ),
        )
        .with_running(
            reversals=Running(
                F.sum,
                expr(f"int({starts_multiline} AND NOT continues)"),
                inclusive=False,
            )
        )
        .with_running(settled=Running(F.max, expr(state_reset), inclusive=False))
        .rows()
        .groupBy(
            "file",
            expr(
                f"if(if({in_record}, continues, {starts_multiline}), stop.place, place) AS last_line"
            ),
        )
        .agg(
            F.min("line_number").alias("line_number"),
            regexp_replace(joined, _TRAILING_CR, "").alias("csv_text"),
        )
        .drop("last_line")
    )


def read_mail_export(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a mail export with its parsed ``mail`` struct, which is null for malformed lines.

    A valid line is a single complete JSON object that matches the mail schema and has a message id.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file", "value AS line"
    )
    parsed = compute_once(
        lines, mail=parse_json_object(col("line"), MAIL_MESSAGES.simpleString())
    )
    return parsed.withColumn("mail", expr("if(mail.message_id IS NULL, NULL, mail)"))
