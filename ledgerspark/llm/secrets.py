"""Secret scanning with multipart credential linking.

A credential often has several parts: an account *identifier*, a *secret* that authenticates it, and a
service *endpoint*. Strong patterns are specific enough to report on their own. Others, such as a user
name, a URL or a short password, are *weak*: they are reported only if a complementary part occurs nearby
in the same scope. The implementation uses only column expressions, window functions and joins.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    encode,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ledgerspark.functions.binding import let
from ledgerspark.llm.columns import nested_literal, row_as_struct
from ledgerspark.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential part.

    The first capture group of the Java regex ``pattern`` is the value and must extend to the end of the match.
    Matches with a value shorter than ``min_length`` are dropped. If ``hints`` are given, every match must
    contain one of these substrings, so the regex can be skipped for texts that contain none.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    weak: bool = False
    hints: Sequence[str] = ()

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in ``text``."""
        passes_prefilter = reduce(
            operator.or_, map(text.contains, self.hints), lit(not self.hints)
        )
        return passes_prefilter & text.rlike(self.pattern)


def _build_assignment_detector(
    kind: str,
    role: str,
    key_pattern: str,
    value_pattern: str,
    min_length: int,
    weak: bool = True,
) -> Detector:
    """Build a case-insensitive detector for ``key = value`` and ``key: value`` in code and config files."""
    return Detector(
        kind,
        role,
        rf"""(?i){key_pattern}["']?\x20*[:=]\x20*["']?({value_pattern})""",
        min_length,
        weak,
        hints=[":", "="],
    )


_ACCOUNT_NAME_PATTERN = "user(?:_?name|_?id)?|login|account(?:_?name)?|(?:account|app|client|key)_?id|access_?key"
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

STRONG_DETECTORS = (
    _build_assignment_detector(
        "assign",
        SECRET,
        "(?:password|passwd|secret|token|api_?key)",
        "[A-Za-z0-9+/_.=-]+",
        6,
        weak=False,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", hints=["AKIA"]),
    Detector("hex", SECRET, "([0-9a-f]{24,})"),
)
WEAK_DETECTORS = (
    # At least 32 base64 characters. Requiring a lowercase-to-uppercase transition excludes long words.
    Detector(
        "key",
        SECRET,
        rf"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{32}})(?={_KEY_CHAR_PATTERN}*[a-z][A-Z])({_KEY_CHAR_PATTERN}+=?=?)",
        weak=True,
    ),
    _build_assignment_detector(
        "passcode",
        SECRET,
        "(?<![a-z])(?:pass(?:word|wd)?|pwd|pin)",
        r"""[^\s"',;]+""",
        3,
    ),
    _build_assignment_detector(
        "account", IDENTIFIER, f"(?<![a-z])(?:{_ACCOUNT_NAME_PATTERN})", r"[\w.@-]+", 2
    ),
    _build_assignment_detector(
        "host",
        ENDPOINT,
        "(?<![a-z])(?:host(?:name)?|server)",
        r"[\w.-]++(?!://)(?::\d+)?",
        2,
    ),
    Detector(
        "url",
        ENDPOINT,
        r"""(?<![a-z])([a-z][a-z0-9+]{1,15}://[^\s"'<>,;]+)""",
        weak=True,
        hints=["://"],
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A scope ends at a blank line, or before a section header such as "[staging]".
_SCOPE_END_DETECTOR = Detector(
    "scope_end", "scope_end", r"(\n[ \t\r]*(?=\n|\[[\w .-]{1,80}\]))", weak=True
)
_FINDING_FIELDS = (
    "start",
    "detector",
    "end",
    "value_start",
    "kind",
    "role",
    "weak",
    "linked_to",
)
_UTF32_BOM = b"\x00\x00\xfe\xff"


def scan_secrets(
    documents: DataFrame, reach: int = 256, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Scan each full ``text`` and add a ``secrets`` array of findings, sorted by start offset and detector index.

    A finding has its detector's index, ``kind``, ``role`` and ``weak``; the match's ``start``, exclusive ``end``
    and ``value_start``, as 0-based code point offsets; and the roles it is ``linked_to``.
    Matches of the same kind are leftmost and non-overlapping. A secret links to a non-overlapping identifier
    or endpoint in the same scope, at most ``reach`` characters away. A weak match is reported only if
    it is linked and does not duplicate the span of a strong match.

    Every row is preserved and only its text is scanned, so duplicate rows and nulls in other columns have no
    effect. Null or empty text has no findings, empty input gives empty output, and an existing ``secrets``
    column is replaced. Rows with neither a secret nor a strong match are never shuffled.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    rows = documents.select(row_as_struct(documents, ["secrets"]))
    text = coalesce("row.text", lit(""))
    conditions = [
        detector.occurs_in(text)
        for detector in detectors
        if detector.role == SECRET or not detector.weak
    ]
    is_candidate = reduce(operator.or_, conditions, lit(False))
    candidates = materialize(
        rows.where(is_candidate).withColumn("document", monotonically_increasing_id())
    )

    matches = materialize(_locate_matches(candidates, detectors))
    findings = (
        matches.join(
            _link_nearby_matches(matches, reach),
            ["document", "detector", "start"],
            "left",
        )
        .where("NOT weak OR linked_to IS NOT NULL")
        .withColumn("linked_to", coalesce("linked_to", array()))
        .groupBy("document")
        .agg(sort_array(collect_list(struct(*_FINDING_FIELDS))).alias("secrets"))
    )
    scanned_df = candidates.join(findings, "document", "left").unionByName(
        rows.where(~is_candidate), allowMissingColumns=True
    )
    return scanned_df.select("row.*", coalesce("secrets", array()).alias("secrets"))


def redact(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace the values of ``secrets`` in ``text`` with ``mask``, merging overlapping or adjacent values."""
    # With ends and starts sorted independently, each end and the next start delimit a possible unredacted gap.
    ends = concat(array(lit(0)), sort_array(secrets["end"]))
    starts = concat(sort_array(secrets["value_start"]), array(length(text)))
    gaps = zip_with(
        ends,
        starts,
        lambda end, start: struct(end.alias("at"), (start - end).alias("size")),
    )
    unredacted_gaps = F.filter(
        gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == size(secrets))
    )

    # UTF-32 is fixed-width, so slicing does not scan the preceding text. Decoding strips the added BOM.
    def extract_segment(utf32: Column, gap: Column) -> Column:
        return decode(
            concat(
                lit(_UTF32_BOM), substring(utf32, 4 * gap["at"] + 1, 4 * gap["size"])
            ),
            "UTF-32",
        )

    segments = let(
        encode(text, "UTF-32"),
        lambda utf32: transform(
            unredacted_gaps, lambda gap: extract_segment(utf32, gap)
        ),
    )
    return when(size(secrets) > 0, array_join(segments, mask)).otherwise(text)


def _get_match_lengths(text: Column, detector: Detector) -> Column:
    """Return the lengths of the preceding gap, the full match and the captured value for each match."""
    matches = arrays_zip(
        split(text, detector.pattern).alias("gap"),
        regexp_extract_all(text, lit(detector.pattern), 0).alias("whole"),
        regexp_extract_all(text, lit(detector.pattern), 1).alias("value"),
    )
    lengths = transform(
        matches,
        lambda m: struct(*[length(m[n]).alias(n) for n in ("gap", "whole", "value")]),
    )
    return when(detector.occurs_in(text), lengths)


def _locate_matches(candidates: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match with its offsets and ``scope``.

    Spark does not expose match offsets, so they are computed as a running sum of lengths.
    """
    all_detectors = [*detectors, _SCOPE_END_DETECTOR]
    detector_metadata = nested_literal(
        list(map(vars, all_detectors)),
        "array<struct<kind: string, role: string, min_length: int, weak: boolean>>",
    )
    match_lengths = array(
        *[_get_match_lengths(col("row.text"), detector) for detector in all_detectors]
    )
    detector_window = Window.partitionBy("document", "detector").orderBy("number")
    document_window = Window.partitionBy("document").orderBy("start")
    return (
        candidates.select(
            "document", posexplode(match_lengths).alias("detector", "matches")
        )
        .select("document", "detector", posexplode("matches").alias("number", "match"))
        .repartition("document")
        .withColumn(
            "end",
            F.sum(expr("match.gap + match.whole")).over(detector_window).cast("int"),
        )
        .withColumn("traits", get(detector_metadata, col("detector")))
        .where("match.value >= traits.min_length")
        .withColumns(
            {
                "start": expr("end - match.whole"),
                "value_start": expr("end - match.value"),
            }
        )
        .select(
            "document",
            "detector",
            "start",
            "end",
            "value_start",
            "traits.kind",
            "traits.role",
            "traits.weak",
        )
        .withColumn(
            "scope",
            count_if(col("role") == _SCOPE_END_DETECTOR.role).over(document_window),
        )
        .withColumn(
            "only_weak",
            F.min("weak").over(Window.partitionBy("document", "start", "end")),
        )
        .where(
            (col("role") != _SCOPE_END_DETECTOR.role)
            & (col("weak") == col("only_weak"))
        )
        .drop("only_weak")
    )


def _link_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Find the roles each match is linked to, using a binned range join.

    Bins are ``reach`` characters wide, so a match starting within that distance of another's end is in the same
    bin or the next. Matches per bin are bounded, which keeps the join linear even for a very large scope.
    """
    match_struct = struct("detector", "start", "end", "role")
    bins = expr(f"explode(array(end div {reach}, end div {reach} + 1))")
    left_df = matches.select(
        "document", "scope", match_struct.alias("a"), bins.alias("cell")
    )
    right_df = matches.select(
        "document",
        "scope",
        match_struct.alias("b"),
        expr(f"start div {reach}").alias("cell"),
    )
    return (
        left_df.join(right_df, ["document", "scope", "cell"])
        .where(expr("b.start - a.end").between(0, reach))
        .where((col("a.role") == SECRET) != (col("b.role") == SECRET))
        .selectExpr("document", "stack(2, a, b.role, b, a.role) AS (part, other)")
        .groupBy("document", "part.detector", "part.start")
        .agg(sort_array(collect_set("other")).alias("linked_to"))
    )
