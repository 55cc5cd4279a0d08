"""Tests for parsing and building raw MIME messages. All messages, including malformed ones, are synthetic."""

import email
import email.policy
import random

from pyspark.sql.functions import array, lit

from ledgerspark.functions import mime
from ledgerspark.functions.encoding import to_octets
from tests.support import evaluate_expression


def decode_messages(spark, messages):
    def extract_subject_and_body(data):
        return array(mime.subject(to_octets(data)), mime.body_text(to_octets(data)))

    return [
        tuple(pair)
        for pair in evaluate_expression(
            spark, extract_subject_and_body, messages, "binary"
        )
    ]


def make_random_mime_entity(rng, depth=0) -> bytes:
    """Generate a random MIME message or part with LF line endings."""
    headers = rng.sample(
        [
            *(b"Subject: First", b"SUBJECT:\t folded\n  twice\n\tover ", b"subject:"),
            b"Subject: =?utf-8?q?caf=C3=A9?=",
            *(
                b"X-Subject: other",
                b"X-Note: long\n Subject: hidden",
                b"Content-Transfer-Encoding: base64",
            ),
        ],
        rng.randint(0, 3),
    )
    if depth < 2 and rng.random() < 0.5:
        boundary = (
            rng.choice([b"b", b"=_a.b(c)+", b"with space", b"\\Ex"]) + b"%d" % depth
        )
        quoted = (
            b'"%b"' % boundary
            if not boundary.isalnum() or rng.random() < 0.5
            else boundary
        )
        content_type = (
            rng.choice(
                [b"multipart/mixed; boundary=", b"Multipart/Related; a=b;\n BOUNDARY="]
            )
            + quoted
        )
        lines = [rng.choice([b"", b"preamble"])]
        for _ in range(rng.randint(1, 3)):
            lines += [
                b"--" + boundary + rng.choice([b"", b" \t"]),
                make_random_mime_entity(rng, depth + 1),
            ]
        content = b"\n".join(
            [*lines, b"--" + boundary + rng.choice([b"--", b"--\n", b"-- \nepilogue"])]
        )
    else:
        content_type, charset = rng.choice(
            [
                (None, "utf-8"),
                (b"text/plain", "utf-8"),
                (b'TEXT/html; Charset="UTF-8"', "utf-8"),
                (b"text/plain; charset=utf8", "utf-8"),
                (b"text/plain; format=flowed;\n charset=iso-8859-1", "latin-1"),
                (b"text/plain; charset=latin-1", "latin-1"),
                (b"text/plain; charset=windows-1252", "cp1252"),
                (b"text/plain; charset=x-unknown", "latin-1"),
                (b"nonsense", "latin-1"),
                (b"application/pdf", "latin-1"),
            ]
        )
        lines = [
            "",
            "Café £5",
            "Subject: in the body",
            "--b0x",
            "a --b0",
            "QW1vdW50=3D",
            " ",
        ]
        content = "\n".join(rng.choices(lines, k=rng.randint(0, 4))).encode(charset)
    if content_type:
        headers.insert(rng.randint(0, len(headers)), b"Content-type: " + content_type)
    return b"".join(header + b"\n" for header in headers) + b"\n" + content


def test_subject_and_body_match_stdlib_parser(spark):
    rng = random.Random(3)
    messages = [
        make_random_mime_entity(rng).replace(b"\n", rng.choice([b"\n", b"\r\n"]))
        for _ in range(2000)
    ]
    messages += [data[: rng.randrange(len(data))] for data in messages]
    for data, actual in zip(messages, decode_messages(spark, messages), strict=True):
        parsed = email.message_from_bytes(data)
        parts = parsed.get_payload() if parsed.is_multipart() else [parsed]
        texts = [
            part.get_payload()
            for part in parts
            if part.get_content_type().startswith("text/")
        ]
        assert actual == (parsed["Subject"], "".join(texts)), data


def test_malformed_messages_are_parsed_best_effort(spark):
    multipart_header = b"Content-Type: multipart/mixed; boundary=b\n\n"
    cases = {
        b"": (None, ""),
        b"Subject: only": ("only", ""),
        b"Subject: caf\xc3\xa9\n\n": ("caf��", ""),
        b"To: x\nno header\nSubject: late\n": (None, "no header\nSubject: late\n"),
        b"Content-Type: text/plain; charset=utf-8\n\n\xc3\xa9 \xe2\x82 \xff": (
            None,
            "é � �",
        ),
        b"Content-Type: multipart/mixed\n\nno boundary": (None, ""),
        multipart_header + b"never opened": (None, ""),
        multipart_header + b"--b\n\nnever closed": (None, "never closed"),
        multipart_header
        + b"--b\n--b\n\ntext\n--b--\n--b\n\nafter the end": (None, "text"),
    }
    assert dict(zip(cases, decode_messages(spark, cases), strict=True)) == cases


def test_invalid_utf8_replacement_matches_stdlib_codec(spark):
    rng = random.Random(2)
    octets = b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe2\xed\xf0\xf1\xf4\xf5"
    bodies = [bytes(rng.choices(octets, k=8)) for _ in range(2000)]
    actual = decode_messages(
        spark,
        [b"Content-Type: text/plain; charset=utf-8\n\n" + body for body in bodies],
    )
    assert actual == [(None, body.decode(errors="replace")) for body in bodies]


def test_large_message_is_not_truncated(spark):
    body = "é line\r\n" * 200_000
    headers = (
        b"X-Pad: a\r\n b\r\n" * 50_000
        + b"Subject: s\r\nContent-Type: text/plain; charset=utf-8\r\n\r\n"
    )
    assert decode_messages(spark, [headers + body.encode() + b"\xff"]) == [
        ("s", body + "�")
    ]


def test_built_message_round_trips_without_header_injection(spark):
    texts = ["plain", "crème 🌮 " * 30, "x\r\nBcc: someone@post.example"]

    def build_message(text):
        return mime.build_plain_text_message(
            lit("a@post.example"), lit("b@post.example"), text, text
        )

    for text, raw_message in zip(
        texts, evaluate_expression(spark, build_message, texts), strict=True
    ):
        parsed = email.message_from_string(raw_message, policy=email.policy.default)
        assert (parsed["Subject"], parsed.get_content(), parsed["Bcc"]) == (
            text,
            text,
            None,
        )
        assert max(map(len, raw_message.splitlines())) <= 76
