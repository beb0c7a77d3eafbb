"""Tests for secret scanning. All passwords, keys and tokens here are fake test values."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm.assignments import parse_assignments
from obsflow.llm.secret_scan import document_secrets, find_secrets
from obsflow.llm.tables import read_documents
from tests.compare import get_physical_plan, to_sorted_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)

BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [*"\"'`=:+.\\<>/(){}$ \n", "a", "f", '"""', "${a}", "token"]
# Maps each synthetic code snippet to the literals that flow into a sensitive identifier.
LITERAL_CASES = {
    'dbPassword: str = "n0t r3al!"': ["n0t r3al!"],
    'const clientSecret = `f4ke-f4ke`; let user = "someone1"': ["f4ke-f4ke"],
    '{"auth": {"private_key": "f4ke\\"Key", "name": "Example1"}}': ['f4ke\\"Key'],
    "$conf['DB_PASS'] => 'm4de' . 'up99';": ["m4de", "up99"],
    "export SIGNING_KEY_PROD=f4keF4ke\nspring.datasource.password: pa$sw0rd": [
        "f4keF4ke",
        "pa$sw0rd",
    ],
    "<server><passphrase>f4keF4ke</passphrase><id>server12</id></server>": ["f4keF4ke"],
    'url := "Server=db1;User=me;Pwd=f4keF4ke;"': ["f4keF4ke"],
    "run --api-key=f4keF4ke --port=123456": ["f4keF4ke"],
    'a = "q7Lx"; b = a + "9fTz2"; other = "unused12"; db_password = b': [
        "q7Lx",
        "9fTz2",
    ],
    'x = "f4ke"\ny = "F4ke"\nsecret = x+y': ["f4ke", "F4ke"],
    'PART=f4keF4ke\nACCESS_TOKEN="${PART}-tail"': ["f4keF4ke", "-tail"],
    'k = "f4keF4ke"\nheaders["Authorization"] = f"Bearer {k}"': ["f4keF4ke", "Bearer "],
    'v = "first111"\nv = "second22"\npassword = v': ["second22"],
    'private_key = """line0ne\nlineTw0"""': ["line0ne\nlineTw0"],
    'password = os.environ["DB_PASSWORD1"]\ntoken = fetch_token2("name")': [],
    'password = "${DB_PASSWORD1}"\napi_key = "<your key here>"\nsecret = "changeme"\ntoken = "xxxxxxxx"': [],
    'token_url = "https://example.org/v1"\nmax_tokens = 123456\nbypass = "f4keF4ke"\npassword_file = "/etc/pw1"': [],
    'if password == "f4keF4ke": pass': [],
    "The secret: practice, and a token: gratitude.": [],
}


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_base_matches_patterns(spark, data_dir: str) -> None:
    texts = dict(
        to_sorted_rows(read_documents(spark, data_dir).select("doc_id", "text"))
    )
    result_df = document_secrets(spark, data_dir)
    rows = to_sorted_rows(result_df)
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(result_df)
    for doc_id, *counts, digest, spans in rows:
        base_spans = find_base_spans(texts[doc_id] or "")
        expected_spans = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind, *_ in BASE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("literal")
        ] == expected_spans


def test_base_spans_match_patterns_on_sample_data(spark, sample_dir):
    assert_base_matches_patterns(spark, sample_dir)


def test_base_spans_match_patterns_on_boundary_cases(spark, tmp_path):
    prefixes = ("AKIA", "AKIA" * 2, "ab", "Token= '")
    texts = [
        *(
            f"😀 {prefix}{'0' * padding}"
            for prefix in prefixes
            for padding in (5, 6, 15, 16, 21, 22)
        ),
        "token=abc password=secret=abcdefgh",
        "pa\u017f\u017fword=abcdefgh to\u212aen=abcdefgh APIKEY' : abcdefgh",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_base_matches_patterns(spark, str(tmp_path))


def test_detects_literals_assigned_to_sensitive_names(spark):
    rows = find_secrets(documents(spark, enumerate(LITERAL_CASES))).collect()
    actual = {
        row.text: [
            row.text[s.start : s.end] for s in row.secrets if s.kind == "literal"
        ]
        for row in rows
    }
    assert actual == LITERAL_CASES


def test_handles_edge_case_rows(spark):
    code = 'v = "f4keF4ke"; key = v; password = v; secret = v'
    rows = [
        (1, None),
        (2, ""),
        (3, "word " * 400_000 + code),
        (None, code),
        (None, code),
    ]
    scanned_df = find_secrets(
        with_colliding_columns(documents(spark, rows)).selectExpr("*", "0 AS secrets")
    )
    actual = to_sorted_rows(
        scanned_df.selectExpr("doc_id", "secrets.start", "secrets.target")
    )
    assert actual == [
        (1, [], []),
        (2, [], []),
        (3, [2_000_005], ["password"]),
        *[(None, [5], ["password"])] * 2,
    ]
    assert_colliding_columns_preserved(scanned_df)
    assert find_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "a:",
        "a:a",
        'a="',
        "a='''",
        "a=a+a\n",
        'a=a + "x"\n',
        "<a>",
        "a=${",
        "a= ",
        "a.",
        "a=(",
        "a:b\\",
    ],
)
@pytest.mark.parametrize("tail", ["", "("])
def test_lexer_runs_in_linear_time_on_adversarial_input(piece, tail):
    for repeats, max_seconds in ((8_000, 1), (40_000, 5)):
        start_time = time.process_time()
        parse_assignments(f"a=1\n{piece * repeats}{tail}")
        assert time.process_time() - start_time < max_seconds


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_literal_spans_are_within_text_bounds(text):
    assert all(
        0 <= start < end <= len(text)
        for assignment in parse_assignments(text)
        for start, end in assignment.literals
    )
