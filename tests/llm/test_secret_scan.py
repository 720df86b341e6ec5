"""Tests for secret scanning. All credentials are fake: handwritten or from a seeded generator."""

import random
import re
import string

import pytest
from pyspark.sql.functions import array, col, expr, rand

from dealmill.llm.forest import Forest
from dealmill.llm.secret_scan import REDACTED, SecretScanner, run_secret_scan
from tests.helpers import assert_same_rows, make_df, physical_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def made_up(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def fake_hex(seed, length=40):
    return made_up(seed, length, "0123456789abcdef")


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.for_corpus(
        documents(spark, [(n, generate_text(n, 300)) for n in range(20)])
    )


def test_distinguishes_secrets_from_non_secrets_on_unseen_data(spark, scanner):
    def generate_cases(n):
        yield f'DB_PASSWORD="{made_up(n, 18)}"', True
        yield f"authToken: '{fake_hex(n, 48)}'", True
        yield f"use {'AKIA' + made_up(n, 16).upper()} here", True
        yield f"{'ghp' + '_' + made_up(n, 36)}", True
        yield f"mysql://root:{made_up(n, 14)}@host", True
        yield f"fixed in commit {fake_hex(n)}", False
        yield f"ETag: {fake_hex(n, 32)}", False
        yield f"order {made_up(n, 16, string.digits)}", False
        yield f"api_key = {'x' * (16 + n % 9)}", False
        yield "_".join(re.findall("[a-z]{3,}", generate_text(n, 12))[:5]), False

    labelled = [case for n in range(60) for case in generate_cases(n)]
    rows = [
        (n, f"{generate_text(n, 9)} {text} {generate_text(-n, 9)}")
        for n, (text, _) in enumerate(labelled)
    ]
    scanned = scanner.scan(documents(spark, rows)).collect()
    assert sum(bool(row.findings) for row in scanned) > 0.98 * len(rows)
    assert sum(
        row.n_secrets == labelled[row.doc_id][1] for row in scanned
    ) > 0.97 * len(rows)


def test_fully_redacts_values_after_credential_keyword(spark, scanner):
    # These passwords are fake test data.
    cases = [
        ('password = "{}"', "P@ssw0rd!2024"),
        ('password = "{}"', "Summer2024@corp"),
        ("password =  {}", made_up(1, 10)),
        ("password:\t{}", made_up(2, 10)),
        ("password" + " " * 90 + "=\n" + " " * 90 + "{}", made_up(3, 10)),
        ("my access key is {}.", "Xk29fLq81z"),
        ("login --password {} --verbose", "a7&Kq(2?xZ"),
        ("'pwd': '{}',", "Blue 7xQ2 horse41!"),
        ('dbPassword := "{}"', r"k9\"Tq@4xW"),
        ("DATABASE_ADMIN_PASSWORD={}", "q7@Lm2&xV"),
        (
            'secret: "ask for the sample client or use {} here"',
            "AKIA" + made_up(4, 16).upper(),
        ),
        ("auth https://example.com/api/client?token={}", fake_hex(5)),
    ]
    rows = [(n, template.format(value)) for n, (template, value) in enumerate(cases)]
    expected = [template.format(REDACTED) for template, _ in cases[:-2]]
    expected += [f'secret: "{REDACTED}"', f"auth {REDACTED}"]
    assert [
        row.text for row in scanner.scan(documents(spark, rows)).collect()
    ] == expected


def test_preserves_prose_and_code_after_credential_keyword(spark, scanner):
    texts = [
        "The key to it is a token of thanks, so pass it on.",
        "A password is required. Was the secret kept? The key insight came in pass 2.",
        'password = "" or password = "${DB_PASSWORD}" or password = "<your password>"',
        'token = read_token() or key = os.environ["HOME"] or password = None',
    ]
    scanned = scanner.scan(documents(spark, list(enumerate(texts)))).collect()
    assert [row.text for row in scanned] == texts


def test_fully_redacts_key_blocks_with_headers_or_escaped_newlines(spark, scanner):
    def make_key_block(label, line_end="\n", headers=(), lines=9):
        body = [
            *headers,
            *[made_up(n, 64) for n in range(lines)],
            made_up(99, 6) + "==",
        ]
        return line_end.join(
            [f"-----BEGIN {label}-----", *body, f"-----END {label}-----"]
        )

    encryption_headers = [
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{fake_hex(1, 32)}",
        "",
    ]
    blocks = [
        make_key_block("RSA PRIVATE KEY", headers=encryption_headers),
        make_key_block("PRIVATE KEY", line_end="\\n"),
        make_key_block("PGP PRIVATE KEY BLOCK", headers=["Version: 2.0 (made-up)", ""]),
        make_key_block("PRIVATE KEY", line_end="-\n", lines=5_000).replace(
            "------", "-----"
        ),
    ]
    rows = [(n, f"before {text} after") for n, text in enumerate(blocks)]
    scanned = scanner.scan(documents(spark, rows)).collect()
    assert [row.text[:40] for row in scanned] == [f"before {REDACTED} after"] * len(
        blocks
    )


def test_finding_offsets_match_redacted_spans(spark, scanner):
    secret, digest = fake_hex(1), fake_hex(2)
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    body = [made_up(n, 64) for n in range(9)]
    block = "\n".join([pem_boundary.format("BEGIN"), *body, pem_boundary.format("END")])
    text = f'漢👋 commit {digest}, token = "{secret}"\n{block}'
    scanned_df = scanner.scan(documents(spark, [(1, text)]))
    (row,) = scanned_df.collect()

    assert row.text == text.replace(secret, REDACTED).replace(block, REDACTED)
    matches = [(text[f.start : f.start + f.length], f.is_secret) for f in row.findings]
    assert matches == [(digest, False), (secret, True), (block, True)]
    assert not re.search("Python|Exchange|from_json", physical_plan(scanned_df))


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark, scanner):
    long_text = "".join(f'token = "{fake_hex(n)}"\n' for n in range(5_000))
    df = with_clashing_columns(documents(spark, [*edge_case_rows(), (1, long_text)]))
    scanned_df = scanner.scan(df)
    expected = [(*row, 0) for row in edge_case_rows()] + [
        (1, f'token = "{REDACTED}"\n' * 5_000, 5_000)
    ]
    assert_same_rows(scanned_df.select("doc_id", "text", "n_secrets"), expected)
    assert scanned_df.columns == [*df.columns, "n_secrets"]
    assert scanner.scan(documents(spark, [])).isEmpty()


def test_scanner_learns_from_reviewed_findings(spark):
    labels_by_path = {"tests/data.py": False, "config/live.env": True}
    reviewed = [
        (fake_hex(n), "key=", None, *case)
        for n in range(40)
        for case in labels_by_path.items()
    ]
    reviewed += [(None, None, None, None, True), (fake_hex(0), "", "", "", None)]
    scanner = SecretScanner.fit(
        make_df(spark, FINDINGS_SCHEMA, reviewed), dictionary=["key"]
    )
    rows = [(1, f"key={fake_hex(99)}", "en", path) for path in labels_by_path]
    scanned = scanner.scan(documents(spark, rows)).collect()
    assert {row.source: row.n_secrets for row in scanned} == labels_by_path


def test_forest_learns_xor_of_two_features(spark):
    points_df = spark.range(2_000).select(
        "id", array(rand(1), rand(2)).alias("features")
    )
    points_df = points_df.withColumn(
        "label", expr("(features[0] > 0.3) != (features[1] > 0.6)")
    )
    forest = Forest.fit(points_df.filter("id % 2 = 0"), trees=5, max_rows=800)
    held_out_df = points_df.filter("id % 2 = 1")
    predicted = forest.vote_share(col("features")) >= 0.5
    assert held_out_df.filter(predicted == col("label")).count() > 940
    with pytest.raises(ValueError, match="no labelled rows"):
        Forest.fit(points_df.limit(0))


def test_query_redacts_only_secret_tokens(spark, medium_book):
    scanned = {row.doc_id: row for row in run_secret_scan(spark, medium_book).collect()}
    token_pattern = re.compile(r'(?i)(?<=token = ")[0-9a-f]{40}')
    expected = {
        row["doc_id"]: token_pattern.sub(REDACTED, row["text"])
        for row in read_table_rows(medium_book)
    }
    assert sum(row.n_secrets for row in scanned.values()) > 5
    assert [
        doc_id for doc_id, text in expected.items() if scanned[doc_id].text != text
    ] == []
