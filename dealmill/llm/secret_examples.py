"""Synthetic labelled findings to bootstrap a secret scanner until reviewed findings are available.

Each value is generated from a hash of its row number, in the published format of a credential or
of a look-alike. It is embedded in a typical context and surrounded by words from the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    sha2,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from dealmill.llm.corpus import let, stage

# Value templates: SQL expressions over the random strings ``hex``, ``alnum`` and ``digits``, a
# length ``n`` from 20 to 64, and dictionary words ``w``.
PROVIDER_KEY_TEMPLATES = (
    "concat('AKIA', upper(left(alnum, 16)))",
    "concat('AIza', left(alnum, 35))",
    "concat('ghp_', left(alnum, 36))",
    "concat('sk_live_', left(alnum, 24))",
    "concat('sk-', left(alnum, n))",
    "concat_ws('-', 'xoxb', left(digits, 12), right(digits, 12), left(alnum, 24))",
    "concat('eyJ', left(alnum, 33), '.eyJ', reverse(alnum), '.', right(alnum, 43))",
    "concat('-----BEGIN PRIVATE KEY-----\\n', repeat(concat(left(alnum, 64), '\\n'), n - 19),"
    " '-----END PRIVATE KEY-----')",
)
RANDOM_TOKEN_TEMPLATES = ("left(alnum, n)", "base64(unhex(left(hex, 2 * n)))")
DIGEST_TEMPLATES = (
    "left(hex, 32)",
    "left(hex, 40)",
    "left(hex, 64)",
    "left(hex, n - 4)",
    "upper(left(hex, n))",
    "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
)
PASSWORD_TEMPLATES = (
    "left(alnum, 8 + n % 12)",
    "concat(left(alnum, 5), '!', right(alnum, 4 + n % 6))",
    "concat(initcap(w[0]), left(digits, 4), '!')",
    "concat(left(alnum, 1 + n % 6), substr('@&?([{<#', 1 + n % 8, 1), right(alnum, 4 + n % 7))",
    "concat(initcap(w[0]), left(digits, 1 + n % 4), substr('@&?#%', 1 + n % 5, 1), w[1])",
    "concat(translate(initcap(w[0]), 'aeio', '@310'), '!', left(digits, 1 + n % 4))",
    "concat(w[0], left(digits, 1 + n % 4))",
    "concat(initcap(w[0]), ' ', left(alnum, 4), ' ', w[1], left(digits, 2), '!')",
)
BENIGN_TEMPLATES = (
    "concat(w[0], w[1], w[2])",
    "upper(concat(w[0], w[1], w[2]))",
    "concat(w[0], initcap(w[1]), initcap(w[2]), initcap(w[3]))",
    "concat_ws('_', w[0], w[1], w[2], left(digits, n % 5))",
    "concat_ws('-', w[0], w[1], w[2], w[3])",
    "upper(concat_ws('_', w[0], w[1], w[2]))",
    "concat_ws('/', '', w[0], w[1], left(digits, 4), w[2])",
    "concat(w[0], '.', w[1], '.com')",
    "left(digits, 8 + n % 17)",
    "concat('2024-', left(digits, 2), '-', right(digits, 2), 'T', substr(digits, 5, 6), 'Z')",
    "repeat(left(alnum, 1), n - 12)",
    "concat('sk-', repeat('x', n))",
    "concat('YOUR_', upper(w[0]), '_KEY_HERE')",
    "concat('$', upper(w[0]), '_PASSWORD')",
    "concat('${', upper(w[0]), '_', upper(w[1]), '}')",
    "concat('<', w[0], substr(' _-', 1 + n % 3, 1), w[1], '>')",
    "concat(w[0], substr('._', 1 + n % 2, 1), reverse(w[1]), '(', left(w[2], n % 5), ')')",
    "concat(left(w[0], 2), '.', reverse(w[1]), '[\"', upper(w[2]), '\"]')",
    "concat(if(n % 3 = 0, initcap(w[0]), w[0]), substr('?!)', 1 + n % 8, 1))",
    "left(if(n % 3 = 0, initcap(reverse(w[0])), reverse(w[0])), 1 + n % 11)",
    "concat_ws(' ', initcap(w[0]), w[1], w[2])",
    "concat(left(digits, 1 + n % 4), substr('th%', 1 + n % 5, 2))",
    "concat(left('(', n % 2), w[0], substr('’-', 1 + n % 3, 1), left(w[1], 1 + n % 5))",
)

# (prefix, suffix) pairs that surround a value.
SECRET_CONTEXTS = (
    ('token = "', '"'),
    ("API_KEY=", "\n"),
    ('"client_secret": "', '",'),
    ("password: ", "\n"),
    ("Authorization: Bearer ", "\n"),
    ("aws_secret_access_key = ", "\n"),
    ("postgres://admin:", "@db/main"),
    ("my access key is ", ""),
)
DIGEST_CONTEXTS = (
    ("commit ", ""),
    ("sha256: ", "\n"),
    ('checksum = "', '"'),
    ('"request_id": "', '",'),
    ("uuid=", "\n"),
    ("", " (md5)"),
)
NEUTRAL_CONTEXTS = (("", ""), ("", "."), ('"', '"'), ("value = ", "\n"))

PRODUCTION_PATHS = ("", "web", "forum", "src/app.py", ".env", "config/production.yaml")
SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "package-lock.json")


def starter_findings(
    spark: SparkSession, dictionary: Sequence[str], n_rows: int = 20_000
) -> DataFrame:
    """Generate findings with ``value``, ``before`` and ``after`` text, ``path`` and ``is_secret``.

    A provider key is always labelled secret. A random token is secret unless it is in a digest
    context, or in a neutral context in a sample file. A digest is secret only in a secret context,
    as is a password outside sample files. Names, numbers and placeholders are never secret.
    """
    in_secret_context = col("setting") == 0
    in_digest_context = col("setting") == 1
    is_production = col("path").isin(*PRODUCTION_PATHS)
    label_rules = [
        (PROVIDER_KEY_TEMPLATES, lit(True)),
        (
            RANDOM_TOKEN_TEMPLATES,
            in_secret_context | (~in_digest_context & is_production),
        ),
        (DIGEST_TEMPLATES, in_secret_context),
        (PASSWORD_TEMPLATES, in_secret_context & is_production),
        (BENIGN_TEMPLATES, lit(False)),
    ]
    labelled_values = [
        struct(expr(template).alias("value"), is_secret.alias("is_secret"))
        for templates, is_secret in label_rules
        for template in templates
    ]
    contexts = [
        _choose_by_hash("wording", [lit(list(pair)) for pair in context_pairs])
        for context_pairs in (SECRET_CONTEXTS, DIGEST_CONTEXTS, NEUTRAL_CONTEXTS)
    ]

    words = split(lit(" ".join(dictionary)), " ")
    digest = sha2(col("id").cast("string"), 512)
    template_inputs_df = spark.range(n_rows, numPartitions=1).select(
        "id",
        digest.alias("hex"),
        translate(base64(unhex(digest)), "+/=\r\n", "").alias("alnum"),
        translate(digest, "abcdef", "").alias("digits"),
        (20 + _hash_bucket("length", 45)).alias("n"),
        array(
            *[words[_hash_bucket(f"word {n}", len(dictionary))] for n in range(12)]
        ).alias("w"),
        _choose_by_hash(
            "path", [lit(path) for path in PRODUCTION_PATHS + SAMPLE_PATHS]
        ).alias("path"),
        _hash_bucket("setting", len(contexts)).alias("setting"),
    )
    generated_df = template_inputs_df.withColumns(
        {
            "shape": _choose_by_hash("shape", labelled_values),
            "sides": array(*contexts)[col("setting")],
        }
    )
    findings_df = generated_df.select(
        "shape.value",
        concat_ws(" ", F.slice("w", 5, 4), col("sides")[0]).alias("before"),
        concat_ws(" ", col("sides")[1], F.slice("w", 9, 4)).alias("after"),
        "path",
        "shape.is_secret",
    )
    return stage(findings_df, "starter-findings")


def _hash_bucket(salt: str, n_buckets: int) -> Column:
    return pmod(xxhash64(lit(salt), "id"), lit(n_buckets)).cast("int")


def _choose_by_hash(salt: str, choices: Sequence[Column]) -> Column:
    def select_choice(bucket: Column) -> Column:
        return coalesce(
            *[when(bucket == i, choice) for i, choice in enumerate(choices)]
        )

    return let(_hash_bucket(salt, len(choices)), select_choice)
