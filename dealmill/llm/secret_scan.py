"""Detect and redact credentials.

A permissive regex extracts candidates, and a random forest filters out false positives: digests,
identifiers, paths, numbers and placeholders. Scanning uses only built-in Spark expressions and
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from dealmill.llm.corpus import (
    let,
    read_corpus_table,
    text_or_empty,
    unpack_row,
    pack_row,
)
from dealmill.llm.forest import MAX_TRAINING_ROWS, Forest
from dealmill.llm.secret_examples import starter_findings

REDACTED = "[SECRET]"
DICTIONARY_WORDS = 4_000
DICTIONARY_PAGES = 512
CONTEXT_CHARS = 48

# A private key body may start with headers (e.g. when encrypted) or contain escaped newlines.
_KEY_BODY = r"(?:[\w+/=\s\\:,.()]++|-(?!-))*+"
_KEY_LABEL = r"[A-Z0-9 ]{0,24}PRIVATE KEY(?: BLOCK)?"
_KEY_BLOCK = rf"-----BEGIN {_KEY_LABEL}-----{_KEY_BODY}-----END [A-Z0-9 ]{{0,41}}-----"
_ASSIGNED_VALUE = r"""(?=[!-~]{8})(?<=[:=] ?["']?)(?!//)[\w!#$%*+./^~-]{8,}+={0,2}"""
_PLAIN_WORD = r"(?:[A-Z]?[a-z]++|(?!AKIA|ASIA)[A-Z]++)(?![\w+/-])"
_LONG_TOKEN = (
    r"(?=[\w+/-]{16})(?!" + _PLAIN_WORD + r")[\w+/-]++(?:\.[\w-]{8,}+){0,2}={0,2}"
)
_TOKEN = rf"(?<![A-Za-z0-9])(?:{_KEY_BLOCK}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

# Keywords that indicate a credential, and keywords that indicate a harmless look-alike.
SECRET_WORDS = (
    "auth authorization bearer credential key pass passwd password pwd secret token"
)
DIGEST_WORDS = (
    "checksum commit digest etag guid hash id integrity md5 sha1 sha256 sha512 uuid"
)
PLACEHOLDER_WORDS = (
    "access api changeme client dummy example here placeholder sample test your"
)
SAMPLE_PATH_PATTERN = (
    r"(?i)(?<![a-z])(?:tests?|docs?|examples?|fixtures?|samples?|lock)(?![a-z])"
)
CONFIG_PATH_PATTERN = (
    r"(?i)(?<![a-z])(?:env|conf|config|credentials|secrets?|settings)(?![a-z])"
)

# Match a word in any script, a short number with its unit, or a function call or subscript.
_PROSE_WORD = (
    r"(?:\p{Lu}?[\p{Ll}\p{Lo}\p{M}'’-]++|[\p{Lu}.]{1,8}+|\d{1,4}+[a-z%]{0,2}+)"
)
PROSE_OR_CODE_PATTERN = rf"^(?:\(?{_PROSE_WORD}[)?!]*+|[A-Za-z_.]++[(\[].*[)\]])\z"

# Any value after a credential keyword is a candidate, up to its closing quote or else whitespace.
_WORD_START = r"(?:(?<![A-Za-z])|(?=[A-Z])|(?<=api))"
_SECRET_KEYWORD = rf"{_WORD_START}(?i:{'|'.join(SECRET_WORDS.split())})"
_SEPARATOR = r"""(?:["'\]]{0,2}\s*+(?:=>|:?={1,3}+|:)|\s++is\b:?|\s)"""
_ASSIGNMENT_PREFIX = rf"""(?>(?=[\s:="'\]])(?<={_SECRET_KEYWORD}){_SEPARATOR}|(?<==)(?<={_SECRET_KEYWORD}=))\s*+["']?+"""
_QUOTED = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\r\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_UNQUOTED = rf"""(?!["'])(?:[.,;:"']*+(?:{_KEY_BLOCK}|[^\s.,;:"']))++"""

# Group 1 captures the separator between a keyword and its value, and is not part of the candidate.
CANDIDATE_PATTERN = rf"({_ASSIGNMENT_PREFIX})(?:{_QUOTED}|{_UNQUOTED})|{_TOKEN}"


@dataclass(frozen=True)
class SecretScanner:
    dictionary: tuple[str, ...]
    forest: Forest

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> SecretScanner:
        """Train a scanner on at most ``max_rows`` labelled findings.

        Each has a ``value``, the text ``before`` and ``after`` it, a ``path`` and ``is_secret``.
        Findings without a value or a label are dropped; other nulls are treated as empty strings.
        """
        context_cols = [coalesce(name, lit("")) for name in ("before", "after", "path")]
        features = let(
            col("value"), lambda v: candidate_features(v, *context_cols, dictionary)
        )
        training_df = findings.filter(col("value") != "").select(
            "value",
            features.alias("features"),
            col("is_secret").cast("boolean").alias("label"),
        )
        return cls(tuple(dictionary), Forest.fit(training_df, max_rows=max_rows))

    @classmethod
    def for_corpus(
        cls, documents: DataFrame, findings: DataFrame | None = None
    ) -> SecretScanner:
        """Train a scanner with the corpus's dictionary, on synthetic findings by default."""
        dictionary = build_word_dictionary(documents)
        if findings is None:
            findings = starter_findings(documents.sparkSession, dictionary)
        return cls.fit(findings, dictionary)

    def scan(
        self, documents: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Redact secrets in each row's ``text``, and add ``n_secrets`` and all ``findings``.

        A finding has a candidate's zero-based ``start`` and ``length`` in code points, the fraction
        of trees voting secret as ``score``, and ``is_secret`` if that reaches ``threshold``. It
        never contains the value. A value scores at least as high as any token within it.
        ``path_col`` names the column that holds each document's source path.

        Texts are not truncated. A null text stays null, and null or empty texts have no findings.
        A null path is treated as empty. Rows are scanned independently, so duplicates get equal
        results. Other columns pass through, and an empty input returns no rows.
        """
        text = col("row.text").cast("string")
        pattern = lit(CANDIDATE_PATTERN)
        matches = regexp_extract_all(text_or_empty(), pattern, 0)
        has_matches = F.size("matches") > 0
        prefixes = regexp_extract_all(text, pattern, 1)
        values = zip_with(
            "matches", "leads", lambda m, prefix: substr(m, F.length(prefix) + 1)
        )
        gaps = zip_with(split(text, pattern), "leads", lambda a, b: concat_ws("", a, b))
        scores = transform("described", self._score)
        # Exploding a single-element array stops Spark from evaluating a small local relation during
        # query planning, before it has constant-folded the model.
        scored_df = (
            documents.select(
                pack_row(),
                coalesce(col(path_col).cast("string"), lit("")).alias("path"),
                explode(array(matches)).alias("matches"),
            )
            .withColumn("leads", when(has_matches, prefixes).otherwise(array()))
            .withColumn("values", values)
            .withColumn("gaps", when(has_matches, gaps).otherwise(array(text)))
            .withColumn("described", let(col("gaps"), self._described))
            .withColumns({"scores": scores, "ends": _candidate_end_offsets()})
        )

        def build_finding(candidate: Column) -> Column:
            return struct(
                (candidate["ends"] - F.length(candidate["values"])).alias("start"),
                F.length(candidate["values"]).alias("length"),
                candidate["scores"].alias("score"),
                (candidate["scores"] >= threshold).alias("is_secret"),
            )

        def redact_part(part: Column) -> Column:
            value = when(part["scores"] >= threshold, REDACTED).otherwise(
                part["values"]
            )
            return concat_ws("", part["gaps"], value)

        redacted = concat_ws(
            "", transform(arrays_zip("gaps", "values", "scores"), redact_part)
        )
        return unpack_row(
            scored_df,
            text=when(text.isNotNull(), redacted),
            n_secrets=F.size(F.filter("scores", lambda score: score >= threshold)).cast(
                "bigint"
            ),
            findings=transform(arrays_zip("values", "ends", "scores"), build_finding),
        )

    def _described(self, gaps: Column) -> Column:
        def extract_features(variant: Column) -> Column:
            fields = [variant[name] for name in ("value", "before", "after")]
            return candidate_features(*fields, col("path"), self.dictionary)

        def build_feature_vectors(value: Column, index: Column) -> Column:
            # A long name such as DATABASE_ADMIN_PASSWORD is itself the previous candidate.
            before = _trim_left_context(
                concat_ws("", get("values", index - 1), gaps[index])
            )
            context = array(before, F.left(gaps[index + 1], lit(CONTEXT_CHARS)))
            return transform(
                let(context, lambda c: _expand_candidate(value, c[0], c[1])),
                extract_features,
            )

        return transform("values", build_feature_vectors)

    def _score(self, feature_vectors: Column) -> Column:
        return array_max(transform(feature_vectors, self.forest.vote_share))


def build_word_dictionary(
    documents: DataFrame, size: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the most frequent lower-case ASCII words, plus credential and placeholder keywords."""
    pattern = lit(r"(?<!\p{L})[a-z]{3,24}+(?!\p{L})")
    words_df = documents.select(
        explode(regexp_extract_all(text_or_empty(), pattern, 0))
    )
    top_words_df = (
        words_df.toDF("word")
        .groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    keywords = f"{SECRET_WORDS} {PLACEHOLDER_WORDS}".split()
    return sorted({row.word for row in top_words_df.collect()}.union(keywords))


def candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build features from length, character transitions, dictionary coverage, path and context."""
    length = F.length(value)
    before = _trim_left_context(before)
    after = F.left(after, lit(CONTEXT_CHARS))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def is_preceded_by(keywords: str) -> Column:
        keyword_pattern = rf"{_WORD_START}(?i:{'|'.join(keywords.split())})"
        return before.rlike(rf"{keyword_pattern}(?:\s+is)?\W{{0,6}}\z")

    subwords = regexp_extract_all(value, lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), 0)
    known_words = F.filter(
        subwords, lambda word: _is_in_dictionary(lower(word), dictionary)
    )
    features = [
        length,
        match_rate("[a-z](?=[A-Z])"),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_rate("[0-9](?=[0-9])"),
        match_rate("[A-Z](?=[A-Z])"),
        match_rate(r"(.)(?=\1)"),
        match_rate("(?i)[aeiou](?=[a-z])"),
        match_rate("[0-9A-Fa-f-]"),
        F.length(concat_ws("", known_words)) / length,
        value.rlike(PROSE_OR_CODE_PATTERN),
        path.rlike(SAMPLE_PATH_PATTERN),
        path.rlike(CONFIG_PATH_PATTERN),
        is_preceded_by(SECRET_WORDS) | (before.endswith(":") & after.startswith("@")),
        is_preceded_by(DIGEST_WORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        after.rlike(rf"(?i)^\W{{1,3}}(?:{'|'.join(DIGEST_WORDS.split())})\b"),
    ]
    return array(*[feature.cast("double") for feature in features])


def run_secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Scan all documents for credentials, and return their findings and redacted texts."""
    documents = read_corpus_table(spark, source)
    scanned_df = SecretScanner.for_corpus(documents).scan(documents)
    return scanned_df.select("doc_id", "n_secrets", "findings", "text")


def _trim_left_context(before: Column) -> Column:
    return F.right(regexp_replace(before, r"\s+", " "), lit(CONTEXT_CHARS))


def _expand_candidate(value: Column, before: Column, after: Column) -> Column:
    """Return the full value and each token in it, to catch secrets embedded in a URL or phrase."""
    prefixed_value = concat(lit("="), value)

    def build_variant(*fields: Column) -> Column:
        return struct(
            *[c.alias(name) for c, name in zip(fields, ("value", "before", "after"))]
        )

    def extract_tokens(gaps: Column) -> Column:
        def add_context(token: Column, index: Column) -> Column:
            left = when(index == 0, concat(before, substr(gaps[0], lit(2))))
            right = concat_ws(
                "", gaps[index + 1], when(index + 2 == F.size(gaps), after)
            )
            return build_variant(token, left.otherwise(gaps[index]), right)

        return transform(
            regexp_extract_all(prefixed_value, lit(_TOKEN), 0), add_context
        )

    full_value = array(build_variant(value, before, after))
    return concat(full_value, let(split(prefixed_value, _TOKEN), extract_tokens))


def _is_in_dictionary(word: Column, dictionary: Sequence[str]) -> Column:
    """Look up a word in a single-literal hash table. Thousands of literals would slow planning."""
    buckets = [" "] * DICTIONARY_PAGES
    for entry in dictionary:
        buckets[crc32(entry.encode()) % DICTIONARY_PAGES] += f"{entry} "
    bucket = split(lit("\n".join(buckets)), "\n")[F.crc32(word) % DICTIONARY_PAGES]
    return bucket.contains(concat(lit(" "), word, lit(" ")))


def _candidate_end_offsets() -> Column:
    """Compute prefix sums of gap and value lengths by doubling, to scale to many candidates."""
    lengths = zip_with(
        "values", "gaps", lambda value, gap: F.length(gap) + F.length(value)
    )
    exponents = sequence(lit(0), log2(F.size("gaps")).cast("int"))

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    return aggregate(exponents, F.slice(lengths, 1, F.size("values")), add_shifted)
