"""All credentials in this file are fake test values."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, size

from tallyworks.llm import queries
from tallyworks.llm.secret_rules import BASE_RULES, FORMAT_RULES
from tallyworks.llm.secrets import SecretScanCache
from tests.llm.corpus import EDGE_CASE_DOCS, row_multiset, documents, read_stored_tuples
from tests.support import frame, collect_tuples

HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text):
    rules = [("assign", ASSIGNMENT_PATTERN, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_detected_spans(scanned_df):
    rows = scanned_df.collect()
    return Counter(
        (*row[:-1], tuple((f.kind, f.start, f.end) for f in row[-1])) for row in rows
    )


def test_secret_scan_query_matches_regex_reference(spark, warehouse):
    expected = Counter()
    for doc_id, text in read_stored_tuples(warehouse, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized_spans,
        ] += 1
    assert row_multiset(queries.secret_scan(spark, warehouse)) == expected
    assert any(row[1] for row in expected)


def test_scan_matches_regex_reference_on_edge_cases_and_random_text(
    spark, tmp_path, at_scale
):
    rng = random.Random(0)
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "to\u212aen",
        "passwd=",
        "AKIA",
        "A1" * 4,
        HEX[:12],
    ]
    fragments += [*"=: '\"\n🙂é", "abc", "x"]
    rows = [(n, "".join(rng.choices(fragments, k=80))) for n in range(300)]
    rows += [*EDGE_CASE_DOCS, (None, f"{HEX} " * 20_000), *[(5, HEX)] * 150]
    scanned_df = SecretScanCache(spark, str(tmp_path / "new"), BASE_RULES).scan(
        documents(spark, rows)
    )
    assert collect_detected_spans(scanned_df) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_detects_each_credential_format(spark, tmp_path):
    filler = "Zz9" * 12
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZz9\n-----END RSA PRIVATE KEY-----",
        "session_access": "ASIA" + "Z" * 16,
        "github": "ghp_" + filler,
        "gitlab": "glpat-" + filler,
        "slack": "xoxb-" + filler,
        "stripe": "sk_test_" + filler,
        "google": "AIza" + filler[:35],
        "npm": "npm_" + filler,
        "jwt": f"eyJ{filler}.eyJ{filler}.{filler}",
        "bearer": "Bearer " + filler,
        "url_password": "://me:" + filler,
    }
    assert list(examples) == [rule.kind for rule in FORMAT_RULES]
    docs_df = frame(
        spark, "path string, text string", [(k, f"é {v}@") for k, v in examples.items()]
    )
    expected = Counter(
        (kind, ((kind, 2, 2 + len(text)),)) for kind, text in examples.items()
    )
    assert (
        collect_detected_spans(
            SecretScanCache(spark, str(tmp_path)).scan(docs_df, ["path"])
        )
        == expected
    )


@pytest.mark.parametrize("large", [False, True])
def test_incremental_scan_only_processes_new_blobs_and_changed_rules(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("at_scale")

    def run_scan(history, rules):
        cache = SecretScanCache(spark, str(tmp_path / "ledger"), rules)
        docs_df = frame(spark, "path string, revision bigint, text string", history)
        findings = collect_detected_spans(cache.scan(docs_df, ["path", "revision"]))
        return findings, cache.entries().agg(F.sum(size("versions"))).first()[0]

    history = [("a", 1, HEX), ("a", 2, "removed"), ("b", 1, HEX)]
    assert run_scan(history, BASE_RULES)[1] == 2 * 3

    history += [("moved", 1, HEX), ("c", 1, HEX[:20])]
    expected = Counter(
        (path, revision, reference_spans(text)) for path, revision, text in history
    )
    assert (
        run_scan(history, BASE_RULES)
        == run_scan(history, BASE_RULES)
        == (expected, 3 * 3)
    )

    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[0-9a-f]{20,}")]
    findings, scan_count = run_scan(history, stricter_rules)
    assert scan_count == 3 * 4 and findings - expected == Counter(
        [("c", 1, (("hex", 0, 20),))]
    )


def test_redact_replaces_only_secrets_and_rescan_has_no_findings(spark, tmp_path):
    expected_redactions = {
        f'é🙂 token = "{HEX}" end': 'é🙂 token = "[REDACTED]" end',
        HEX: "[REDACTED]",
        f"{HEX}AKIA{'Z' * 16} {HEX}!": "[REDACTED] [REDACTED]!",
        f"🙂\n{HEX}é" * 30_000: "🙂\n[REDACTED]é" * 30_000,
        "password: short": "password: short",
        'password = "m@de-up!"': 'password = "[REDACTED]"',
        "'Secret': 'made-up#and$more', 1": "'Secret': '[REDACTED]', 1",
        'token: "${FROM_THE_VAULT}" secret: "a, b"': 'token: "${FROM_THE_VAULT}" secret: "a, b"',
        "secret: token: made-up end": "secret: token: [REDACTED] end",
        "ftp://me:made-up@host": "ftp://me:[REDACTED]@host",
    }
    rows = [*EDGE_CASE_DOCS, *((8, text) for text in expected_redactions)]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    cache = SecretScanCache(spark, str(tmp_path / "ledger"))
    redacted_df = cache.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(
        (n, expected_redactions.get(t, t)) for n, t in rows
    )
    assert all(
        text is None or len(text) == n_chars
        for text, n_chars in collect_tuples(redacted_df, "text", "n_chars")
    )
    rescanned_df = cache.scan(documents(spark, enumerate(expected_redactions.values())))
    assert not any(row.findings for row in rescanned_df.collect())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        SecretScanCache(spark, str(tmp_path / "new"))
        .redact(documents(spark, []))
        .count()
        == 0
    )
