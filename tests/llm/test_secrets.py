import random
import re
from collections import Counter

import pytest

from probewatch.llm import secrets
from probewatch.llm.secrets import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)

# All credentials in this file are fake test values.
KEY_ID = "AKIA" + "MADEUP0123456"
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    "token",
    "Secret",
    "API_KEY",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "😀é",
    "\n",
    "abcdefgh",
]
FRAGMENTS += ["short", "AKIA", "AKIA12345678901", KEY_ID, HEX, HEX[:31]]

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def brute_force_secret_scan(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in matches)


def findings(scanned_df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.findings))) for row in scanned_df.collect()
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_scan_matches_python_regex_reference(
    spark, ledger, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(secrets, "MAX_BROADCAST_BLOBS", broadcast_limit)
    rng = random.Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, HEX, "token: secret: abcdefghij", f"é {HEX} " * 20_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (2, texts[3])]
    scanned_df = ledger.scan(
        add_conflicting_columns(create_documents_df(spark, rows), "blob", "findings"),
        BASE_RULES,
    )
    assert findings(scanned_df) == Counter(
        (doc_id, brute_force_secret_scan(text)) for doc_id, text in rows
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, ledger):
    def count_scanned_pairs():
        return sum(
            len(row.rule_versions) for row in ledger.store.read("scanned").collect()
        )

    rows = [(1, KEY_ID), (2, KEY_ID), (3, "clean")]
    ledger.scan(create_documents_df(spark, rows), BASE_RULES)
    ledger.scan(create_documents_df(spark, rows), BASE_RULES)
    assert count_scanned_pairs() == 2 * 3

    rows += [(4, KEY_ID), (5, HEX)]
    ledger.scan(create_documents_df(spark, rows), BASE_RULES)
    assert count_scanned_pairs() == 3 * 3

    stricter_rules = (*BASE_RULES[:2], SecretRule("hex", r"[0-9a-f]{40,}"))
    actual = findings(ledger.scan(create_documents_df(spark, rows), stricter_rules))
    assert count_scanned_pairs() == 3 * 4
    key_findings = (("access", 0, len(KEY_ID)),)
    assert actual == Counter(
        [(1, key_findings), (2, key_findings), (3, ()), (4, key_findings), (5, ())]
    )


def test_detects_private_keys_web_tokens_and_url_passwords(spark, ledger):
    text = "-----BEGIN RSA PRIVATE KEY----- eyJmadeupxx.eyJmadeupxx.madeupxx db://me:madeup@host"
    (row,) = ledger.scan(create_documents_df(spark, [(1, text)])).collect()
    assert [finding.kind for finding in row.findings] == [
        "private_key",
        "web_token",
        "url_password",
    ]


def test_empty_input(spark, ledger):
    assert ledger.scan(create_documents_df(spark, [])).collect() == []
