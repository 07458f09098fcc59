"""Test the secret scanner against Python's regex engine. All credentials here are fake."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import col

from monthcast.llm import frames
from monthcast.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    collect_sorted_by_id,
    preserves_clashing_columns,
    with_clashing_columns,
    write_corpus,
)
from tests.support import make_df, rows_of

SCHEMA = "doc_id bigint, owner string, repository string, text string"
HEX, OTHER_HEX = (hashlib.sha1(seed).hexdigest() for seed in (b"one", b"two"))
FAKE_SECRET = "Zq7Lm2Xv9Rt4Kp8Wn3Hs6Jd"
PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_secret_matches(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_owner_count_distinguishes_examples_from_live_credentials(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rows = [
        *(
            (i, f"owner{i % 50}", "demo", f"{HEX} {FAKE_SECRET[::-1]}")
            for i in range(300)
        ),
        *((300 + i, "acme", f"service{i}", OTHER_HEX) for i in range(9)),
        (400, None, None, f"use {FAKE_SECRET} in SomeVeryLongClassNameWithVersion2"),
        (401, "acme", "web", "password = changeme"),
    ]
    secrets_df = find_secrets(make_df(spark, rows, SCHEMA))
    assert set(
        secrets_df.groupBy("kind", "n_owners", "n_repositories", "verdict")
        .count()
        .collect()
    ) == {
        ("hex", 50, 50, "example", 300),
        ("hex", 1, 9, "live", 9),
        ("opaque", 1, 1, "live", 1),
        ("assign", 1, 1, "weak", 1),
    }
    assert not any(
        value in str(rows_of(secrets_df)) for value in (HEX, OTHER_HEX, FAKE_SECRET)
    )


def test_redaction_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    text = f"é token='x-{HEX}-y' and api_key={FAKE_SECRET}, {OTHER_HEX}"
    rows = [
        *[(1, "a", "r", text)] * 2,
        (1, "a", "r", f"{HEX}!"),
        (None, None, None, HEX),
        (2, "a", "r", None),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, rows, SCHEMA), "kind", "start", "spans"
    )
    secrets_df = find_secrets(docs_df)
    assert dict(secrets_df.groupBy("kind").count().collect()) == {"assign": 2, "hex": 4}
    redacted = rows_of(
        redact_secrets(docs_df, secrets_df.filter(col("verdict") == "live"), "#")
    )
    assert sorted(str(row["text"]) for row in redacted) == [
        "#",
        "#!",
        "None",
        *["é token='#' and api_key=#, #"] * 2,
    ]
    assert preserves_clashing_columns(redacted)
