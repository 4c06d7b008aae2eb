"""Held-back row counts per input and reason, against the per-row checks."""

from __future__ import annotations

from collections import Counter

import pytest

from cardwatch.plans import labelled, messages, quarantine, scoring


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_counts_match_row_checks(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = Counter()
    for source, job in (
        ("card_txns", labelled.validate),
        ("score_requests", scoring.check_requests),
        ("txn_messages", messages.check_messages),
    ):
        for r in job(spark, tables).collect():
            if not r["valid"]:
                assert r["errors"], "a held-back row names at least one reason"
                for reason in r["errors"]:
                    want[(source, reason)] += 1
    out = quarantine.quarantine_counts(spark, tables)
    assert [f.name for f in out.schema.fields] == ["source", "reason", "rows"]
    got = {(r["source"], r["reason"]): r["rows"] for r in out.collect()}
    assert got == dict(want)
    if folder == "odd":
        assert got, "the odd tables hold rows that fail their checks"
