"""The secret scan against plain regular expressions, and its ledger.  All
secrets here are made up for the tests."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from estatelens.llm import secrets

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")
GENERAL = secrets.RULES[:3]
SCHEMA = "path string, commit int, text string, spans int, blob string"


def expected_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in _ACCESS.finditer(text) if len(m.group()) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in _HEX.finditer(text) if len(m.group()) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def invented_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["password", "PASSWD", "token", "secret", "api_key", "ApiKey", '"', "'", " ", "  ", ":", "=", "\n", "é", "😀"]
    parts += ["AKIA", "AKIAAKIA", "ABCDEF123456", "0123456789abcdef", "deadbeef", "x", "ſecret", "toKen", "a.b-c/d+e_f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    very_long = "word " * 200_000 + "token=abcdefghijklmnop " + "f" * 100_000 + " 0123456789abcdef" * 5_000
    return [None, "", "token=", "secret=token: abcdefghijklmnop", very_long, *texts, *texts[:5]]


def listed(spans) -> list[tuple[str, int, int]]:
    return [(s.kind, s.start, s.end) for s in spans]


@pytest.fixture(scope="module")
def versions(spark):
    rows = [(f"f{i % 50}", i, text, 7, "x") for i, text in enumerate(invented_texts())]
    return spark.createDataFrame([*rows, (None, None, "token=abcdefghijkl", None, None)], SCHEMA).repartition(3)


def test_spans_equal_plain_matching(versions):
    texts = {r.commit: r.text for r in versions.collect()}
    found = secrets.find_secrets(versions, rules=GENERAL)
    assert found.columns == ["path", "commit", "blob", "spans"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert listed(row.spans) == expected_spans(texts[row.commit]), texts[row.commit]
    assert secrets.find_secrets(versions.limit(0)).count() == 0


def test_further_rules_add_spans(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIabc+/=\n-----END RSA PRIVATE KEY-----"
    texts = {
        "private_key": key,
        "web_token": "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl",
        "host_token": "ghp_" + "aB3" * 12,
        "url_login": "postgres://user:pass@",
    }
    rows = spark.createDataFrame([(k, f"x {t} y") for k, t in texts.items()], "kind string, text string")
    for row in secrets.find_secrets(rows).collect():
        assert (row.kind, 2, 2 + len(texts[row.kind])) in listed(row.spans)


def test_only_unseen_contents_and_rule_versions_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")

    def scanned() -> list[tuple[int, list[str]]]:
        table = spark.read.schema(secrets.LEDGER_SCHEMA).parquet(ledger)
        return sorted((tuple(sorted(r.rules)), r.n) for r in table.groupBy("rules").agg(F.count("*").alias("n")).collect())

    first = spark.createDataFrame([("a", "token=abcdefghijkl"), ("b", "nothing"), ("c", "nothing")], "path string, text string")
    keys = tuple(sorted(rule.key for rule in GENERAL))
    before = secrets.find_secrets(first, ledger, GENERAL).orderBy("path").collect()
    assert scanned() == [(keys, 2)]
    assert secrets.find_secrets(first, ledger, GENERAL).orderBy("path").collect() == before
    assert scanned() == [(keys, 2)]

    more = first.union(spark.createDataFrame([("d", "token=abcdefghijkl"), ("e", "new")], "path string, text string"))
    found = {r.path: listed(r.spans) for r in secrets.find_secrets(more, ledger, GENERAL).collect()}
    assert scanned() == [(keys, 3)] and found["d"] == found["a"] == [("assign", 0, 18)]

    # A new version of one rule is the only one to run again, and replaces the old.
    stricter = (replace(GENERAL[0], least=13, version=2), *GENERAL[1:])
    found = {r.path: listed(r.spans) for r in secrets.find_secrets(more, ledger, stricter).collect()}
    assert scanned() == [(keys, 3), (("assign@2",), 3)] and not any(found.values())

    # Lost and repeated batches of the ledger do no harm.
    spark.read.schema(secrets.LEDGER_SCHEMA).parquet(ledger).limit(3).write.mode("append").parquet(ledger)
    found = {r.path: listed(r.spans) for r in secrets.find_secrets(more, ledger, GENERAL).collect()}
    assert found["a"] == [("assign", 0, 18)]
