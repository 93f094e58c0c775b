"""The secret scan on made-up findings: none of the values here is a real
credential."""

from __future__ import annotations

import hashlib
import random
import string

import pytest

from tallyrank.llm.secret_scan import CANDIDATE, scan
from tallyrank.llm.spans import matches

DOCS = "doc_id long, text string, value string, score double"
#: Six kinds of secrets, and what only looks like one.
SECRETS = [
    'password = "{short}!"', "pwd: {letters}", "secret={short}@{short}#", "api_key: {long}",
    'token = "{long}"', "Authorization: Bearer {long}{long}",
]
HARMLESS = [
    "commit {hex}", "password: required", "token = null", "request uuid {hex}", "see /static/images/{word}-page-{digits}.png",
    "the secret: everybody knows",
]


def made(rng: random.Random, form: str) -> str:
    letters, both = string.ascii_letters, string.ascii_letters + string.digits
    return form.format(
        short="".join(rng.choices(both, k=4)), letters="".join(rng.choices("bcdfgjkqvwxz", k=9)),
        long="".join(rng.choices(both, k=32)), hex="".join(rng.choices("0123456789abcdef", k=40)),
        word="".join(rng.choices(letters, k=4)).lower(), digits=rng.randint(1000, 9999),
    )


@pytest.fixture(scope="module")
def findings(spark):
    rng = random.Random(1)
    rows = [(f"they said {made(rng, form)} and", form in SECRETS) for _ in range(60) for form in SECRETS + HARMLESS]
    return spark.createDataFrame(rows, "text string, secret boolean")


def test_every_kind_is_found(spark, findings):
    rng = random.Random(2)
    texts = [(i, f"everybody knows that {made(rng, form)} today") for i, form in enumerate((SECRETS + HARMLESS) * 10)]
    odd = [(1000, None), (1001, ""), (1002, "x" * 20_000), texts[0]]
    docs = spark.createDataFrame([(*t, "clash", 0.0) for t in texts + odd], DOCS)
    rows = scan(docs, findings).collect()
    found = {r.doc_id for r in rows}
    kinds = len(SECRETS + HARMLESS)
    for kind in range(kinds):
        share = sum(i in found for i in range(kind, 10 * kinds, kinds)) / 10
        assert share >= 0.9 if kind < len(SECRETS) else share <= 0.1, (SECRETS + HARMLESS)[kind]
    # Repeated rows are each reported, and values only as digests of the text at their place.
    assert sum(r.doc_id == 0 for r in rows) == 2
    for r in rows:
        assert r.value_sha256 == hashlib.sha256(dict(texts)[r.doc_id][r.start : r.end].encode()).hexdigest()


def test_empty_table(spark, findings):
    assert scan(spark.createDataFrame([], DOCS), findings).count() == 0


def test_given_values_are_candidates_whatever_they_are(spark):
    text = 'password: "a!b@" pwd=xyzw, Secret : öäü! api_key="k-1" monkey: see key: the 0123456789ab'
    values = spark.createDataFrame([(text,)], "text string").select(matches(spark_text(), CANDIDATE)).first()[0]
    assert [v["value"] for v in values] == ["a!b@", "xyzw", "öäü!", "0123456789ab"]


def spark_text():
    from pyspark.sql import functions as F

    return F.col("text")
