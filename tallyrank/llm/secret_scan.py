"""Secrets in texts: candidates by pattern, false positives removed by a
random forest.

Any long run of letters and digits could be a key, and anything that is given as
a password could be one.  A forest trained on labelled findings tells credentials
from hashes, ids, paths and ordinary words by the candidate's length, how often
it changes between kinds of characters, how much of it dictionary words cover,
whether it is part of a path, and the words next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.llm.spans import matches

#: What follows the name of a secret and a sign of assignment, whatever its
#: length and characters.  The first lookbehind only saves trying the second.
GIVEN = (
    r"(?<=[:=\s\"'])(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?)[\"']?\s{0,2}[:=]\s{0,2}[\"']?)"
    r"[^\s\"'<>,;]{4,}+"
)
#: Runs of 12 or more key characters with at least one digit among them.
LONG_RUN = r"(?:(?<![A-Za-z0-9+/_=-])|\G)(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{12,}+"
CANDIDATE = f"{GIVEN}|{LONG_RUN}"
#: Characters on either side that count as neighbouring words.
CONTEXT = 40
#: Most labelled findings the forest is trained on.
TRAINING_ROWS = 50_000
#: Candidates scored at least this are findings.
LEAST_SCORE = 0.5
#: Words taken from the corpus into the dictionary, by frequency, and in how many
#: texts they must be: a password may be in one or two.
FREQUENT_WORDS = 1_000
LEAST_TEXTS = 10
#: Words of ordinary identifiers and of placeholders, which texts seldom have.
DICTIONARY = (
    "about", "article", "build", "client", "config", "content", "data", "date", "default", "example", "file",
    "home", "image", "index", "item", "list", "main", "model", "name", "news", "number", "page", "path", "post",
    "report", "request", "server", "session", "source", "static", "system", "table", "test", "text", "time",
    "type", "update", "user", "value", "version", "width", "your", "the", "and", "for", "none", "null", "true",
    "false", "required", "optional", "changeme", "missing", "expired", "invalid", "reset", "field", "string",
)
#: Neighbouring words that speak for a credential, and for something harmless.
SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|auth|bearer|credential|private"
HARMLESS_WORDS = "commit|checksum|sha-?[0-9]|md5|digest|uuid|order|invoice|isbn|revision|build|etag"
FEATURES = (
    "n_chars", "transitions", "digit_share", "upper_share", "hex_only", "word_share", "in_path", "n_slashes",
    "n_signs", "assigned", "quoted", "near_secret", "near_harmless",
)
FINDINGS = "doc_id long, start int, end int, value_sha256 string, score double"


def _left(value: Column, characters: str) -> Column:
    """How many characters of ``value`` are in the class."""
    return F.length(F.regexp_replace(value, f"[^{characters}]", ""))


def frequent_words(docs: DataFrame) -> list[str]:
    """Up to FREQUENT_WORDS words of four letters or more, those that most
    texts of ``docs`` hold."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(whole_text()), F.lit(r"\b[a-z]{4,}+\b"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    counts = counts.filter(F.col("count") >= LEAST_TEXTS)
    return [row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()]


def features(value: Column, before: Column, after: Column, dictionary: list[str]) -> list[Column]:
    """The columns FEATURES for a candidate and its surroundings."""
    n = F.length(value)
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    known = F.lit(sorted({*DICTIONARY, *dictionary}))
    parts = F.regexp_extract_all(value, F.lit("[A-Z]?[a-z]{2,}+|[A-Z]{3,}+"), F.lit(0))
    ordinary = F.filter(parts, lambda part: F.array_contains(known, F.lower(part)))
    made = {
        "n_chars": n,
        "transitions": F.regexp_count(value, F.lit(changes)) / n,
        "digit_share": _left(value, "0-9") / n,
        "upper_share": _left(value, "A-Z") / n,
        "hex_only": F.rlike(value, F.lit("^[0-9a-fA-F-]+$")),
        "word_share": F.length(F.array_join(ordinary, "")) / n,
        "in_path": F.rlike(before, F.lit(r"[/.\\]$")) | F.rlike(after, F.lit(r"^\.[a-z]")),
        "n_slashes": _left(value, "/"),
        "n_signs": n - _left(value, "A-Za-z0-9/+=_-"),
        "assigned": F.rlike(before, F.lit(r"[=:]\s*[\"']?$")),
        "quoted": F.rlike(before, F.lit("[\"'`]$")),
        "near_secret": F.rlike(F.lower(before), F.lit(SECRET_WORDS)),
        "near_harmless": F.rlike(F.lower(before), F.lit(HARMLESS_WORDS)),
    }
    return [made[f].cast("double").alias(f) for f in FEATURES]


def candidates(texts: DataFrame, dictionary: list[str], *kept: str) -> DataFrame:
    """One row per candidate of ``texts`` (text and the columns ``kept``):
    start, end, value (positions in code points) and its features."""
    found = texts.select(*kept, F.explode(matches(whole_text(), CANDIDATE, CONTEXT)).alias("c"))
    c = F.col("c")
    return found.select(
        *kept, c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value"),
        *features(c["value"], c["before"], c["after"], dictionary),
    )


def train(findings: DataFrame, dictionary: list[str]) -> PipelineModel:
    """A forest fitted on labelled findings: ``text`` holding the candidates,
    ``secret`` (boolean) saying whether they are credentials.

    At most TRAINING_ROWS candidates are used, chosen by a hash.
    """
    rows = candidates(findings.filter("secret IS NOT NULL"), dictionary, "secret")
    rows = rows.orderBy(F.xxhash64("value", "start", "secret")).limit(TRAINING_ROWS)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=20, maxDepth=6, seed=1, subsamplingRate=0.7
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(
        rows.withColumn("label", F.col("secret").cast("double"))
    )


def scan(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """The secrets of ``docs``: doc_id, start, end, value_sha256, score, by a
    forest trained on labelled ``findings`` (text, secret).

    Values are returned as digests, so that a report of findings leaks
    nothing.  A null or empty text has none; repeated rows are each reported;
    other columns are ignored.  An empty table gives an empty report.
    """
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], FINDINGS)
    dictionary = frequent_words(docs)
    model = train(findings, dictionary)
    score = vector_to_array("probability")[1]
    judged = model.transform(candidates(docs, dictionary, "doc_id")).withColumn("score", score)
    return judged.filter(F.col("score") >= LEAST_SCORE).select(
        "doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), F.round("score", 6).alias("score")
    )
