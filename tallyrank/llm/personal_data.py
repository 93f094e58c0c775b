"""Personal data: checked patterns, widened by a classifier of candidates.

Emails, IP addresses, card numbers and phone numbers that match their pattern
and pass their check are always found ("base" spans).  Looser generators
propose further candidates, which may overlap; gradient-boosted trees judge
them by their format and the text around them, and those above a calibrated
threshold are added.  The trees learn from labelled findings made from the
corpus: base spans as they are and rewritten in the looser forms that people
use, against dates, ids and the like in the same places.  What no base span
confirms is never taken for harmless.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.common import whole_text
from tallyrank.llm.components import stored
from tallyrank.llm.spans import matches
from tallyrank.sources.tables import read_table

#: Base patterns by kind, in the order used for spans that start together.
#: A match may start only at the start of a run of its characters (or where
#: the match before it ended), and repetitions give nothing back: this finds
#: the same spans in time proportional to the text.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Loose patterns: an address with spelt-out or spaced signs, seven or more
#: digits with any usual separators, and each number of a row of numbers by
#: itself (a card's groups, or digits without a space).
LOOSE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "number": r"\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+",
    "single": r"(?<![0-9])(?:[0-9]{4}(?:[ -]?[0-9]{4}){3}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])"
    r"|\+?\(?[0-9](?:[()./-]{0,2}[0-9]){6,}+",
}
#: Characters on either side of a candidate that the classifier sees.
CONTEXT = 30
#: Share of the labelled findings that calibrates the threshold; the trees learn
#: from the others.
HELD_OUT = 0.3
#: Least precision on the held-out candidates at the chosen threshold.
PRECISION = 0.99
FEATURES = (
    "n_chars", "n_digits", "n_letters", "n_groups", "luhn", "has_at", "has_plus", "n_dots", "letter_before",
    "letter_after", "says_mail", "says_phone", "says_card", "n_spaces", "is_date", "leading_zero",
)
_DATE = r"(?:19|20)[0-9]{2}[./-]?[01][0-9][./-]?[0-3][0-9]|[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)[0-9]{2}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda p: (F.length(F.regexp_replace(p, "^0+", "")) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255),
        )
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Array of (start, rank, end, kind) of all valid base matches, ordered."""

    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(matches(text, BASE[kind]), lambda m: _valid(kind, m["value"]))
        fields = F.lit(rank).alias("rank"), F.lit(kind).alias("kind")
        return F.transform(
            valid, lambda m: F.struct(m["start"].alias("start"), fields[0], m["end"].alias("end"), fields[1])
        )

    return F.sort_array(F.concat(*(of_kind(rank, kind) for rank, kind in enumerate(BASE))))


def loose_spans(text: Column) -> Column:
    """Array of (start, end, value, before, after, kind) of all candidates."""

    def of_kind(kind: str) -> Column:
        name = F.lit("number" if kind == "single" else kind)
        return F.transform(matches(text, LOOSE[kind], CONTEXT), lambda m: m.withField("kind", name))

    return F.concat(*(of_kind(kind) for kind in LOOSE))


def _features(c: Column) -> list[Column]:
    value, around = c["value"], F.lower(F.concat(c["before"], F.lit(" "), c["after"]))
    digits = _digits(value)
    flags = {
        "n_chars": F.length(value), "n_digits": F.length(digits),
        "n_letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "n_groups": F.size(F.split(value, "[^A-Za-z0-9]+")), "luhn": F.call_function("luhn_check", digits),
        "has_at": F.contains(value, F.lit("@")), "has_plus": F.startswith(value, F.lit("+")),
        "n_dots": F.length(F.regexp_replace(value, "[^.]", "")),
        "letter_before": F.rlike(c["before"], F.lit(r"[\p{L}=\"']$")),
        "letter_after": F.rlike(c["after"], F.lit(r"^[\p{L}\"']")),
        "says_mail": F.rlike(around, F.lit("mail|contact")), "says_phone": F.rlike(around, F.lit("phone|tel|call|fax")),
        "says_card": F.rlike(around, F.lit("card|visa|iban|account")),
        "n_spaces": F.length(F.regexp_replace(value, "[^ ]", "")), "is_date": F.rlike(value, F.lit(f"^(?:{_DATE})")),
        "leading_zero": F.rlike(value, F.lit(r"^\(?0")),
    }
    return [F.coalesce(flags[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]


def _candidates(found: DataFrame) -> DataFrame:
    """One row per loose candidate with its features and whether a base span
    lies on it (``label``)."""
    rows = found.select("row", "base", F.explode("loose").alias("c"))
    touches = F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start")))
    return rows.select("row", F.col("c.start").alias("start"), F.col("c.end").alias("end"),
                       F.col("c.kind").alias("kind"), touches.cast("double").alias("label"), *_features(F.col("c")))


def _made_findings(kind: Column, value: Column) -> Column:
    """Array of (value, label): a base span in the forms it is also written in,
    and look-alikes of it."""
    bare = F.regexp_replace(value, r"^\+", "")
    number = F.pmod(F.xxhash64(value), F.lit(10**12))
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(number, F.lit(15_000)).cast("int"))
    last = F.pmod(F.right(value, F.lit(1)).try_cast("int") + 1, F.lit(10)).cast("string")
    user, site = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)

    def split_by(sign: str) -> Column:
        return F.regexp_replace(bare, "[ ().-]+", sign)

    dates = [F.date_format(day, f) for f in ("yyyy-MM-dd", "dd.MM.yyyy", "yyyy/MM/dd", "yyyyMMdd", "yyyy-MM-dd HH")]
    made = {
        "email": (
            [value, *(F.concat(user, F.lit(at), site) for at in ("(at)", " (at) ", "[at]", " @ ")),
             F.concat(user, F.lit(" (at) "), F.replace(site, F.lit("."), F.lit(" (dot) ")))],
            [F.concat(user, F.lit(" @ "), F.substring_index(site, ".", 1), F.lit(". Then"))],
        ),
        "phone": (
            [value, bare, *(split_by(sign) for sign in " -./"), F.concat(F.lit("0"), F.substring(split_by(" "), 3, 30))],
            [*dates, number.cast("string"), F.concat_ws(".", F.lit("1"), F.substring(number.cast("string"), 1, 8))],
        ),
        "card": (
            [value, *(split_by(sign) for sign in " -./")],
            [F.concat(F.left(v, F.length(v) - 1), last) for v in (value, split_by(" "), split_by("-"))],
        ),
    }
    findings = F.array().cast("array<struct<value: string, label: double>>")
    for name, labelled in made.items():
        rows = [F.struct(v.alias("value"), F.lit(1.0 - k).alias("label")) for k in (0, 1) for v in labelled[k]]
        findings = F.when(kind == name, F.array(*rows)).otherwise(findings)
    return findings


def labelled_findings(found: DataFrame) -> DataFrame:
    """``row, end, label`` and the features of findings made from the base
    spans that a loose candidate covers exactly, each in its own surroundings
    and in none, so that the form alone also counts."""
    rows = found.select("row", "base", F.explode("loose").alias("c"))
    same = F.filter("base", lambda b: (b["start"] == F.col("c.start")) & (b["end"] == F.col("c.end")))
    spans = rows.select("row", "c.start", "c.end", "c.value", "c.before", "c.after", F.get(same, F.lit(0))["kind"].alias("of"))
    spans = spans.filter("of IN ('email', 'phone', 'card')")
    made = spans.select("row", "end", "before", "after", F.explode(_made_findings(F.col("of"), F.col("value"))).alias("m"))
    placed = made.withColumn("alone", F.explode(F.array(F.lit(False), F.lit(True))))
    before, after = (F.when(F.col("alone"), " ").otherwise(F.col(side)).alias(side) for side in ("before", "after"))
    placed = placed.select("row", "end", "m.label", F.struct("m.value", before, after).alias("c"))
    return placed.select("row", "end", "label", *_features(F.col("c")))


def added_spans(spark: SparkSession, found: DataFrame) -> DataFrame:
    """``row, start, end, kind`` of the candidates that the trees select and no
    base span touches.  Without any base span there is nothing to learn from,
    and nothing is added."""
    candidates = stored(spark, _candidates(found), "pii-candidates")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    held = F.pmod(F.xxhash64("end", "row"), F.lit(100)) < int(100 * HELD_OUT)
    # Every base span counts; findings with equal features are one row with their number.
    findings = labelled_findings(found).groupBy(held.alias("held"), "label", *FEATURES)
    findings = stored(spark, findings.agg(F.count("*").cast("double").alias("n")), "pii-findings")
    fitted_on = findings.filter("NOT held")
    nothing = candidates.filter(F.lit(False)).select("row", "start", "end", "kind")
    if fitted_on.select("label").distinct().count() < 2:
        return nothing
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="n", maxIter=8, maxDepth=4, seed=1)
    model = trees.fit(assembler.transform(fitted_on))

    def scored(rows: DataFrame) -> DataFrame:
        judged = model.transform(assembler.transform(rows))
        return judged.withColumn("score", F.round(vector_to_array("probability")[1], 2))

    by_score = scored(findings.filter("held")).groupBy("score").agg(
        F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")
    )
    threshold, hits, n = None, 0.0, 0
    for r in by_score.orderBy(F.desc("score")).collect():  # at most 101 scores
        hits, n = hits + r["hits"], n + r["n"]
        if r["score"] >= 0.5 and hits >= PRECISION * n:
            threshold = r["score"]
    if threshold is None:
        return nothing
    chosen = scored(candidates.filter("label = 0")).filter(F.col("score") >= threshold)
    is_card = F.col("n_digits").between(12, 19) & (F.col("luhn") == 1)
    number = F.when(is_card, "card").otherwise("phone")
    kind = F.when(F.col("kind") == "number", number).otherwise(F.col("kind"))
    return chosen.select("row", "start", "end", kind.alias("kind")).distinct()


def _written(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``base`` and ``added`` (arrays of
    start, rank, end, kind; positions in code points, the end exclusive).

    A null or empty text has no spans.  Repeated rows are searched each for
    itself; other columns are ignored.  The texts are read once.
    """
    text = whole_text()
    found = stored(
        spark,
        docs.select(
            "doc_id", F.monotonically_increasing_id().alias("row"),
            base_spans(text).alias("base"), loose_spans(text).alias("loose"),
        ),
        "pii-spans",
    )
    span = F.struct("start", F.lit(len(BASE)).alias("rank"), "end", "kind")
    added = added_spans(spark, found).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("added"))
    return found.select("doc_id", "row", "base").join(added, "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.slice("base", 1, 0)).alias("added")
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span (ordered by start) replaced by [KIND]."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    cut = F.aggregate(
        spans,
        start,
        lambda a, s: F.when(s["start"] < a["at"], a).otherwise(
            F.struct(
                F.concat(
                    a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                    F.lit("["), F.upper(s["kind"]), F.lit("]"),
                ).alias("done"),
                s["end"].alias("at"),
            )
        ),
        lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return cut


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number of base spans of each kind, a digest of them
    and all spans in writing."""
    found = personal_spans(spark, read_table(spark, base_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE]
    return found.select(
        "doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )
