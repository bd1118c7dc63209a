"""Finding personal data in texts by weak supervision, with Spark's own functions only.

Fixed patterns give spans that always count. Looser patterns give candidates:
numbers of 7 digits or more, and mail addresses spelled with "(at)" and "(dot)".
Labelers vote for or against a candidate, or abstain: by its form, by lists of
known values, and by the words before and after it. Expectation-maximisation
estimates from the votes alone how reliable each labeler is and how likely each
candidate is personal; a logistic classifier trained on those probabilities
then decides.

Both models are fitted on counts of vote patterns, a table whose size does not
depend on the corpus.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.session import run_folder

BASE = ("email", "ip", "card", "phone")
LOOSE = ("mail", "number")
KINDS = BASE + LOOSE

# A match starts where a run of its first characters starts, or where the match before it ended. Saying so spares
# trying every later start; possessive repeats spare going back.
MAIL_CHARACTERS = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{MAIL_CHARACTERS})){MAIL_CHARACTERS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "mail": rf"(?<!{MAIL_CHARACTERS}){MAIL_CHARACTERS}++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:[(\[]dot[)\]]|\.)\x20?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])(?:\([0-9]{2,5}\)\x20?)?[0-9](?:[\x20./-]?[0-9]){6,18}+(?![0-9])",
}
HINT = {"email": "@", "phone": "+"}
BYTE_VALUE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# known values: endings of mail domains, mail services, and beginnings of phone numbers dialled from abroad or to mobiles
DOMAINS = ("com|org|net|edu|gov|info|io|biz|eu|at|au|be|br|ca|ch|cn|cz|de|dk|es|fi|fr|gr|ie|in|it|jp|kr|mx|nl|no|nz|pl|pt|"
           "ro|ru|se|tr|ua|uk|us|za")
SERVICES = "gmail|googlemail|outlook|hotmail|yahoo|icloud|aol|gmx|web|orange|protonmail"
DIALLED = r"^(?:00(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|01[567][0-9]|0[67][0-9]{8}$|07[0-9]{9}$)"

# forms: phone numbers in groups, against dates, amounts, versions, and card-like numbers with a wrong checksum
PHONE = (r"^(?:1[\x20.-])?(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}$|"
         r"^\(?0[0-9]{1,4}\)?[\x20/-]{1,2}[0-9]{3,8}(?:[\x20-][0-9]{2,5}){0,3}$|^0[0-9](?:[\x20.-][0-9]{2}){4}$")
ORDINARY = (r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?:[\x20-][0-9]{1,4})?$|"
            r"^(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:[0-2][0-9]|3[01])$|^(?:19|20)[0-9]{2}[\x20/-](?:19|20)[0-9]{2}$|"
            r"^[1-9][0-9]{0,2}(?:[\x20.][0-9]{3})+$|^[0-9]+\.[0-9]+$|^(?:[0-9]{1,3}\.){3,}[0-9]+$")

# words close before or after a span
CUES = (r"(?i)\b(?:phone|tel|telephone|call|dial|mobile|cell|fax|whatsapp|e-?mail|mail|contact|write|reach|card|account|iban|ssn|"
        r"social security|passport|licen[cs]e|id card|tax id|telefon|handy|konto|ausweis|anruf|courriel|compte|passeport|"
        r"correo|cuenta|pasaporte|tel[eé]fono|t[eé]l[eé]phone)\b[^\n0-9]{0,20}$")
OTHER_CUES = (r"(?i)(?:\b(?:order|invoice|ticket|item|part|model|serial|build|version|page|isbn|issn|doi|issue|commit|token|key|total|"
              r"sum|year|date|since|population|about|over|nearly)\b[^\n0-9]{0,12}|[$€£#=_/\p{L}][\"']?)$")
AFTER = r"(?i)^[\x20,]{0,2}\(?(?:mobile|cell|home|work|office|fax|privat|ext\b|extension|is my|is (?:his|her|their) )"
OTHER_AFTER = (r"(?i)^(?:[\p{L}_=/%€$£]|\x20(?:percent|people|users|inhabitants|pages|years|times|bytes|words|units|items|"
               r"dollars?|euros?|usd|eur|km|kg|m|million|billion)\b)")
CONTEXT = 40              # characters on each side of a span that the context labelers read

FOUND = "struct<kind:int,turn:int,gap:int,before:string,span:string,after:string>"
LABELERS = ("form", "known", "ahead", "behind")
#: How often a labeler votes against, abstains and votes for, on other and on personal spans, before any data.
EXPECTED = np.array([[0.30, 0.67, 0.03], [0.03, 0.47, 0.50]])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Checksum of payment card numbers; for short strings of digits."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _found(text: Column, kind: str) -> Column:
    """Matches of one kind, each with the length of the text since the match before and its last characters."""
    pattern = F.lit(PATTERNS[kind])
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    if kind in HINT:
        matches = F.when(F.contains(text, F.lit(HINT[kind])), matches)
    gaps = F.split(text, PATTERNS[kind], -1)
    empty = F.array().cast(f"array<{FOUND}>")
    rows = F.transform(F.arrays_zip(matches.alias("m"), F.slice(gaps, 1, F.size(matches)).alias("g"),
                                    F.slice(gaps, 2, F.size(matches)).alias("h")), lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("turn"), F.length(x["g"]).alias("gap"),
        F.right(x["g"], F.lit(CONTEXT)).alias("before"), x["m"].alias("span"),
        F.left(x["h"], F.lit(CONTEXT)).alias("after")))
    return F.when(F.size(matches) > 0, rows).otherwise(empty)


def _valid() -> Column:
    """Whether a match of a base kind holds; always true for loose kinds."""
    kind, span = F.col("kind"), F.col("span")
    digits = _digits(span)
    size = F.length(digits)
    return (F.when(kind == 1, span.rlike(rf"^(?:{BYTE_VALUE}\.){{3}}{BYTE_VALUE}$"))
            .when(kind == 2, F.when(size.between(14, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == 3, size.between(10, 15)).otherwise(True))


def _votes() -> dict[str, Column]:
    """1 for personal, -1 against, 0 for neither."""
    span, spelled, digits = F.col("span"), F.col("kind") == KINDS.index("mail"), _digits(F.col("span"))

    def vote(yes: Column, no: Column) -> Column:
        return F.when(no, -1).when(yes, 1).otherwise(0)

    return {
        "form": vote(spelled | span.rlike(PHONE), ~spelled & (span.rlike(ORDINARY) | (F.length(digits) > 13))),
        "known": vote(F.when(spelled, span.rlike(rf"(?i)(?:[.)\]]\x20?(?:{DOMAINS})|\b(?:{SERVICES})\b.*)$")).otherwise(digits.rlike(DIALLED)),
                      F.lit(False)),
        "ahead": vote(F.col("before").rlike(CUES), ~spelled & F.col("before").rlike(OTHER_CUES)),
        "behind": vote(F.col("after").rlike(AFTER), ~spelled & F.col("after").rlike(OTHER_AFTER)),
    }


def estimate(votes: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are personal, by expectation-maximisation.

    Labelers err independently, each with rates of its own. What is expected of
    a labeler weighs as much as all data together, whatever their number, so the
    two classes can't change places and rare personal spans are not lost.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)      # pattern, labeler, vote
    share, weight = 0.5, counts / counts.sum()
    rates = np.repeat(EXPECTED[:, None], votes.shape[1], axis=1)                 # class, labeler, vote
    for _ in range(turns):
        other, true = np.exp(np.einsum("plv,clv->cp", cast, np.log(rates)))
        chance = share * true / (share * true + (1 - share) * other)
        share = ((weight * chance).sum() + 0.5) / 2
        rates = np.stack([(np.einsum("p,plv->lv", weight * c, cast) + e) / ((weight * c).sum() + 1)
                          for c, e in zip((1 - chance, chance), EXPECTED)])
    return chance


def fit_classifier(votes: np.ndarray, counts: np.ndarray, chance: np.ndarray, turns: int = 30) -> np.ndarray:
    """Logistic weights (the first is the intercept) that reproduce the estimated probabilities, by Newton steps."""
    x = np.c_[np.ones(len(votes)), votes]
    scale = counts / counts.sum()
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (scale * (chance - p)) - 1e-3 * w
        curve = (x * (scale * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, slope), -4, 4)
    return w


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Personal data in every ``text``, one row for each row of ``doc_id, text``.

    Returns ``doc_id``, the numbers ``n_email, n_ip, n_card, n_phone`` of spans
    of the fixed patterns, ``base_sha256`` (SHA-256 of those spans) and
    ``spans`` (all spans, with candidates whose probability is ``least`` or
    more) as ``kind:start:end`` in characters, comma-joined, by start. A
    candidate that overlaps a span of a fixed pattern is dropped, and so is one on which
    no labeler votes for personal data. A null or
    empty text has no spans. Rows that repeat are reported each. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    # the number tells rows apart; it is stored with the matches, so it is only ever given once
    matches = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                           F.concat(*[_found(text, kind) for kind in KINDS]).alias("found"))
               # a last entry without a span keeps documents that have none
               .select("doc_id", "row", F.explode(F.concat("found", F.array(F.lit(None).cast(FOUND)))).alias("at"))
               .select("doc_id", "row", "at.*").repartition("row"))
    placed = Window.partitionBy("row", "kind").orderBy("turn")
    end = F.sum(F.col("gap") + F.length("span")).over(placed)
    spans = matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("span")).filter(F.col("kind").isNull() | _valid())

    along = Window.partitionBy("row").orderBy("start", "kind")
    firm = F.col("kind") < len(BASE)
    before = F.max(F.when(firm, F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(firm, F.col("start"))).over(along.rowsBetween(1, Window.unboundedFollowing))
    clash = ~firm & ((before > F.col("start")) | (after < F.col("end")))
    folder = run_folder(spark, "personal-data")
    # a row without spans stays as one row without a kind
    (spans.withColumn("clash", F.coalesce(clash, F.lit(False))).withColumns(_votes())
     .select("doc_id", "row", "start", "end", F.when(~F.col("clash"), F.col("kind")).alias("kind"), *LABELERS).write.parquet(folder))
    stored = spark.read.parquet(folder)

    patterns = stored.filter(F.col("kind") >= len(BASE)).groupBy(*LABELERS).count().orderBy(*LABELERS).collect()
    score = F.lit(-math.inf)
    if patterns:
        votes = np.array([[float(r[k]) for k in LABELERS] for r in patterns])
        counts = np.array([float(r["count"]) for r in patterns])
        weights = fit_classifier(votes, counts, estimate(votes, counts)).tolist()
        score = F.lit(weights[0])
        for name, weight in zip(LABELERS, weights[1:]):
            score = score + F.col(name) * weight
    chosen = F.col("kind").isNotNull() & (firm | ((F.greatest(*LABELERS) > 0) & (score >= math.log(least / (1 - least)))))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    span = F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("written"))

    def written(condition: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.when(condition, span))), lambda x: x["written"]), ",")

    return (stored.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        *[F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{kind}") for i, kind in enumerate(BASE)],
        F.sha2(written(firm), 256).alias("base_sha256"), written(chosen).alias("spans")).drop("row"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
