"""Finding personal data with regular expressions, checksums and context words.

Everything runs as built-in column expressions.  A pattern cuts the text into
matches and the pieces between them; running lengths of both give the position
of every match in code points.  The patterns use possessive quantifiers and
look-behinds so that a long run of word characters is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "iban", "national_id"]
BASE_KINDS = KINDS[:4]

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# A cheap test that a text can hold a match at all.
HINTS = {"email": "@", "phone": "+"}
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})){3}$"
# Words that, shortly before a match, make it likelier to be what it looks like.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|login",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|mobile|tel",
    "iban": "iban|account|bank",
    "national_id": "ssn|social security|national id",
}
# Score of a valid match without context; context adds 0.3, and added kinds need MIN_SCORE to count.
SCORES = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.5, "iban": 0.7, "national_id": 0.3}
CONTEXT_GAIN = 0.3
MIN_SCORE = 0.6
CONTEXT_CHARS = 40
# Matches whose positions are added up together.
RUN = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """The remainder of an account number read as digits, letters counting 10 to 35, first four characters last."""
    packed = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(packed, 5, 40), F.substring(packed, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0),
                       lambda acc, c: (acc * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(OCTETS)
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _running(rows: Column, at: Column) -> Column:
    """Where each match begins when the first piece begins at ``at``; copies the list for every match."""
    zero = F.struct(at.alias("at"), F.array().cast("array<bigint>").alias("starts"))
    return F.aggregate(rows, zero, lambda acc, s: F.struct(
        (acc["at"] + s["gap"] + s["size"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"] + s["gap"])).alias("starts")))["starts"]


def _starts(sizes: Column) -> Column:
    """Where each match begins, from the lengths of all matches and of the gaps before them.

    Works in runs of matches, first over the lengths of runs and then within each, so that time stays in proportion to the text.
    """

    def in_runs(every: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / RUN).cast("int"))
        runs = F.transform(firsts, lambda i: F.slice(every, i * RUN + 1, F.lit(RUN)))
        whole = F.transform(runs, lambda run: F.struct(F.lit(0).cast("bigint").alias("gap"), F.aggregate(
            run, F.lit(0).cast("bigint"), lambda total, s: total + s["gap"] + s["size"]).alias("size"), run.alias("run")))
        # The one-element array names the runs, so that they are not built again for each use.
        return F.flatten(F.flatten(F.transform(F.array(whole), lambda w: F.zip_with(
            w, _running(w, F.lit(0).cast("bigint")), lambda r, at: _running(r["run"], at)))))

    # Again a one-element array, so that the text is searched once.
    return F.transform(F.array(sizes), lambda every: F.when(
        F.size(every) <= RUN, _running(every, F.lit(0).cast("bigint"))).otherwise(in_runs(every)))[0]


def find_kind(text: Column, kind: str) -> Column:
    """All valid matches of one kind: array of (start, rank, end, score), positions in code points, end exclusive."""
    pattern = F.lit(PATTERNS[kind])
    empty = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,score:double>>")
    hint = text.contains(HINTS[kind]) if kind in HINTS else text.rlike("[0-9]{2}|[0-9][ .-][0-9]")
    pieces, hits = F.split(text, PATTERNS[kind]), F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.zip_with(F.slice(pieces, 1, F.size(hits)), hits, lambda piece, hit: F.struct(
        F.length(piece).cast("bigint").alias("gap"), F.length(hit).cast("bigint").alias("size")))
    starts = _starts(sizes)
    located = F.transform(F.arrays_zip(starts.alias("start"), hits.alias("hit"), pieces.alias("piece")), lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.length(m["hit"])).alias("end"), m["hit"].alias("hit"),
        F.lower(F.right(m["piece"], F.lit(CONTEXT_CHARS))).alias("near")))
    located = F.filter(located, lambda m: m["hit"].isNotNull())
    score = lambda m: F.lit(SCORES[kind]) + F.when(m["near"].rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0)
    keep = lambda m: _valid(kind, m["hit"]) & (F.lit(kind in BASE_KINDS) | (score(m) >= MIN_SCORE))
    spans = F.transform(F.filter(located, keep), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), score(m).alias("score")))
    return F.when(hint, spans).otherwise(empty)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document, one row per input row.

    Returns doc_id, the counts n_email, n_ip, n_card and n_phone, base_sha256 (of the spans of
    these four kinds), spans (all kinds, as ``kind:start:end`` joined by commas) and scores (in the
    same order).  A null or empty text has no spans.  Matches of one kind never overlap; matches of
    different kinds may.  Account numbers and national ids count once checksum and context support them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *[find_kind(text, k).alias(f"_{k}") for k in KINDS])
    base = F.concat(*[F.col(f"_{k}") for k in BASE_KINDS])
    every = F.concat(*[F.col(f"_{k}") for k in KINDS])
    return found.select(
        "doc_id", *[F.size(f"_{k}").cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(every).alias("spans"),
        F.transform(F.array_sort(every), lambda s: s["score"]).alias("scores"))
