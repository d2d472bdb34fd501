"""Secrets in texts: known patterns, and random-looking strings besides.

Known patterns find assigned passwords, access keys and long hexadecimal strings.
Two first-order Markov models of characters then judge every other long token: one
of random strings, one of ordinary identifiers.  Both are counted over all texts;
tokens inside a known pattern are the labelled random strings, all others ordinary
ones.  A token is reported when it is far likelier under the random model.

All work is done by SQL functions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import stored

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_HINTS = ("passw", "secret", "token", "api")
ASSIGNED_CHARACTERS = 12
# A run of these characters matches whole, so its least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LONG_TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
MIN_EVIDENCE = 12.0
KINDS = ("assign", "access", "hex", "markov")
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: str, likely: Column | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches, in characters.

    The text between matches and the matches themselves give all positions.  Texts
    that are not ``likely`` to match are skipped.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    step = F.zip_with(F.slice(between, 1, F.size(found)), found,
                      lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, m: Column) -> Column:
        begin = done["at"] + m["gap"]
        end = begin + F.length(m["value"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(step, start, add, lambda done: done["spans"])
    condition = text.rlike(pattern) if likely is None else likely & text.rlike(pattern)
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS))


def scanned(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the spans of known patterns (``base``) and of all other long tokens (``tokens``)."""
    text = F.coalesce("text", F.lit(""))
    hints = [F.contains(F.lower(text), F.lit(h)) for h in ASSIGNED_HINTS]
    assigned = F.filter(_matches(text, ASSIGNED, "assign", hints[0] | hints[1] | hints[2] | hints[3]),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= ASSIGNED_CHARACTERS)
    access = _matches(text, ACCESS_KEY, "access", F.contains(text, F.lit("AKIA")))
    found = docs.select("doc_id", F.array_sort(F.concat(assigned, access, _matches(text, HEXADECIMAL, "hex"))).alias("base"),
                        _matches(text, LONG_TOKEN, "markov").alias("tokens"))

    def known(token: Column) -> Column:
        return F.exists("base", lambda b: (b["start"] < token["end"]) & (token["start"] < b["end"]))

    return found.select("doc_id", "base", F.filter("tokens", lambda t: ~known(t)).alias("tokens"),
                        F.filter("tokens", known).alias("known_tokens"))


def _codes(token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(LETTERS), c) - 1)


def evidence_table(scan: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random over ordinary.

    Counts every distinct token once.  Each pair starts with a count of one, so without
    labelled random strings that model is uniform.
    """
    tokens = scan.select(F.explode("tokens.value").alias("token"), F.lit(False).alias("random")).union(
        scan.select(F.explode("known_tokens.value"), F.lit(True))).distinct()
    pairs = tokens.withColumn("codes", _codes(F.col("token"))).select("random", F.explode(F.zip_with(
        F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes") - 1),
        lambda a, b: a * len(LETTERS) + b)).alias("pair"))
    counts: dict[bool, dict[int, int]] = {True: defaultdict(lambda: 1), False: defaultdict(lambda: 1)}
    for r in pairs.groupBy("random", "pair").count().collect():  # At most two rows per pair of letters.
        counts[r["random"]][r["pair"]] += r["count"]
    n = len(LETTERS)
    likelihood = {}
    for random, count in counts.items():
        totals = [sum(count[a * n + b] for b in range(n)) for a in range(n)]
        likelihood[random] = [math.log(count[p] / totals[p // n]) for p in range(n * n)]
    return [r - o for r, o in zip(likelihood[True], likelihood[False])]


def find_secrets(docs: DataFrame, min_evidence: float = MIN_EVIDENCE) -> DataFrame:
    """Spans of secrets per row of ``docs`` (``doc_id``, ``text``; others are not read).

    ``base`` holds the spans of known patterns, ``spans`` those and the tokens whose
    log-likelihood ratio reaches ``min_evidence``.  Both are arrays of ``start``, ``rank``
    (position in ``KINDS``), ``end`` and ``value``, in this order.  Positions count
    characters and ends are exclusive.  Null texts have no spans.
    """
    scan = stored(scanned(docs), "secret-spans")
    table = F.split(F.lit(",".join(map(repr, evidence_table(scan)))), ",").cast("array<double>")

    def evidence(token: Column) -> Column:
        step = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        return F.aggregate(_codes(token), step, lambda s, c: F.struct(c.alias("last"), F.when(
            s["last"] < 0, 0.0).otherwise(s["sum"] + F.get(table, s["last"] * len(LETTERS) + c)).alias("sum")),
            lambda s: s["sum"])

    random = F.filter("tokens", lambda t: evidence(t["value"]) >= min_evidence)
    return scan.select("doc_id", "base", F.array_sort(F.concat("base", random)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
