"""Unfiltered market listings: tagging offers with the state the three
state requests would have given them, and filtering by a search spec."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.barrier import evaluate_once
from offerlens.functions.variant import as_object, member, small_kind
from offerlens.operators.normalize import normalize_offers

# The collector's request defaults: no external offers, on-demand only.
DEFAULT_SPEC: dict[str, dict[str, Any]] = {"external": {"eq": False}, "type": {"eq": "on-demand"}}
# Values assumed for a field the payload leaves out.
MISSING_DEFAULTS: dict[str, Any] = {"external": False, "type": "on-demand"}


def parse_listing(dump: DataFrame) -> DataFrame:
    """Adds ``offer`` (the parsed object) and keeps only JSON objects.
    (The object test is a cast that Spark evaluates once per row.)"""
    keep = [c for c in dump.columns if c != "offer"]
    parsed = evaluate_once(dump, keep, {"offer": F.try_parse_json(F.col("offer"))})
    return parsed.where(F.expr(as_object("offer")).isNotNull())


def market_state(rented: Column, rentable: Column) -> Column:
    """'rented' when rented is 1; 'available' when rented 0 and rentable 1;
    'unavailable' when both are 0; else NULL."""
    return (F.when(rented == 1, F.lit("rented"))
            .when((rented == 0) & (rentable == 1), F.lit("available"))
            .when((rented == 0) & (rentable == 0), F.lit("unavailable")))


def tag_states(dump: DataFrame, keep_offer: bool = False) -> DataFrame:
    """Listing rows that fall into one of the three requested states, with
    ``source_state`` and the normalized ``offer_id`` (and the parsed
    ``offer`` when ``keep_offer``)."""
    parsed = parse_listing(dump)
    keep = [c for c in parsed.columns if c != "offer" or keep_offer]
    flags = normalize_offers(parsed.withColumn("_raw", F.col("offer")), "_raw", None, keep=keep,
                             columns=["offer_id", "rentable", "rented"])
    tagged = flags.withColumn("source_state", market_state(F.col("rented"), F.col("rentable")))
    return tagged.where(F.col("source_state").isNotNull()).drop("rentable", "rented")


def _json_equals(v: Column, k: Column, expected: Any) -> Column:
    """Same JSON type and value as the Python value ``expected``."""
    if expected is None:
        return k == "null"
    if isinstance(expected, bool):
        return (k == "boolean") & (F.try_variant_get(v, "$", "boolean") == F.lit(expected))
    if isinstance(expected, (int, float)):
        return (k == "number") & (F.try_variant_get(v, "$", "double") == F.lit(float(expected)))
    if isinstance(expected, str):
        return (k == "string") & (F.try_variant_get(v, "$", "string") == F.lit(expected))
    raise TypeError(f"unsupported comparison value {expected!r}")


def _condition(field: str, ops: Mapping[str, Any]) -> Column:
    v = F.expr(member("offer", field))
    k = F.expr(small_kind(member("offer", field)))
    if field in MISSING_DEFAULTS:
        default = F.parse_json(F.lit(json.dumps(MISSING_DEFAULTS[field])))
        v = F.when(k == "missing", default).otherwise(v)
        k = F.when(k == "missing", F.lit("boolean" if isinstance(MISSING_DEFAULTS[field], bool) else "string")).otherwise(k)
    cond = F.lit(True)
    for op, value in ops.items():
        if op == "eq":
            test = _json_equals(v, k, value)
        elif op == "neq":
            test = ~_json_equals(v, k, value)
        elif op == "in":
            test = F.lit(False)
            for item in value:
                test = test | _json_equals(v, k, item)
        elif op in ("gte", "lte", "gt", "lt"):
            num = F.try_variant_get(v, "$", "double")
            cmp = {"gte": num >= value, "lte": num <= value, "gt": num > value, "lt": num < value}[op]
            test = (k == "number") & cmp
        elif op == "like":
            test = (k == "string") & F.try_variant_get(v, "$", "string").like(str(value))
        else:
            raise ValueError(f"unknown search operator {op!r}")
        cond = cond & test
    return F.coalesce(cond, F.lit(False))


def search_spec(extra: Mapping[str, Mapping[str, Any]] | None = None,
                include_unverified: bool = True) -> dict[str, dict[str, Any]]:
    """The collector's default spec with the caller's conditions; caller
    keys replace defaults."""
    spec = dict(DEFAULT_SPEC)
    if not include_unverified:
        spec["verified"] = {"eq": True}
    spec.update({k: dict(v) for k, v in (extra or {}).items()})
    return spec


def search_offers(dump: DataFrame, spec: Mapping[str, Mapping[str, Any]],
                  limit: int | None = None) -> DataFrame:
    """Listing rows whose raw offer satisfies every condition of ``spec``
    (``{field: {op: value}}`` with eq, neq, in, gte, lte, gt, lt, like).
    A missing ``external`` counts as false and a missing ``type`` as
    'on-demand'; any other missing field fails."""
    parsed = parse_listing(dump)
    cond = F.lit(True)
    for field, ops in spec.items():
        cond = cond & _condition(field, ops)
    keep = [c for c in dump.columns if c != "offer"]
    out = normalize_offers(parsed.where(cond), "offer", None, keep=keep, columns=["offer_id"])
    return out if limit is None else out.limit(int(limit))


def normalize_listing(dump: DataFrame) -> DataFrame:
    """Each dump as one snapshot at ``dump_ts``: tagged offers normalized
    with their tag as the requested state.

    One normalization pass: the payload flags give the tag, and the tag then
    fixes ``rented`` and ``availability_state`` exactly as a requested state
    would (rented 1 for 'rented', else 0; the state is the tag)."""
    parsed = parse_listing(dump)
    rows = normalize_offers(parsed, "offer", None, ts=F.col("dump_ts"), keep=["dump_id", "position"])
    tag = market_state(F.col("rented"), F.col("rentable"))
    # The tag is produced behind a generator so the filter on it is not
    # pushed below (and does not repeat) the normalization.
    tagged = evaluate_once(rows, rows.columns, {"_tag": tag}).where(F.col("_tag").isNotNull())
    return (tagged
            .withColumn("rented", F.when(F.col("_tag") == "rented", F.lit(1)).otherwise(F.lit(0)))
            .withColumn("availability_state", F.col("_tag"))
            .drop("_tag"))


def reconcile_listings(dump: DataFrame, offers: DataFrame) -> DataFrame:
    """Offers that a full market listing and the latest poll up to it show differently.

    An offer differs if one side lacks it or if both have states and these are not the
    same set.  Id 0 is ignored, and so are listings before the first poll."""
    raw = normalize_offers(parse_listing(dump), "offer", None, keep=["dump_id", "dump_ts"],
                           columns=["offer_id", "rentable", "rented"])
    listed = raw.select("dump_id", "dump_ts", "offer_id", market_state(F.col("rented"), F.col("rentable")).alias("listed"))
    # One row per poll and listing time, few enough for one window.
    times = (offers.select(F.col("ts").alias("at"), F.col("ts").alias("poll"), F.lit(None).cast("long").alias("dump_id"))
             .distinct().union(dump.select("dump_ts", F.lit(None).cast("timestamp"), "dump_id").distinct()))
    until_now = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (times.withColumn("poll_ts", F.max("poll").over(until_now))
               .where("dump_id is not null and poll_ts is not null")
               .select("dump_id", F.col("at").alias("dump_ts"), "poll_ts"))
    polled = (offers.select("ts", "offer_id", F.col("availability_state").alias("polled"))
              .join(matched, F.col("ts") == F.col("poll_ts")).drop("ts"))
    both = (listed.join(matched, ["dump_id", "dump_ts"]).withColumn("in_listing", F.lit(True))
            .unionByName(polled.withColumn("in_poll", F.lit(True)), allowMissingColumns=True))

    def states(column: str) -> Column:
        return F.nullif(F.array_join(F.array_sort(F.collect_set(column)), ","), F.lit(""))

    sides = (both.where("offer_id != 0").groupBy("dump_id", "dump_ts", "poll_ts", "offer_id")
             .agg(F.max("in_listing").alias("_listed"), F.max("in_poll").alias("_polled"),
                  states("listed").alias("listing_states"), states("polled").alias("poll_states")))
    difference = (F.when(F.col("_polled").isNull(), "not in poll").when(F.col("_listed").isNull(), "not in listing")
                  .when(F.col("listing_states") != F.col("poll_states"), "state differs"))
    return (sides.withColumn("difference", difference).where("difference is not null")
            .select("dump_id", "dump_ts", "poll_ts", "offer_id", "difference", "listing_states", "poll_states"))
