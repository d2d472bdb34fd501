"""Normalization of raw offer objects into offer snapshot columns.

One job: every rule is a native expression over the parsed VARIANT offer,
evaluated in narrow projections: extract each alias once, classify it,
take its typed views (string, number, boolean), convert every alias, and
finally pick the first truthy alias's converted value.  Converting before
choosing gives the same result as choosing first (the conversion only looks
at the chosen value) and keeps every expression small enough for
whole-stage code generation.

"First truthy" follows Python's ``or``: missing, null, false, 0, '', [] and
{} are skipped and the string "0" is kept.  The choice is made on the raw
value, so an unparsable winner does not fall through to a later alias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.variant import (
    Scalars, double_of, flag_of, int_of, lit, scalar_views, small_kind, text_of,
    trimmed, truthy_of,
)
from offerlens.schema import SNAPSHOT_COLUMNS

# Aliases of each normalized column, in priority order.
OFFER_ID_KEYS = ["id", "offer_id"]
MACHINE_ID_KEYS = ["machine_id", "machine", "machineID"]
GPU_NAME_KEYS = ["gpu_name", "gpu_name_short", "gpu"]
NUM_GPUS_KEYS = ["num_gpus", "numgpus", "gpus"]
GPU_FRAC_KEYS = ["gpu_frac", "gpu_fraction"]
VRAM_KEYS = ["gpu_total_ram_gb", "gpu_total_ram", "gpu_ram", "gpu_mem"]
PRICE_KEYS = ["dph_total", "dollars_per_hour", "usd_per_hour"]
RELIABILITY_KEYS = ["reliability2", "reliability"]
LOCATION_KEYS = ["geolocation", "country", "region"]
PLACE_KEYS = ["city", "country_code"]
TYPE_FLAG_KEYS = ["interruptible", "preemptible"]

# Requested states that decide rented and availability_state.
KNOWN_STATES = ["available", "rented", "unavailable"]

# VRAM unit rule: above this many units the value is bytes, above the
# second megabytes, otherwise gigabytes.
BYTES_ABOVE = 1_000_000
MEGABYTES_ABOVE = 200

# Normalized columns and the aliases each one reads.
NEEDS: dict[str, list[str]] = {
    "offer_id": OFFER_ID_KEYS,
    "machine_id": MACHINE_ID_KEYS,
    "gpu_name": GPU_NAME_KEYS,
    "num_gpus": NUM_GPUS_KEYS,
    "gpu_frac": GPU_FRAC_KEYS,
    "gpu_total_ram_gb": VRAM_KEYS,
    "dph_total_usd": PRICE_KEYS,
    "reliability2": RELIABILITY_KEYS,
    "geolocation": LOCATION_KEYS + PLACE_KEYS,
    "type": ["type"] + TYPE_FLAG_KEYS,
    "rentable": ["rentable"],
    "rented": ["rented"],
    "verified": ["verified", "is_verified", "verification"],
    "deverified": ["deverified", "verification", "is_vm_deverified"],
    "availability_state": ["rentable", "rented"],
}


def _x(key: str) -> Scalars:
    return Scalars(key)


def _first(keys: Sequence[str], convert, none: str, fallback_last: bool = False) -> str:
    """The converted value of the first truthy alias; when none is truthy,
    the last alias's converted value (``fallback_last``) or ``none``."""
    branches = " ".join(f"WHEN {truthy_of(_x(k))} THEN {convert(_x(k))}" for k in keys)
    other = convert(_x(keys[-1])) if fallback_last else none
    return f"CASE {branches} ELSE {other} END"


def _id_expr(keys: Sequence[str]) -> str:
    return f"coalesce({_first(keys, int_of, 'NULL')}, 0L)"


def _gpu_name_expr() -> str:
    last = _x(GPU_NAME_KEYS[-1])
    return _first(GPU_NAME_KEYS, text_of, f"CASE WHEN {last.k} = 'string' THEN {last.s} END")


def _num_gpus_expr() -> str:
    def count(x: Scalars) -> str:
        return f"coalesce(try_cast(coalesce({int_of(x)}, 0L) AS INT), 0)"
    return _first(NUM_GPUS_KEYS, count, "1")


def _vram_expr() -> str:
    v = "coalesce(" + ", ".join(double_of(_x(k)) for k in VRAM_KEYS) + ")"
    return (f"CASE WHEN {v} > {float(BYTES_ABOVE)}D THEN {v} / {float(1024 ** 3)}D "
            f"WHEN {v} > {float(MEGABYTES_ABOVE)}D THEN {v} / 1024.0D ELSE {v} END")


def _type_expr() -> str:
    t = _x("type")
    flags = [_x(k) for k in TYPE_FLAG_KEYS]
    any_true = " OR ".join(f"coalesce({f.b}, false)" for f in flags)
    any_false = " OR ".join(f"coalesce(NOT {f.b}, false)" for f in flags)
    return (f"CASE WHEN {t.s} != '' THEN {t.s} "
            f"WHEN {any_true} THEN 'interruptible' WHEN {any_false} THEN 'on-demand' END")


def _geolocation_expr() -> str:
    parts = ", ".join(f"CASE WHEN {truthy_of(_x(p))} THEN {text_of(_x(p))} END" for p in PLACE_KEYS)
    return _first(LOCATION_KEYS, text_of, f"nullif(concat_ws(', ', {parts}), '')")


def clean_state_expr(source_state: str) -> str:
    """Requested state, trimmed and lower-cased."""
    return f"lower({trimmed(source_state)})"


def _rented_expr(state: str) -> str:
    return (f"CASE WHEN {state} = 'rented' THEN 1 "
            f"WHEN {state} IN ('available', 'unavailable') THEN 0 ELSE {flag_of(_x('rented'))} END")


def _verification_word() -> str:
    return f"lower({trimmed(_x('verification').s)})"


def _verified_expr() -> str:
    ver, is_ver = _x("verified"), _x("is_verified")
    base = (f"CASE WHEN {ver.k} IN ('missing', 'null') THEN {flag_of(is_ver)} "
            f"ELSE {flag_of(ver)} END")
    word = _verification_word()
    return (f"coalesce(CASE WHEN {word} = 'verified' THEN 1 WHEN {word} = 'deverified' THEN 0 "
            f"ELSE {base} END, 0)")


def _deverified_expr() -> str:
    word = _verification_word()
    vm = _x("is_vm_deverified")
    return (f"coalesce(CASE WHEN coalesce({vm.b}, false) THEN 1 "
            f"WHEN {word} = 'verified' THEN 0 WHEN {word} = 'deverified' THEN 1 "
            f"ELSE {flag_of(_x('deverified'))} END, 0)")


def _state_expr(state: str) -> str:
    states = ", ".join(lit(s) for s in KNOWN_STATES)
    return (f"CASE WHEN {state} IN ({states}) THEN {state} "
            f"WHEN rentable = 1 AND rented = 0 THEN 'available' WHEN rented = 1 THEN 'rented' "
            f"WHEN rentable = 0 AND rented = 0 THEN 'unavailable' ELSE 'unknown' END")


BUILDERS = {
    "offer_id": lambda: _id_expr(OFFER_ID_KEYS),
    "machine_id": lambda: _id_expr(MACHINE_ID_KEYS),
    "gpu_name": _gpu_name_expr,
    "num_gpus": _num_gpus_expr,
    "gpu_frac": lambda: _first(GPU_FRAC_KEYS, double_of, "1.0D"),
    "gpu_total_ram_gb": _vram_expr,
    "dph_total_usd": lambda: _first(PRICE_KEYS, double_of, "NULL", fallback_last=True),
    "reliability2": lambda: _first(RELIABILITY_KEYS, double_of, "NULL", fallback_last=True),
    "geolocation": _geolocation_expr,
    "type": _type_expr,
    "rentable": lambda: flag_of(_x("rentable")),
    "rented": lambda: _rented_expr("_state"),
    "verified": _verified_expr,
    "deverified": _deverified_expr,
}


def normalize_offers(raw: DataFrame, offer_col: str = "offer",
                     source_state_col: str | None = "source_state",
                     ts: Column | None = None, keep: Sequence[str] = (),
                     columns: Sequence[str] = tuple(SNAPSHOT_COLUMNS)) -> DataFrame:
    """Raw offers (a VARIANT column) to snapshot columns.

    ``keep`` lists input columns carried through (keys such as file_name,
    line and position), ``ts`` gives the poll time, ``columns`` picks the
    normalized columns to compute (only their aliases are extracted).
    """
    wanted = [c for c in SNAPSHOT_COLUMNS if c in columns]
    keys = sorted({k for c in wanted if c != "ts" for k in NEEDS[c]})
    state = (clean_state_expr(f"`{source_state_col}`") if source_state_col
             else "CAST(NULL AS STRING)")
    ts_col = ts if ts is not None else F.lit(None).cast("timestamp")
    base = raw.select(*keep, ts_col.alias("_ts"), F.expr(state).alias("_state"),
                      F.col(offer_col).alias("_offer"))
    carried = [f"`{c}`" for c in keep] + ["_ts", "_state"]
    # One cast of the object to a struct of variants reads every alias in a
    # single pass (a missing key is NULL, a JSON null a variant null).
    struct_type = "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">"
    members = base.selectExpr(*carried, f"try_variant_get(_offer, '$', {lit(struct_type)}) AS _f")
    fields = members.selectExpr(*carried, *[f"_f.`{k}` AS `_v_{k}`" for k in keys])
    kinds = fields.selectExpr("*", *[f"{small_kind(f'`_v_{k}`')} AS `_k_{k}`" for k in keys])
    views = kinds.selectExpr("*", *[e for k in keys for e in scalar_views(k)])
    exprs = [*carried, "_ts AS ts"]
    exprs += [f"{BUILDERS[c]()} AS `{c}`" for c in wanted if c in BUILDERS]
    if "availability_state" in wanted:
        # The state is derived from both flags, computed here if not wanted.
        if "rentable" not in wanted:
            exprs.append(f"{flag_of(_x('rentable'))} AS rentable")
        if "rented" not in wanted:
            exprs.append(f"{_rented_expr('_state')} AS rented")
    step = views.selectExpr(*exprs)
    if "availability_state" in wanted:
        step = step.selectExpr("*", f"{_state_expr('_state')} AS availability_state")
    return step.select(*keep, *wanted)
