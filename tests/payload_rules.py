"""The payload rules stated offer by offer in plain Python.

Used only by the tests, to cross-check the Spark normalization job on real
landed responses: both must give identical rows.
"""

from __future__ import annotations

import json
import math
import re

TRUE_WORDS = {"1", "true", "yes", "y", "on"}
FALSE_WORDS = {"0", "false", "no", "n", "off"}
INT_RE = re.compile(r"^\s*[+-]?\d(_?\d)*\s*$")
FLOAT_RE = re.compile(r"^\s*[+-]?((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)([eE][+-]?\d(_?\d)*)?\s*$")
MISSING = object()


def truthy(v) -> bool:
    return v is not MISSING and bool(v)


def first_truthy(obj: dict, keys, fallback_last=False):
    for k in keys:
        v = obj.get(k, MISSING)
        if truthy(v):
            return v
    return obj.get(keys[-1], MISSING) if fallback_last else MISSING


def as_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str) and INT_RE.match(v):
        return int(v.strip().replace("_", ""))
    return None


def as_double(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        w = v.strip().lower()
        if w in ("inf", "+inf", "infinity", "+infinity"):
            return math.inf
        if w in ("-inf", "-infinity"):
            return -math.inf
        if w in ("nan", "+nan", "-nan"):
            return math.nan
        if FLOAT_RE.match(v):
            return float(v.strip().replace("_", ""))
    return None


def as_flag(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        return 0 if abs(v) < 1 else 1
    if isinstance(v, str):
        w = v.strip().lower()
        if w in TRUE_WORDS:
            return 1
        if w in FALSE_WORDS:
            return 0
    return None


def as_text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def normalize(obj: dict, source_state) -> dict:
    out = {}
    v = first_truthy(obj, ["id", "offer_id"])
    out["offer_id"] = (as_int(v) if v is not MISSING else None) or 0
    v = first_truthy(obj, ["machine_id", "machine", "machineID"])
    out["machine_id"] = (as_int(v) if v is not MISSING else None) or 0
    v = first_truthy(obj, ["gpu_name", "gpu_name_short", "gpu"])
    if v is not MISSING:
        out["gpu_name"] = as_text(v)
    else:
        g = obj.get("gpu", MISSING)
        out["gpu_name"] = g if isinstance(g, str) else None
    v = first_truthy(obj, ["num_gpus", "numgpus", "gpus"])
    n = 1 if v is MISSING else (as_int(v) or 0)
    out["num_gpus"] = n if -2**31 <= n < 2**31 else 0
    v = first_truthy(obj, ["gpu_frac", "gpu_fraction"])
    out["gpu_frac"] = 1.0 if v is MISSING else as_double(v)
    vram = None
    for k in ["gpu_total_ram_gb", "gpu_total_ram", "gpu_ram", "gpu_mem"]:
        x = obj.get(k, MISSING)
        d = as_double(x) if x is not MISSING else None
        if d is not None:
            vram = d
            break
    if vram is not None and not math.isnan(vram):
        vram = vram / 1024 ** 3 if vram > 1_000_000 else vram / 1024 if vram > 200 else vram
    out["gpu_total_ram_gb"] = vram
    v = first_truthy(obj, ["dph_total", "dollars_per_hour", "usd_per_hour"], True)
    out["dph_total_usd"] = None if v is MISSING else as_double(v)
    v = first_truthy(obj, ["reliability2", "reliability"], True)
    out["reliability2"] = None if v is MISSING else as_double(v)
    t = obj.get("type", MISSING)
    flags = [obj.get("interruptible", MISSING), obj.get("preemptible", MISSING)]
    if isinstance(t, str) and t != "":
        out["type"] = t
    elif any(f is True for f in flags):
        out["type"] = "interruptible"
    elif any(f is False for f in flags):
        out["type"] = "on-demand"
    else:
        out["type"] = None
    v = first_truthy(obj, ["geolocation", "country", "region"])
    if v is not MISSING:
        out["geolocation"] = as_text(v)
    else:
        parts = [as_text(obj[k]) for k in ("city", "country_code") if truthy(obj.get(k, MISSING))]
        out["geolocation"] = ", ".join(parts) if parts else None
    r = obj.get("rentable", MISSING)
    out["rentable"] = None if r is MISSING else as_flag(r)
    s = source_state.strip().lower() if isinstance(source_state, str) else None
    if s == "rented":
        out["rented"] = 1
    elif s in ("available", "unavailable"):
        out["rented"] = 0
    else:
        x = obj.get("rented", MISSING)
        out["rented"] = None if x is MISSING else as_flag(x)
    ver = obj.get("verified", MISSING)
    if ver is MISSING or ver is None:
        ver = obj.get("is_verified", MISSING)
    verified = None if ver is MISSING else as_flag(ver)
    dv = obj.get("deverified", MISSING)
    deverified = None if dv is MISSING else as_flag(dv)
    word = obj.get("verification", MISSING)
    if isinstance(word, str):
        w = word.strip().lower()
        if w == "verified":
            verified, deverified = 1, 0
        elif w == "deverified":
            verified, deverified = 0, 1
    if obj.get("is_vm_deverified", MISSING) is True:
        deverified = 1
    out["verified"] = verified or 0
    out["deverified"] = deverified or 0
    if s in ("available", "rented", "unavailable"):
        out["availability_state"] = s
    elif out["rentable"] == 1 and out["rented"] == 0:
        out["availability_state"] = "available"
    elif out["rented"] == 1:
        out["availability_state"] = "rented"
    elif out["rentable"] == 0 and out["rented"] == 0:
        out["availability_state"] = "unavailable"
    else:
        out["availability_state"] = "unknown"
    return out


LIST_KEYS = ["offers", "matches", "data", "result"]


def offer_list(body: str):
    """(list_key, list, reason) of one response body."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None, None, "invalid_json"
    if not isinstance(doc, dict):
        return None, None, "not_an_object"
    v, key = MISSING, None
    for k in LIST_KEYS:
        x = doc.get(k, MISSING)
        if truthy(x):
            v, key = x, k
            break
    if v is MISSING:
        v, key = doc.get("result", MISSING), "result"
    if not isinstance(v, list):
        key = next((k for k, x in doc.items() if isinstance(x, list)), None)
        v = doc[key] if key is not None else None
    if v is None:
        return None, None, "no_offer_list"
    if any(not isinstance(e, dict) for e in v):
        return key, v, "non_object_offer"
    return key, v, None
