"""Label expressions: machine-size buckets, bands, host tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VERIFIED, DEVERIFIED, UNVERIFIED = "verified", "deverified", "unverified"


def gpu_bucket(num_gpus: Column | str = "num_gpus") -> Column:
    """'1x' .. '10x' for 1 to 10 GPUs, '10x+' above 10, else 'unknown'."""
    n = F.col(num_gpus) if isinstance(num_gpus, str) else num_gpus
    return (F.when(n.between(1, 10), F.concat(n.cast("string"), F.lit("x")))
            .when(n > 10, F.lit("10x+"))
            .otherwise(F.lit("unknown")))


def band_label(value: Column, edges: Sequence[float]) -> Column:
    """'[lo,hi)' for the band holding ``value``; the last band is '[lo,inf)'.

    Values below the first edge or NULL give 'unknown'.
    """
    if not edges:
        raise ValueError("band edges must not be empty")
    if list(edges) != sorted(edges):
        raise ValueError("band edges must be ascending")

    def fmt(x: float) -> str:
        return str(int(x)) if float(x).is_integer() else repr(float(x))

    expr = F.when(value >= F.lit(edges[-1]), F.lit(f"[{fmt(edges[-1])},inf)"))
    for lo, hi in zip(reversed(edges[:-1]), reversed(edges[1:])):
        expr = expr.when(value >= F.lit(lo), F.lit(f"[{fmt(lo)},{fmt(hi)})"))
    return F.when(value.isNull() | (value < F.lit(edges[0])), F.lit("unknown")).otherwise(expr)


def host_tier(verified: Column | str = "verified",
              deverified: Column | str = "deverified") -> Column:
    """Consumer host tier: 'deverified' if deverified = 1, 'verified' if
    verified = 1 and deverified = 0, 'unverified' if both are 0, else NULL.

    A row with both flags set is deverified here.  A test on a NULL flag
    fails, so rows whose deciding flag is NULL get no tier.
    """
    v = F.col(verified) if isinstance(verified, str) else verified
    d = F.col(deverified) if isinstance(deverified, str) else deverified
    return (F.when(d == 1, F.lit(DEVERIFIED))
            .when((v == 1) & (d == 0), F.lit(VERIFIED))
            .when((v == 0) & (d == 0), F.lit(UNVERIFIED)))


def tier_predicate(tier: str) -> Column:
    """Row filter for a host tier; 'all' keeps every row.  Written as plain
    comparisons so the Parquet scan can apply it (a NULL flag fails)."""
    v, d = F.col("verified"), F.col("deverified")
    if tier == "all":
        return F.lit(True)
    if tier == VERIFIED:
        return (v == 1) & (d == 0)
    if tier == DEVERIFIED:
        return d == 1
    if tier == UNVERIFIED:
        return (v == 0) & (d == 0)
    raise ValueError(f"unknown host tier {tier!r}")


def verification_status(verified: Column | str = "verified",
                        deverified: Column | str = "deverified") -> Column:
    """'verified' if verified = 1, else 'deverified' if deverified = 1, else
    'unverified'.  Unlike :func:`host_tier`, the verified flag wins."""
    v = F.col(verified) if isinstance(verified, str) else verified
    d = F.col(deverified) if isinstance(deverified, str) else deverified
    return (F.when(v == 1, F.lit(VERIFIED))
            .when(d == 1, F.lit(DEVERIFIED))
            .otherwise(F.lit(UNVERIFIED)))


def type_or_any(col: Column | str = "type") -> Column:
    """Offer type with NULL shown as 'any'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("any"))


def gpu_count(num_gpus: Column | str = "num_gpus", gpu_frac: Column | str = "gpu_frac") -> Column:
    """GPUs an offer carries: num_gpus x gpu_frac, a NULL fraction as 1.0."""
    n = F.col(num_gpus) if isinstance(num_gpus, str) else num_gpus
    f = F.col(gpu_frac) if isinstance(gpu_frac, str) else gpu_frac
    return n.cast("double") * F.coalesce(f, F.lit(1.0))


def price_per_gpu(price: Column | str = "dph_total_usd", num_gpus: Column | str = "num_gpus") -> Column:
    """Whole-offer price divided by its GPU count; NULL for 0 GPUs."""
    p = F.col(price) if isinstance(price, str) else price
    n = F.col(num_gpus) if isinstance(num_gpus, str) else num_gpus
    return F.try_divide(p, n.cast("double"))
