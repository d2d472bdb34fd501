"""Column expressions (no DataFrames): rounding, labels, JSON value rules."""

from offerlens.functions.labels import (
    band_label, gpu_bucket, gpu_count, host_tier, price_per_gpu, tier_predicate,
    type_or_any, verification_status,
)
from offerlens.functions.numeric import (
    count_when, exact_mean, occupancy, percent, ratio, round_half_up,
)

__all__ = [
    "band_label", "count_when", "exact_mean", "gpu_bucket", "gpu_count", "host_tier",
    "occupancy", "percent", "price_per_gpu", "ratio", "round_half_up",
    "tier_predicate", "type_or_any", "verification_status",
]
