"""``DataFrame -> DataFrame`` operators over offer snapshots and raw
responses: snapshot selection, the latest-report family, state intervals and
occupancy, lifecycles, quality checks, utilization, prices and quantiles,
clearing prices, envelope parsing, normalization, listings and history
import."""
