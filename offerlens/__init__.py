"""offerlens: GPU-rental market analytics on Spark.

Raw marketplace responses are normalized into an append-only table of offer
snapshots (one row per offer per poll).  Reports over that table measure
utilization, prices, time-weighted occupancy, time to rent and clearing
prices by GPU model, machine size, region, offer type and host tier.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

from offerlens.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
