"""Time-weighted occupancy: samples turned into state intervals.

A row's interval runs from its ``ts`` to the ts of the offer's next row
(ordered by ts, then row_id), or one poll later for the offer's last row,
cut at ``until``.  Gaps are not capped; a row followed by another at the
same ts gets zero seconds.

Skew: ``offer_id = 0`` collects every unparsable id and can hold a large
share of all rows, so no window ever runs over an offer's raw rows.  Only the
last row of an offer in a poll has a positive interval, so the reports first
reduce the table to one row per offer and poll, then look up the offer's next
poll.  Intervals of single rows are found the same way over blocks of row ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import gpu_bucket, percent, round_half_up
from offerlens.operators.snapshots import PARTITION_DATE, time_window

DEFAULT_POLL_SEC = 360
MIN_POLL_SEC = 360
# Row ids per block when an offer's rows of one poll are gathered.
DEFAULT_BLOCK_ROWS = 1 << 16


def add_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` plus a whole number of seconds."""
    return F.timestamp_add("SECOND", F.lit(int(seconds)), ts)


def default_window(offers: DataFrame, poll_sec: int) -> tuple[Column, Column]:
    """Default bounds: the first ts, and the last ts plus one poll (both as
    scalar subqueries, evaluated once)."""
    since = offers.select(F.min("ts")).scalar()
    until = offers.select(add_seconds(F.max("ts"), poll_sec)).scalar()
    return since, until


def _bound(value) -> Column | None:
    if value is None or isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def poll_intervals(offers: DataFrame, columns: Sequence[str], poll_sec: int = DEFAULT_POLL_SEC,
                   since=None, until=None) -> DataFrame:
    """One row per offer and poll time within ``since <= ts <= until``.

    ``seconds`` is the length of the interval that begins there and ``columns``
    are those of the row it belongs to, the offer's last at that time.
    ``samples`` counts the offer's rows and ``first`` holds the machine and model
    of the first one.  Rows before ``since`` are dropped first, so no state
    carries in."""
    since_c, until_c = _bound(since), _bound(until)
    polls = (time_window(offers, since_c, until_c).groupBy("offer_id", "ts")
             .agg(F.max_by(F.struct(*columns), "row_id").alias("_last"),
                  F.min_by(F.struct("machine_id", "gpu_name"), "row_id").alias("first"),
                  F.count(F.lit(1)).alias("samples")))
    end_ts = _interval_end(Window.partitionBy("offer_id").orderBy("ts"), poll_sec, until_c)
    return polls.select("offer_id", "ts", "first", "samples", "_last.*",
                        (F.unix_seconds(end_ts) - F.unix_seconds("ts")).alias("seconds"))


def _interval_end(order, poll_sec: int, until: Column | None) -> Column:
    end_ts = F.coalesce(F.lead("ts").over(order), add_seconds(F.col("ts"), poll_sec))
    return end_ts if until is None else F.least(end_ts, until)


def state_intervals(offers: DataFrame, poll_sec: int = DEFAULT_POLL_SEC, since=None, until=None,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``row_id, offer_id, start_ts, end_ts, seconds`` of every row within the bounds.

    An offer's rows in one poll are gathered in blocks of ``block_rows`` row ids; the
    last row of a block lasts until the offer's next block, all others end at once."""
    until_c = _bound(until)
    blocks = (time_window(offers, _bound(since), until_c)
              .groupBy("offer_id", "ts", F.floor(F.col("row_id") / F.lit(int(block_rows))).alias("_block"))
              .agg(F.collect_list("row_id").alias("_rows"), F.max("row_id").alias("_last")))
    order = Window.partitionBy("offer_id").orderBy("ts", "_block")
    rows = (blocks.withColumn("_end", _interval_end(order, poll_sec, until_c))
            .select("offer_id", F.col("ts").alias("start_ts"), "_last", "_end",
                    F.explode("_rows").alias("row_id")))
    end_ts = F.when(F.col("row_id") == F.col("_last"), F.col("_end")).otherwise(F.col("start_ts"))
    return rows.select("row_id", "offer_id", "start_ts", end_ts.alias("end_ts"),
                       (F.unix_seconds(end_ts) - F.unix_seconds("start_ts")).alias("seconds"))


def _check_order(offers: DataFrame, since, until) -> None:
    """Reject reversed bounds given as values (columns are only known to the query)."""
    if since is None or until is None or isinstance(since, Column) or isinstance(until, Column):
        return
    if offers.sparkSession.range(1).select(_bound(until) <= _bound(since)).first()[0]:
        raise ValueError("until must be later than since")


def _hours(seconds: Column) -> Column:
    return round_half_up(seconds.cast("double") / F.lit(3600.0), 3)


def _sec_when(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("seconds")).otherwise(F.lit(0))), F.lit(0)).cast("long")


def _window_bounds(offers: DataFrame, poll_sec: int, since, until):
    d_since, d_until = default_window(offers, poll_sec)
    return (_bound(since) if since is not None else d_since,
            _bound(until) if until is not None else d_until)


def offer_occupancy(offers: DataFrame, since=None, until=None, poll_sec: int = DEFAULT_POLL_SEC,
                    min_samples: int = 2, min_total_minutes: float = 0,
                    limit: int | None = None) -> DataFrame:
    """Hours and shares each offer spent available (``rentable`` non-zero),
    assumed rented (``rentable = 0``), unknown (NULL) and API rented
    (``rented = 1``, a separate overlapping sum) within the window.

    The poll length is raised to at least 360 s.  ``since`` defaults to the
    first ts and ``until`` to the last ts plus one poll.  ``machine_id`` and
    ``gpu_name`` come from the offer's first row in the window.  Offers need
    ``samples >= max(min_samples, 1)``, positive time and at least
    ``min_total_minutes``.  With ``limit`` the top offers by rounded
    assumed-rented share, then hours, are returned.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    _check_order(offers, since, until)
    poll = max(int(poll_sec), MIN_POLL_SEC)
    since_c, until_c = _window_bounds(offers, poll, since, until)
    polls = poll_intervals(offers, ["rentable", "rented"], poll, since_c, until_c)
    rentable = F.col("rentable")
    agg = polls.groupBy("offer_id").agg(
        F.min_by("first", "ts").alias("_first"),
        F.sum("samples").alias("samples"),
        F.sum("seconds").cast("long").alias("_total"),
        _sec_when(rentable.isNotNull() & (rentable != 0)).alias("_avail"),
        _sec_when(rentable == 0).alias("_assumed"),
        _sec_when(F.col("rented") == 1).alias("_api"),
        _sec_when(rentable.isNull()).alias("_unknown"),
    )
    kept = agg.where((F.col("samples") >= F.lit(max(int(min_samples), 1)))
                     & (F.col("_total") > 0)
                     & (F.col("_total") >= F.lit(float(min_total_minutes) * 60.0)))
    out = kept.select(
        "offer_id", F.col("_first.machine_id").alias("machine_id"),
        F.col("_first.gpu_name").alias("gpu_name"), "samples",
        _hours(F.col("_total")).alias("total_hours"),
        _hours(F.col("_avail")).alias("available_hours"),
        _hours(F.col("_assumed")).alias("assumed_rented_hours"),
        _hours(F.col("_api")).alias("api_rented_hours"),
        _hours(F.col("_unknown")).alias("unknown_hours"),
        percent(F.col("_avail"), F.col("_total"), 2).alias("available_pct"),
        percent(F.col("_assumed"), F.col("_total"), 2).alias("assumed_rented_pct"),
        percent(F.col("_api"), F.col("_total"), 2).alias("api_rented_pct"),
        percent(F.col("_unknown"), F.col("_total"), 2).alias("unknown_pct"),
    )
    order = [F.col("assumed_rented_pct").desc(), F.col("assumed_rented_hours").desc(),
             F.col("offer_id").asc()]
    if limit is None:
        return out.orderBy(*order)
    return out.orderBy(*order).limit(int(limit))


def top_occupied_offers(offers: DataFrame, n: int = 50, **kwargs) -> DataFrame:
    """The ``n`` most occupied offers of :func:`offer_occupancy`, numbered by
    ``position``.  Spark plans the ordered limit as a top-k per task."""
    top = offer_occupancy(offers, limit=n, **kwargs)
    order = [F.col("assumed_rented_pct").desc(), F.col("assumed_rented_hours").desc(),
             F.col("offer_id").asc()]
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .select("position", *top.columns).orderBy("position"))


def device_occupancy(offers: DataFrame, since=None, until=None,
                     poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Time-weighted rented share (``rented = 1``) per offer, machine and
    model of each interval's own row.  No bounds means the whole history;
    there is no poll floor or sample minimum.  Groups without time are
    dropped."""
    _check_order(offers, since, until)
    polls = poll_intervals(offers, ["machine_id", "gpu_name", "rented"], poll_sec, since, until)
    keys = ["offer_id", "machine_id", "gpu_name"]
    agg = polls.groupBy(*keys).agg(F.sum("seconds").cast("long").alias("_total"),
                                _sec_when(F.col("rented") == 1).alias("_rented"))
    return (agg.where(F.col("_total") > 0)
            .select(*keys,
                    percent(F.col("_rented"), F.col("_total"), 2).alias("rented_pct"),
                    _hours(F.col("_rented")).alias("rented_hours"),
                    _hours(F.col("_total")).alias("total_hours"))
            .orderBy(F.col("rented_pct").desc(), F.col("rented_hours").desc(), *keys))


def _grouped_occupancy(offers: DataFrame, keys: dict[str, Column], with_available: bool,
                       poll_sec: int, since, until) -> DataFrame:
    """Occupancy per ``keys`` of each interval's own row.  Offers count for every
    group in which they have a row, also one without time."""
    _check_order(offers, since, until)
    since_c, until_c = _window_bounds(offers, poll_sec, since, until)
    keyed = offers.select("row_id", "ts", "offer_id", "machine_id", "gpu_name", "rentable", "rented",
                          *([PARTITION_DATE] if PARTITION_DATE in offers.columns else []),
                          *[expr.alias(f"_{name}") for name, expr in keys.items()])
    polls = poll_intervals(keyed, [*[f"_{name}" for name in keys], "rentable", "rented"], poll_sec, since_c, until_c)
    rentable = F.col("rentable")
    named = [F.col(f"_{name}").alias(name) for name in keys]
    timed = polls.groupBy(*named, "offer_id").agg(
        F.sum("seconds").alias("_total"),
        _sec_when(rentable.isNotNull() & (rentable != 0)).alias("_avail"),
        _sec_when(rentable == 0).alias("_assumed"), _sec_when(rentable.isNull()).alias("_unknown"),
        _sec_when(F.col("rented") == 1).alias("_api"))
    sums = [c for c in timed.columns if c not in keys and c != "offer_id"]
    seen = time_window(keyed, since_c, until_c).select(*named, "offer_id").distinct()
    per_offer = (timed.unionByName(seen, allowMissingColumns=True).groupBy(*keys, "offer_id")
                 .agg(*[F.sum(c).alias(c) for c in sums]))
    agg = (per_offer.groupBy(*keys).agg(F.count(F.lit(1)).alias("offers"), *[F.sum(c).alias(c) for c in sums])
           .where(F.col("_total") > 0))
    cols = [*keys, "offers", _hours(F.col("_total")).alias("total_hours")]
    if with_available:
        cols.append(_hours(F.col("_avail")).alias("available_hours"))
    cols.append(_hours(F.col("_assumed")).alias("assumed_rented_hours"))
    if with_available:
        cols.append(_hours(F.col("_unknown")).alias("unknown_hours"))
    cols += [_hours(F.col("_api")).alias("api_rented_hours"),
             percent(F.col("_assumed"), F.col("_total"), 2).alias("assumed_rented_pct"),
             percent(F.col("_api"), F.col("_total"), 2).alias("api_rented_pct")]
    return agg.select(*cols)


def machine_occupancy(offers: DataFrame, since=None, until=None,
                      poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Occupancy per physical machine, adding the intervals of all offers
    listed on it (each interval counts for its own row's machine)."""
    return _grouped_occupancy(offers, {"machine_id": F.col("machine_id")}, False, poll_sec, since, until)


def segment_occupancy(offers: DataFrame, since=None, until=None,
                      poll_sec: int = DEFAULT_POLL_SEC) -> DataFrame:
    """Occupancy hours per model and machine-size bucket of each interval's row."""
    return _grouped_occupancy(offers, {"gpu_name": F.col("gpu_name"), "gpus": gpu_bucket()}, True,
                              poll_sec, since, until)
