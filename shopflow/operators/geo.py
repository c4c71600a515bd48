"""Locating client addresses.

The range table is turned once into disjoint segments, each with the location of
the range that wins there (greatest ``ip_start``, then smallest ``range_id``).
Segments are keyed by the /16 block they lie in, so the event side joins on an
equality plus an inclusive bound check: a hash join, never a nested loop.  An
address matches at most one segment, so the left join keeps every event exactly
once without any later de-duplication of the (large) event side.

The segment table is built only from the range table, partitioned by block;
where ranges overlap, only the overlapping cluster is split into elementary
pieces, so the work stays proportional to the overlaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.ip import ip_version, is_ipv4, is_ipv6, ipv4_number
from shopflow.operators.joins import DEFAULT_BROADCAST_LIMIT, SessionLookups, SizeBound, measure
from shopflow.schemas import LOCATION_FIELDS, UNKNOWN, UNKNOWN_LOC

BLOCK_BITS = 16
BLOCK_SIZE = 1 << BLOCK_BITS
MAX_IPV4 = 4294967295

# Fallback reasons.
INVALID_IP = "invalid_ip"
IPV6 = "ipv6"
NO_RANGE = "no_range"


def _usable_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with both bounds, clipped to the IPv4 space; empty ones dropped."""
    lo = F.greatest(F.col("ip_start"), F.lit(0).cast("long"))
    hi = F.least(F.col("ip_end"), F.lit(MAX_IPV4).cast("long"))
    return (
        ranges.where(F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull())
        .select("range_id", "ip_start", *LOCATION_FIELDS, lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
    )


def _pieces(ranges: DataFrame) -> DataFrame:
    """Each usable range cut at /16 block borders: one row per (range, block)."""
    usable = _usable_ranges(ranges)
    block = F.explode(F.sequence(F.shiftright("lo", BLOCK_BITS), F.shiftright("hi", BLOCK_BITS)))
    exploded = usable.select("range_id", "ip_start", *LOCATION_FIELDS, "lo", "hi", block.alias("block"))
    start = F.shiftleft(F.col("block"), BLOCK_BITS)
    return exploded.select(
        "block",
        "range_id",
        "ip_start",
        *LOCATION_FIELDS,
        F.greatest(F.col("lo"), start).alias("p_lo"),
        F.least(F.col("hi"), start + F.lit(BLOCK_SIZE - 1)).alias("p_hi"),
    )


def range_segments(ranges: DataFrame) -> DataFrame:
    """Disjoint ``(block, seg_lo, seg_hi)`` segments with the winning range's location.

    Within a block, pieces are ordered by start; a piece that starts after every
    earlier piece ended opens a new cluster.  A cluster of one piece is its own
    segment.  Larger clusters are cut at every piece border and each elementary
    segment takes the location of the covering range with the greatest ip_start,
    then the smallest range_id.
    """
    # Every step below is keyed by block, so this one exchange serves them all.
    pieces = _pieces(ranges).repartition("block")
    ordered = Window.partitionBy("block").orderBy("p_lo", "p_hi", "range_id")
    prev_end = F.max("p_hi").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col("p_lo") > prev_end), 1).otherwise(0)
    clustered = pieces.withColumn("cluster", F.sum(opens).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    clustered = clustered.withColumn("cluster_size", F.count(F.lit(1)).over(Window.partitionBy("block", "cluster")))

    single = clustered.where(F.col("cluster_size") == 1).select(
        "block", F.col("p_lo").alias("seg_lo"), F.col("p_hi").alias("seg_hi"), *LOCATION_FIELDS
    )

    crowded = clustered.where(F.col("cluster_size") > 1)
    borders = (
        crowded.select("block", "cluster", F.explode(F.array(F.col("p_lo"), F.col("p_hi") + 1)).alias("pt"))
        .distinct()
    )
    nxt = F.lead("pt").over(Window.partitionBy("block", "cluster").orderBy("pt"))
    elementary = borders.select("block", "cluster", F.col("pt").alias("seg_lo"), (nxt - 1).alias("seg_hi")).where(
        F.col("seg_hi").isNotNull()
    )
    covering = elementary.alias("s").join(
        crowded.alias("p"),
        (F.col("s.block") == F.col("p.block"))
        & (F.col("s.cluster") == F.col("p.cluster"))
        & (F.col("p.p_lo") <= F.col("s.seg_lo"))
        & (F.col("s.seg_lo") <= F.col("p.p_hi")),
    )
    winner = F.min_by(
        F.struct(*[F.col(f"p.{c}").alias(c) for c in LOCATION_FIELDS]),
        F.struct((-F.col("p.ip_start")).alias("neg_start"), F.col("p.range_id").alias("range_id")),
    )
    resolved = (
        covering.groupBy(F.col("s.block").alias("block"), F.col("s.seg_lo").alias("seg_lo"), F.col("s.seg_hi").alias("seg_hi"))
        .agg(winner.alias("w"))
        .select("block", "seg_lo", "seg_hi", *[F.col(f"w.{c}").alias(c) for c in LOCATION_FIELDS])
    )
    return single.unionByName(resolved)


def segment_bound(ranges: DataFrame) -> SizeBound:
    """Bound on the segment table: at most two segments per (range, block) piece."""
    usable = _usable_ranges(ranges)
    per_range = (F.shiftright("hi", BLOCK_BITS) - F.shiftright("lo", BLOCK_BITS) + 1) * 2
    return measure(usable, per_range, LOCATION_FIELDS, fixed_bytes=64)


@dataclass
class IpLocator:
    """Locates IPv4 addresses against a range table.

    Build it once per job with :meth:`from_ranges`; it measures the segment table
    and broadcasts it only below ``limit_bytes``.  Streaming jobs should call
    :meth:`cache` so each micro-batch reuses the built segments.
    """

    segments: DataFrame
    bound: SizeBound
    limit_bytes: int = DEFAULT_BROADCAST_LIMIT

    @classmethod
    def from_ranges(cls, ranges: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> "IpLocator":
        """Segments built from ``ranges``; the broadcast bound is measured from the ranges."""
        return cls(range_segments(ranges), segment_bound(ranges), limit_bytes)

    @classmethod
    def built(cls, ranges: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> "IpLocator":
        """Segments built once and cached; the bound is the cached table's exact size."""
        segments = range_segments(ranges).persist()
        return cls(segments, measure(segments, None, LOCATION_FIELDS, fixed_bytes=48), limit_bytes)

    @classmethod
    def shared(cls, ranges: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT, reused: bool = False) -> "IpLocator":
        """The session's built locator for these range files (built on first use).

        Ranges that do not come from files are not shared; they are built and
        cached privately when ``reused`` (a streaming job locating every batch),
        and planned lazily otherwise.
        """
        return SessionLookups.get(
            f"ip_segments:{limit_bytes}",
            ranges,
            lambda cacheable: cls.built(ranges, limit_bytes)
            if cacheable or reused
            else cls.from_ranges(ranges, limit_bytes),
        )

    def release(self) -> None:
        self.segments.unpersist()

    @property
    def broadcast(self) -> bool:
        return self.bound.fits(self.limit_bytes)

    def cache(self) -> "IpLocator":
        self.segments = self.segments.cache()
        return self

    def locate(self, df: DataFrame, ip_col: str = "ip", with_reason: bool = False) -> DataFrame:
        """Append ``city, region, country, loc`` (replacing any of the same name).

        Valid IPv4 text whose number falls in a segment gets that segment's values
        as stored, nulls included.  Anything else gets ``Unknown`` and ``0,0``.
        With ``with_reason`` a ``reason`` column says why the fallback was used:
        ``invalid_ip``, ``ipv6`` or ``no_range`` (null when located).
        """
        base = df.drop(*[c for c in LOCATION_FIELDS if c in df.columns])
        ip = F.col(ip_col)
        num = ipv4_number(ip)
        probe = base.withColumn("__ipnum", num).withColumn("__block", F.shiftright(F.col("__ipnum"), BLOCK_BITS))
        seg = self.segments.select(
            F.col("block").alias("__seg_block"),
            F.col("seg_lo").alias("__seg_lo"),
            F.col("seg_hi").alias("__seg_hi"),
            *[F.col(c).alias(f"__seg_{c}") for c in LOCATION_FIELDS],
        )
        if self.broadcast:
            seg = F.broadcast(seg)
        cond = (
            (F.col("__block") == F.col("__seg_block"))
            & (F.col("__ipnum") >= F.col("__seg_lo"))
            & (F.col("__ipnum") <= F.col("__seg_hi"))
        )
        joined = probe.join(seg, cond, "left")
        matched = F.col("__seg_lo").isNotNull()
        out = [F.col(c) for c in base.columns]
        for c in LOCATION_FIELDS:
            fallback = UNKNOWN_LOC if c == "loc" else UNKNOWN
            out.append(F.when(matched, F.col(f"__seg_{c}")).otherwise(F.lit(fallback)).alias(c))
        if with_reason:
            out.append(fallback_reason(ip, matched).alias("reason"))
        return joined.select(*out)


def fallback_reason(ip: Column, matched: Column) -> Column:
    """Why an address got the fallback location, or null when it was located."""
    return (
        F.when(matched, F.lit(None).cast("string"))
        .when(is_ipv4(ip), F.lit(NO_RANGE))
        .when(is_ipv6(ip), F.lit(IPV6))
        .otherwise(F.lit(INVALID_IP))
    )


def describe_addresses(df: DataFrame, ip_col: str = "ip") -> DataFrame:
    """One row per distinct address text: validity, version, IPv4 number and record count.

    Grouping happens before the checks, so each distinct text is checked once and
    a hot address is counted map-side instead of being shuffled row by row.
    """
    counted = df.groupBy(F.col(ip_col).alias("ip")).agg(F.count(F.lit(1)).alias("records"))
    version = ip_version(F.col("ip"))
    return counted.select(
        "ip",
        version.isNotNull().alias("is_valid"),
        version.alias("version"),
        ipv4_number(F.col("ip")).alias("ip_num"),
        "records",
    )
