"""Locating addresses through a caller-supplied resolver instead of a range join.

For deployments that have an address service or a local geo database but no
range table.  Each distinct valid address is resolved once: the addresses are
de-duplicated by a shuffle, resolved in Arrow batches by ``mapInPandas`` with
one resolver per task, and joined back to the events on the address text.
A resolver failure or a missing answer gives the usual Unknown location; the
``geo_status`` column tells the two apart from a real location.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.ip import ipv4_number, is_ipv4, is_ipv6
from shopflow.operators.geo import BLOCK_BITS
from shopflow.schemas import LOCATION_FIELDS, UNKNOWN, UNKNOWN_LOC

# A resolver maps an address text to (city, region, country, loc), or None when it
# knows no location; it may raise on failure.  A factory builds one per task.
Resolver = Callable[[str], "tuple | None"]
ResolverFactory = Callable[[], Resolver]

# Ranges that a task holds while it looks up addresses.
RANGES_AT_ONCE = 100_000

LOCATED = "located"
NOT_FOUND = "not_found"
LOOKUP_FAILED = "lookup_failed"
INVALID = "invalid_ip"

_RESOLVED_SCHEMA = "ip string, city string, region string, country string, loc string, geo_status string"


def _resolve_batches(factory: ResolverFactory) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolver = factory()
        many = getattr(resolver, "resolve_many", None)
        for batch in batches:
            if many is not None:
                yield many(batch["ip"])
                continue
            rows = []
            for ip in batch["ip"]:
                try:
                    found = resolver(ip)
                except Exception:
                    rows.append((ip, None, None, None, None, LOOKUP_FAILED))
                    continue
                if found is None:
                    rows.append((ip, None, None, None, None, NOT_FOUND))
                else:
                    city, region, country, loc = found
                    rows.append((ip, city, region, country, loc, LOCATED))
            yield pd.DataFrame(rows, columns=["ip", *LOCATION_FIELDS, "geo_status"])

    return run


def locate_with_resolver(df: DataFrame, factory: ResolverFactory, ip_col: str = "ip") -> DataFrame:
    """Append ``city, region, country, loc, geo_status`` using ``factory``'s resolvers."""
    return _append_locations(df, ip_col, lambda addresses: addresses.mapInPandas(_resolve_batches(factory), _RESOLVED_SCHEMA))


def locate_by_block(df: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """The same columns from a range table of any size: addresses and ranges meet by address block.

    Blocks are dealt to lanes, and a task gets the ranges of one lane at a time, about RANGES_AT_ONCE at most.
    Only IPv4 addresses are looked up; others are not found.
    """
    lanes = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-ranges.count() // RANGES_AT_ONCE))

    def look_up(addresses: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        return RangeResolver(own).resolve_many(addresses["ip"]) if len(addresses) else pd.DataFrame(columns=["ip", *LOCATION_FIELDS, "geo_status"])

    def resolve(addresses: DataFrame) -> DataFrame:
        lane = lambda block: F.pmod(F.xxhash64(block), F.lit(lanes))
        number = ipv4_number(F.col("ip"))
        numbered = addresses.withColumn("lane", F.when(number.isNotNull(), lane(F.shiftright(number, BLOCK_BITS))))
        usable = ranges.where(F.col("ip_start") <= F.col("ip_end"))
        first, last = (F.shiftright(c, BLOCK_BITS) for c in ("ip_start", "ip_end"))
        lanes_of = F.array_distinct(F.transform(F.sequence(first, last), lane))
        spread = usable.select(F.explode(lanes_of).alias("lane"), "range_id", "ip_start", "ip_end", *LOCATION_FIELDS)
        known = numbered.where(F.col("lane").isNotNull())
        found = known.groupBy("lane").cogroup(spread.groupBy("lane")).applyInPandas(look_up, _RESOLVED_SCHEMA)
        nowhere = [F.lit(None).cast("string").alias(c) for c in LOCATION_FIELDS]
        return found.unionByName(numbered.where(F.col("lane").isNull()).select("ip", *nowhere, F.lit(NOT_FOUND).alias("geo_status")))

    return _append_locations(df, ip_col, resolve)


def _append_locations(df: DataFrame, ip_col: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Resolve each distinct valid address once and join the answers back to the rows."""
    # Ship this module's code with the task, so Python workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    base = df.drop(*[c for c in (*LOCATION_FIELDS, "geo_status") if c in df.columns])
    ip = F.col(ip_col)
    valid = is_ipv4(ip) | is_ipv6(ip)
    addresses = base.where(valid).select(ip.alias("ip")).distinct()
    lookup = resolve(addresses).select(F.col("ip").alias("__r_ip"), *[F.col(c).alias(f"__r_{c}") for c in (*LOCATION_FIELDS, "geo_status")])
    joined = base.join(lookup, ip == F.col("__r_ip"), "left")
    located = F.col("__r_geo_status") == F.lit(LOCATED)
    out = [F.col(c) for c in base.columns]
    for c in LOCATION_FIELDS:
        out.append(F.when(located, F.col(f"__r_{c}")).otherwise(F.lit(UNKNOWN_LOC if c == "loc" else UNKNOWN)).alias(c))
    out.append(F.coalesce(F.col("__r_geo_status"), F.lit(INVALID)).alias("geo_status"))
    return joined.select(*out)


class RangeResolver:
    """Answers from a table of IPv4 ranges in memory.

    Where ranges overlap, the one with the greatest start wins, then the smallest
    range id - the same rule as the range join.
    """

    def __init__(self, table: pd.DataFrame):
        table = table.dropna(subset=["ip_start", "ip_end"])
        table = table[table["ip_start"] <= table["ip_end"]]
        # Sorted by start, and by id descending among equal starts, so scanning
        # backwards from an address meets the winning range first.
        table = table.sort_values(["ip_start", "range_id"], ascending=[True, False]).reset_index(drop=True)
        self.starts = table["ip_start"].to_numpy(dtype=np.int64)
        self.ends = table["ip_end"].to_numpy(dtype=np.int64)
        self.reach = np.maximum.accumulate(self.ends) if len(self.ends) else self.ends
        self.values = list(table[list(LOCATION_FIELDS)].itertuples(index=False, name=None))

    def _index(self, v: int, j: int) -> int:
        """Index of the winning range for address number ``v``, scanning back from ``j``; -1 if none."""
        while j >= 0 and self.reach[j] >= v:
            if self.ends[j] >= v:
                return j
            j -= 1
        return -1

    def _value(self, j: int):
        return tuple(None if pd.isna(x) else x for x in self.values[j])

    def __call__(self, ip: str):
        if ":" in ip:
            return None
        a, b, c, d = (int(x) for x in ip.split("."))
        v = (a << 24) | (b << 16) | (c << 8) | d
        j = self._index(v, int(np.searchsorted(self.starts, v, side="right")) - 1)
        return None if j < 0 else self._value(j)

    def resolve_many(self, ips: pd.Series) -> pd.DataFrame:
        """A batch of address texts at once: one vectorized search, a scan back only under overlaps."""
        n = len(ips)
        found = [None] * n
        v4 = ~ips.str.contains(":", regex=False).to_numpy()
        if v4.any() and len(self.ends):
            parts = ips[v4].str.split(".", expand=True).astype("int64").to_numpy()
            nums = parts[:, 0] * 16777216 + parts[:, 1] * 65536 + parts[:, 2] * 256 + parts[:, 3]
            first = np.searchsorted(self.starts, nums, side="right") - 1
            direct = (first >= 0) & (self.ends[np.maximum(first, 0)] >= nums)
            for row, v, j, hit in zip(np.flatnonzero(v4), nums, first, direct):
                k = int(j) if hit else self._index(int(v), int(j))
                if k >= 0:
                    found[row] = self._value(k)
        rows = [(ip, *f, LOCATED) if f is not None else (ip, None, None, None, None, NOT_FOUND) for ip, f in zip(ips, found)]
        return pd.DataFrame(rows, columns=["ip", *LOCATION_FIELDS, "geo_status"])


class RangeFileResolver(RangeResolver):
    """Answers from a range file read on the executor (like a local geo database), which must fit into memory."""

    def __init__(self, path: str):
        import pyarrow.parquet as pq

        super().__init__(pq.read_table(path, columns=["range_id", "ip_start", "ip_end", *LOCATION_FIELDS]).to_pandas())


def range_file_resolver(path: str) -> ResolverFactory:
    """A resolver factory that loads the range file at ``path`` once per task."""

    def factory() -> Resolver:
        return RangeFileResolver(path)

    return factory
