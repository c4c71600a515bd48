"""Joining big event tables to small lookup tables.

A lookup side is broadcast only when a measured bound on its size is below the
limit; otherwise the join stays a shuffle join and adaptive execution splits
skewed partitions (a hot product or a shared address can hold a large share of
all events).
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default ceiling for a broadcast lookup table, in estimated bytes.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


@dataclass(frozen=True)
class SizeBound:
    """Upper bounds on a lookup table's rows and bytes, measured from its source."""

    rows: int
    bytes: int

    def fits(self, limit_bytes: int) -> bool:
        return self.bytes <= limit_bytes


def measure(df: DataFrame, row_factor: Column | None = None, text_cols: tuple[str, ...] = (), fixed_bytes: int = 64) -> SizeBound:
    """One aggregate over ``df`` bounding the lookup table built from it.

    ``row_factor`` is how many lookup rows one source row can become (1 by default);
    each row costs ``fixed_bytes`` plus the lengths of ``text_cols``.
    """
    factor = F.lit(1).cast("long") if row_factor is None else row_factor.cast("long")
    text_len = F.lit(0).cast("long")
    for c in text_cols:
        text_len = text_len + F.coalesce(F.octet_length(F.col(c)), F.lit(0)).cast("long")
    row = df.agg(
        F.coalesce(F.sum(factor), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(factor * (F.lit(fixed_bytes) + text_len)), F.lit(0)).alias("bytes"),
    ).first()
    return SizeBound(int(row["rows"]), int(row["bytes"]))


def file_signature(df: DataFrame) -> tuple | None:
    """(path, size, modification time) of every input file of ``df``; None without input files.

    Local files are checked with ``os.stat``; other file systems through Spark's
    file listing, so any change to the files gives a new signature.
    """
    files = sorted(df.inputFiles())
    if not files:
        return None
    if all(f.startswith("file:") for f in files):
        out = []
        for f in files:
            st = os.stat(unquote(urlparse(f).path))
            out.append((f, st.st_size, st.st_mtime_ns))
        return tuple(out)
    listing = df.sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    return tuple(sorted((r["path"], r["length"], str(r["modificationTime"])) for r in listing.collect()))


class SessionLookups:
    """Lookup tables built once per session for an unchanged set of input files.

    Building a lookup (address segments, first catalog rows) and measuring it
    costs a few small jobs; jobs that read the same range or catalog files reuse
    the cached table instead.  The cache is keyed by the session, the kind of
    lookup, the source plan (so a filtered table is a different source) and the
    files' signature (so changed files are rebuilt).  Tables built from data
    without input files are never shared.
    """

    _built: dict = {}

    @classmethod
    def get(cls, kind: str, source: DataFrame, build):
        signature = file_signature(source)
        if signature is None:
            return build(False)
        key = (source.sparkSession.sparkContext.applicationId, kind, source.semanticHash(), signature)
        if key not in cls._built:
            cls._built[key] = build(True)
        return cls._built[key]

    @classmethod
    def clear(cls) -> None:
        """Drop every shared lookup table and free its cache."""
        for lookup in cls._built.values():
            lookup.release()
        cls._built.clear()
