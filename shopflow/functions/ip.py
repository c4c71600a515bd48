"""Client address checks as built-in Spark expressions.

An address text is valid IPv4 when it is exactly four dot-separated decimal parts
0-255 without leading zeros (a lone 0 is fine) and nothing else - no spaces,
line breaks or prefix length.  It is valid IPv6 in the standard text notation:
eight groups of 1-4 hex digits, ``::`` standing for one or more zero groups, an
optional IPv4 tail in place of the last two groups, and an optional ``%zone``
suffix.  Patterns are anchored with ``\\A`` and ``\\z`` because ``$`` would also
match before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 part: 0-255 with no leading zero.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEX = r"[0-9A-Fa-f]{1,4}"


def _groups(n: int) -> str:
    """Exactly ``n`` colon-separated hex groups (empty for 0)."""
    if n == 0:
        return ""
    return _HEX if n == 1 else rf"{_HEX}(?::{_HEX}){{{n - 1}}}"


def _ipv6_body() -> str:
    """Alternatives for every IPv6 shape, built from the group-count rule.

    Without compression there are 8 groups, or 6 groups and an IPv4 tail.  With
    ``::`` the groups written before (``hi``) and after (``lo``) it must leave at
    least one group for ``::`` to stand for.
    """
    alts = [_groups(8), rf"{_groups(6)}:{_IPV4}"]
    for hi in range(0, 8):
        for lo in range(0, 8 - hi):
            alts.append(f"{_groups(hi)}::{_groups(lo)}")
    for hi in range(0, 6):
        for lo in range(0, 6 - hi):
            tail = f"{_groups(lo)}:{_IPV4}" if lo else _IPV4
            alts.append(f"{_groups(hi)}::{tail}")
    return "(?:" + "|".join(alts) + ")"


IPV4_PATTERN = rf"\A{_IPV4}\z"
IPV6_PATTERN = rf"\A{_ipv6_body()}(?:%[^%]+)?\z"


def is_ipv4(ip: Column) -> Column:
    """True for valid IPv4 text, false otherwise (null included)."""
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def is_ipv6(ip: Column) -> Column:
    """True for valid IPv6 text, false otherwise.  The long pattern only runs on texts with a colon."""
    return F.coalesce(F.when(F.instr(ip, ":") > 0, ip.rlike(IPV6_PATTERN)), F.lit(False))


def ip_version(ip: Column) -> Column:
    """4, 6 or null."""
    return F.when(is_ipv4(ip), F.lit(4)).when(is_ipv6(ip), F.lit(6)).cast("int")


def ipv4_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for valid IPv4 text, else null."""
    parts = F.split(ip, r"\.")
    value = (
        F.element_at(parts, 1).cast("long") * F.lit(16777216)
        + F.element_at(parts, 2).cast("long") * F.lit(65536)
        + F.element_at(parts, 3).cast("long") * F.lit(256)
        + F.element_at(parts, 4).cast("long")
    )
    return F.when(is_ipv4(ip), value)
