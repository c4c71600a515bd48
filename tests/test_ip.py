"""Address validation agrees with Python's ipaddress module."""

from __future__ import annotations

import ipaddress
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions.ip import ip_version, ipv4_number

# Edge texts (documentation and private ranges, made up for the test).
EDGE = [
    "192.0.2.1", "0.0.0.0", "255.255.255.255", "10.0.0.1", "256.1.1.1", "1.2.3", "1.2.3.4.5", "01.2.3.4", "1.2.3.4/24",
    "1.2.3.04", "1.2.3.-1", " 1.2.3.4", "1.2.3.4\n", "1.2.3.4 ", "", "١.٢.٣.٤",
    "::1", "::", "2001:db8::1", "::ffff:1.2.3.4", "fe80::1%eth0", "1::2::3", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9",
    "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4::5:6:7:8", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5::1.2.3.4",
    "1:2:3:4:5:6:7:1.2.3.4", "::1.2.3.4", "1.2.3.4::", "2001:db8:3d35:2ad2::bbe", "12345::1", "g::1", "fe80::1%",
    "fe80::1%a%b", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "::ffff:01.2.3.4", "ABCD:EF01::", "2001:DB8::1%en 0",
]


def python_version(text):
    if text is None:
        return None
    try:
        return ipaddress.ip_address(text).version
    except ValueError:
        return None


def python_number(text):
    try:
        addr = ipaddress.ip_address(text)
    except (ValueError, TypeError):
        return None
    return int(addr) if addr.version == 4 else None


def _check(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    rows = df.select("ip", ip_version(F.col("ip")).alias("v"), ipv4_number(F.col("ip")).alias("n")).collect()
    for r in rows:
        assert r["v"] == python_version(r["ip"]), repr(r["ip"])
        assert r["n"] == python_number(r["ip"]), repr(r["ip"])


def test_edge_texts(spark):
    _check(spark, EDGE + [None])


def _random_texts(rng: random.Random, n: int) -> list[str]:
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            parts = [str(rng.choice([0, 1, 9, 10, 99, 100, 199, 200, 249, 250, 255, 256, 300, rng.randint(0, 999)])) for _ in range(rng.choice([3, 4, 4, 4, 5]))]
            text = ".".join(parts)
            if rng.random() < 0.1:
                text = "0" + text
        else:
            groups = ["".join(rng.choice("0123456789abcdefABCDEF") for _ in range(rng.randint(0, 5))) for _ in range(rng.randint(1, 9))]
            text = ":".join(groups)
            if rng.random() < 0.3:
                text = text.replace(":", "::", 1)
            if rng.random() < 0.2:
                text += ":" + ".".join(str(rng.randint(0, 260)) for _ in range(4))
            if rng.random() < 0.1:
                text += "%eth0"
        out.append(text)
    return out


def test_random_texts(spark):
    _check(spark, _random_texts(random.Random(7), 4000))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789abcdef:.% ", max_size=24), min_size=1, max_size=40))
def test_generated_texts(spark, texts):
    _check(spark, texts)
