"""Shared DuckDB building blocks for the reference SQL of the queries.

The test statements restate, in plain DuckDB SQL over the stored tables
(views ``wire_records``, ``products``, ``ip_ranges``, ``count_files``), what a
query returns, so tests can compare a Spark result with an independent one.
``EVENTS`` decodes both topics; ``LOCATED`` adds the range-table location by
brute force (every matching range, then the winner per record).
"""

from __future__ import annotations


def _text(f: str) -> str:
    return (
        f"CASE json_type(j, '$.{f}') WHEN 'VARCHAR' THEN json_extract_string(j, '$.{f}') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.{f}')::VARCHAR END"
    )


def _int(f: str) -> str:
    return f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{f}')::VARCHAR AS INTEGER) END"


def _double(f: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract(j, '$.{f}')::VARCHAR AS DOUBLE) END"
    )


_TS = (
    "CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' "
    "AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%d %H:%M:%S') END"
)

_VIEW_COLS = [
    ("timestamp", _TS),
    ("event", _text("event")),
    ("ip", _text("ip")),
    ("user_id", _text("user_id")),
    ("product_id", _text("product_id")),
    ("product_name", _text("product_name")),
    ("product_price", _double("product_price")),
    ("product_category", _text("product_category")),
    ("currency", _text("currency")),
    ("product_section", _text("product_section")),
    ("response_code", _int("response_code")),
    ("device_type", _text("device_type")),
    ("os", _text("os")),
    ("browser", _text("browser")),
]
_PURCHASE_ONLY = [
    ("quantity", _int("quantity")),
    ("payment_method", _text("payment_method")),
    ("total_amount", _double("total_amount")),
    ("shipping_method", _text("shipping_method")),
    ("shipping_cost", _int("shipping_cost")),
]

_fields = ",\n    ".join(f"{expr} AS {name}" for name, expr in _VIEW_COLS)
_extra = ",\n    ".join(f"CASE WHEN topic = 'shop-purchase' THEN {expr} END AS {name}" for name, expr in _PURCHASE_ONLY)

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = OCTET + r"(\." + OCTET + "){3}"

# Both topics decoded; one row per stored record (rid identifies a stored row).
EVENTS = f"""
wire_text AS (
  SELECT row_number() OVER () AS rid, topic, kafka_partition, kafka_offset, broker_ts, payload,
         try(decode(payload)) AS t
  FROM wire_records WHERE topic IN ('shop-view', 'shop-purchase')
),
wire_json AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j
  FROM wire_text
),
events AS (
  SELECT rid, topic, kafka_partition, kafka_offset, broker_ts, topic = 'shop-view' AS is_view,
    {_fields},
    {_extra}
  FROM wire_json
),
ok_events AS (SELECT * FROM events WHERE response_code = 200)"""

# Successful events with their location, by the greatest-start / smallest-id rule.
LOCATED = f"""{EVENTS},
ok_num AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '{IPV4}') THEN
      CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
      + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
  FROM ok_events
),
matches AS (
  SELECT e.rid, r.city, r.region, r.country, r.loc,
         row_number() OVER (PARTITION BY e.rid ORDER BY r.ip_start DESC, r.range_id ASC) AS pick
  FROM ok_num e JOIN ip_ranges r ON e.ip_num BETWEEN r.ip_start AND r.ip_end
),
located AS (
  SELECT e.*, m.rid IS NOT NULL AS matched,
    CASE WHEN m.rid IS NOT NULL THEN m.city ELSE 'Unknown' END AS city,
    CASE WHEN m.rid IS NOT NULL THEN m.region ELSE 'Unknown' END AS region,
    CASE WHEN m.rid IS NOT NULL THEN m.country ELSE 'Unknown' END AS country,
    CASE WHEN m.rid IS NOT NULL THEN m.loc ELSE '0,0' END AS loc
  FROM ok_num e LEFT JOIN (SELECT * FROM matches WHERE pick = 1) m ON e.rid = m.rid
)"""

EUR = "CAST(0.92 AS DOUBLE)"


def eur(col: str) -> str:
    """DuckDB expression converting ``col`` to euros rounded to cents."""
    return f"round(CAST({col} AS DOUBLE) * {EUR}, 2)"
