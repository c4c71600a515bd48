"""Catalog loading (table and CSV) and the event-side lookup."""

from __future__ import annotations

from shopflow.operators.catalog import Catalog, first_row_per_sku
from shopflow.schemas import CATALOG_SCHEMA
from shopflow.sources.catalog_csv import read_catalog_csv


def test_first_row_per_sku_and_duplicates(spark):
    rows = [(1, "SKU-1", "jacket, wool", 19.99, "jackets", "USD", "WOMAN"), (2, "SKU-2", None, 129.0, "shoes", None, "MAN"),
            (3, "SKU-1", "later duplicate", 24.99, "jackets", "USD", "WOMAN"), (4, None, "no sku", 1.0, None, None, None),
            (5, "sku-1", "other case", 5.0, " Jackets ", "usd", "KIDS"), (0, "SKU-3", "first by row_no", 9.0, "bags", "EUR", "HOME"),
            (7, "SKU-3", "second", 8.0, "bags", "EUR", "HOME")]
    out = {r["sku"]: r for r in first_row_per_sku(spark.createDataFrame(rows, CATALOG_SCHEMA)).collect()}
    assert set(out) == {"SKU-1", "SKU-2", "sku-1", "SKU-3"}
    assert out["SKU-1"]["price"] == 19.99 and out["SKU-1"]["duplicate_rows"] == 2
    assert out["SKU-2"]["name"] is None and out["SKU-2"]["currency"] is None
    assert out["sku-1"]["terms"] == " Jackets "
    assert out["SKU-3"]["name"] == "first by row_no"


def test_catalog_csv_quotes_and_order(spark, work):
    # A made-up catalog export with quoted commas and doubled quotes.
    path = f"{work}/catalog.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('sku,name,price,terms,currency,section\n')
        fh.write('SKU-1,"jacket, wool",19.99,jackets,USD,outerwear\n')
        fh.write('SKU-2,"12"" boot",129.00,shoes,USD,footwear\n')
        fh.write('SKU-1,later duplicate,24.99,jackets,USD,outerwear\n')
    df = read_catalog_csv(spark, path)
    rows = sorted(df.collect(), key=lambda r: r["row_no"])
    assert [r["row_no"] for r in rows] == [1, 2, 3]
    first = {r["sku"]: r for r in first_row_per_sku(df).collect()}
    assert first["SKU-1"]["price"] == 19.99 and first["SKU-1"]["name"] == "jacket, wool"
    assert first["SKU-2"]["name"] == '12" boot'


def test_attach_keeps_every_event(spark):
    products = spark.createDataFrame([(1, "SKU-1", "n1", 10.0, "jackets", "USD", "WOMAN"), (2, "SKU-1", "n2", 11.0, "x", "USD", "MAN")],
                                     CATALOG_SCHEMA)
    events = spark.createDataFrame([(1, "SKU-1", "old", 1.0), (2, "SKU-9", "old", 2.0), (3, None, "old", 3.0), (3, None, "old", 3.0)],
                                   "id long, product_id string, product_name string, product_price double")
    cat = Catalog.from_products(products)
    out = sorted(cat.attach(events).collect(), key=lambda r: r["id"])
    assert len(out) == 4
    assert (out[0]["product_name"], out[0]["product_price"], out[0]["in_catalog"]) == ("n1", 10.0, True)
    assert (out[1]["product_name"], out[1]["in_catalog"]) == (None, False)
    assert all(r["in_catalog"] is False for r in out[2:])
    unknown = sorted(r["id"] for r in cat.unknown(events).collect())
    assert unknown == [2, 3, 3]


def test_shuffle_join_path_matches_broadcast_path(spark):
    products = spark.createDataFrame([(i, f"SKU-{i % 50}", f"n{i}", float(i), "t", "USD", "MAN") for i in range(200)], CATALOG_SCHEMA)
    # A hot product holds most of the events.
    events = spark.createDataFrame([(i, "SKU-1" if i % 3 else f"SKU-{i % 70}") for i in range(900)], "id long, product_id string")
    small = Catalog.from_products(products)
    big = Catalog.from_products(products, limit_bytes=0)
    a = sorted(map(tuple, small.attach(events).collect()))
    b = sorted(map(tuple, big.attach(events).collect()))
    assert a == b and len(a) == 900
