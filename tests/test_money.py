"""Currency conversion and totals, each amount converted on its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.functions.money import amounts_agree, line_total
from shopflow.operators.events import add_total_price, convert_purchase_amounts


def test_conversion_table(spark):
    # price, quantity, shipping -> product_price, total_amount, shipping_cost, total_price (rate 0.92)
    cases = [
        (19.99, 3, 7, 18.39, 55.17, 6.44, 61.61),
        (129.00, 1, 0, 118.68, 118.68, 0.00, 118.68),
        (0.10, 5, 15, 0.09, 0.46, 13.80, 14.26),
        (10.00, 2, None, 9.20, 18.40, None, None),
    ]
    df = spark.createDataFrame(
        [(i, p, q, p * q, s) for i, (p, q, s, *_rest) in enumerate(cases)],
        "i int, product_price double, quantity int, total_amount double, shipping_cost int",
    )
    out = {r["i"]: r for r in add_total_price(convert_purchase_amounts(df)).collect()}
    for i, (_p, _q, _s, price, amount, ship, total) in enumerate(cases):
        row = out[i]
        assert row["product_price"] == price
        assert row["total_amount"] == amount
        assert row["shipping_cost"] == ship
        if total is None:
            assert row["total_price"] is None
        else:
            assert abs(row["total_price"] - total) < 1e-9


def test_line_total_and_agreement(spark):
    df = spark.createDataFrame(
        [(36.99, 3, 110.97000000000001), (10.0, 2, 21.0), (None, 2, 5.0), (2.5, 2, None)],
        "p double, q int, t double",
    )
    out = df.select(line_total(F.col("p"), F.col("q")).alias("lt"), amounts_agree(line_total(F.col("p"), F.col("q")), F.col("t")).alias("ok")).collect()
    assert [r["ok"] for r in out] == [True, False, None, None]
    assert out[0]["lt"] == 36.99 * 3
