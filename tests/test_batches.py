"""Tables that grow by batches: latest version wins, lines change months, and repeated batches change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hallmark.plans import ingest
from hallmark.schemas import BILL_LINES
from hallmark.session import work_dir
from hallmark.streaming import tables as st

JAN, FEB = dt.date(2024, 1, 5), dt.date(2024, 2, 5)


def lines(spark, *rows):
    """Made-up bill lines of one store with the columns that matter here."""
    def line(line_id, day, recorded, price, discount=0, customer=None, quantity=1):
        price = Decimal(price)
        values = dict(line_id=line_id, transaction_id=int(line_id[0]), store_id=1, sale_date=day, recorded_at=dt.datetime(2024, recorded, 6),
                      customer_id=customer, customer_type="Walk-in", metal="Gold", quantity=quantity, mrp=price, discount_pct=Decimal(discount),
                      discount_amount=price * discount / 100, final_price=price * (100 - discount) / 100)
        return tuple(values.get(f.name) for f in BILL_LINES.fields)
    return spark.createDataFrame([line(*r) for r in rows], BILL_LINES)


def test_latest_versions_hold_in_any_order(spark):
    batches = [lines(spark, ("1-1", JAN, 2, 100), ("2-1", JAN, 2, 50), ("3-1", JAN, 2, 9)),
               lines(spark, ("1-1", FEB, 3, 80), ("2-1", JAN, 3, 50, 0, None, 0)),
               lines(spark, ("1-1", JAN, 1, 7), ("2-1", JAN, 1, 7), ("3-1", JAN, 2, 9))]
    for order in ((0, 1, 2), (2, 1, 0), (1, 0, 2)):
        out = work_dir(spark, "batches-test")
        for number, i in enumerate(order):
            for _ in range(2):
                ingest.ingest_line_batch(spark, batches[i], out, number)
        held = {(r.line_id, r.sale_month.month, int(r.final_price)) for r in ingest.read_sales(spark, out).collect()}
        assert held == {("1-1", 2, 80), ("3-1", 1, 9)}
        assert {(r.line_id, r.reject_reason) for r in ingest.read_quarantine(spark, out).collect()} == {("2-1", "quantity_not_positive")}


def test_reading_carries_only_what_is_needed(spark):
    out = work_dir(spark, "reading-test")
    ingest.ingest_line_batch(spark, lines(spark, ("1-1", JAN, 1, 100), ("2-1", JAN, 1, 50)), out)
    once = ingest.read_sales(spark, out)
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString() and once.count() == 2
    ingest.ingest_line_batch(spark, lines(spark, ("1-1", FEB, 2, 80)), out, 1)
    some = ingest.read_sales(spark, out, columns=["sale_month", "final_price"])
    assert "item_name" not in some._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.sale_month.month, int(r.final_price)) for r in some.collect()) == [(1, 50), (2, 80)]


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_batch_repeated_after_a_stop(spark, monkeypatch, stop_after):
    """A correction moves a line to another month and takes back an alert; the job stops between two writes and repeats the batch."""
    batches = [lines(spark, ("1-1", JAN, 1, 100, 10, 7), ("2-1", JAN, 1, 50, 0, 8)), lines(spark, ("1-1", FEB, 2, 100, 0, 7), ("3-1", FEB, 2, 70, 20, 8))]

    class Stopped(Exception):
        pass

    found = {}
    for make in (st.daily_revenue_handler, st.leakage_alert_handler, st.monthly_summary_handler):
        out = found[make] = work_dir(spark, "repeat-test")
        handler, write, calls = make(spark, out), st.write_batch, []
        handler(batches[0], 0)

        def stopping(*args, write=write, calls=calls):
            calls.append(1)
            if len(calls) > stop_after:
                raise Stopped
            write(*args)

        with monkeypatch.context() as patch:
            patch.setattr(st, "write_batch", stopping)
            try:
                handler(batches[1], 1)
            except Stopped:
                pass
        for _ in range(2):
            handler(batches[1], 1)
    days = sorted(tuple(r) for r in st.read_daily_revenue(spark, found[st.daily_revenue_handler]).collect())
    assert days == [(1, JAN, Decimal(50), 1, 1), (1, FEB, Decimal(156), 2, 2)]
    out = found[st.leakage_alert_handler]
    assert [r.line_id for r in st.read_alerts(spark, out).collect()] == ["3-1"]
    events = spark.read.parquet(f"{out}/alert_events").select("batch_id", "line_id", "action").collect()
    assert sorted(tuple(r) for r in events) == [(0, "1-1", "raise"), (1, "1-1", "withdraw"), (1, "3-1", "raise")]
    summary = {r.sale_month.month: r for r in st.read_monthly_summary(spark, found[st.monthly_summary_handler]).collect()}
    assert {m: (r.new_customers, r.repeat_customers, r.total_transactions) for m, r in summary.items()} == {1: (1, 0, 1), 2: (1, 1, 2)}
