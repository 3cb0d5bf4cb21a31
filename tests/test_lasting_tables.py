"""Tables that last from load to load: product versions, changes, the backfilled mart, posts, warehouse copies."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopstar.operators import facts, posts, versions
from shopstar.operators.conform import LINE_KEY
from shopstar.plans import jobs, pipelines
from shopstar.plans.mart import PART, Mart
from shopstar.session import new_run_dir
from shopstar.sources.shared_files import names_in
from shopstar.sources.tables import read_table

INPUTS = ["order_lines", "product_sheet", "sku_dimension", "date_dimension"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def mart_of(spark):
    return Mart(spark, new_run_dir(spark, "lasting"))


# --------------------------------------------------------------------------- product versions

def versions_by_hand(sheet):
    """Every product's versions, read file by file and row by row."""
    limits = {"sku_id": 20, "sku_name": 255, "brand": 10, "item_id": 20}
    last = {}
    for r in sheet:
        cells = [r[c] for c in (*limits, "category", "list_price")]
        if None not in cells and all(len(r[c]) <= n for c, n in limits.items()):
            key = (r.exported_at, r.file_name, r.sku_id)
            if key not in last or last[key].row_no < r.row_no:
                last[key] = r
    found = {}
    for (at, _, sku), r in sorted(last.items()):
        values = (r.sku_name, r.brand, r.item_id, r.category, r.list_price)
        mine = found.setdefault(sku, [])
        if not mine or mine[-1][0] != values:
            mine.append((values, at))
    return sorted(((sku, i + 1, *v, at, mine[i + 1][1] if i + 1 < len(mine) else None)
                   for sku, mine in found.items() for i, (v, at) in enumerate(mine)), key=repr)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_product_versions_by_hand_and_file_by_file(spark, data_root, scale):
    sheet = read_table(spark, os.path.join(data_root, scale), "product_sheet")
    rows = sheet.collect()
    want = versions_by_hand(rows)
    assert rows_of(pipelines.load_dim_sku_history(mart_of(spark), sheet)) == want

    mart = mart_of(spark)
    days = sorted({r.exported_at for r in rows})
    for cut in (days[len(days) // 3], days[2 * len(days) // 3], days[-1]):
        stored = pipelines.load_dim_sku_history(mart, sheet.where(F.col("exported_at") <= F.lit(cut)))
    assert rows_of(stored) == want
    assert rows_of(pipelines.load_dim_sku_history(mart, sheet)) == want
    late = sheet.limit(1).withColumns({"file_name": F.lit("late.xlsx"), "exported_at": F.lit(days[0] - dt.timedelta(days=1))})
    with pytest.raises(pipelines.CheckFailed):
        pipelines.load_dim_sku_history(mart, late)


def test_sales_keep_the_product_of_their_day(spark):
    kept = "order_id string, sku_id string, order_date date"
    fact = spark.createDataFrame([(f"o{d}", "S1", dt.date(2024, 1, d)) for d in (1, 2, 5, 9)] + [("x", "S2", dt.date(2024, 1, 9))], kept)
    found = spark.createDataFrame(
        [("S1", i + 1, name, "B", "1", "c", 1.0, dt.datetime(2024, 1, day, hour), None)
         for i, (name, day, hour) in enumerate([("one", 2, 0), ("two", 5, 3), ("three", 5, 9)])],
        "sku_id string, version int, sku_name string, sku_brand string, item_id string, category string, "
        "list_price double, valid_from timestamp, valid_to timestamp")
    got = {r.order_id: r.sku_name for r in versions.sales_with_versions(fact, found).collect()}
    assert got == {"o1": None, "o2": "one", "o5": "three", "o9": "three", "x": None}


# --------------------------------------------------------------------------- changes

def test_changes_bring_the_old_fact_to_the_new_one(spark, sf0001):
    new = jobs._line_facts(spark, sf0001)
    before = read_table(spark, sf0001, "order_lines").where(F.col("exported_at") < F.lit(dt.datetime(2025, 1, 1)))
    old = facts.sales_by_sku(jobs.conform.conformed_lines(before))
    a, b = ({tuple(r)[:4]: tuple(r)[4:] for r in df.collect()} for df in (old, new))
    want = [(*k, "insert", *v) for k, v in b.items() if k not in a]
    want += [(*k, "update", *v) for k, v in b.items() if k in a and a[k] != v]
    want += [(*k, "delete", None, None, None, None) for k in a if k not in b]
    feed = jobs.sales_by_sku_change_feed(spark, sf0001)
    assert rows_of(feed) == sorted(want, key=repr) and {w[4] for w in want} >= {"insert", "update"}

    mart = mart_of(spark)
    mart.overwrite(old, "copy")
    for _ in range(2):
        assert rows_of(pipelines.apply_changes(mart, "copy", feed, LINE_KEY)) == rows_of(new)


def test_whole_unit_shares_add_up(spark, sf0001):
    lines = jobs.lines(spark, sf0001)
    promotion = {tuple(r)[:3]: r.promotion for r in facts.order_promotion(lines).collect()}
    by_order = {}
    for r in jobs.net_sales_by_line(spark, sf0001).collect():
        assert r.net_sales == r.gross_sales - r.promotion_share
        by_order.setdefault(tuple(r)[:3], []).append((r.sku_id, r.promotion_share))
    assert len(by_order) > 100
    for key, shares in by_order.items():
        p, n = promotion[key], len(shares)
        each, rest = divmod(abs(p), n)
        sign = 1 if p >= 0 else -1
        assert [s for _, s in sorted(shares)] == [sign * (each + (i < rest)) for i in range(n)]


# --------------------------------------------------------------------------- the lasting mart

def test_backfill_goes_on_after_a_stop_and_repeats_nothing(spark, sf0001, monkeypatch):
    inputs = [read_table(spark, sf0001, t) for t in INPUTS]
    # Two quarters are enough to see each run start from what the last one left.
    inputs[0] = inputs[0].where(F.col("exported_at") < F.lit(dt.datetime(2024, 1, 1)))
    inputs[1] = inputs[1].where(F.col("exported_at") < F.lit(dt.datetime(2024, 1, 1)))
    mart = mart_of(spark)
    commit, calls = Mart.commit, []

    def stopping(self, replace=None, append=None, replace_parts=None):
        if append and pipelines.RUN_LOG in append:
            calls.append(1)
            if len(calls) == 2:
                raise RuntimeError("stopped")
        commit(self, replace, append, replace_parts)

    monkeypatch.setattr(Mart, "commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        pipelines.backfill(spark, mart, *inputs)
    log = rows_of(pipelines.backfill(spark, mart, *inputs))
    quarters = sorted({r[0] for r in log})
    assert len(quarters) >= 2 and len(log) == 4 * len(quarters)
    runs = [{r[1]: r[2:] for r in log if r[0] == q} for q in quarters]
    assert runs[0]["dim_sku"][0] == inputs[2].count() and runs[0]["sales_by_sku"][0] == 0
    for one, following in zip(runs, runs[1:]):
        assert {t: v[1] for t, v in one.items()} == {t: v[0] for t, v in following.items()}
    assert {t: mart.read(t).count() for t in pipelines.MART_TABLES} == {t: v[1] for t, v in runs[-1].items()}
    kept = mart.tables()
    assert rows_of(pipelines.backfill(spark, mart, *inputs)) == log and mart.tables() == kept
    assert names_in(spark, mart.path("_staging")) == []


def test_an_order_beyond_int_does_not_end_the_refresh(spark, sf0001):
    inputs = [read_table(spark, sf0001, t) for t in INPUTS]
    day = dt.datetime(2024, 5, 1)
    # Made-up lines of one order whose sales add up beyond INT.
    huge = spark.createDataFrame(
        [("huge.xlsx", day, i, "HUGE", "c", day, f"S{i}", 2e9, 1, 0, 1.0, 0.0, 1.0) for i in range(3)],
        "file_name string, exported_at timestamp, row_no int, order_id string, customer string, order_date timestamp_ntz, "
        "sku_id string, sales double, quantity int, returned_quantity int, net_sales double, shipping_fee double, total double")
    inputs[0] = inputs[0].limit(200).unionByName(huge)
    mart = mart_of(spark)
    pipelines.refresh(spark, mart, *inputs, 2025)
    assert [r.order_id for r in mart.read("total_by_order_overflows").collect()] == ["HUGE"]
    assert mart.read("total_by_order").where("order_id = 'HUGE'").first().sales is None


def test_parts_are_replaced_together_or_not_at_all(spark, monkeypatch):
    mart = mart_of(spark)

    def parts(**values):
        return spark.createDataFrame([(p, v) for p, v in values.items()], f"{PART} string, v int")

    mart.commit(replace_parts={"t": parts(a=1, b=2)})
    mart.commit(replace_parts={"t": parts(b=3, c=4)})
    assert rows_of(mart.read("t")) == [(1,), (3,), (4,)] and rows_of(mart.read("t", ["b", "none"])) == [(3,)]
    monkeypatch.setattr("shopstar.plans.mart.write_text", lambda *a: 1 / 0)  # a stop after the rows were written
    with pytest.raises(ZeroDivisionError):
        mart.commit(replace_parts={"t": parts(a=9)}, append={"u": parts(a=9)})
    assert rows_of(mart.read("t")) == [(1,), (3,), (4,)] and not mart.exists("u")


# --------------------------------------------------------------------------- posts, warehouse, workbooks

def test_post_archive_does_not_depend_on_page_order(spark, sf0001):
    pages = read_table(spark, sf0001, "page_captures")
    at = {r.page_id: r.captured_at for r in pages.select("page_id", "captured_at").collect()}
    seen = {}
    for r in posts.extract_posts(pages).collect():
        seen.setdefault((r.author, r.caption), []).append((at[r.page_id], r.page_id, r.post_idx, r.created_text))
    want = sorted(((*k, min(v)[3], len({x[1] for x in v}), min(v)[0], max(v)[0]) for k, v in seen.items()), key=repr)
    assert rows_of(jobs.post_archive(spark, sf0001)) == want
    mart = mart_of(spark)
    for part in ("page_id % 3 = 2", "page_id % 3 >= 1", "true"):  # some pages come twice, later ones first
        stored = pipelines.archive_posts(mart, pages.where(part))
    assert rows_of(stored) == want


def test_parts_written_ahead_appear_with_the_commit(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"))

    def rows(**values):
        return spark.createDataFrame([(p, v) for p, v in values.items()], f"{PART} string, v int")

    mart.commit(replace_parts={"t": rows(a=1, b=2)})
    ahead = mart.write_parts("t", rows(b=3, c=4))
    assert sorted(r.v for r in ahead.rows.collect()) == [3, 4]
    assert sorted(r.v for r in mart.read("t").collect()) == [1, 2]
    mart.commit(replace_parts={"t": ahead})
    assert sorted(r.v for r in mart.read("t").collect()) == [1, 3, 4]
    assert mart.read("t", ["b"]).columns == ["v"]
