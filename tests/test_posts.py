"""Post extraction: a hand-checked page, and the Spark jobs against the parser run directly."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from shopstar.functions.html_posts import parse_posts
from shopstar.operators import posts as post_ops
from shopstar.plans import jobs

SELECTORS = dict(container=("div", "post card"),
                 fields={"caption": ("div", "cap"), "author": ("div", "who"), "created_text": ("div", "when")})

# A made-up page for the test: nested and unclosed tags, an entity, a Thai "See more" span,
# a container with the classes in another order, and an empty post.
GOLDEN = (
    '<div class="post card"><div class="who">Shop <b>One</b></div><div class="when">5 Jan</div>'
    '<div class="cap">Cable &amp; plug<div>new</div></div><div class="cap">second</div></div>\n'
    '<div class="post card"><div class="who big">ร้านสอง</div><div class="when">5 Jan</div>'
    '<span>ดูเพิ่มเติม</span></div>\n'
    '<div class="card post"><div class="cap">wrong class order</div></div>\n'
    '<div class="post card"></div>'
)


def test_golden_page():
    got = parse_posts(GOLDEN, **SELECTORS)
    assert got == [
        {"caption": "Cable & plugnew", "author": "Shop One", "created_text": "5 Jan", "truncated": False},
        {"caption": "", "author": "ร้านสอง", "created_text": "5 Jan", "truncated": True},
        {"caption": "", "author": "", "created_text": "", "truncated": False},
    ]


def test_broken_markup_and_script():
    # Made-up markup: a script string holding post markup, unclosed <p>/<b>, a stray end tag.
    page = (
        "<script>var s = \"<div class='x1yztbdb x1n2onr6 xh8yej3 x1ja2u2z'>\";</script>"
        '<div class="x1yztbdb x1n2onr6 xh8yej3 x1ja2u2z"><div class="x1l90r2v x1pi30zi x1swvt13 x1iorvi4">'
        "<p>one <b>two</div></span><div class=\"xu06os2 x1ok221b\">me &lt;3</div></div>"
        '<div class="x1yztbdb x1n2onr6 xh8yej3 x1ja2u2z extra">not a post</div>'
    )
    got = parse_posts(page)
    assert got == [{"caption": "one two", "author": "me <3", "created_text": "", "truncated": False}]
    assert parse_posts(None) == [] and parse_posts("") == []


@pytest.fixture(scope="module")
def pages(sf001):
    con = duckdb.connect()
    return con.execute(
        f"SELECT page_id, url, captured_at, search_keyword, html FROM '{sf001}/page_captures.parquet'"
    ).fetchall()


def test_extract_posts_matches_parser(spark, sf001, pages):
    want = sorted(
        (pid, i, p["caption"], p["author"], p["created_text"])
        for pid, _, _, _, h in pages for i, p in enumerate(parse_posts(h))
    )
    got = sorted(tuple(r) for r in jobs.extract_posts(spark, sf001).collect())
    assert got == want


def test_post_counts_keep_empty_pages(spark, sf001, pages):
    got = dict(tuple(r) for r in jobs.post_count_per_page(spark, sf001).collect())
    assert got == {pid: len(parse_posts(h)) for pid, _, _, _, h in pages}


def test_latest_capture_and_search(spark, sf001, pages):
    latest = {}
    for pid, url, cap, _, h in pages:
        if h:
            if url not in latest or (cap, pid) > latest[url][:2]:
                latest[url] = (cap, pid, h)
    want = sorted((url, pid, i, p["caption"]) for url, (_, pid, h) in latest.items()
                  for i, p in enumerate(parse_posts(h)))
    got = sorted((r.url, r.page_id, r.post_idx, r.caption)
                 for r in jobs.latest_capture_posts(spark, sf001).collect())
    assert got == want

    lo, hi = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    want_hits = sorted((pid, i) for pid, _, cap, _, h in pages
                       if lo <= cap.astimezone(dt.timezone.utc).date() <= hi
                       for i, p in enumerate(parse_posts(h)) if "aurelio" in p["caption"].lower())
    got_hits = sorted((r.page_id, r.post_idx) for r in jobs.post_search(spark, sf001).collect())
    assert got_hits == want_hits


def test_brand_mentions(spark, sf001):
    from shopstar.operators import mentions

    latest = jobs.latest_capture_posts(spark, sf001)
    brands = spark.read.parquet(f"{sf001}/sku_dimension.parquet").select(F.col("sku_brand").alias("brand"))
    captions = [r.caption for r in latest.select("caption").collect()]
    names = sorted({r.brand for r in brands.collect() if r.brand is not None})
    want = {b: sum(1 for c in captions if b.lower() in c.lower()) for b in names}
    got = dict(tuple(r) for r in mentions.brand_mentions(latest, brands).collect())
    assert got == want


def test_near_duplicates_against_all_pairs(spark, sf001):
    latest = [r for r in jobs.latest_capture_posts(spark, sf001).collect()]
    docs = []
    for r in latest:
        words = r.caption.lower().split()
        if len(words) >= 8:
            docs.append(((r.url, r.post_idx), {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}))
    truth = {}
    for i in range(len(docs)):
        for j in range(i + 1, len(docs)):
            (ka, sa), (kb, sb) = sorted([docs[i], docs[j]])
            if ka[0] != kb[0]:
                jac = len(sa & sb) / len(sa | sb)
                if jac >= 0.8:
                    truth[(ka[0], ka[1], kb[0], kb[1])] = jac
    got = {(r.url_a, r.post_idx_a, r.url_b, r.post_idx_b): r.jaccard
           for r in jobs.near_duplicate_captions(spark, sf001).collect()}
    assert set(got) <= set(truth)
    assert len(got) >= 0.9 * len(truth)
    for k, v in got.items():
        assert v == pytest.approx(truth[k])


def test_created_dates(spark):
    from shopstar.functions.created_date import created_date

    rows = [("5h", "2024-03-10 03:00:00"), ("2d", "2024-03-10 03:00:00"), ("Yesterday at 09:12", "2024-03-10 03:00:00"),
            ("3 March at 10:15", "2024-03-10 03:00:00"), ("30 December at 10:15", "2024-03-10 03:00:00"),
            ("3 March 2023", "2024-03-10 03:00:00"), ("17 มิถุนายน 2565", "2024-03-10 03:00:00"),
            ("", "2024-03-10 03:00:00"), ("31 February 2024", "2024-03-10 03:00:00")]
    df = spark.createDataFrame(rows, "t string, c string").select(
        created_date(F.col("t"), F.to_timestamp_ntz("c")).alias("d"))
    assert [r.d for r in df.collect()] == [
        dt.date(2024, 3, 9), dt.date(2024, 3, 8), dt.date(2024, 3, 9), dt.date(2024, 3, 3),
        dt.date(2023, 12, 30), dt.date(2023, 3, 3), dt.date(2022, 6, 17), None, None]


def test_keyword_mentions_and_truncation(spark, sf001, pages):
    got = {(r.search_keyword, r.capture_date): (r.pages, r.posts, r.matching)
           for r in jobs.keyword_mentions_daily(spark, sf001).collect()}
    want = {}
    for pid, _, cap, kw, h in pages:
        key = (kw, cap.astimezone(dt.timezone.utc).date())
        ps = parse_posts(h)
        a, b, c = want.get(key, (0, 0, 0))
        want[key] = (a + 1, b + len(ps), c + sum(1 for p in ps if kw.lower() in p["caption"].lower()))
    assert got == want
    flags = {(r.page_id, r.post_idx): r.truncated for r in jobs.truncated_posts(spark, sf001).collect()}
    assert flags == {(pid, i): p["truncated"] for pid, _, _, _, h in pages for i, p in enumerate(parse_posts(h))}
    assert post_ops.POST_COLUMNS[0] == "page_id"


def test_class_names_compare_as_a_sequence():
    from shopstar.functions.html_posts import class_matches

    assert class_matches("a  b", "a b") and class_matches(" a b ", "a b")
    assert not class_matches("b a", "a b") and not class_matches("a b c", "a b")
    assert class_matches("who big", "who") and not class_matches("whom", "who")
