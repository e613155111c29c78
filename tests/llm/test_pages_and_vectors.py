"""Address rules, main texts and nearest neighbours against plain searches."""

import bisect
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import main_text, neighbours, url_rules


def judged(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, key=lambda f: f[:2], default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_url_rules(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "ROWS_PER_RANGE", 60)
    rng = random.Random(3)
    labels, parts = ["a", "b", "ab", "a-b", "net", "com", "É"], ["", "/", "/x", "/x/y", "/x/yz/", "?q=/x", "#/x"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randrange(1, 4)))
    rules = {(host(), rng.choice(["", "/", "/x", "/x/y"])): rng.choice(["allow", "block"]) for _ in range(40)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [None, "", "no address", "://", "http://", "HTTP://A.B.Net/x?y://z", "a://b://c"] + ["http://net/x"] * 200
    urls += [f"https://{host()}{rng.choice(parts)}{rng.choice(parts)}" for _ in range(400)]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    known = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge(rows, known).collect()}
    assert got == {i: judged(u, rules) for i, u in enumerate(urls)}
    assert url_rules.judge(rows.limit(0), known).count() == 0
    assert {r["verdict"] for r in url_rules.judge(rows, known.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 1999])
def test_ranges_of_addresses(spark, n):
    rng = random.Random(n)
    borders = sorted((rng.choice(["", "a", "é", "net.", "中"]) + str(rng.randrange(300)), rng.randrange(-9, 9)) for _ in range(n))
    keys = spark.createDataFrame([*borders, ("", -10), ("zz", 0), ("🎉", 0)], "key string, spread bigint")
    got = keys.select("key", "spread", url_rules.part_of(borders, F.col("key"), F.col("spread")).alias("part")).collect()
    assert [r["part"] for r in got] == [bisect.bisect_right(borders, (r["key"], r["spread"])) for r in got]


PAGE = """<html><body class="has-sidebar"><header><a href=/>Site</a></header><div class="cookie-notice">We use cookies to make this
site better for you, ok?</div><main><h1>T&amp;itle</h1><p>Hello <b>wor</b>ld, one two three.<p>a < b and so on &lt;c&gt;</p>
<div class=ad-box><p>Buy now the best thing in the world ever</p></div><p>Last.</p><form><label>Name</label><input></form></main>
<section id="comments"><article><p>I really like this long article, said a reader.</p></article></section><footer>(c)</footer>"""


def test_main_text(spark):
    rows = spark.createDataFrame([(1, PAGE, "x"), (1, PAGE, "x"), (2, None, "x"), (3, "", None), (4, "plain text", "x")], "page_id bigint, html string, text string")
    got = sorted(tuple(r) for r in main_text.extract(rows).collect())
    article = "T&itle Hello world, one two three. a < b and so on <c> Last."
    assert got == [(1, article), (1, article), (2, ""), (3, ""), (4, "plain text")]
    assert main_text.extract(rows.limit(0)).count() == 0


def test_hidden_elements():
    text = "The article has enough words to be told from what is around it."
    for before in (
        '<svg class="icon" viewBox="0 0 1 1"/>', "<svg/>", "<script src='a.js' async/>", "<iframe src=a />", "<button-group>", "<svg-icon>", "<header-x>",
        "<button>", "<select>", "<svg>", "<template>", "<textarea>", "<button>Buy</button>", "<svg><title>Icon</title><svg></svg>more</svg>",
        "<iframe src=http://a.example/>Old browser</iframe>", "<script>if (a </b/.c) '<svg>'</script >", "<noscript><iframe src=a></noscript>", "<style>a > b {}</style>",
    ):
        assert main_text.main_text(f"<main>{before}<p>{text}</p><button>Send</button></main>") == text, before
    for head in ("<head><title>Site</title><meta charset=utf-8><body>", "<head><title>Site</title>", "<head><title>Site</title></head><body>"):
        assert main_text.main_text(f"<html>{head}<main><p>{text}</p></main>") == text, head
    assert main_text.main_text(f"<main><p>{text}</p><script>var open = 1; <p>{text}</p>") == text


def test_minimum_cut():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randrange(9)
        costs = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 1.5)) for i in range(n) for j in range(i) if rng.random() < 0.4]

        def value(kept, costs=costs, edges=edges):
            return sum(abs(c) for c, k in zip(costs, kept) if (c > 0) != k) + sum(w for i, j, w in edges if kept[i] != kept[j])

        least = min(map(value, itertools.product((False, True), repeat=n)))
        assert abs(value(main_text.labels(costs, edges)) - least) < 1e-6
        assert abs(value(main_text.minimum_cut(costs, edges)) - least) < 1e-6


def test_neighbours(spark, monkeypatch, data_dir):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", F.lit(0).alias("score"))
    odd = spark.createDataFrame(
        [(1000, None, 0), (1050, [0.0] * 64, 0), (1100, [float("nan")] * 64, 0), (1150, [None] * 64, 0), (1200, [1.0], 0)] + [(2000 + i, [1.0] * 64, 0) for i in range(300)],
        "vec_id bigint, embedding array<float>, score int",
    )
    rows = table.unionByName(odd)
    got = {}
    for r in neighbours.nearest(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    good = {r["vec_id"]: np.array(r["embedding"], float) for r in table.collect()} | {2000 + i: np.ones(64) for i in range(300)}
    ids, vectors = np.array(list(good)), np.stack(list(good.values()))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert set(got) == {i for i in good if i % 50 == 0}
    hits = 0
    for query, found in got.items():
        scores = np.round(vectors @ vectors[ids == query][0], 12)
        others = ids != query
        best = ids[others][np.lexsort((ids[others], -scores[others]))][:5]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert all(abs(s - scores[ids == i][0]) < 1e-9 for i, s in found)
        if query >= 2000:
            assert [i for i, _ in found] == best.tolist()
    assert hits >= 0.95 * 5 * len(got)
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


ARTICLE = "<h1>A long heading for the day</h1>" + "".join(f"<p>Sentence number {i} of an article that is long enough to be one.</p>" for i in range(6))
COMMENTS = "".join(f"<li><article class='comment-body'><p>Reader number {i} has an opinion on this and says so at length.</p></article></li>" for i in range(20))


@pytest.mark.parametrize("around", [
    '<div class="content has-sidebar">{}</div>', '<div class="content-sidebar-wrap">{}</div>', '<main class="no-sidebar">{}</main>',
    '<article class="post comment-open">{}</article>', "<form action=/x><div><article>{}</article></div></form>", "<form>{}</form>",
    "<article title=don't>{}</article>",
])
def test_what_is_around_an_article_does_not_condemn_it(around):
    """Made-up pages with a menu, a footer and, in some, more comments than text."""
    text = "A long heading for the day " + " ".join(f"Sentence number {i} of an article that is long enough to be one." for i in range(6))
    menu, footer = "<nav><a href=/>Home and more</a></nav>", "<div class='site-footer'><p>All rights reserved by nobody at all.</p></div>"
    assert main_text.main_text(f"<html><body>{menu}{around.format(ARTICLE)}{footer}</body></html>") == text
    comments = f"<ol class='comment-list'>{COMMENTS}</ol>"
    if "form" not in around:
        assert main_text.main_text(f"<html><body>{menu}{around.format(ARTICLE)}{comments}{footer}</body></html>") == text
