"""Main text, URL verdicts and the quality model on small made-up pages and texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barworks.llm import html_text, quality, url_trust


def test_main_text_drops_what_is_not_the_article(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li>Menu</ul></nav>
      <div class="ad">Buy</div><article><h1>Head &amp; line</h1><p><b>One.<br>Two   words<p>Thr<i>ee</i>
      <aside>Side</aside><form>Mail</form><div id="comments"><p>First!</p></div></article><footer>&copy; F</footer>"""
    rows = spark.createDataFrame([(1, "http://a/", page), (2, None, None), (3, "http://a/", ""), (3, "http://a/", "x < y")],
                                 "page_id int, url string, html string")
    found = html_text.main_text(rows).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "Head & line One. Two words Three"), (2, ""), (3, ""), (3, "x < y")]
    assert html_text.main_text(rows.where("false")).count() == 0


def article(page):
    blocks, stays, _ = html_text.read_page(page)
    return [b for b, s in zip(blocks, stays, strict=True) if s]


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><article>{}</article><div class='sidebar'>Side</div></div>",
    "<div id='no-comments'><p>{}</p></div><p>By me</p>", "<section class='social-science'>{}</section>",
    "<form id='page'><div class='menu'>Menu</div><p>{}</p></form>", "<div class='has-sidebar'><div class='main-nav'>Menu</div><p>{}</p></div>", "<aside><main>{}</main></aside>",
    "<head><title>T</title><body><p>{}</p>", "<head><meta name='a'><title>T</title><p>{}</p>", "<title>T</title>{}",
    "<article>{}</article><div class='comments'><article>First!</article></div>", "<nav>A menu that is longer than the story</nav>{}"])
def test_main_text_keeps_an_article_whatever_is_around_it(page):
    assert [b for b in article(page.format("The story itself.")) if b != "By me"] == ["The story itself."]


def test_main_text_keeps_a_story_beside_marked_teasers():
    page = "<div><p>The story itself is in a plain element.</p></div><article>Read on</article><article>More</article>"
    assert article(page) == ["The story itself is in a plain element.", "Read on", "More"]
    assert article("<article>The story is marked.</article><div>Read on</div>") == ["The story is marked."]


def test_main_text_keeps_named_inline_elements_in_running_text():
    assert article("<p>She won the <a class='promo-link'>Nobel prize</a> in <span class='header-year'>1921</span>.</p>"
                   "<p><a class='share'>Share</a> <span class='ad'>Buy</span></p>") == ["She won the Nobel prize in 1921."]


@pytest.mark.parametrize("name", ["comment-list", "cookie-banner", "site-footer", "comments_area"])
def test_main_text_drops_long_elements_with_compound_names(name):
    assert article(f"<p>A short story.</p><div class='{name}'><p>{'Much longer than that. ' * 4}</p></div>") == ["A short story."]


def test_deeply_nested_elements_are_hashed_once():
    blocks, _, subtrees = html_text.read_page("<div>a" * 3000)
    assert len(blocks) == 3000 and len({h for h, *_ in subtrees}) == 3000


def test_main_text_deletes_a_sites_template_but_not_copied_articles(spark):
    template = "<div><span>Call us</span> any time</div>"
    page = "<body>{0}<div><p>Article {1} has its own words, more than the template has.</p><p>Shared words.</p></div>".format
    rows = [(i, "http://a/x", page(template, i)) for i in range(8)] + [(i, "http://b/x", page(template, 1)) for i in range(8, 16)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    text = "Article {} has its own words, more than the template has. Shared words.".format
    assert {r.page_id: r.text for r in found} == {i: text(i) if i < 8 else "Call us any time " + text(1) for i in range(16)}


def test_main_text_deletes_a_template_longer_than_the_article(spark):
    template = "<div>Call us any time, we are happy to help with all that you may need.</div>"
    rows = [(i, "http://a/x", f"{template}<p>Short {i}.</p>") for i in range(6)] + [(6, "http://a/x", template)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Short {i}." for i in range(6)} | {6: template[5:-6]}


def test_main_text_deletes_a_sections_template_on_a_large_host(spark):
    rows = [(i, "http://a/x", f"<p>Article {i} of a large site.</p>" + "<div>Call us</div>" * (i < 110)) for i in range(3000)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Article {i} of a large site." for i in range(3000)}


def test_urls_are_judged_by_the_longest_rule_and_then_by_links(spark):
    link = '<a class="x" href="http://{}/p">'.format
    pages = [(1, "http://Spam.BAD/x?y", ""), (2, "https://good.org/fr/a#b", link("friend.com")), (3, "http://farm.com/", link("spam.bad")),
             (4, "http://friend.com/", link("spam.bad") + link("good.org")), (5, "http://lone.com", ""), (6, None, None), (7, "no scheme", "")]
    rules = {"bad/": "block", "org/fr/": "allow", "org/": "block"}
    rows = spark.createDataFrame(pages, "page_id int, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_trust.judge_urls(rows, rules).collect()}
    assert found == {1: ("spam.bad", "/x", "bad/", "block"), 2: ("good.org", "/fr/a", "org/fr/", "allow"),
                     3: ("farm.com", "/", None, "block"), 4: ("friend.com", "/", None, "allow"),
                     5: ("lone.com", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow")}


def test_every_host_of_a_large_link_farm_is_blocked(spark):
    def page(host, *targets):
        return host, f"http://{host}/", "".join(f'<a href="http://{t}/">' for t in targets)
    # Made-up hosts: 300 that link to one blocked host, half of them also to each other in a ring and to an allowed site.
    farm = [page(f"farm{i}.com", "spam.bad", *([f"farm{(i + 2) % 300}.com", f"own{i}.org"] if i % 2 else [])) for i in range(300)]
    farm += [page(f"own{i}.org") for i in range(1, 300, 2)]
    others = [page("spam.bad", "shop.com", "known.org"), page("known.org", "paper.com"), page("paper.com", "spam.bad", "known.org", "small.org"),
              page("small.org"), page("blog.com", "paper.com"), page("shop.com")]
    rows = spark.createDataFrame(farm + others, "page_id string, url string, html string")
    found = {r.host: r.verdict for r in url_trust.judge_urls(rows, {"bad/": "block", "org/": "allow"}).collect()}
    assert {h for h, v in found.items() if v == "block"} == {"spam.bad", *(f"farm{i}.com" for i in range(300))}


def test_one_link_among_many_blocks_nobody(spark):
    # Made-up hosts: one of a thousand links leads to a blocked host; two more hosts link on to that one.
    links = ["spam.bad", *(f"n{i}.com" for i in range(999))]
    pages = [("big.com", links), ("next.com", ["big.com"]), ("third.com", ["next.com"]), ("spam.bad", [])]
    rows = [(h, f"http://{h}/", "".join(f'<a href="http://{t}/">' for t in to)) for h, to in pages]
    found = url_trust.judge_urls(spark.createDataFrame(rows, "page_id string, url string, html string"), {"bad/": "block"})
    assert {r.host for r in found.where("verdict = 'block'").collect()} == {"spam.bad"}


def test_spreading_equals_a_plain_loop(spark):
    draw = np.random.default_rng(5)
    n, links = 12, draw.random((12, 12)) < 0.25
    links[np.arange(n), np.arange(n)] = False
    shares = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    seeds = np.zeros((n, 2))
    seeds[0, 0] = seeds[1, 1] = 1
    rank = seeds.copy()
    for _ in range(200):
        received = url_trust.DAMPING * shares.T @ rank
        rank = np.where(seeds.any(axis=1, keepdims=True), seeds, received)
    rows = [(str(i), str(j), float(shares[i, j])) for i, j in np.argwhere(links)]
    found = url_trust.spread(spark.createDataFrame(rows, "source string, target string, share double"),
                             spark.createDataFrame([("0", 1.0, 0.0), ("1", 0.0, 1.0)], "host string, allow double, block double"))
    got = np.zeros((n, 2))
    for r in found.collect():
        got[int(r.host)] = r.allow, r.block
    assert np.abs(got - received).max() < 0.01


def test_quality_model_separates_held_out_texts(spark):
    draw = np.random.default_rng(2)
    words = np.array(["rain", "falls", "on", "the", "quiet", "old", "town", "again"])
    good = [" ".join(draw.choice(words, 60)) + "." for _ in range(200)]
    bad = [" ".join(w.upper() + "!!" for w in draw.choice(words, 60)) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, int(i < 200)) for i, t in enumerate(good + bad)] + [(900, None, None), (None, "", 1)],
                                 "doc_id long, text string, quality int")
    measured = rows.select("doc_id", "quality", quality.text_statistics(F.col("text")).alias("statistics"))
    model = quality.train_on_documents(measured.drop("quality"), rows)
    assert measured.where("doc_id is null").select(quality.held_out()).first()[0] == 0
    scored = measured.where(quality.held_out() == 0).where("doc_id is not null") \
        .select("quality", quality.quality_score(F.col("statistics"), model).alias("s"))
    found = [(r.quality, r.s) for r in scored.collect()]
    assert min(s for q, s in found if q == 1) > 0.7 and max(s for q, s in found if q == 0) < 0.3
    unknown = quality.train_on_documents(measured.drop("quality"), rows.where("false"))
    assert {r[0] for r in measured.select(quality.quality_score(F.col("statistics"), unknown)).collect()} == {0.5}


def test_isotonic_levels_pool_neighbours_out_of_order():
    levels = quality.isotonic_levels(np.array([0.0, 1000, 1500, 2000]), np.ones(4), np.array([0.0, 1, 0, 1]))
    assert levels[0] == 0 and levels[1250] == 0.5 and levels[2000] == 1 and (np.diff(levels) >= 0).all()


def test_sums_of_many_tasks_are_added_in_rounds(spark):
    arrays = np.random.default_rng(3).integers(0, 100, (150, 7)).astype(float)
    rows = spark.createDataFrame([(i, bytearray(a.tobytes())) for i, a in enumerate(arrays)], "part int, sums binary")
    assert quality.add_in_rounds(rows, 150, 4).tolist() == arrays.sum(axis=0).tolist()


def test_quality_model_is_the_same_from_many_tasks(spark, monkeypatch):
    random = np.random.default_rng(1)
    rows = spark.createDataFrame([(random.normal(i % 2, 1, quality.STATISTICS).tolist(), i % 2, i % 3 % 4) for i in range(600)],
                                 "statistics array<double>, label int, fold int")
    one = quality.fit_quality(rows)
    monkeypatch.setattr(quality, "TASK_ROWS", 10)
    assert np.allclose(one.weights, quality.fit_quality(rows).weights, atol=1e-6)
