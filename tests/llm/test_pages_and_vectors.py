"""Page texts against expected ones, vector groups against all pairs."""

import time

import numpy as np

from gridflow.llm import html, vectors


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu</a></ul></nav><!-- ad --><div class="ad">Buy &amp; save</div>
    <article><header><h1>Head  line</h1></header><p>One &amp;\n two<br>three <a href=x>link</a></p><ul><li>a<li>b</ul>
    <div class="cookie-notice">Accept</div><form><p>Sign up</form><p data-x="a > b">Short.<section class="reader-comments"><p>First!</p></section></article>
    <aside>More</aside><footer>&copy; all</footer></body></html>"""
    assert html.main_text(page) == "Head line\n\nOne & two three link\n\na\n\nb\n\nShort."


def test_text_surges_where_no_article_is_marked():
    body = "<p>" + "word " * 60 + "</p><p>and a short end</p>"
    page = f"<div><a href=a>Home</a></div><div><a href=b>About</a></div><div></div><div></div>{body}<div></div><div></div><div></div><div><a href=c>Terms</a></div>"
    assert html.main_text(page) == " ".join(["word"] * 60) + "\n\nand a short end"


def test_frames_around_the_article_are_no_boilerplate():
    story, more = "word " * 60, "and more " * 20
    want = story.strip() + "\n\n" + more.strip()
    body = f"<p>{story}</p><p>{more}</p>"
    comments = f"<div id='comments'><article class='comment'>{'I think so. ' * 12}</article>" + f"<article>{'No. ' * 40}</article>" * 5 + "</div>"
    for page in (
        f"<div class='layout has-sidebar'>{body}<div class='sidebar'>Other things</div></div>",
        f"<article class='post category-social'>{body}</article>{comments}",
        f"<form><div class='ad'>Buy</div><article>{body}</article></form>",
        f"<form><nav>Menu</nav><div>{body}</div></form>",
        f"<main><article><div class='share-wrap'>{body}</div></article>{comments}</main>",
    ):
        assert html.main_text(page).startswith(want) and "Buy" not in html.main_text(page) and "No." not in html.main_text(page)


def test_a_teaser_or_nested_tags_do_not_end_the_article():
    story = "word " * 60
    page = f"<div><p>{story}</p></div></div></div><div><div><div><p>A short end.</p></div></div></div>"
    assert html.main_text(page) == story.strip() + "\n\nA short end."
    assert html.main_text(page + "<div class='related'><article>Read this too</article></div>") == story.strip() + "\n\nA short end."
    assert html.main_text(page + "<article>Read this too</article>").startswith(story.strip() + "\n\nA short end.")


def test_marks_change_no_text():
    body = "<h1>A title</h1><p>By one of us</p><p>Short.</p><p>" + "word " * 60 + "</p><p>" + "more " * 30 + "</p><p>End.</p>"
    page = f"<body><nav>Menu</nav><ul><li><a href=a>Home</a></ul><article>{body}</article><footer>Terms</footer></body>"
    assert html.main_text(page) == html.main_text(page.replace("article", "div"))
    assert html.main_text(page).startswith("A title\n\nBy one of us\n\nShort.") and html.main_text(page).endswith("End.")


def test_broken_markup_takes_linear_time():
    for tags in ("<a ", "<script ", "<script>", "<!--", '<a "', "<div>" * 9 + "</b>", "<span><hr>", "<div><dt>x</dt>"):
        start = time.process_time()
        html.main_text(tags * (1_000_000 // len(tags)))
        assert time.process_time() - start < 10, tags
    assert html.main_text("Text <!-- never closed") == "Text"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p"), (4, "<article>" + "<p>x" * 20_000), (4, "no markup"), (None, "<script>never closed")]
    out = html.extract_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert [len(r["text"]) for r in out.collect()] == [0, 0, 2, 3 * 20_000 - 2, 9, 0]
    assert html.extract_text(out.drop("text").limit(0)).count() == 0


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [(int(i), (centres[i % 40] + rng.normal(size=16) * 0.09).tolist(), int(i % 40 % 3)) for i in range(200)]
    rows += [(200 + i, (centres[0] + rng.normal(size=16) * 0.05).tolist(), 0) for i in range(60)]
    rows += [(300, rows[5][1], rows[5][2]), (301, rows[5][1], rows[5][2] + 1), (302, rows[5][1], rows[5][2])]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, rows[0][1], None), (404, [1.0, None], 1), (405, [float("inf")] * 16, 1), (406, [], 1)]
    units = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    low = np.array([r[0] for r in rows])
    for _ in rows:
        low = np.array([low[n].min() for n in near])
    want = {r[0]: (int(n.sum()) - 1, int(c), r[0] == c) for r, n, c in zip(rows, near, low)} | {r[0]: (0, r[0], True) for r in odd}
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    assert {r["vec_id"]: tuple(r)[1:] for r in vectors.near_duplicates(df, 0.98).collect()} == want
    assert vectors.near_duplicates(df.limit(0), 0.98).count() == 0


def test_copies_that_only_resemble_their_original(spark):
    rng = np.random.default_rng(5)
    original = rng.normal(size=64)
    original /= np.linalg.norm(original)
    away = rng.normal(size=(5000, 64))
    away -= np.outer(away @ original, original)
    away /= np.linalg.norm(away, axis=1)[:, None]
    copies = 0.982 * original + np.sqrt(1 - 0.982**2) * away
    others = rng.normal(size=(1000, 64))
    every = np.concatenate([[original], copies, others / np.linalg.norm(others, axis=1)[:, None]])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(every)], "vec_id long, embedding array<double>, label int")
    found = sorted(vectors.near_duplicates(df, 0.98).collect())
    assert [r["n_links"] for r in found] == ((every @ every.T >= 0.98).sum(1) - 1).tolist()
    assert [r["component_id"] for r in found] == [0] * 5001 + list(range(5001, 6001))
