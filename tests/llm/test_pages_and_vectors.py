"""Page text and vector search on made-up rows."""

import numpy as np
import pytest

from walletlake.llm.page_text import article_text, extract_page_text
from walletlake.llm.top_k import top_k_search


def test_page_text(spark):
    article = ("<html><head><title>x</title></head><body><header>Site</header><nav><ul><li>Home</ul></nav><article><h1>A &amp; B</h1>"
               "<p>One\n two<br>three<p>Four<script>var a='</p>'</script><div class='ad'>Buy</div><section id=comments>Me too</section>"
               "</article><!-- no --><footer>End</footer></body></html>")
    notice = "<div>All prices without tax</div>"
    pages = [(1, "https://a.example/1", article), (2, None, None), (3, "nonsense", ""), (None, "https://a.example/2", "<p>No id")]
    pages += [(10 + i, f"https://b.example/{i}", f"<body>{notice}<div><p>Story {i}</p><p>{i} goes on</div>") for i in range(6)]
    pages += [(30, "https://c.example/", f"<body>{notice}<p>Another host"), (1, "https://a.example/1", article)]
    rows = extract_page_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages)
    assert text[1] == "A & B\n\nOne two three\n\nFour"
    assert text[2] == text[3] == "" and text[None] == "No id"
    assert text[12] == "Story 2\n\n2 goes on"
    assert text[30] == "All prices without tax\n\nAnother host"
    assert extract_page_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeated_passages_of_a_large_host_stay(spark):
    def page(i):
        return f"<body><div>All prices without tax</div><div><p>Story {i}</p>{'<p>Read it twice.</p>' if i % 10 == 0 else ''}</div>"
    pages = [(i, f"https://a.example/{i}", page(i)) for i in range(100)]
    pages += [(100 + i, f"https://a.example/copy/{i}", page(7)) for i in range(60)]
    pages += [(200 + i, f"https://b.example/{i}", page(8)) for i in range(8)]
    text = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert text[3] == "Story 3" and text[20] == "Story 20\n\nRead it twice."
    assert text[7] == text[159] == "Story 7"
    assert text[200] == "All prices without tax\n\nStory 8"


def test_names_do_not_hide_the_article():
    article = "<article><p>Story</p></article>"
    assert article_text(f'<html class="cookie"><body class="has-sidebar menu">{article}<p>Rest</p></body></html>') == "Story"
    assert article_text(f'<div class="content no-sidebar">{article}</div><p>Rest</p>') == "Story"
    assert article_text('<div class="content no-sidebar"><p>Story</p></div><div class="big ad">Buy</div>') == "Story"
    assert article_text('<article class="post comments-open">Story</article>') == "Story"
    assert article_text('<main id="banner"><p>Story</p></main>') == "Story"
    assert article_text(f'<div class="share"><div id="menu">Home{article}</div></div>') == "Story"
    assert article_text(f'<main><div class="share"><div id="menu">Home{article}</div></div></main>') == "Story"
    comments = '<section id="comments">Say more<article class="comment">Me too</article></section>'
    assert article_text(article + comments) == article_text(f"<main>{article}{comments}</main>") == "Story"
    assert article_text(f"<aside>{article}</aside><p>Rest</p>") == "Rest"


def test_inline_elements_are_dropped_from_a_sentence():
    for inline in ('<span class="ad">Buy</span>', "<button>Copy <b>link</b></button>", '<a class="share" href="/">Share</a>',
                   "<svg><text>Icon</text></svg>"):
        assert article_text(f"<article><p>Hello {inline} world</p><p>More</p></article>") == "Hello world\n\nMore"
        assert article_text(f"<p>Hello {inline} world") == "Hello world"
    assert article_text('<div>Hello <span class="ad">Buy<div>now</div>or never</span> world</div>') == "Hello world"
    assert article_text('<p>Hello <span class="ad">Buy</p><p>More</p>') == "Hello\n\nMore"


def test_top_k_matches_brute_force(spark):
    values = np.random.default_rng(5).normal(0, 0.3, (300, 6)).astype("float32")
    values[7] = values[3]  # a tie
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values)]
    odd = [(1000, None, 0), (1001, [0.1, None, 0.2, 0.0, 0.0, 0.0], 0), (1002, [float("nan")] * 6, 0), (None, [9.0] * 6, 0),
           (1003, [float("inf")] * 6, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = {}
    for r in top_k_search(vectors, vectors.where("vec_id % 3 = 0 or vec_id > 900"), 5).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(256 * values.astype(float)).astype(int)
    assert sorted(found) == list(range(0, 300, 3))
    for query, got in found.items():
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != query][:5]
        assert sorted(got) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]
    few = vectors.where("vec_id < 3")
    assert top_k_search(few, few, 5).count() == 6
    assert top_k_search(vectors.limit(0), vectors.limit(0), 5).count() == 0


@pytest.mark.parametrize("html,text", [
    ("<article><p data-x=it's>Hello</p><p>World</p><p>it's the end</p><p>Last</p></article>", "Hello\n\nWorld\n\nit's the end\n\nLast"),
    ('<p title="5" tall">Hello</p>', "Hello"), ("<p title = 'a > b'>Hello</p>", "Hello"), ('<p a="b>Hello</p><p>World', "Hello\n\nWorld"),
    ('<p a==" x" b=\'"\' c>Hello</p>', "Hello")])
def test_quotes_open_a_value_only_behind_an_equals_sign(html, text):
    assert article_text(html) == text
