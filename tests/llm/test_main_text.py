import random

from pyspark.sql import functions as F

from eavlake.llm.main_text import MARK, Page, made_up_page, element_scores, fit_elements, main_text


def test_held_out_layouts():
    rng, model = random.Random(99), fit_elements()
    right = total = 0
    for _ in range(100):
        page = Page(made_up_page(rng))
        kept = page.text(element_scores(model, page.features()))
        want = " ".join("".join(" " + p for _, p, _ in page.pieces if MARK in p).split())
        right += kept == want
        total += 1
    assert right / total > 0.9


def test_pages_made_up_for_the_test(spark):
    pages = {
        0: None, 1: "", 2: "<p></p>", 3: "plain &amp; short",
        4: "<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
           "<article><h1>News &eacute;</h1><p>First <b>bold</b>\n\n text.<br>More<p>Second &lt;p&gt;.</p></article>"
           "<section class='comments'><div class='comment'><p>Nice article, thanks a lot for it</p></div></section><footer>&copy; us</footer></body></html>",
    }
    pages[5] = pages[4].replace("</head>", "")  # HTML lets this end tag be left out
    pages[6] = pages[5].replace("<body>", "")
    frame = spark.createDataFrame([*pages.items()], "text int, html string")
    got = dict(frame.select("text", main_text(F.col("html"))).collect())
    article = "News é First bold text. More Second <p>."
    assert got == {0: "", 1: "", 2: "", 3: "plain & short", 4: article, 5: article, 6: article}


# Made up for the test, in a layout that the training pages do not have.
LAYOUT = """<!doctype html><html><head><title>T</title></head><body><div id="page" class="has-sidebar"><div class="topbar"><ul class="menu"><li><a href="/">Home</a></li>
<li><a href="/a">About us</a></li><li><a href="/c">Contact</a></li></ul></div><div class="cookie-consent"><p>We use cookies to improve this site.</p></div>
<{tag} class="{name}"><h1 class="headline">River levels fall</h1><p>The river fell by two metres during the night, the city said on Monday, and more is expected.</p>
<table><thead><tr><th>Place</th><th>Level</th></tr></thead><tbody><tr><td>Old bridge</td><td>3.1 m</td></tr></tbody></table>
<p>Boats may use the super<wbr/>lock again from Tuesday on, but the lower paths stay closed until they have been cleaned.</p></{tag}>
<div id="comments"><h2>Comments</h2><div class="comment"><p>Good to hear, I live near the old bridge and was worried.</p></div></div>
<div class="footer"><p>Copyright 2024 <a href="/i">Imprint</a></p></div></div></body></html>"""
TEXT = ("River levels fall The river fell by two metres during the night, the city said on Monday, and more is expected. Place Level Old bridge 3.1 m "
        "Boats may use the superlock again from Tuesday on, but the lower paths stay closed until they have been cleaned.")


def test_names_that_only_contain_a_marking_word():
    model = fit_elements()
    for tag in ("article", "div", "section"):
        for name in ("information", "platform", "headline", "header-image", "transformation", "performance", "leadAdvice", "post", "mainContent", ""):
            page = Page(LAYOUT.format(tag=tag, name=name))
            assert page.text(element_scores(model, page.features())) == TEXT, (tag, name)


def test_only_breaks_and_blocks_part_words():
    page = Page("<p>a<img src=x>b c<br>d<br/>e<hr>f</p><div>g</div>h<b/>i")
    assert page.text(page.features()[:, 0] + 1) == "ab c d e f g hi"


def test_very_long_page_and_empty_table(spark):
    paragraph = "<p>The river fell by two metres during the night, the city said on Monday.</p>"
    frame = spark.createDataFrame([(f"<nav><a href='/'>Home</a></nav><article>{paragraph * 20_000}</article>",)], "html string")
    text = frame.select(main_text(F.col("html")).alias("text")).first().text
    assert text == " ".join([paragraph[3:-4]] * 20_000)
    assert frame.where("false").select(main_text(F.col("html")).alias("text")).count() == 0
