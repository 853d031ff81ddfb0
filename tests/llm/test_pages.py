"""Main texts of invented pages."""

import random
from collections import Counter, defaultdict

from lakestats.llm import pages as module
from lakestats.llm.pages import page_texts
from tests.llm.texts import by_id


def pages(spark, rows):
    return spark.createDataFrame([(k, u, h, "x", 1) for k, (u, h) in enumerate(rows)],
                                 "page_id long, url string, html string, host string, template int")


def text_of(spark, html):
    return page_texts(pages(spark, [("http://a.example/", html)])).first().text


def test_article_without_its_surroundings(spark):
    html = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="cookie-notice">Accept</div>
      <header>Site</header><article><h1>Title &amp; more</h1><p>First  <b>bold</b>\n text&nbsp;here.<br></p>
      <p>Second &lt;b&gt; &#233;</p><form><input><button>Send</button></form>
      <section class="comments"><p>I like it</p></section><!-- hidden --></article>
      <aside>Related</aside><footer>&copy; a</footer></body></html>"""
    assert text_of(spark, html) == "Title & more\nFirst bold text here.\nSecond <b> é"


def test_template_of_a_host_without_article_markup(spark):
    """Constant blocks go, what changes from page to page stays."""
    html = ("<body><div><p>Welcome to our site</p><p>Call us any time</p></div>"
            "<div><p>Story number {0} begins</p><p>and ends with {0}</p></div></body>")
    rows = by_id(page_texts(pages(spark, [(f"http://b.example/{k}", html.format(k)) for k in range(12)])),
                 "page_id")
    assert all(rows[k].text == f"Story number {k} begins\nand ends with {k}" for k in range(12))


def test_article_passages_on_every_page_stay(spark):
    html = "<nav>Menu</nav><article><p>Page {0}</p><p>Licensed.</p><p>Terms.</p></article>"
    rows = by_id(page_texts(pages(spark, [(f"http://c.example/{k}", html.format(k)) for k in range(12)])),
                 "page_id")
    assert rows[3].text == "Page 3\nLicensed.\nTerms." and rows[3].n_chars == len(rows[3].text)


def test_odd_pages(spark):
    htmls = [None, "", "plain", "<p>unclosed <b>bold<p>next", "<article>", "<![if x]>a<p>b", "&bogus; <", "</p>x"]
    rows = by_id(page_texts(pages(spark, [(None, h) for h in htmls])), "page_id")
    assert [rows[k].text for k in range(5)] == ["", "", "plain", "unclosed bold\nnext", ""]
    assert rows[0].n_chars == 0 and len(rows) == len(htmls)
    assert page_texts(pages(spark, [("u", "x")]).limit(0)).count() == 0


def test_templates_equal_classes_of_occurrence_vectors(spark):
    """Classes by definition: tokens that occur equally often on every page of a host."""
    rng = random.Random(4)
    rows = []
    for host, count in (("one", 40), ("two", 9), ("small", 5)):
        for k in range(count):
            menu = "".join(f"<li>entry {j}</li>" for j in range(rng.choice([3, 3, 3, 4])))
            extra = rng.choice(["<p>Sale</p><p>Now</p>", "<p>Sale</p><p>Now</p>", "<p>Sale</p>", ""])
            rows.append((f"http://{host}.example/{k}", f"<ul>{menu}</ul>{extra}<div>story {rng.random()}</div><p>By us</p>"))
    got = {r.host: set(r.template) for r in module.templates(pages(spark, rows)).collect()}
    counts = defaultdict(list)
    for url, html in rows:
        tokens = Counter({0: 1})
        for path, text, _, _ in module.blocks_of(html):
            tokens.update([module._hash(path), module._hash(text)])
        counts[url.split("/")[2]].append(tokens)
    want = {}
    for host, found in counts.items():
        classes = defaultdict(list)
        for token in set().union(*found):
            classes[tuple(tokens[token] for tokens in found)].append(token)
        valid = [tokens for vector, tokens in classes.items() if len(tokens) >= module.MIN_TOKENS
                 and sum(n > 0 for n in vector) >= max(module.MIN_PAGES, module.MIN_SHARE * len(found))]
        if valid:
            want[host] = {token for tokens in valid for token in tokens}
    assert got == want and set(want) == {"one.example", "two.example"}
