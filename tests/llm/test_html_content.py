import time

import numpy as np
import pytest

from cartwheel.llm import html_content
from cartwheel.llm.html_content import extract_pages, main_text

PARAGRAPH = "A long paragraph about the river, its stones and the people who live near its banks."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<nav><a href=x>Home</a></nav>", ""),
    (f"<title>T</title><style>p{{}}</style><script>var a='</p>'</script><nav>Menu</nav><article><h1>Head</h1><p>{PARAGRAPH}"
     f"<p>Short.</article><footer>&copy; me</footer>", f"Head\n{PARAGRAPH}\nShort."),
    (f"<body><header><h1>Site</h1></header><div class=page><div id=post><h2>Head</h2><div>{PARAGRAPH}</div><p>{PARAGRAPH}</p>"
     f"<div class='share buttons'>Tweet</div><section id=comments><p>{PARAGRAPH}</p></section></div>"
     f"<div class=sidebar>Other</div></div>", f"Head\n{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<article><p>one\n <b>two<br>three</b>\t&eacute;&#33;</p><ul><li>a<li>b</ul></i></article>", "one two three é!\na\nb"),
    (f"<article><aside>ad</aside><form>Name <input></form><p>{PARAGRAPH}<!-- no --></article>", PARAGRAPH),
    (f"<article><h1>Head</h1><p>Lead</p><div class=body><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></article>",
     f"Head\nLead\n{PARAGRAPH}\n{PARAGRAPH}"),
    ("<article><section>" + f"<p>{PARAGRAPH}</p>" * 6 + f"</section><section><p>{PARAGRAPH}</p></section></article><div>x</div>",
     "\n".join([PARAGRAPH] * 7)),
    ("<div><div>" + f"<p>{PARAGRAPH}</p>" * 6 + f"</div><div><p>{PARAGRAPH}</p></div></div>", "\n".join([PARAGRAPH] * 7)),
    (f"<article><p>{PARAGRAPH}</p></article><article><p>{PARAGRAPH}</p></article>", f"{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<div class='page has-sidebar'><div class=no-sidebar><article><h2 id=related-work>Related work</h2><p>{PARAGRAPH}</p>"
     f"<section id=search-algorithms><p>{PARAGRAPH}</p></section></article></div></div>",
     f"Related work\n{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<body><form id=aspnetForm><nav>Menu</nav><h1>Head</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p><label>Name</label><input>"
     f"<div class=cookieNotice>We use cookies.</div></form></body>", f"Head\n{PARAGRAPH}\n{PARAGRAPH}"),
    (f"<div><div class=post><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div id=comments-list>" + f"<p>{PARAGRAPH}</p>" * 9 +
     "</div></div>", f"{PARAGRAPH}\n{PARAGRAPH}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_pages_keep_their_rows_and_other_columns(spark):
    rows = [(1, "u", f"<p>{PARAGRAPH}</p>"), (1, "u", f"<p>{PARAGRAPH}</p>"), (None, None, None),
            (2, "v", "<p>" + "<b>é" * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted(map(tuple, extract_pages(pages).collect()), key=str)
    assert got == sorted([(1, "u", PARAGRAPH, len(PARAGRAPH))] * 2 + [(None, None, "", 0), (2, "v", "é" * 20_000, 20_000)],
                         key=str)
    assert extract_pages(pages.limit(0)).count() == 0


def test_ratios_choose_the_text_where_names_say_nothing(monkeypatch):
    menu = "<div>" + "".join(f"<div><a href=x><i>Go</i> <b>{i}</b></a></div>" for i in range(8)) + "</div>"
    page = f"<body>{menu}<div><div>Head</div><div>{PARAGRAPH}</div><div>{PARAGRAPH}</div></div>{menu}</body>"
    assert main_text(page) == f"Head\n{PARAGRAPH}\n{PARAGRAPH}"
    monkeypatch.setattr(html_content, "smooth", lambda values, sigma: np.ones(len(values)))
    assert main_text(page) != f"Head\n{PARAGRAPH}\n{PARAGRAPH}"


@pytest.mark.parametrize("tag", ["<b>", "<div>x", "<li>x", "<b></i>", "<article>x", "<span class=ad>"])
def test_time_grows_with_the_length_of_a_page(tag):
    start = time.process_time()
    main_text(tag * 100_000)
    assert time.process_time() - start < 20
