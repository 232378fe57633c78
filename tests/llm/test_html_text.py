import time

from dockledger.llm.html_text import extract_text, main_text

# Made-up pages.
LONG = "A sentence with enough words to look like the text of an article, not a menu. " * 3
ARTICLE = f"<h1>Title &amp; more</h1><p>{LONG}</p><p>Short.</p><p><b>Bold\n  words</b> go on.<br><p>{LONG}</p>"
EXPECTED = "\n\n".join(["Title & more", LONG.strip(), "Short.", "Bold words go on.", LONG.strip()])
MENU = "<ul>" + "<li><a href='/x'>Item</a></li>" * 8 + "</ul>"


def test_articles_are_returned_without_side_matter():
    side = (f"<nav>{MENU}</nav><header>Site name</header><div class='cookie-notice'>{LONG}</div><div class='ad'>{LONG}</div>"
            f"<form>{LONG}<input></form><script>var t = '</p><p>no</p>';</script><style>p {{}}</style><!-- {LONG} -->")
    after = f"<aside>{LONG}</aside><section id='comments'><article>{LONG}</article></section><footer>{LONG}</footer>"
    for box in ("article", "main", "div", "section"):
        page = f"<html><head><title>No</title></head><body>{side}<{box}>{ARTICLE}</{box}>{after}</body></html>"
        assert main_text(page) == EXPECTED, box
        assert main_text(page.replace("</footer></body></html>", "")) == EXPECTED, "cut off"


def test_marked_wrappers_around_the_content_are_kept():
    side = f"<div class='sidebar'><p>{LONG}</p></div>"
    for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<div id='page' class='has-sidebar'>", "</div>"), ("<form action='/'>", "</form>"),
                       ("<form><div class='menu-open'>", "</div></form>"), ("<div class='no-comments'>", "</div>")):
        for box in ("article", "main", "div"):
            inner = f"<{box}>{ARTICLE}</{box}>"
            assert main_text(f"<body><nav>{MENU}</nav>{start}<script>var a = 1;</script>{inner}{end}<footer>{MENU}</footer></body>") == EXPECTED, (start, box)
            assert main_text(f"<body>{start}{inner}{side}{end}</body>") == EXPECTED, (start, box)
    assert main_text(f"<nav>{MENU}</nav>") == ""
    assert main_text(f"<article>{ARTICLE}</article><div class='comments'>{f'<article>{LONG}</article>' * 9}</div>") == EXPECTED


def test_article_text_with_names_like_side_matter_is_kept():
    for start in ("<div class='share-price'>", "<div class='big notice-board'>", "<section id='social-history'>", "<div>" * 30 + "<header>"):
        advert = f"<div class='ad-slot top'>{LONG}</div><p class='ad'>{LONG}</p><div id='ad-300x250'>{LONG}</div>"
        page = f"<article>{ARTICLE}{advert}{start}<p>Kept words.</p></{start[1:].split('<')[-1].split()[0].strip('>')}></article>"
        assert main_text(page) == f"{EXPECTED}\n\nKept words.", start


def test_stray_end_tags_take_no_longer_in_deep_pages():
    began = time.process_time()
    assert main_text("<div>" * 20_000 + "deep" + "</section>" * 20_000) == "deep"
    assert time.process_time() - began < 5


def test_unmarked_menus_are_left_out_by_their_ratio():
    assert main_text(f"<div>{MENU}</div><div><div>{ARTICLE}</div></div><div>{MENU}</div>") == EXPECTED


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<p>"), (4, "u", "just text"), (4, "u", "just text"), (5, "u", "<div>" * 3000 + "deep"), (6, "u", "<article>a&#0;&nbsp;b &lt;p&gt; <")]
    got = [(r.page_id, r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert got[:6] == [(1, "", 0), (2, "", 0), (3, "", 0), (4, "just text", 9), (4, "just text", 9), (5, "deep", 4)]
    assert got[6][1].endswith("b <p> <")
