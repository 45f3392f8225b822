"""The main text of made-up pages of several templates."""

from __future__ import annotations

import pytest

from tickerflow.llm.page_text import extract_pages


def words(k: int, n: int = 30) -> str:
    return " ".join(f"w{k}x{i}" for i in range(n))


def article(k: int) -> tuple[str, str]:
    html = (f"<!DOCTYPE html><html><head><title>Title {k}</title><script>var t='</p><p>no';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<div class='ad'>Buy {words(k + 50)}</div><ARTICLE><header><h1>Title&nbsp;{k} &lt;&#233;&gt;</h1></header><p>{words(k)}<br>next  <b>bo</b>ld"
            f"<p>{words(k + 100, 5)}<!-- <p>hidden --><aside>More {k}</aside><form><input><p>Mail {k}</form>"
            f"<ul><li>one {k}<li>two {k}</ul><section class='comments'><p>{words(k + 200)}</section></ARTICLE><footer>&copy; {k}</footer>")
    return html, "\n\n".join([f"Title {k} <é>", f"{words(k)} next bold", words(k + 100, 5), f"one {k}", f"two {k}"])


def frames(k: int) -> tuple[str, str]:
    """A template without telling elements: only several pages together show that its note is no part of the article."""
    texts = [words(10 * k + j) for j in range(2 + k % 3)]
    html = (f"<body class='with-sidebar'><div id=top><a href=/>Home</a> <a href=/a>About</a></div><div id='frame{k}'><div class='cookie-notice'>We store</div>"
            f"<div class=col><h1>Title {k}</h1>{''.join(f'<p>{t}</p>' for t in texts)}<div>Read our other stories</div></div>"
            f"<div class=side><ul><li><a href=q>Link {k}</a><li><a href=r>Other</a></ul></div></div><div>Copyright</div></body>")
    return html, "\n\n".join([f"Title {k}", *texts])


@pytest.mark.parametrize("template", [article, frames])
def test_pages_of_one_template(spark, template):
    made = [template(k) for k in range(12)]
    pages = spark.createDataFrame([(k, f"http://Host.example/{k}", html) for k, (html, _) in enumerate(made)],
                                  "page_id long, url string, html string").repartition(4)
    assert {r.row.page_id: r.text for r in extract_pages(pages).collect()} == {k: text for k, (_, text) in enumerate(made)}


def test_copies_and_long_copies_keep_their_text(spark):
    """Where pages are copies, their text is no template, also in paragraphs that only the copies have."""
    copy = "<article>" + "".join(f"<p>{words(k)}</p>" for k in range(9)) + "</article>"
    rows = [(k, "http://a.example/", copy) for k in range(5)] + [(k, "http://b.example/", copy) for k in range(5, 9)]
    rows += [(k, "http://b.example/", f"<article><p>{words(k)}</p></article>") for k in range(9, 12)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text.count("\n\n") == (8 if r.row.page_id < 9 else 0) for r in got) and len(got) == 12


@pytest.mark.parametrize("container", ["article", "div class='col'"])
def test_pages_with_more_parts_than_a_wrapper_holds(spark, container):
    """Made-up pages that share a title and have 1,500 sections each, no two of one name."""
    letters = str.maketrans("0123456789", "abcdefghij")
    texts = {k: [f"Title {k}", *(f"text {k} of section {i}" for i in range(1500))] for k in range(4)}
    rows = [(k, "http://a.example/", f"<nav>Menu</nav><{container}><h1>{title}</h1>" + "".join(
        f"<section class='q{str(k * 1500 + i).translate(letters)}'><p>{text}</p></section>" for i, text in enumerate(rest)))
        for k, (title, *rest) in texts.items()]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.row.page_id: r.text.split("\n\n") for r in got} == texts


def test_odd_pages(spark):
    rows = [(1, None, "<p>no address"), (1, None, "<p>no address"), (2, "http://a.example", None), (3, "http://a.example", ""), (4, "x", "bare <text & more"),
            (None, "http://a.example", "<div>" * 3000 + "deep" + "</div>" * 3000), (5, "http://a.example", "<script>never closed <p>x"),
            (6, "http://b.example", "<article>" + "<p>" + "word " * 300_000 + "</article>"), (7, "http://c.example", "<article></article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' as text", "'own' as host", "'own' as wrapper")
    got = extract_pages(pages).collect()
    assert all(r.row.text == r.row.host == "own" for r in got)
    assert sorted((str(r.row.page_id), r.text[:20]) for r in got) == [
        ("1", "no address"), ("1", "no address"), ("2", ""), ("3", ""), ("4", "bare <text & more"), ("5", ""), ("6", "word word word word "), ("7", ""), ("None", "deep")]
    assert extract_pages(pages.limit(0)).count() == 0
