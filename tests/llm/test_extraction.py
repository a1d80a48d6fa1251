"""Main text of pages whose names mislead, each among other pages of its host.

All pages are made up for the tests.
"""

import random

import pytest

from ledgerlens.llm import extraction

PAGES = "page_id long, url string, html string, host string, text string, main string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=n))


def frame(inner):
    return f"<html><body><nav><a href=/>Home</a></nav>{inner}<footer>Imprint</footer></body></html>"


#: For each kind of page, its markup and its main text.
KINDS = {
    "teaser": lambda i: (f"<article><h2>Next: {prose(i + 50, 2)}</h2><p>{prose(i + 60, 8)}</article><div><h1>T{i}</h1><p>{prose(i, 40)}</p></div>",
                         f"T{i}\n{prose(i, 40)}"),
    "title in a header": lambda i: (f"<div class='site-header'>Daily {prose(i, 1)}</div><article><div class='post-header'><h1>T{i}</h1></div><p>{prose(i, 40)}</p></article>",
                                    f"T{i}\n{prose(i, 40)}"),
    "title beside the text": lambda i: (f"<div class=post><div class=header><h1>T{i}</h1></div><div class=words><p>{prose(i, 20)}<p>{prose(i + 9, 20)}</div></div>",
                                        f"T{i}\n{prose(i, 20)}\n{prose(i + 9, 20)}"),
    "named for its sidebar": lambda i: (f"<main class='content-with-sidebar'><h1>T{i}</h1><p>{prose(i, 40)}</p><div class=sidebar>{prose(i + 70, 9)}</div></main>",
                                        f"T{i}\n{prose(i, 40)}"),
    "form around the page": lambda i: (f"<form action=/><article><h1>T{i}</h1><p>{prose(i, 40)}</p><form><label>Mail</label></form></article></form>",
                                       f"T{i}\n{prose(i, 40)}"),
    "table": lambda i: (f"<article><h1>T{i}</h1><p>{prose(i, 30)}</p><table><tr><td>a{i}</td><td>b</td></tr><tr><th>c<td>d</table></article>",
                        f"T{i}\n{prose(i, 30)}\na{i} b\nc d"),
    "unnamed template box": lambda i: (f"<div><h1>T{i}</h1><p>{prose(i, 40)}</p><div>Sent to you by <b>us</b></div><ul><li>One<li>Two</ul></div>",
                                       f"T{i}\n{prose(i, 40)}"),
    "long comments": lambda i: (f"<article><h1>T{i}</h1><p>{prose(i, 20)}</p></article><div class=post-comments><p>{prose(i + 80, 90)}</p></div>",
                                f"T{i}\n{prose(i, 20)}"),
}


def test_the_wrapper_finds_the_main_text(spark):
    rows, want = [], {}
    for k, (kind, page) in enumerate(KINDS.items()):
        for i in range(6):
            inner, want[kind, i] = page(i)
            rows.append((100 * k + i, f"http://h{k}.example/{i}", frame(inner), "x", "x", "x"))
    got = {r.page_id: r.text for r in extraction.extracted(spark.createDataFrame(rows, PAGES).repartition(3)).collect()}
    assert {(kind, i): got[100 * k + i] for k, kind in enumerate(KINDS) for i in range(6)} == want


def test_two_templates_of_one_host(spark):
    rows = [(i, "http://h.example/", frame(KINDS["teaser" if i % 2 else "form around the page"](i)[0])) for i in range(12)]
    got = {r.page_id: r.text for r in extraction.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: KINDS["teaser" if i % 2 else "form around the page"](i)[1] for i in range(12)}


def test_copies_single_and_empty_pages(spark):
    page, text = KINDS["named for its sidebar"](1)
    long = frame(f"<article><h1>T</h1>{'<p>' + prose(3, 50_000) + '</p>'}</article>")
    rows = [(i, "http://copies.example/", frame(page)) for i in range(5)] + [(5, "http://single.example/", frame(page)), (6, "http://single2.example/", None),
            (7, None, ""), (8, "http://long.example/", long), (8, "http://long.example/", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.text) for r in extraction.extracted(pages).collect()]
    assert sorted(got) == [(i, text) for i in range(6)] + [(6, ""), (7, "")] + [(8, f"T\n{prose(3, 50_000)}")] * 2
    assert extraction.extracted(pages.limit(0)).count() == 0


@pytest.mark.parametrize(("pages", "wrapper"), [
    (["<ul><li>a<li>b</ul>", "<ul><li>a</ul>"], "<ul> (<li> #TEXT </>)+ </>"),
    (["<div>a</div><p>x</p>", "<p>x</p>"], "(<div> </>)? <p> </>"),
])
def test_wrappers_have_slots_and_optional_and_repeated_groups(pages, wrapper):
    first, second = map(extraction.outline, pages)
    assert extraction.expression(extraction.aligned(first, second)).split() == wrapper.split()
