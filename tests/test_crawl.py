import re
from html import unescape

from tablewright.plans.crawl import SITE, crawl_frontier


def inside(page, tag, name):
    """The anchors of the first such element, found by a stack of all open elements."""
    page = re.sub(r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", "", page)
    depth, found = 0, None
    for m in re.finditer(r"(?is)<(/?)([a-z0-9]+)\b([^>]*)>([^<]*)", page):
        attributes = {k.lower(): unescape(a or b or c) for k, a, b, c in re.findall(r"""(?s)([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", m[3])}
        if found is None and not m[1] and m[2].lower() == tag and attributes.get("class") == name:
            depth, found = 1, []
        elif found is not None and m[2].lower() == tag:
            depth += -1 if m[1] else 1
            if not depth:
                return found
        if found is not None and not m[1] and m[2].lower() == "a":
            found.append((attributes.get("href", "").strip(), m[4].strip()))
    return found


def expected(pages):
    named, fetched = {}, {url for url, page in pages if page is not None}
    for url, page in pages:
        links = inside(page or "", "div", "art content")
        if links is None:
            continue
        named |= {h: "film" for h, _ in links if h.startswith(f"{SITE}/") and "/genre/" not in h and "/page/" not in h}
        if len(links) > 1 and "/page/" in links[-2][0]:
            named |= {f"{re.sub(r'/page/[0-9]+/?$', '', url)}/page/{i}": "list" for i in range(2, int(links[-2][1]) + 1)}
        named |= {SITE + h: "list" for h, _ in inside(page, "ul", "zhanr") or []}
    return {(url, kind, url in fetched) for url, kind in named.items()}


def test_frontier_of_nested_blocks(spark, tmp_path):
    # made-up list page: nested blocks, mixed case, decoys and a link after the block
    page = f"""<DIV Class='art content'><div><div><a href="{SITE}/one">One</a></div></div><!-- <a href="{SITE}/no">x</a></div> -->
<script>"</div><a href='{SITE}/no'>"</script><div class=x><A HREF='{SITE}/two?a=1&amp;b=2'>Two</A><a>none</a></div><a href="{SITE}/genre/x/">x</a>
<p><a href="/genre/y/page/3/"> 3 </a><a href="/genre/y/page/2/">next</a></p></div><a href="{SITE}/outside">x</a><ul class="zhanr"><li><a href="/genre/z/">z</a></li></ul>"""
    rows = [(1, f"{SITE}/genre/y/page/1/", page), (2, f"{SITE}/one", "<h1>film</h1>"), (3, f"{SITE}/genre/z/", None), (4, "u", "<div class='art content'></div>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "film_pages.parquet"))
    want = {(f"{SITE}/one", "film", True), (f"{SITE}/two?a=1&b=2", "film", False), (f"{SITE}/genre/y/page/2", "list", False),
            (f"{SITE}/genre/y/page/3", "list", False), (f"{SITE}/genre/z/", "list", False)}
    assert {tuple(r) for r in crawl_frontier(spark, str(tmp_path)).collect()} == want == expected([r[1:] for r in rows])


def test_frontier_of_stored_pages(spark, sf001):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf001}/film_pages.parquet").select("url", "html").collect()]
    got = [tuple(r) for r in crawl_frontier(spark, sf001).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == expected(pages)
