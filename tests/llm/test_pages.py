"""Archives and main texts of pages. All pages are made up for the tests."""

import base64
import hashlib
import zlib
from collections import Counter

import pytest

from storeline.llm import main_text, warc

FIELDS = "page_id long, url string, html string"
MENU = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul></nav>'


def page(body, k=0):
    return (f"<html><head><title>t</title><script>if (a<b) x('</p>')</script></head><body>{MENU}"
            f"<article><h1>Title {k}</h1>{body}</article><div class='comments'><p>Nice post, thanks a lot!</p></div>"
            "<footer>&copy; 2026</footer></body></html>")


def test_archives_give_back_every_page(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nübel" * 50
    rows = [(1, "http://a.example/x", "<p>same</p>"), (2, "http://a.example/y", "<p>same</p>"), (3, None, tricky),
            (4, "http://a.example/\r\nWARC-Type: x", None), (5, "u", ""), (6, "u", "<p>own</p>"), (None, "u", "no id")]
    warc.write_captures(spark.createDataFrame(rows, FIELDS), str(tmp_path / "w"))
    found = warc.read_captures(spark, str(tmp_path / "w")).collect()
    assert len(found) == len(rows)
    by_id = {int(r.metadata["page-id"]) if "page-id" in r.metadata else None: r for r in found}
    for key, _, html in rows:
        payload = (html or "").encode()
        r = by_id[key]
        assert r.request is not None
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert int(r.metadata["payload-bytes"]) == len(payload)
        if key in (1, 4):
            assert r.response.record_type == "revisit" and r.response.payload is None
            assert r.metadata["refers-to-page-id"] == str(key + 1)
        else:
            assert r.response.record_type == "response" and bytes(r.response.payload) == payload


def test_every_record_is_a_gzip_member(spark, tmp_path):
    """Members are read one by one from the bytes alone; a page of 17 MB ends in another byte than the rest."""
    pages = [(k, f"http://a.example/{k}", f"<p>{k}</p>" * 50) for k in range(40)] + [(99, "u", "x" * 17_000_000)]
    warc.write_captures(spark.createDataFrame(pages, FIELDS).repartition(2), str(tmp_path / "w"))
    kinds = Counter()
    for file in (tmp_path / "w").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            data = member.decompress(rest)
            assert member.eof
            rest = member.unused_data
            if data:
                assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
                kinds[data.split(b"\r\n")[1]] += 1
    assert kinds == {b"WARC-Type: response": 41, b"WARC-Type: request": 41, b"WARC-Type: metadata": 41}
    assert warc.read_captures(spark, str(tmp_path / "w")).count() == 41


def test_main_text_of_marked_and_unmarked_pages(spark):
    body = "<p>First &amp; long paragraph,\n with <b>bold</b> words<br>and more of them.<p>Second one, which is also long enough."
    rows = [(k, "u", page(body, k)) for k in range(40)] + [(50, "u", None), (51, "u", ""), (52, "u", "<p <b"), (53, "u", MENU)]
    pages = spark.createDataFrame(rows, FIELDS)
    model = main_text.train_extractor(pages)
    texts = {r.page_id: r.text for r in main_text.extract_main_text(pages, model).collect()}
    article = "First & long paragraph, with bold words and more of them.\n\nSecond one, which is also long enough."
    assert all(texts[k] == f"Title {k}\n\n{article}" for k in range(40))
    assert texts[50] == texts[51] == texts[53] == ""
    unmarked = page(body).replace("article>", "div>").replace("nav>", "div>").replace("footer>", "div>")
    assert article in main_text.main_text(unmarked, model)
    assert "Home" not in main_text.main_text(unmarked, model)


BLOCKS = {
    "<ul><li>Two eggs</li><li>Milk</li></ul>": ["Two eggs", "Milk"],
    "<ol><li>Beat the eggs.<li>Add milk</ol>": ["Beat the eggs.", "Add milk"],
    "<p><a href='/r'>Read the full report of the committee</a></p>": ["Read the full report of the committee"],
    "<table><tr><th>Year<th>Sum<tr><td>1999<td>12</table>": ["Year", "Sum", "1999", "12"],
    "<blockquote>To be or not</blockquote>": ["To be or not"],
    "<pre>x = 1</pre>": ["x = 1"],
    "<h2>Method</h2>": ["Method"],
    "<dl><dt>Egg<dd>oval</dl>": ["Egg", "oval"],
    "<ul><li><a href='/1'>First source</a><li><a href='/2'>Second source</a></ul>": ["First source", "Second source"],
}


@pytest.mark.parametrize("article, around", [("article", ""), ("main", ""), ("div", ""), ("section", ""), ("div", "div")])
def test_articles_keep_all_their_blocks(article, around):
    """Training pages have paragraphs only; lists, tables, quotes, code and links stay all the same, menus don't come in."""
    paragraphs = ["This is an ordinary paragraph of an article, with a few sentences. It goes on for a while.",
                  "Another paragraph follows, which is about as long as the first one was, or nearly."]
    trained = "".join(f"<p>{p}</p>" for p in paragraphs)
    model = main_text.build_model(main_text.count_signs(page(trained, k) for k in range(500)))
    start, end = (f"<{around}>", f"</{around}>") if around else ("", "")
    for blocks in [*([b] for b in BLOCKS), list(BLOCKS)]:
        body = f"<p>{paragraphs[0]}</p>{''.join(blocks)}<p>{paragraphs[1]}</p>"
        html = page(body).replace("<article>", f"<{article}>").replace("</article>", f"</{article}>")
        if article == "div":
            html = html.replace("nav>", "div>")
        html = html.replace("<body>", f"<body>{start}").replace("</body>", f"{end}</body>")
        kept = [text for block in blocks for text in BLOCKS[block]]
        assert main_text.main_text(html, model).split("\n\n") == ["Title 0", paragraphs[0], *kept, paragraphs[1]], blocks


def test_only_hidden_elements_are_left_out():
    def text(html):
        return " ".join(node.text for node in main_text.parse_page(html) if node.text)

    for tag in ('<svg class="icon" />', "<svg/>", "<object data='a>b'/>", "<title-bar>", '<select-menu id="m">'):
        assert text(f"<p>Before {tag} and after.</p><p>Next.</p><svg><text>x</text></svg>").split() \
            == ["Before", "and", "after.", "Next."], tag
    for hidden in ("<svg viewBox='0 0 1 1'><path d='M0'/>x</svg>", "<object data=a/>x</object>", "<script/>x</script>",
                   "<title>x</title>", "<select\nid=a><option>x</select>"):
        assert text(f"<p>Before {hidden} and after.</p>") == "Before and after.", hidden


def test_marginals_equal_the_sum_over_all_labellings():
    nodes = main_text.parse_page("<div><p>One.</p><ul><li><a>x</a></li></ul></div><p>Two words.</p>")
    model = main_text.build_model(main_text.count_signs([page("<p>Some words here.</p>")]))
    import itertools
    import math
    total, content = 0.0, [0.0] * len(nodes)
    for labels in itertools.product((0, 1), repeat=len(nodes) - 1):
        labels, weight = (0, *labels), 1.0
        for i, node in enumerate(nodes[1:], 1):
            chance = model.under[labels[node.parent]]
            weight *= chance if labels[i] else 1 - chance
            odds = 1 / (1 + math.exp(-sum(model.odds.get(s, 0.0) for s in main_text.signs(node))))
            weight *= odds if labels[i] else 1 - odds
        total += weight
        content = [c + weight * label for c, label in zip(content, labels)]
    exact = [c / total for c in content]
    assert all(abs(a - b) < 1e-9 for a, b in zip(main_text.content_marginals(nodes, model), exact))
