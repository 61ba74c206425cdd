"""Page texts, archive records, token counts and source mixing on made-up rows."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tripfold.llm.html_text import extract_main_text, main_text
from tripfold.llm.mixing import mixed, mixing_plan
from tripfold.llm.token_counts import token_counts
from tripfold.llm.warc import derive, derived_records, digest, save_records

# A made-up page for the test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">Menu one</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="content"><h2>Caf&eacute; &amp; bar</h2><p>The first   paragraph of the article is
long enough to count as text.</p><script>var x = "<p>no</p>";</script><p>The second one says <b>mo</b>re about it,
with <a href="/x">a link</a> inside.</p></div>
<div class="comments"><p>A reader's comment that is also quite long, and not part of it.</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_leaves_the_frame_out():
    assert main_text(PAGE) == ("Café & bar The first paragraph of the article is long enough to count as text. "
                               "The second one says more about it, with a link inside.")
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("just words") == "just words"


def test_a_marked_frame_does_not_take_the_article_with_it():
    text = "A long article that fills most of the page and says one thing after another."
    box = '<div class="sidebar"><p>Some box.</p></div>'
    for page in (f'<div class="content has-sidebar"><article><p>{text}</p></article>{box}</div>',
                 f'<div class="no-sidebar"><p>{text}</p>{box}</div>',
                 f'<form action="/"><div><p>{text}</p></div>{box}</form>',
                 f'<article><p>{text}</p></article><div id="comments"><p>{"A reader answers. " * 20}</p></div>'):
        assert main_text(f"<html><body>{page}</body></html>") == text


@pytest.mark.parametrize("name", ["user-comments", "reader-comments", "article-comments", "comments", "cookie-notice", "sidebar",
                                  "newsletter-signup", "related", "form"])
def test_a_long_block_never_replaces_a_short_article(name):
    # Made-up pages for the test.
    text = "A short article that says what happened, and who was there to see it. " * 3
    other = "".join(f"<p>Something else number {i} that goes on and on, with more words than the article has.</p>" for i in range(9))
    block = f"<form>{other}</form>" if name == "form" else f'<div class="{name}">{other}</div>'
    as_article = f'<div class="{name}"><article>{other}</article></div>' if "comment" in name else block
    for page in (f"<div><p>{text}</p></div>{block}", f"<article><p>{text}</p></article>{block}", f"{block}<article><p>{text}</p>{block}</article>",
                 f"<div id='content'><p>{text}</p>{block}</div>", f"<main><p>{text}</p></main>{as_article}"):
        assert main_text(f"<html><body>{page}</body></html>") == text.strip()


def test_text_beside_an_article_counts_if_dense():
    parts = [[f"Paragraph {i} of part {part} goes on for a while and has as much to say as the others." for i in range(5)] for part in range(3)]
    menu = "<div>" + "".join(f'<p><a href="/{i}">Page {i}</a></p>' for i in range(20)) + "</div>"
    for tags in (["article"] * 3, ["article", "div", "div"], ["div"] * 3):
        page = "".join(f"<{tag}>{''.join(f'<p>{text}</p>' for text in part)}</{tag}>" for tag, part in zip(tags, parts))
        assert main_text(f"<html><body>{menu}{page}</body></html>") == " ".join(sum(parts, []))


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, PAGE), (1, PAGE), (2, None), (None, "")], "page_id int, html string")
    assert sorted(len(r["text"]) > 0 for r in extract_main_text(pages).collect()) == [False, False, True, True]
    assert extract_main_text(pages.limit(0)).count() == 0


def response(page: str) -> bytes:
    """A made-up response record for the test."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: example\r\n\r\n" + page.encode()
    return (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://x.example/\r\n"
            b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"


def test_derived_records_refer_to_their_source(spark, tmp_path):
    meta, text = derive(response(PAGE))
    assert meta[0] == "metadata" and text[0] == "conversion" and meta[2] == text[2] == "<urn:uuid:1>"
    assert "http-server: example" in meta[7] and "source-payload-digest: sha1:ABC" in meta[7] and "outlink: /x" in meta[7]
    assert text[6] == digest(text[7].encode()) and "Café & bar" in text[7] and "var x" not in text[7]
    assert derive(None) == derive(b"") == derive(b"no record") == []
    rows = spark.createDataFrame([(response(PAGE),), (None,), (b"WARC/1.1\r\nWARC-Type: request\r\n\r\n",)], "record binary")
    records = derived_records(rows)
    assert records.count() == 2
    save_records(records, f"{tmp_path}/out")
    saved = "".join(r[0] for r in spark.read.text(f"{tmp_path}/out", wholetext=True).collect())
    assert saved.count("WARC/1.1\r\n") == 2 and saved.count("WARC-Refers-To: <urn:uuid:1>") == 2


def test_only_text_is_converted():
    # Made-up responses for the test.
    quoted = response('<p title="a > b">seen</p>')
    assert derive(quoted)[1][7] == "seen"
    for head in (b"image/png", b"application/octet-stream", b"text/html\r\nContent-Encoding: br"):
        assert [r[0] for r in derive(quoted.replace(b"text/html", head).replace(b"Content-Length: ", b"X-Length: "))] == ["metadata"]
    assert len(derive(quoted.replace(b"seen", b"s\0en"))) == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of vocabularies")
def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(9)
    parts = ["the", " river", "  ", "\n\n", "aaaa", "ÄÖ", "东京", "🙂", "<|endoftext|>", "'s", "123", " ", "ꙮ", "़", "--==", " ", "x\t"]
    texts = [None, "", "a" * 20_000, *("".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, path).collect()}
    library = Tokenizer.from_file(path)
    library.no_truncation()
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def filled(sizes: list[int], weights: list[int], share: float, most: float) -> list[float]:
    """Targets by sharing out again and again what is above a cap."""
    capped: dict[int, float] = {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in capped]
        left, weight = share * sum(sizes) - sum(capped.values()), sum(weights[i] for i in rest)
        above = {i: most * sizes[i] for i in rest if left * weights[i] / weight > most * sizes[i]}
        if not above:
            return [capped.get(i) or left * weights[i] / weight for i in range(len(sizes))]
        capped |= above


def test_mix_meets_its_targets(spark):
    rnd = random.Random(1)
    sources = ["a", "b", "c", "d", None]
    rows = [(i, " ".join("w" * (1 + i % 3) for _ in range(int(rnd.lognormvariate(3, 1)))), rnd.choices(sources, [50, 5, 20, 20, 5])[0], "x")
            for i in range(6000)] + [(6000, None, "a", "x"), (6001, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, size string")
    plan = mixing_plan(docs).collect()
    assert len(plan) == len(rows) and sorted(map(tuple, plan)) == sorted(map(tuple, mixing_plan(docs.repartition(7)).collect()))
    size = {i: len((t or "").split()) for i, t, _, _ in rows}
    source = {i: s for i, _, s, _ in rows}
    total = [sum(size[i] for i in size if source[i] == s) for s in sources]
    for s, target in zip(sources, filled(total, [3, 1, 2, 3, 1], 1.5, 2)):
        own = [r for r in plan if source[r["id"]] == s]
        assert {round(r["target"], 3) for r in own} == {round(target, 3)}
        assert abs(sum(r["taken"] for r in own) - target) <= 0.02 * target
    assert all(r["size"] == size[r["id"]] and 0 <= r["copies"] <= 2 and r["taken"] == r["copies"] * r["size"] for r in plan)
    mix = mixed(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r["copies"] for r in plan)
    assert mixed(docs.limit(0)).count() == 0
