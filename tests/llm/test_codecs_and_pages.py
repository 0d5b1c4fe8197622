"""Tokens, page text, archives and URL lists."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from galphot.llm import html_text, url_filter, warc
from galphot.llm import sentencepiece_codec as codec
from galphot.llm.queries import default_model
from galphot.session import fresh_dir

from .conftest import ODD_TEXTS


# ------------------------------------------------------------ SentencePiece

def encode(model, texts):
    out = []
    for ids, cuts in codec.Encoder(model).encode(texts):
        out += [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def test_merges_equal_the_reference_library(sample_docs):
    import sentencepiece

    model = default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [r["text"] for r in sample_docs.select("text").collect()][:300] + [t or "" for t in ODD_TEXTS if len(t or "") < 10_000]
    texts += ["  two  spaces ", "a" * 300, "the quick\n\n    brown fox_jumps(over)  ", "▁▁x", "𝔘𝔫𝔦 ﬁ 한국어"]
    got = encode(model, texts)
    assert got == library.encode(texts)
    assert [codec.decode(model, _array(g)) for g in got] == [t.replace("▁", " ") for t in texts]


def _array(ids):
    import numpy as np

    return np.array(ids, dtype=int)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_viterbi_equals_the_reference_library(byte_fallback):
    """A small unigram vocabulary, written by hand for the test."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    add = lambda piece, score, kind: proto.pieces.add(piece=piece, score=score, type=kind)
    add("<unk>", 0, 2), add("<s>", 0, 3), add("</s>", 0, 3)
    for b in range(256 if byte_fallback else 0):
        add(f"<0x{b:02X}>", 0, 6)
    for i, piece in enumerate(["▁", "▁the", "▁th", "e", "t", "h", "a", "n", "at", "▁a", "an", "the", "hen", "r", "er", "▁then", "s", "ea", "▁▁"]):
        add(piece, -2.0 - 0.37 * ((i * 7) % 11), 1)
    proto.trainer_spec.model_type = 1
    proto.trainer_spec.byte_fallback = byte_fallback
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces = True, False
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = ["then the hen at a tent", "theatre  rates", "xyz the é", "a", "", "an hat here and there " * 3]
    assert encode(codec.parse_model(proto), texts) == library.encode(texts)


def test_token_column_round_trip(odd_docs, no_docs):
    model = default_model()
    rows = codec.decode_column(codec.encode_column(odd_docs, model), model).join(odd_docs.select("doc_id", F.col("text").alias("old")), "doc_id").collect()
    assert len(rows) == odd_docs.count() and all(r["text"] == (r["old"] or "").replace("▁", " ") for r in rows)
    assert codec.encode_column(no_docs, model).count() == 0


# ------------------------------------------------------------ page text

ARTICLE = "This is the first paragraph of the article and it is long enough to be read as text on its own by the rules of the first pass."
RUSSIAN = "Это первый абзац статьи, " + "он достаточно длинный для чтения " * 5 + "и без ссылок."
CHINESE = "这是文章的第一段文字" * 20
PAGES = {
    f"<html><head><title>T</title><script>var t='</p>';</script><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy the best of all!</div>"
    f"<article><h1>A &amp; B&nbsp;title</h1><p><b>{ARTICLE}<br>more<p>Short.</p></article><footer>&copy; us</footer>": f"A & B title {ARTICLE} more Short.",
    f"<body><header>Site</header><div id=main><h2>Title here</h2><p>{ARTICLE}</p><p>Tail end.</p></div><aside>Read also</aside><div class='comments'><p>{ARTICLE}</p></div>": f"Title here {ARTICLE} Tail end.",
    f"<main><p>{ARTICLE}</p><form><label>Mail</label><button>Go</button></form><ul><li><a href=1>One link</a><li><a href=2>Two link</a></ul><p>End <i>of</i> it</p><div role=contentinfo>x</div></main>": f"{ARTICLE} End of it",
    "<article><p>Only short.</p></article>": "Only short.",
    "<p>a<!-- gone --></p>": "",
    "<article><p>1 &lt; 2 &#233;&#x1F600;</p><div class='cookie-notice'>We use the cookies</div></article>": "1 < 2 é\U0001f600",
    f"<head><title>T</title><body><article><p>{ARTICLE}</article>": ARTICLE,  # a head left open
    f"<article><p class=promo>Buy it now<div><p>{ARTICLE}</div></article>": ARTICLE,  # a paragraph left open
    f"<div class='content has-sidebar'><h1>Title</h1><p>{ARTICLE}</p></div><footer>x</footer>": f"Title {ARTICLE}",
    f"<div id=page class=no-comments><nav>Home</nav><article><div class=entry-header><h1>Title</h1></div><p>{ARTICLE}</p></article><div class=comments><p>{ARTICLE * 3}</p></div></div>": f"Title {ARTICLE}",
    f"<div><p>{ARTICLE}</p></div><div class=comments><p>{ARTICLE}</p><p>{ARTICLE}</p></div>": ARTICLE,  # more comments than text
    f"<div><p>{RUSSIAN}</p><p>{RUSSIAN}</p></div><div class=menu>Меню</div>": f"{RUSSIAN} {RUSSIAN}",
    f"<div><p>{CHINESE}</p></div><nav>首页</nav>": CHINESE,
    "": "",
    None: "",
    "<": "",
}


def test_main_text_of_made_up_pages(spark):
    rows = [(i, h, "clash") for i, h in enumerate(PAGES)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, html string, text string")).orderBy("page_id").collect()
    assert [r["text"] for r in got] == list(PAGES.values())


def test_main_text_is_the_article(spark, sf001):
    """In these pages the article element holds nothing else."""
    import re
    from html import unescape

    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for r in html_text.extract_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        inner = re.search(r"<article>(.*)</article>", r["html"], re.S)[1]
        assert r["text"] == " ".join(unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", inner))).split())


# ------------------------------------------------------------ archives

def test_main_text_of_very_deep_pages():
    text = "The old house is by the river and it was built by the people who lived in it for many years with all of their own hands."
    deep = 20_000
    assert html_text.main_blocks("<div class=ad>" * deep + f"<p>{text}" + "</div>" * deep + f"<p>{text} Then they left.") == [f"{text} Then they left."]
    assert html_text.main_blocks("<div class=ad>" * deep + f"<article><p>{text}</article>") == [text]
    # Open blocks in every section, decided by the one long block.
    assert html_text.main_blocks("<div>Of a day" * deep + f"<p>{text}" + "</b></div>" * deep) == ["Of a day"] * deep + [text]


def test_archives_round_trip(spark):
    long = "é<p>" * 400
    rows = [(1, "http://a/ x\n", long), (2, None, long), (9, "http://b/", long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (-6, "u", "\r\n\r\nWARC/1.0\r\n"), (None, "u", "y" * 2000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = fresh_dir(spark, "warc-test")
    index = warc.write_archives(warc.mark_revisits(pages, "page_id", "url", "html"), path, "2026-01-01T00:00:00Z")
    got = {r["key"]: r for r in warc.read_records(index, path).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        data, r = (html or "").encode(), got[key]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = key in (1, 2)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert r["payload"] is None if revisit else bytes(r["payload"]) == data
    one = warc.read_records(index.filter("key = 9"), path).collect()
    assert len(one) == 1 and one[0]["key"] == 9
    empty = fresh_dir(spark, "warc-test")
    assert warc.read_records(warc.write_archives(warc.mark_revisits(pages.filter("false"), "page_id", "url", "html"), empty, "d"), empty).count() == 0


# ------------------------------------------------------------ URL lists

def test_captures_are_judged_as_of_their_fetch_time(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    entries = [("spam", "Bad.example.", day(5), True), ("spam", "bad.example", day(10), False), ("spam", "bad.example", day(20), True),
               ("adult", "x.bad.example", day(1), True), ("spam", "bad.example", day(5), True), ("spam", None, day(5), True), ("s", "both.example", day(3), True), ("s", "both.example", day(3), False)]
    captures = [("http://www.bad.example/a", day(d), d) for d in (4, 5, 9, 10, 19, 25)] + [
        ("https://u@x.BAD.example:80/", day(2), 100), ("http://notbad.example/", day(6), 101), (None, day(6), 102), ("http://bad.example", None, 103), ("junk", day(6), 104), ("http://both.example", day(4), 105)]
    got = url_filter.filter_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp, blocked int"),
                                     spark.createDataFrame(entries, "list string, domain string, at timestamp, listed boolean"))
    rows = got.collect()
    assert len(rows) == len(captures)
    blocked = {(r["url"], r["fetched_at"]) for r in rows if r["blocked"]}
    assert blocked == {("http://www.bad.example/a", day(d)) for d in (5, 9, 25)} | {("https://u@x.BAD.example:80/", day(2))}
    assert got.filter("false").count() == 0
