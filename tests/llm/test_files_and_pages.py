"""Round trips of token files and web archives, and main text of small pages made up for the tests."""

from __future__ import annotations

import hashlib
import os
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldwork.llm import main_text, token_files, warc
from fieldwork.session import scratch_path

TEXTS = ["Over the hills.", None, "", "don't  stop\n\tnow!", "ΑΣ ΟΔΟΣ. İstanbul 12½", "x" * 5_000, "a.b, c; d",
         "Over the hills.", "<|endoftext|> again"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    definition, tokenizer = token_files.tokenizer_definition(path), Tokenizer.from_file(path)
    rows = [(len(TEXTS) - k, text, "x") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    folder = scratch_path(spark, "tokens")
    manifest = token_files.write_tokens(docs, folder, definition, file_bytes=50)
    start = 0
    for row in token_files.read_tokens(manifest, folder).orderBy("start").collect():
        ids = tokenizer.encode(TEXTS[len(TEXTS) - row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert token_files.token_digests(docs.limit(0), path).count() == 0


def test_ranks_of_every_length_round_trip(tmp_path):
    import pyarrow as pa

    ids = np.random.default_rng(0).permutation(np.arange(70_000, dtype="<u4")).tobytes()
    block = token_files.pack_block([5, None], [ids, b""])
    numbers, sizes, tokens = token_files.unpack_block(pa.BufferReader(block))
    assert numbers.tolist() == [5, token_files.NO_ID] and sizes.tolist() == [70_000, 0]
    assert tokens.astype("<u4").tobytes() == ids


def test_archive_round_trip(spark):
    shared = "<p>" + "same " * 40 + "</p>"
    rows = [(1, "http://a/ b\n", "<p>one</p>", 0), (2, None, shared, 0), (3, "http://c", shared, 0),
            (4, "http://d", None, 0), (5, "http://e", "<p>one</p>", 0), (None, "http://f", shared, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int").repartition(3)
    folder = scratch_path(spark, "warc")
    found = {row["page_id"]: row for row in warc.read_warc(warc.write_warc(pages, folder, file_bytes=400), folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["refers_to"] == (2 if page_id in (3, None) else None)
        assert row["record_type"] == ("revisit" if page_id in (3, None) else "response")
    empty = scratch_path(spark, "warc")
    assert warc.read_warc(warc.write_warc(pages.limit(0), empty), empty).count() == 0


LONG = "This paragraph has enough words of its own to be taken for the text of an article by anyone who reads it."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav><a href='/'>Home</a></nav>", ""),
    (f"<header>Site</header><main><h1>News</h1><p>{LONG}<p>So<b>o</b>n&nbsp;&amp; more<br>here</main>"
     "<aside>Read this too</aside><div class='comments'><p>First!</p></div><footer>&copy; us</footer>",
     f"News {LONG} Soon & more here"),
    (f"<ul><li><a href='/a'>A</a><li><a href='/b'>B</a></ul><div>{LONG}</div><div>{LONG}</div>", f"{LONG} {LONG}"),
    (f"<article><p>{LONG}<script>var a='</p>'</script><form>Your name</form></article><div id=cookie-notice>{LONG}</div>",
     LONG),
])
def test_main_text(page, text):
    assert main_text.main_text_of(page, main_text.block_model()) == text


STORY = f"<p>{LONG}</p><p>{LONG}</p>"
TOLD = f"{LONG} {LONG}"


@pytest.mark.parametrize("page", [
    f"<div class='layout no-sidebar'>{STORY}</div>",
    f"<div class='has-comments'>{STORY}</div><footer>{LONG}</footer>",
    f"<div class='elementor-widget'>{STORY}</div>",
    f"<form id=aspnetForm><nav><a href='/'>Home</a></nav><div>{STORY}</div><div class=cookies>{LONG}</div></form>",
    f"<div class=widget><div class=sidebar>{STORY}</div></div><div>Short line outside</div>",
    f"<div class=widget><article>{STORY}</article></div>",
    f"<header><main>{STORY}</main></header>",
])
def test_frames_do_not_hide_the_article(page):
    assert main_text.main_text_of(page, main_text.block_model()) == TOLD


LINKS = "".join(f"<li><a href='/{k}'>Another story {k}</a></li>" for k in range(6))


@pytest.mark.parametrize("page", [
    f"<div><div><a href='/'>Home</a></div>{STORY}</div>",  # nothing says where the article is
    f"<article><p title=\"5\" wide\">{LONG}</p><p>{LONG}</p></article>",
    f"<article>{STORY}<ul>{LINKS}</ul></article>",
    f"<div class=widget><p>{LONG}</p></div><p>{LONG}</p>",
    f"<nav><a href='/a'>One of our pages</a><br><a href='/b'>Another page</a></nav><article>{STORY}</article>",
    f"<article><p>{LONG}</p><p>{LONG}</p></article><footer><a href='/i'>Imprint</a></footer>",
    f"<p><a href='/a'>One of our pages</a><p><a href='/b'>Another page</a><div>{STORY}</div>",
])
def test_blocks_are_judged_by_their_text(page):
    assert main_text.main_text_of(page, main_text.block_model()) == TOLD


def test_broken_tags_take_linear_time():
    for piece in ("<a b ", "<p x='", "<script ", "<!a", "<div><b"):
        seconds = []
        for count in (20_000, 80_000):
            start = time.perf_counter()
            main_text.main_text_of(piece * count, main_text.block_model())
            seconds.append(time.perf_counter() - start)
        assert seconds[1] < 10 * seconds[0] + 0.5


@pytest.mark.parametrize("rest", [
    f"<div class='comments-area'>{STORY * 5}</div>", f"<section id=comments><article class=comment>{STORY * 2}</article></section>",
    f"<div class=related><article>{LONG}</article></div>", f"<aside><article>{LONG}</article></aside>",
    f"<div id=cookie-banner>{STORY * 2}</div>", f"<form class=newsletter>{LONG}</form>",
])
@pytest.mark.parametrize("frame", ["div", "article"])
def test_asides_stay_out(rest, frame):
    page = f"<body class='single has-sidebar'><{frame}>{STORY}</{frame}>{rest}</body>"
    assert main_text.main_text_of(page, main_text.block_model()) == TOLD


def test_token_ids_of_random_texts_equal_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, random = Tokenizer.from_file(path), np.random.default_rng(3)
    encoder = token_files.encoder_of(token_files.tokenizer_definition(path))
    letters = [*"abcdeABCDEéÉßẞİıΣςσÜüñ日本語ǅﬁ.,;:!?'-_  \n\t1234%$̇́", "the", " Over", " BELEDİYESİ."]
    texts = ["Σ BELEDİYESİ."] + ["".join(letters[k] for k in random.integers(0, len(letters), random.integers(1, 40)))
                                 for _ in range(5_000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_the_tokenizer_gets_few_words_at_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, sizes = Tokenizer.from_file(path), []

    class Watched:
        encode_batch_fast = tokenizer.encode_batch_fast

        def encode(self, text, **options):
            sizes.append(text.count(" ") + 1)
            return tokenizer.encode(text, **options)

    # Words made up for the test, all different.
    text = " ".join("".join(chr(97 + int(digit)) for digit in str(k)) for k in range(3 * token_files.WORDS_AT_ONCE))
    (ids,) = token_files.WordIds(Watched()).encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert max(sizes) <= token_files.WORDS_AT_ONCE
