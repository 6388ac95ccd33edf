"""Web pages and chats, made up for these tests."""

from romcat.llm.chat import chat_digests, format_chats, read_turns, text_part
from romcat.llm.html_wrappers import align, extract_main_text, fold, infer_wrappers
from pyspark.sql import functions as F

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class="cookie-notice">Accept</div>
<article><header><h1>Title &amp; more</h1></header><p>One <b>two</b><br>three<p>a < b &copy; <script>var x = "<p>no</p>";</script></p>
<form><input>Sign up</form><div id="comments"><p>First!</p></div></article><aside>Also</aside><footer>Foot</footer>"""


def test_main_text(spark):
    rows = [(1, "http://A.example/x", PAGE), (2, "http://a.example/y", "<body><p>Moved.</p></body>"), (3, "http://b.example", "<p>Plain"),
            (4, None, None), (5, "no host", ""), (6, "http://b.example", "text only <p"), (1, "http://A.example/x", PAGE)]
    got = sorted(tuple(r) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text", "n_chars").collect())
    main = "Title & more\nOne two three\na < b ©"
    assert got == [(1, main, len(main))] * 2 + [(2, "Moved.", 6), (3, "Plain", 5), (4, "", 0), (5, "", 0), (6, "text only", 9)]


def test_main_text_of_several_templates(spark):
    story = "<body><div>Site name</div><div><p>Welcome</p>%s<p>All rights reserved</p></div>"
    pages = {
        "a/1": (story % "<p>One</p><p>more</p>", "One\nmore"), "a/2": (story % "<p>Two</p>", "Two"), "a/3": (story % "<ul><li>Three</ul>", "Three"),
        "a/4": ("<nav>Menu</nav><article><p>Marked</article>", "Marked"),
        "b/1": ("<form><nav>Menu</nav><article><p>In a form</article><aside><article>Teaser</article></aside></form>", "In a form"),
        "b/2": ("<div class='has-sidebar'><p>Beside</p><div class='sidebar'>Links</div></div>", "Beside"),
        "b/3": ("<head><title>t</title><body><p>No end of head</p>", "No end of head"),
        "b/4": ("<main><p>Story</p><div class='comments'><article>First!</article></div></main>", "Story"),
    }
    rows = [(k, f"http://{k[0]}.example/{k[2]}", page) for k, (page, _) in pages.items()]
    got = extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: text for k, (_, text) in pages.items()}


def test_pages_that_mark_their_article_have_wrappers(spark):
    page = "<nav>Menu</nav><article><p>Same start</p><p>%s</p></article>%s"
    pages = [(i, "http://a.example/", page % (i, "<div>More</div>" * (i % 2))) for i in range(4)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.form: (r.wrapper, [x.slot for x in r.main]) for r in infer_wrappers(table).collect()}
    whole = "(!nav) (article)+ (div)?"
    assert found == {"(!nav) (article)+": (whole, [1]), "(!nav) (article)+ (div)": (whole, [1])}
    assert {r.page_id: r.text for r in extract_main_text(table).collect()} == {i: f"Same start\n{i}" for i in range(4)}


def test_alignment_finds_optional_and_repeated_slots():
    plain = lambda text: fold([(x, False, False) for x in text])
    assert align(plain("abbc"), plain("abd")) == [("a", False, False), ("b", False, True), ("c", True, False), ("d", True, False)]


def test_chat_round_trip(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "<!|x|> <", None, "|im_end|>\n", "ß🎉\n\n"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant", None, "odd\nrole", "assistant"], texts, strict=True))]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", text_part(F.col("text"))))
    turns = chats.select(read_turns(F.col("formatted")).alias("t")).first().t
    assert [(t.role, t.text) for t in turns] == [(r[2] or "", r[3] or "") for r in rows]
    assert chat_digests(chats).first().loss_chars == len(texts[1] + texts[4])


def test_attachments_become_ordered_placeholders(spark):
    part = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
    none = (None,) * 4
    rows = [
        (1, 0, "user", [("text", "See <|", None, *none), ("image", None, "a.png", 56, 57, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]),
        (1, 1, "assistant", [("document", None, "c.pdf", None, None, None, 3), ("text", "ok", None, *none)]),
        (2, 0, "user", None),
    ]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{part}>")).collect()}
    assert got[1].formatted == "<|im_start|>user\nSee <!|<|image_1|><|audio_2|><|im_end|>\n<|im_start|>assistant\n<|document_3|>ok<|im_end|>\n"
    assert [(a.place, a.uri, a.tokens) for a in got[1].attachments] == [(1, "a.png", 6), (2, "b.wav", 50), (3, "c.pdf", 3000)]
    assert (got[2].formatted, got[2].attachment_tokens) == ("<|im_start|>user\n<|im_end|>\n", 0)
