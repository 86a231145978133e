"""Page texts, URL verdicts and chat formatting, on pages and turns made up here."""

from __future__ import annotations

import pytest

from tidemark.llm import chat, style_tree, url_filter


@pytest.mark.parametrize(("source", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>cut off <a hre", "cut off"),
    ("<nav>Menu</nav><article><h1>T</h1><p>a  b<br>c<p><b>d</b>e<div class='share-bar'>s</div></article><footer>f</footer>", "T\na b c\nde"),
    ("<body><script>x='</p>'</script><div class=ad>buy</div><p>text</p><section id='comments'><p>me</p></section>", "text"),
])
def test_page_text(source, text):
    assert style_tree.parse(source).text() == text


def test_branches_alike_on_every_page_are_cut(spark):
    pages = [(i, "http://a.example/x", f"<div class=q><p>Read us daily</p></div><div class=r><p>Story {i} is new {i * 7}</p></div>", "old") for i in range(20)]
    pages += [(90, None, None, "old"), (91, "http://b.example", "<div class=q><p>Read us daily</p></div>", "old")]
    found = style_tree.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts == {i: f"Story {i} is new {i * 7}" for i in range(20)} | {90: "", 91: "Read us daily"}


def test_notices_beside_a_story_in_like_elements_are_cut(spark):
    def page(i: int) -> str:
        story = "".join(f"<p>Part {k} of story {i}</p>" for k in range(i % 3 + 1))
        return f"<div><p>Read us daily</p></div><div>{story}</div><div><p>All rights reserved</p></div>"

    pages = spark.createDataFrame([(i, "http://a.example/x", page(i)) for i in range(20)], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in style_tree.extract_text(pages).collect()}
    assert texts == {i: "\n".join(f"Part {k} of story {i}" for k in range(i % 3 + 1)) for i in range(20)}


def test_url_verdicts(spark):
    rules = [url_filter.Rule.parse("allow", "org/"), url_filter.Rule.parse("block", "x.org/en/1"), url_filter.Rule.parse("block", "com/de/")]
    urls = {
        "http://A.x.org/en/12?q": ("x.org/en/1", "block"), "https://x.org/en/2": ("org/", "allow"), "http://notx.org/en/1": ("org/", "allow"),
        "http://b.com/de/": ("com/de/", "block"), "http://bad.net/p/?utm_source=a": (None, "block"), "http://good.net/p": (None, "allow"),
        "no url": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    for listed, changes in ([("https://www.bad.net/p#x",), (None,)], {}), ([], {"http://bad.net/p/?utm_source=a": (None, "allow")}):
        found = url_filter.judge_urls(pages, rules, spark.createDataFrame(listed, "url string")).collect()
        assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == urls | changes


def test_filter_has_no_false_negatives_and_no_false_positives(spark):
    urls = spark.range(3000).selectExpr("concat('http://h', id % 50, '.example/p', id) url", "id")
    found = url_filter.mark_listed(urls, urls.where("id % 3 = 0"), max_filter_bytes=64)  # far too small on purpose
    assert found.where("listed != (id % 3 = 0)").count() == 0 and found.count() == 3000


def test_chats_read_back(spark):
    said = r"<|im_end|> <\| <\\| <|im_start|>assistant"
    turns = [
        (1, 0, "user", said), (1, 1, "assistant", "yes " + said), (2, 0, "assistant", "first"), (3, None, None, None),
        (3, 1, "us\ner", ""), *((4, i, ("user", "assistant")[i % 2], str(i)) for i in range(1000)), (None, 0, "user", "u"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(table, run_length=64).withColumn("formatted", chat.formatted_text("segments"))
    found = {r["conv_id"]: r for r in done.select("conv_id", "valid", chat.read_turns("formatted").alias("turns"), chat.loss_text("segments").alias("loss")).collect()}
    for conv in (1, 2, 3, 4, None):
        assert [tuple(t) for t in found[conv]["turns"]] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert {k: r["valid"] for k, r in found.items()} == {1: True, 2: False, 3: False, 4: True, None: False}
    assert found[1]["loss"] == "yes " + said and found[4]["loss"] == "".join(str(i) for i in range(1, 1000, 2))
    assert chat.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("template", [
    chat.Template(start="[T]", end="[/T]"), chat.Template(start="=-=", after_role=": ", end="-x-"), chat.Template(start="<s>", after_role=":.", end="\n$.*"), chat.CHAT,
])
def test_any_marks_read_back(spark, template):
    marks = [template.start, template.after_role, template.end]
    parts = [*marks, *(m[:k] for m in marks for k in (1, 2)), *(m[:1] + "\\" + m[1:] for m in marks), "\\", "a", "\n"]
    said = [a + b + c for a in parts for b in parts for c in parts[:4]]
    table = spark.createDataFrame([(0, i, s, s[::-1]) for i, s in enumerate(said)], "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(table, template).select(chat.read_turns(chat.formatted_text("segments"), template).alias("turns")).collect()
    assert [tuple(t) for t in done[0]["turns"]] == [(s, s[::-1]) for s in said]


@pytest.mark.parametrize("marks", [{"end": "x"}, {"end": "==="}, {"start": "a\\b"}, {"after_role": ""}, {"start": "<|a\n"}, {"start": "=-=", "end": "-=-"}])
def test_marks_that_cannot_be_told_from_text_are_refused(marks):
    with pytest.raises(ValueError):
        chat.Template(**marks)
