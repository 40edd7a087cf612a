import json
import time

from pyspark.sql import functions as F

from corpus_pipeline import keep_identified
from tessera.llm import language, pages, quality
from tessera.llm.chat import fits, format_chats


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies &amp; more</div><div class="post post-{n}"><h2>Head&shy;ing</h2><p>First <b>bo</b>ld &lt;p&gt;
    line{n}<p>Second&nbsp;one<ul><li>a<li>b</ul><form>Name</form></div><div class=comments><p>{long}</p></div><footer>(c)</footer></body></html>"""
    rows = [(n, "https://A.example/x", page.format(n=n, long="nice " * 200)) for n in range(3)]
    rows += [(7, "https://a.example/y", None), (8, None, ""), (9, None, "plain text"), (10, "https://a.example/z", "<p>loose<script>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit(1))
    got = {r["page_id"]: r["main_text"] for r in pages.extract_main_text(df).collect()}
    assert got[1] == "Head\xading First bold <p> line1 Second one a b"
    assert (got[7], got[8], got[9], got[10]) == ("", "", "plain text", "loose")


def test_article_inside_elements_named_like_surroundings():
    words = "Some words of the article. " * 40
    tail = '<div class="comments"><p>Nice</p></div></div><div class="tagline">All the news of the town</div>'
    for wrapper in ("content has-sidebar", "post no-comments", "content sidebar-right", "elementor-widget", "layout-sidebar"):
        page = f'<body><div class="{wrapper}"><h2 id="search">Search</h2><p>{words}</p><section id="related-work"><p>Others <a class="share-link">did</a> so</p></section>{tail}'
        best = pages.best_container(pages.container_scores(page))
        assert pages.text_under(page, best) == f"Search {words}Others did so", wrapper
        assert words.strip() in pages.text_under(page, "html/body/div.other")
    page = f'<body><form id="aspnetForm"><div class="w-1/2"><p>{words}</p><p><a class="share-x">X</a> <a class="share-y">Y</a></p></div></form>'
    assert pages.text_under(page, pages.best_container(pages.container_scores(page))) == words.strip()
    assert pages.container_scores('<body><div class="cookie-notice">We use cookies</div>') == {}


def test_headline_and_short_sections_outside_the_body_belong_to_the_article(spark):
    words = "Some words of the article. " * 40
    inner = f'<h1>A headline</h1><p>The lead</p><div class="body"><p>{words}</p></div><div><p>A short end</p></div><div class="related">More</div>'
    whole = f"A headline The lead {words}A short end"
    starts = ["<article>", "<main>", '<div class="post-7">', '<div id="content">', '<article><div class="row">']
    made = [(n, f"https://{n}.example/", f"<body><p>Town news</p>{start}{inner}") for n, start in enumerate(starts)]
    made.append((9, "https://9.example/", f'<article><header class="entry-header"><h1>A headline</h1></header><div class="body">{words}</div></article>'))
    made.append((10, "https://10.example/", f'<div class="content"><a href="x">Other news</a><div class="body">{words}</div></div>'))
    got = {r["page_id"]: r["main_text"] for r in pages.extract_main_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert [got[n] for n in range(len(starts))] == [whole] * len(starts)
    assert (got[9], got[10]) == (f"A headline {words.strip()}", words.strip())


def test_languages_of_held_out_texts(spark):
    words = {"xx": "lorem ipsum dolor sit amet", "yy": "kato hundo domo arbo floro", "zz": "привет мир дом кот лес"}
    rows = [(i, " ".join(w.split()[i % 4 :] * (1 + i % 3)), lang) for lang, w in words.items() for i in range(40)]
    docs = spark.createDataFrame(rows + [(99, None, "xx"), (98, "123 !!", "yy"), (97, "", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 != 0"))
    got = language.identify(docs, model).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 97 else "und") for r in got)
    assert {r["lang_pred"] for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "some words"), (2, "слова"), (3, "12 !?"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    got = keep_identified(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == [(1, "some words", None), (2, "слова", None)]


def test_quality_rules_separate_held_out_texts(spark):
    rows = [(i, f"A calm sentence number {i}, with several words." * (1 + i % 5), 1) for i in range(60)]
    rows += [(100 + i, f"BUY{i}### NOW$$$ " * (3 + i % 5), 0) for i in range(60)] + [(900, None, None), (901, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    statistics = quality.text_statistics(F.col("text"))
    table = docs.select("doc_id", "label", *[c.alias(n) for n, c in statistics.items()])
    model = quality.fit_rules(table.where("doc_id % 3 != 0"), "label", list(statistics))
    got = table.select("doc_id", "label", model.score().alias("score")).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in got if r["label"] in (0, 1))
    assert quality.fit_rules(table.limit(0), "label", list(statistics)).rules == []


def test_chats_link_calls_to_results_and_order_them(spark):
    # Made-up chat turns and tool calls.
    rows = [
        (1, 1, "user", "weather?", None, None, None), (1, 2, "tool", "sunny", "a", None, None),
        (1, 3, "assistant", None, "a", "look", '{"place":"Ö","days":2}'),
        (1, 4, "assistant", None, "b", "look", '{"days":"two","place":{"result_of":"c"}}'),
        (1, 5, "assistant", None, "c", "look", '{"place":"x"}'), (1, 6, "tool", "rain", "c", None, None),
        (1, 7, "tool", "lost", "zz", None, None), (2, None, None, None, None, None, None), (3, 1, "assistant", "", "q", "gone", "{"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, name string, arguments string")
    schema = '{"type":"object","required":["place"],"properties":{"place":{"type":"string"},"days":{"type":"integer"}}}'
    got = {r["conv_id"]: r for r in format_chats(messages, spark.createDataFrame([("look", schema)], "name string, parameters string")).collect()}
    chat = json.loads(got[1]["chat"])
    assert [m.get("call", {}).get("id") or m.get("call_id") for m in chat] == [None, "a", "a", "c", "c", "b", "zz"]
    assert (got[1]["n_calls"], got[1]["n_answered"], got[1]["n_invalid"], got[1]["n_orphans"]) == (3, 2, 1, 1)
    assert '"arguments":{"days":2,"place":"Ö"}' in got[1]["chat"]
    assert got[2]["chat"] == '[{"content":"","role":""}]' and got[3]["n_invalid"] == 1
    assert fits(3, {"type": ["string", "integer"]}) and not fits(True, {"type": "integer"}) and not fits([1, "a"], {"items": {"type": "number"}})


def test_broken_pages_take_linear_time():
    start = time.time()
    # Tags that are never closed, made up for the test.
    for piece in ("<a ", '<p title="x ', "<p title='x <b \"", "<div>x", "</div>", "<b><p>", "<!"):
        pages.blocks(piece * (400_000 // len(piece)))
    assert time.time() - start < 60
    assert [text for _, text, *_ in pages.blocks("<p>one <b two</b> three<p class=x")] == ["one three"]


def test_bad_calls_and_schemas_are_marked_invalid(spark):
    # Calls and tools made up for the test.
    calls = [(1, i, "assistant", "", f"c{i}", name, text) for i, (name, text) in enumerate(
        [("a", '{"x": "\\ud800"}'), ("a", '{"x": 1}'), ("b", '{"x": 1}'), ("c", "{}"), ("a", "[" * 5000), ("d", "{}")])]
    columns = "conv_id long, turn int, role string, text string, call_id string, name string, arguments string"
    bounds = '{"properties": {"x": {"minimum": "low"}}}'
    tools = spark.createDataFrame([("a", "{}"), ("b", bounds), ("c", "{not json"), ("d", None)], "name string, parameters string")
    chat = format_chats(spark.createDataFrame(calls, columns), tools).first()
    valid = [m["call"]["valid"] for m in json.loads(chat["chat"])]
    assert valid == [False, True, False, False, False, True] and chat["n_invalid"] == 4


def test_texts_without_letters_have_no_ngrams():
    for text in ("½ ²", "①②③", "12 _ !", "", None):
        assert not len(language.present_ngrams(text))
    assert len(language.present_ngrams("½ a"))


def test_language_leaves_other_columns_as_they_are(spark):
    docs = spark.createDataFrame([(2**53 + 1, "some words", "en"), (None, "einige Wörter", "de")], "doc_id long, text string, lang string")
    got = language.identify(docs, language.fit(docs.limit(0))).collect()
    assert {r["doc_id"] for r in got} == {2**53 + 1, None}
