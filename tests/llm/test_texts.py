"""Operators that read or change texts.  All texts, chats and keys are made up."""

import random
import re

from tickframe.llm import conversations, decontamination, language_id, page_text, secret_scan, toxicity

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def windows(text):
    words = WORDS.findall(text or "")
    size = min(10, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(2)
    items = [" ".join(rng.choice("abcdefg") for _ in range(n)) for n in (3, 9, 10, 11, 40, 40)] + [None, "", "é ü ö"]
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += [f"x x {item} x" for item in items] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block_bytes in (1 << 20, 60):
        for row in decontamination.benchmark_overlap(docs, bench, block_bytes=block_bytes).collect():
            words, hit, found = WORDS.findall(texts[row["doc_id"]] or ""), set(), set()
            for item, text in enumerate(items):
                for window in windows(text):
                    for at in range(len(words) - len(window) + 1):
                        if tuple(words[at : at + len(window)]) == window:
                            hit.update(range(at, at + len(window)))
                            found.add(item)
            assert (row["n_words"], row["n_hit"]) == (len(words), len(hit))
            assert {s["item_id"] for s in row["spans"]} == found
    kept = decontamination.without_benchmark_passages(docs, bench.where("item_id = 4"))
    assert kept.count() < docs.count() and kept.columns == docs.columns
    assert decontamination.benchmark_overlap(docs, bench.where("false")).where("n_hit > 0").count() == 0


def test_page_text_drops_template_lines(spark):
    def plain(i):
        return (f"<div>Site menu</div><div>Story {i} is &lt;b&gt; &amp; long</div><div>Written  by\n{i}</div><div>All rights</div>")

    pages = [(i, f"http://h.example/{i}", plain(i)) for i in range(6)]
    article = '<nav>Menu</nav><article><h1>Head</h1><p>One <b>t</b>wo<br>three<p>four<div class="comments">Nice!</div></article><footer>f</footer>'
    pages += [(10, "http://h.example/x", article), (11, None, None), (12, "http://h.example/y", ""), (13, "u", "<script>var a='</p>'</script>cut <p")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for slice_pages in (2000, 2):
        got = {r["page_id"]: r for r in page_text.page_texts(table, slice_pages=slice_pages).collect()}
        assert len(got) == len(pages)
        assert got[2]["text"] == "Story 2 is <b> & long Written by 2"
        assert got[10]["text"] == "Head One two three four" and got[10]["n_chars"] == 23
        assert got[11]["text"] == got[12]["text"] == "" and got[13]["text"] == "cut"


def test_layout_names_do_not_discard_the_article():
    def text(html):
        return page_text.main_text(page_text.Page(page_text.text_lines(html)), [])

    story = "<article class='post has-sidebar'><p>Story</p><div class='comments-area'><article>Nice</article></div></article>"
    assert text(f"<div class='content-sidebar-wrap'>{story}</div><div class='site-footer'>f</div>") == "Story"
    assert text(f"<form id='page'><div class='sidebar'>Links{story}</div></form>") == "Story"
    assert text("<div class='widget'><main>Story</main></div>") == "Story"
    assert text(f"{story}<div class='comments'><article>Me too</article></div>") == "Story"


def test_copies_at_neighbouring_urls_keep_their_text(spark):
    rng = random.Random(3)

    def page(story, date="1 May"):
        return f"<div>Site menu</div><div>{story}</div><div>Changed {date}</div><div>All rights</div>"

    stories = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(4)]
    pages = [("a", page(stories[0])), ("b1", page(stories[1])), ("b2", page(stories[1], "2 May")), ("b3", f"<div>{stories[1]}</div>")]
    pages += [(f"c{i}", page(stories[2])) for i in range(5)] + [("d", page(stories[3], "3 May")), ("e", None)]
    rows = [(i, f"http://h.example/{path}", html) for i, (path, html) in enumerate(pages)]
    got = {r["page_id"]: r["text"] for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, (path, _) in enumerate(pages[:-1]):
        assert stories["abcd".index(path[0])] in got[i]
        assert "Site menu" not in got[i] and "All rights" not in got[i]


def test_template_lines_inside_articles_are_dropped(spark):
    def page(i):
        quote = "<p>Quoted once</p>" if i in (2, 3) else ""
        return f"<article><h1>Title {i}</h1><p>Story number{i} tells of thing{i}, place{i}, name{i}, time{i} and end{i}</p>{quote}<p>Share this page</p></article>"

    rows = [(i, f"http://h.example/{i}", page(i)) for i in range(7)]
    got = {r["page_id"]: r["text"] for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(7):
        assert f"Title {i} Story number{i}" in got[i] and "Share this page" not in got[i]
        assert ("Quoted once" in got[i]) == (i in (2, 3))


def test_snapshots_collapse_into_the_longest(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(conv, i, *turn, 1) for conv, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for i, turn in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hi", 1), (5, 1, "assistant", "other", 1), (None, 0, "user", "lost", 1), rows[0]]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    got = {r["conv_id"]: r for r in conversations.rendered_conversations(log).collect()}
    assert {k: (r["n_turns"], r["times_logged"]) for k, r in got.items()} == {2: (4, 2), 5: (2, 1)}
    assert got[5]["chat"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert conversations.rendered_conversations(log.where("false")).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    sets = {"en": ["the", "house", "with", "thing"], "de": ["das", "haus", "über", "nicht"], "fr": ["été", "maison", "avec", "chose"]}
    rows = [(i, " ".join(rng.choices(sets[lang], k=20)), lang, f"www.{lang}{i % 3}.{lang}") for i, lang in enumerate(list(sets) * 30)]
    rows += [(100, None, "en", None), (101, "12 !!", "en", ""), (102, " ".join(sets["de"] * 5), "en", None), (103, " ".join(sets["fr"] * 5), None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in language_id.document_languages(docs).collect()}
    assert all(got[i]["language"] == lang and got[i]["accepted"] for i, _, lang, _ in rows[:90])
    assert not got[100]["accepted"] and not got[101]["accepted"]
    assert (got[102]["language"], got[103]["language"]) == ("de", "fr")
    assert language_id.with_known_language(docs).count() == len(rows) - 2
    assert language_id.document_languages(docs.where("false")).count() == 0


def test_small_and_unknown_languages(spark):
    rng = random.Random(5)
    sets = {"en": ["the", "house", "with", "thing"], "fi": ["talo", "yksi", "kaksi", "joka"], "cy": ["ddraig", "llwyd", "cwmwl", "ynys"]}
    langs = ["en"] * 5_000 + ["fi"] * 22 + ["cy"] * 3
    rows = [(i, " ".join(rng.choices(sets[lang], k=20)), lang, "crawl") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in language_id.document_languages(docs).collect()}
    assert all((got[i]["language"], got[i]["accepted"]) == ((lang, True) if lang != "cy" else (None, False)) for i, _, lang, _ in rows)


def test_secrets_are_masked_and_numbers_stay(spark):
    rng = random.Random(6)
    hexa = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = [(i, f"word password={hexa(18)} and 4{rng.randrange(10**15):015d} end", 1) for i in range(60)]
    rows += [(90, None, 1), (91, "", 1), (92, "plain words only", 1), (0, rows[0][1], 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = secret_scan.without_secrets(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        if row["doc_id"] < 60:
            assert re.fullmatch(r"word password=\[secret\] and 4\d{15} end", row["text"])
    assert {r["doc_id"]: r["text"] for r in got}[92] == "plain words only"
    assert secret_scan.find_secrets(docs.where("false")).count() == 0


def test_short_and_plain_credentials_are_masked(spark):
    # Made-up credentials.
    values = ["hunter2", "correcthorsebatterystaple", "QwErTyUiOpAsDfGhJkLz", "p@ss,w0rd!x"]
    names = ["password=", "secret=", 'api_key="', "db_password_prod: "]
    rows = [(i, f"see {name}{value}{name[-1] if name[-1] == chr(34) else ''} here") for i, (name, value) in enumerate(zip(names, values, strict=True))]
    rows += [(10 + i, f"password=k{i}x9f8e7d6c5b{i} and order 4{i:015d}") for i in range(20)]
    rows += [(50, "The secret: patience and a token of thanks"), (51, "author: somebody, tokens: 512")]
    got = {r["doc_id"]: r["text"] for r in secret_scan.without_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, value in enumerate(values):
        assert "[secret]" in got[i] and value not in got[i] and got[i].endswith(" here")
    assert (got[50], got[51]) == (rows[-2][1], rows[-1][1])


def test_dictionary_covers_all_documents(spark):
    texts = spark.range(6_000).selectExpr("id AS doc_id", "xxhash64(id) AS text_key", "concat('common ', id) AS text")
    last = texts.orderBy(texts["text_key"].desc()).limit(5).selectExpr("doc_id", "text_key", "'seldom heard' AS text")
    rest = texts.join(last.select("doc_id"), "doc_id", "left_anti")
    assert secret_scan.dictionary_of(rest.unionByName(last)) == {"common", "seldom", "heard"}


def test_toxicity_on_documents_held_out(spark):
    rng = random.Random(8)
    clean = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(8)]
    rows = []
    for i in range(600):
        words = rng.choices(clean, k=30) + (["nastyword"] if i % 5 == 0 else []) + (["!!!"] if i % 3 == 0 else [])
        rows.append((i, " ".join(rng.sample(words, len(words)))))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(400)] + [(None, 1, 1), (5, None, 1)], "doc_id long, loud int, toxic int")
    got = {r["doc_id"]: r["toxic"] for r in toxicity.toxic_documents(docs, labels, ["loud", "toxic"]).collect()}
    right = sum(got[i] == (i % 5 == 0) for i in range(400, 600))
    assert len(got) == 602 and right >= 196 and not got[900] and not got[901]
    assert not any(r["toxic"] for r in toxicity.toxic_documents(docs, labels.where("false"), ["loud", "toxic"]).collect())
