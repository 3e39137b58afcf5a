"""Languages of web pages; examples and pages are made up for the tests."""

from tendero.llm.language import identify

EN, DE = "the house and the garden with some trees", "das haus und der garten mit einigen bäumen"


def test_evidence_is_weighed_together(spark):
    texts = spark.createDataFrame([(EN, "en"), (DE, "de"), (None, "en"), ("?", None)] * 20, "text string, lang string")
    page = lambda text, lang: f"<html lang='{lang}'><p>{text}</p>"
    rows = [(i, f"http://{'en' if i % 2 else 'de'}.example/{i}", page(EN if i % 2 else DE, "en" if i % 2 else "de"), "x") for i in range(40)]
    rows += [(100, "http://x.example/", page(DE, "en"), "x"),  # wrongly declared
             (101, "http://de.example/empty", None, "x"), (102, "http://en.example/empty", "", "x"), (103, None, page(EN, "xx"), "x"),
             (104, None, None, None), (104, None, None, None)]
    found = identify(spark.createDataFrame(rows, "page_id long, url string, html string, lang string"), texts).collect()
    assert len(found) == len(rows) and all(0 < r.confidence <= 1 for r in found)
    lang = {r.page_id: r.lang for r in found}
    assert all(lang[i] == ("en" if i % 2 else "de") for i in range(40))
    assert (lang[100], lang[101], lang[102], lang[103]) == ("de", "de", "en", "en")


def test_declarations_count_wherever_they_stand(spark):
    texts = spark.createDataFrame([(EN, "en"), (DE, "de")], "text string, lang string")
    rows = [(i, None, f"{before}<html lang='{lang}'><p>{text}</p>") for i, (before, lang, text) in enumerate(
        [("", "en", EN), ("", "de", DE)] * 20 + [("", "de", ""), (f"<!-- <html lang='en'> {'x' * 5000} -->", "de", ""), ("\n" * 5000, "en", "")])]
    found = {r.page_id: (r.lang, r.confidence) for r in identify(
        spark.createDataFrame(rows, "page_id long, url string, html string"), texts).collect()}
    assert found[41] == found[40] and found[40][0] == "de" and found[42][0] == "en"
    assert found[40][1] > 0.9 and found[42][1] > 0.9


def test_without_examples_or_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>text")], "page_id long, url string, html string")
    texts = spark.createDataFrame([(EN, "en")], "text string, lang string")
    assert identify(pages, texts.limit(0)).first().lang is None
    assert identify(pages.limit(0), texts).count() == 0
