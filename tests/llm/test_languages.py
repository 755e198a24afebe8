"""Languages of made-up pages whose text, markup and address agree or differ."""

from ledgerline.llm.languages import page_languages

EN = "the house and the garden of the man with the dog that was in the street"
DE = "das haus und der garten von dem mann mit dem hund der auf der strasse war"


def test_evidence_is_combined(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([(EN, "en"), (DE, "de")] * 5)],
                                 "doc_id long, text string, lang string")
    page = lambda text, lang: f'<html lang="{lang}"><body><p>{text}</p></body></html>'
    rows = [(i, f"http://a{i % 3}.example.com/{lang}/x", page(t, lang), "x") for i, (t, lang) in enumerate([(EN, "en"), (DE, "de")] * 10)]
    rows += [(100, "http://a1.example.com/de/y", page("ok", "de"), "x"), (101, None, None, "x"), (102, "no address", "", "x"),
             (103, "http://b.example/en", page(DE + DE, "en"), "x"), (None, None, page(EN, "xx"), "x"), (104, None, page("", "en"), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, language string")
    got = {r.page_id: r for r in page_languages(pages, docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].language == ("en", "de")[i % 2] for i in range(20))
    assert got[100].language == "de" and got[None].language == "en" and got[103].language == "de" and got[104].language == "en"
    assert all(0.5 <= r.probability <= 1 for r in got.values())
    assert page_languages(pages.limit(0), docs).count() == 0
    assert page_languages(pages, docs.limit(0)).where("language IS NULL").count() == len(rows)
