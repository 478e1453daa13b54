"""Which texts have letters, as the language model sees them. All texts are made up for the test."""

from __future__ import annotations

from faultscope.llm import language


def test_only_letters_count(spark):
    known = [("the cat sat on the mat", "en"), ("le chat est sur la table", "fr"), ("𐐨𐐩𐐪 𐐫𐐬𐐭", "deseret")]
    model = language.fit(spark.createDataFrame(known * 5, "text string, lang string"))
    texts = ["😀 🚀", "😀 the mat 🚀", "12 + 3 = 15", "", None, "𐐨𐐩𐐪"]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {0: "und", 1: "en", 2: "und", 3: "und", 4: "und", 5: "deseret"}
