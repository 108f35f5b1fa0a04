"""The whole cleaning pipeline on a small collection made up for the test."""

import random

import corpus_pipeline

WORDS = {
    "en": "the and of water house green under light river stone paper bright window garden little morning".split(),
    "fr": "le et de eau maison vert sous rivière pierre papier fenêtre jardin petit matin après forêt".split(),
}


def test_clean_documents_keep_text_and_columns(spark, tmp_path):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(WORDS[lang], k=60)), lang, "made up") for i in range(60) for lang in [("en", "fr")[i % 2]]]
    texts = {r[0]: r[1] for r in rows}
    near = texts[3].rsplit(" ", 1)[0] + " ending"
    mail = texts[8] + " write to x.y@example.org"
    rows += [(100, texts[2], "en", "made up"), (101, near, "fr", "made up"), (102, mail.replace("the", "this"), "en", "made up"),
             (103, "12 34 !", None, None), (104, None, "en", None), (105, "", None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    found = {r.doc_id: r for r in result.collect()}
    assert result.columns[:5] == docs.columns
    # Of exact copies the largest id stays, of near copies the smallest.
    assert set(found) == set(texts) - {2} | {100, 102}
    assert all(found[i].text == texts[i] and found[i].source == "made up" for i in texts if i != 2)
    assert "x.y@example.org" not in found[102].text and "<EMAIL>" in found[102].text


def test_empty_collection(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
