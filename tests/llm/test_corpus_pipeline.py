"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_token_ids_come_with_the_text_they_decode_to(spark):
    rows = [(1, "one two"), (1, "one"), (2, "\u00e9t\u00e9  \U0001f600\n"), (3, "")]
    found = corpus_pipeline.encode_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted(rows)
    assert all(r.n_tokens == len(r.ids) for r in found)


def test_stages_keep_columns_whatever_their_names(spark):
    names = ["_id", "_words", "_text_sha256", "row", "id", "size", "of", "copy"]
    rows = [(i, text, "a", *range(i, i + 8)) for i, text in enumerate(["one two three", "one two  three", "four five", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for stage, kept in ((corpus_pipeline.drop_copies, {0, 2, 3}), (corpus_pipeline.drop_near_copies, {0, 2, 3}),
                        (corpus_pipeline.mix_sources, {0, 1, 2})):
        found = stage(spark, docs, "").collect()
        assert {r.doc_id for r in found} == kept and found[0].__fields__ == docs.columns
        assert all(tuple(r)[3:] == rows[r.doc_id][3:] for r in found)
