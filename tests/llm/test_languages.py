"""Language profiles of texts that are very short or written in rare letters."""

from __future__ import annotations

import numpy as np

from marquee.llm import language_id


def test_every_text_with_a_letter_gets_a_language(spark):
    texts = ["the other", "A.", "x", "\U00010428\U00010429 \U0001042a", "\U00020000", "12 !?", "\U0001f600", None]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = language_id.identify(df, language_id.language_prototypes(df.where("doc_id = 0")))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en"] * 5 + ["und"] * 3


def test_languages_that_share_a_script_are_told_apart(spark):
    # Made-up sentences: Russian and Ukrainian in Cyrillic, Japanese and Chinese partly in the same characters.
    texts = {"ru": ["он был дома и читал книгу", "мы были в городе и видели его", "это был старый дом у реки", "она читала и видела город"],
             "uk": ["він був удома і читав книжку", "ми були в місті і бачили його", "це був старий будинок біля річки", "вона читала і бачила місто"],
             "ja": ["私は家で本を読みました", "彼は町で川を見ました", "これは古い家でした", "私は町で本を見ました"],
             "zh": ["我在家里看了一本书", "他在城里看见了河", "这是一座老房子", "我在城里看了一本书"]}
    rows = [(f"{lang}{i}", text, lang) for lang, found in texts.items() for i, text in enumerate(found)]
    df = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    prototypes = language_id.language_prototypes(df.where("not endswith(doc_id, '3')"))
    found = language_id.identify(df.where("endswith(doc_id, '3')"), prototypes).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {f"{lang}3": lang for lang in texts}


def test_profile_is_the_sum_of_bound_letters():
    grams, counts = language_id.gram_counts("Ab ab, a")
    want = np.zeros(language_id.DIMENSIONS)
    for gram in [" ab", "ab ", "b a", " ab", "ab ", "b a", " a "]:
        a, b, c = (language_id._letter_vector(0 if x == " " else ord(x), 3).astype(int) for x in gram)
        want += np.roll(a, 2) * np.roll(b, 1) * c
    assert counts.sum() == 7 and np.array_equal(language_id.bundle(grams, counts, 3), want)
