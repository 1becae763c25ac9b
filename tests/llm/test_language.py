"""Language identification on invented languages. All texts are made up for the test."""

import random

from usagelens.llm.language import identify_languages, learn_languages

SOUNDS = {"aa": "ba ko mi tu".split(), "bb": "strak plun gref".split(), "cc": "éla uño çia".split(), "dd": "日本 語の 文字".split()}


def say(draw, lang, n):
    return " ".join("".join(draw.choice(SOUNDS[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    draw = random.Random(1)
    known = [(say(draw, lang, draw.randrange(5, 80)), lang, lang) for lang in SOUNDS for _ in range(60)]
    known += [(None, "aa", "x"), ("", "bb", "x"), (say(draw, "aa", 9), None, "x")]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string, gram string"))
    assert sorted(model.languages) == sorted(SOUNDS)
    asked = [(i, say(draw, lang, 12 if i else 60_000), lang) for i, lang in enumerate(sorted(SOUNDS) * 20)]
    odd = [(1000, None, "und"), (1001, "", "und"), (1002, " 12 ... ## \n", "und"), (None, "ba ko mi tu bako", "aa")]
    df = spark.createDataFrame([(i, t, "zz") for i, t, _ in asked + odd], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(df, model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: lang for i, _, lang in asked + odd}
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_learned(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in identify_languages(df, model).collect()] == [(1, "und", 0.0)]
    assert identify_languages(df.limit(0), model).count() == 0
