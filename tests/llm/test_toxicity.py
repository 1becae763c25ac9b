"""Term search against edit distances, and scores on texts held out. All texts are made up for the test."""

import random

from usagelens.llm.toxicity import LIKELY, SURE, Lexicon, learn_toxicity, score_toxicity

PLAIN = "sun tree river stone cloud bread table window music garden seven walk drink quiet yellow paper".split()
BAD = ["rotter", "blighter", "nincompoop"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_what_edit_distance_finds():
    draw = random.Random(1)
    terms = sorted({"".join(draw.choice("abc") for _ in range(draw.randrange(2, 8))) for _ in range(30)})
    lexicon = Lexicon(terms)
    for _ in range(1500):
        word = "".join(draw.choice("abcd") for _ in range(draw.randrange(0, 9)))
        starts = [word[1:n] for n in range(1, len(word) + 1)]
        near = [t for t in terms if len(t) >= 6 and t[0] == word[:1] and min(distance(t[1:], start) for start in starts) <= 1]
        sure = bool(near) or any(word.startswith(t) for t in terms)
        likely = word and any(distance(t, word) <= 1 for t in terms)
        assert lexicon.find(word) == (SURE if sure else LIKELY if likely else 0)


def learn(spark, known):
    """Both tables also have columns of the other's names, which play no part."""
    documents = [(i, text, 5, "x") for i, (text, _) in enumerate(known)]
    labels = [(i, label, "x", "x") for i, (_, label) in enumerate(known)]
    return learn_toxicity(
        spark.createDataFrame(documents, "doc_id long, text string, toxic int, of string"),
        spark.createDataFrame(labels, "doc_id long, toxic int, text string, digest string"),
    )


def sentence(draw, n):
    return [draw.choice(PLAIN) for _ in range(n)]


def toxic(draw, misspelt=False):
    words = sentence(draw, draw.randrange(10, 80))
    for _ in range(3):
        term = draw.choice(BAD)
        term = term[:2] + "x" + term[3:] if misspelt else term
        words.insert(draw.randrange(len(words)), term)
    return " ".join(words)


def quoting(draw):
    return " ".join(sentence(draw, 20) + [f'he said the word "{draw.choice(BAD)}" is old'] + sentence(draw, 20))


def test_held_out_texts(spark):
    draw = random.Random(2)
    known = [(toxic(draw), 1) for _ in range(150)] + [(" ".join(sentence(draw, 50)), 0) for _ in range(600)]
    known += [(quoting(draw), 0) for _ in range(8)] + [(None, 1), ("sun", None)]
    model = learn(spark, known)
    assert model.lexicon.terms == sorted(BAD)
    asked = [(toxic(draw), 1) for _ in range(40)] + [(toxic(draw, True), 1) for _ in range(40)]
    asked += [(" ".join(sentence(draw, 60)), 0) for _ in range(40)] + [(quoting(draw), 0) for _ in range(20)]
    asked += [(None, 0), ("", 0), (" ".join(sentence(draw, 100_000)), 0)]
    df = spark.createDataFrame([(i, t, 7.0) for i, (t, _) in enumerate(asked)], "doc_id long, text string, score double")
    got = {r.doc_id: r.score for r in score_toxicity(df, model).collect()}
    assert {i: int(s >= 0.5) for i, s in got.items()} == {i: label for i, (_, label) in enumerate(asked)}
    assert all(0 <= s <= 1 for s in got.values())


def test_misspelt_short_terms_and_first_letters(spark):
    draw = random.Random(3)
    text = lambda *terms: " ".join(sentence(draw, 15) + list(terms) + sentence(draw, 15))
    known = [(text(draw.choice(["oafy", "dolts", "blighter"])), 1) for _ in range(150)] + [(text(), 0) for _ in range(600)]
    known += [(text("colts"), 0) for _ in range(5)]
    model = learn(spark, known)
    assert model.lexicon.terms == ["blighter", "dolts", "oafy"]
    assert all(model.score(text(term)) >= 0.5 for term in ("oafy", "oaxy", "dxlts", "xolts", "dolt", "xlighter", "lighter"))
    assert all(model.score(text(word)) < 0.5 for word in ("oak", "doll", "lighten", "sun", "colts"))


def test_one_label_or_none(spark):
    df = spark.createDataFrame([(1, "sun"), (2, None)], "doc_id long, text string")
    for known, score in (([("a", 1)], 1.0), ([("a", 0)], 0.0), ([], 0.0)):
        model = learn(spark, known)
        assert [r.score for r in score_toxicity(df, model).collect()] == [score, score]
