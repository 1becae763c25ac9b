"""Collocations against a plain count of every phrase. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from usagelens.llm.phrases import collocations


def plain(rows, least, best):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = (p for p, b in f.items() if len(p) > len(phrase) and b >= a)
            if any(phrase == p[i : i + len(phrase)] for p in longer for i in range(len(p) - len(phrase) + 1)):
                continue
            cuts = [(1000 * a * n[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


def test_collocations_match_plain_count(spark):
    draw = random.Random(4)
    words = ["the", "of", "Été", "new", "york", "日本", "a", "to", "x-y", "city"]
    phrases = ["new york city", "of the", "New  York", "to\ta of the x-y", "a a a a a a"]
    gap = lambda: draw.choice([" ", " ", " ", "  ", ", ", ". ", "\n", "\t", "\r\n"])
    text = lambda n: "".join(draw.choice(words + phrases) + gap() for _ in range(n))
    rows = [(text(draw.randrange(60)), draw.choice(["aa", "bb", None, "und"])) for _ in range(300)]
    rows += [rows[0]] * 40 + [(None, "aa"), ("", "aa"), (" \n.", "cc"), (text(20_000), "bb")]
    df = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, chunk string").repartition(4)
    for least, best in ((5, 2000), (40, 7)):
        found = collocations(df, least, best)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, least, best)


def test_tables_without_phrases(spark):
    schema = "text string, lang string"
    for rows in ([], [(None, None)], [("one", "aa")]):
        assert collocations(spark.createDataFrame(rows, schema), 1).count() == 0
