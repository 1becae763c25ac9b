"""Each stage of the pipeline takes effect and keeps clean documents. All texts are made up for the test."""

import random

from corpus_pipeline import STAGES, run


def test_stages_on_small_tables(spark, scratch_dir):
    draw = random.Random(4)
    sounds = "ba ko mi tu ren sol dif pra".split()
    prose = lambda n: " ".join("".join(draw.choice(sounds) for _ in range(draw.randrange(1, 5))) for _ in range(n))
    item, passage = prose(30), prose(80)
    texts = {i: prose(200) for i in range(40)}
    copies = {100: texts[3], 101: texts[3] + " mi"}
    shared = {50: prose(90) + " " + passage, 51: prose(90) + "\n" + passage}
    rows = texts | copies | shared | {60: prose(60) + " " + item + " " + prose(60), 70: None, 71: "12 34", 72: "щы юя " * 40}
    spark.createDataFrame([(i, t, "aa", "s", 1) for i, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = set(texts) | set(shared)
    assert set(kept[0]) >= clean | {100, 101, 60} and not set(kept[0]) & {70, 71}
    assert set(kept[1]) - {72} == clean | {60}
    assert kept[2][50] == shared[50] and passage not in kept[2][51]
    assert set(kept[3]) - {72} == clean
    assert {p.doc_id for r in run(spark, scratch_dir).collect() for p in r.pieces} - {72} == clean
