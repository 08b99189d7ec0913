"""The whole corpus pipeline over a small corpus made up for the test."""

import random

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ge", "ho", "ki", "lu", "me", "no") for b in ("ral", "sten", "tip", "von", "mar", "lek", "dor", "pin")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_each_stage_removes_what_it_should(spark, scratch):
    rng = random.Random(5)
    texts = {k: prose(rng, 60) for k in range(40)}
    item = prose(rng, 30)
    texts[40] = texts[3]  # an exact copy
    texts[41] = texts[4] + " " + rng.choice(WORDS)  # a near copy
    texts[42] = f"{prose(rng, 40)} {item} {prose(rng, 40)}"  # holds a benchmark item
    texts[43] = "too short"
    texts[44] = " ".join([prose(rng, 10)] * 12)  # one passage over and over
    texts[45] = None
    texts[46] = prose(rng, 9000)  # longer than the longest sequence
    rows = [(k, t, "en", "made-up") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    columns = spark.read.parquet(f"{scratch}/documents.parquet").columns
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(range(40)) | {46}
    assert columns == ["doc_id", "text", "lang", "source"]
    for k in (0, 46):
        pieces = sorted((r for r in packed if r.doc_id == k), key=lambda r: r.piece)
        assert "".join(texts[k][r.byte_start : r.byte_end] for r in pieces) == texts[k]
    assert all(r.n_tokens <= r.capacity for r in packed)
