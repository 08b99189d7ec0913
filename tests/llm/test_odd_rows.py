"""Rows without ids, with shared ids or with clashing column names.  All texts are made up for the tests."""

from test_text_operators import DOCS, edited, prose

from tessera.llm import chat, decontamination, near_duplicates, quality, toxicity

ITEMS = "item_id long, text string"


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None, "x", 1) for i, t in rows], DOCS)


def test_halves_of_an_item_in_two_documents_are_no_leak(spark):
    item = prose(1, 40)
    words = item.split()
    halves = [" ".join(words[:22]), " ".join(words[18:])]
    benchmark = spark.createDataFrame([(1, item)], ITEMS)
    rows = [(7, halves[0]), (7, halves[1]), (None, halves[0] + " a"), (None, halves[1] + " b"), (7, "so " + item), (None, item), (8, None)]
    docs = rows_of(spark, rows)
    assert sorted(r.doc_id or 0 for r in decontamination.leaks(docs, benchmark).collect()) == [0, 7]
    kept = [r.text for r in decontamination.without_leaks(docs, benchmark).collect()]
    assert sorted(t or "" for t in kept) == sorted(t or "" for _, t in rows[:4] + rows[6:])


def test_a_document_without_id_connects_others(spark):
    base = prose(2, 150)
    texts = [base, edited(base, range(3, 30, 10)), edited(base, range(3, 60, 10))]
    found = near_duplicates.near_duplicates(rows_of(spark, [(4, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2]), (5, "other words")]))
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 4), (0, 4), (4, 4), (5, 5), (9, 4)]


def test_messages_without_conversation_or_turn_are_kept(spark):
    turns = [(None, 1, "ann", "hello"), (None, 2, "bob", "hi"), (3, None, "ann", "yes"), (3, None, "ann", "yes"), (3, 1, "bob", "well"), (3, 1, "bob", "well")]
    found = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    counts = {(r.conv_id, r.perspective, r.part): r.n_messages for r in found}
    assert counts == {(None, p, 0): 2 for p in ("ann", "bob")} | {(3, p, part): n for p in ("ann", "bob") for part, n in ((-1, 2), (0, 1))}


def test_stages_leave_all_columns_alone(spark):
    names = ["measures", "Toxicity", "row", "digest", "_row"]
    docs = rows_of(spark, [(k, prose(k, 60)) for k in range(6)]).selectExpr("*", *(f"doc_id * {k} as `{n}`" for k, n in enumerate(names)))
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "nothing like it")], ITEMS)
    for kept in (
        quality.keep_good(docs, labels),
        toxicity.keep_civil(docs, labels),
        near_duplicates.keep_one_per_group(docs),
        decontamination.without_leaks(docs, benchmark),
    ):
        assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())
