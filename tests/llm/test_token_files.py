"""Token files against the tokenizer itself.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tessera.llm import token_files
from tessera.llm.token_files import TOKENIZER, WordEncoder, ids_checksum, read_tokens, write_tokens
from tessera.llm.word_table import Spans

DOCS = "doc_id long, text string, part int, tokens string"


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def odd_texts():
    r = random.Random(3)
    bits = [" ", "  ", "   ", "\n", "\t", "\r\n", "\xa0", " ", "\x1c", "word", "don't", "'s", "été", "42", ",", "—", "!!", "日本", "🙂", "<|endoftext|>", "\x00"]
    return ["", " ", "  ", "\n", "a  b", "a   b ", " \n x", *("".join(r.choices(bits, k=r.randrange(1, 60))) for _ in range(400))]


def test_words_give_the_ids_of_whole_texts(monkeypatch):
    own = Tokenizer.from_file(tokenizer_path())
    with open(tokenizer_path(), "rb") as f:
        encoder = WordEncoder(f.read())
    texts = odd_texts()
    whole = [own.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == whole
    monkeypatch.setattr(token_files, "SLICE_CHARACTERS", 5)
    monkeypatch.setattr(token_files, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 10)
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == whole


def test_marks_and_line_breaks_are_looked_up_by_themselves(monkeypatch):
    with open(tokenizer_path(), "rb") as f:
        model = f.read()
    encoder = WordEncoder(model)
    encoder.encode([" be. be, be! be\n be; be"])
    assert set(encoder.known) == {b" be", b".", b",", b"!", b"\n", b";"}
    monkeypatch.setattr(Spans, "_hashes", lambda self: np.zeros(len(self.starts), np.uint64))  # every word has the same hash
    texts = odd_texts()[:100]
    own = Tokenizer.from_buffer(model)
    whole = [own.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == whole


def test_files_hold_all_documents_in_order(spark, scratch):
    own = Tokenizer.from_file(tokenizer_path())
    texts = [None, *odd_texts(), "long word " * 50_000]
    ids = random.Random(4).sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in zip(ids, texts)], DOCS).repartition(5)
    write_tokens(docs, f"{scratch}/tokens")
    rows = read_tokens(spark, f"{scratch}/tokens").withColumn("crc", ids_checksum()).collect()
    start = 0
    for (i, text), row in zip(sorted(zip(ids, texts)), sorted(rows), strict=True):
        tokens = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.tokens) == (i, start, len(tokens), tokens)
        assert row.crc == zlib.crc32(np.array(tokens, "<u4").tobytes())
        start += len(tokens)


def test_layout_allows_partial_reads(spark, scratch):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('text number ', id) as text")
    write_tokens(docs, f"{scratch}/tokens", row_group_bytes=20_000, page_rows=100)
    names = [n for n in os.listdir(f"{scratch}/tokens") if n.endswith(".parquet")]
    metadata = pq.ParquetFile(f"{scratch}/tokens/{names[0]}").metadata
    columns = {metadata.row_group(0).column(k).path_in_schema: metadata.row_group(0).column(k) for k in range(5)}
    assert metadata.num_row_groups > 1 and all(c.has_column_index and c.has_offset_index for c in columns.values())
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["before"].encodings
    assert "RLE_DICTIONARY" in next(c for p, c in columns.items() if p.startswith("tokens")).encodings
    some = read_tokens(spark, f"{scratch}/tokens").filter("doc_id between 4000 and 4002").select("doc_id", "n_tokens")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(doc_id,4000)" in plan and "tokens:array" not in plan
    assert [r.doc_id for r in some.sort("doc_id").collect()] == [4000, 4001, 4002]


def test_missing_and_repeated_ids_and_no_rows(spark, scratch):
    docs = spark.createDataFrame([(3, "b", 1, "x"), (None, "a a", 1, "x"), (3, "b", 1, "x"), (1, None, 1, "x")], DOCS)
    write_tokens(docs, f"{scratch}/odd")
    rows = sorted((r.start, r.doc_id, r.n_tokens) for r in read_tokens(spark, f"{scratch}/odd").collect())
    assert rows == [(0, None, 3), (3, 1, 1), (4, 3, 2), (6, 3, 2)]
    write_tokens(docs.limit(0), f"{scratch}/none")
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_long_texts_reach_the_tokenizer_in_small_batches(spark, scratch):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(key)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": pa.array([b.nbytes], pa.int64())}) for b in batches)
    docs = spark.range(0, 60, 1, 1).selectExpr("id as doc_id", "repeat('word ', 100000) as text")
    write_tokens(docs.limit(1), f"{scratch}/tokens")
    assert max(r.size for r in docs.select("text").mapInArrow(sizes, "size long").collect()) < 10 << 20
