"""Tokenized documents in Parquet files that can be read in part.

Every document is one row with its ids as a list, in ascending doc_id order
over all files.  The layout lets a reader take only what it needs:

* ``tokens`` is dictionary-encoded, so an id takes as many bits as the
  vocabulary in use requires;
* ``doc_id`` and ``before`` ascend and are delta-encoded, and the page index
  over them leads a filter on doc_id straight to its pages;
* ``n_tokens`` tells a document's length without touching its ids;
* row groups and pages have a chosen size.

``part`` numbers the files in order and ``before`` counts the ids that
precede a document in its file, so the place of any document among all ids
follows from one total per file.

A null text counts as empty and is a single end id.  Documents without an id
come first, and rows that repeat an id stand side by side.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import bound_batches, read, text_bytes
from tessera.llm.word_table import Spans
from tessera.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
FILE_COLUMNS = "part int, before long, doc_id long, n_tokens long, tokens array<int>"
# White space as the tokenizer's split pattern sees it.
WHITE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token reaches across the start of a space that a word follows.
WORD_GAP = re.compile(f" (?=[^{WHITE}])")
# Words that keep their ids where others stand around them, if those are of this kind too.
APART = re.compile(f"[ \t-\r][^{WHITE}](.*[^{WHITE}])?", re.DOTALL)
# A mark is never in one token with a letter or digit before it.  Special tokens hold none of these.
MARK, LETTER, BREAK, INK = 1, 2, 4, 8
KINDS = np.zeros(256, np.uint8)
KINDS[list(b",.;:!?)")] |= MARK
KINDS[[c for c in range(128) if chr(c).isalnum()]] |= LETTER
KINDS[list(b"\t\n\v\f\r")] |= BREAK
KINDS[ord("!") : ord("~") + 1] |= INK
# White space as bytes, as numbers of one to three bytes.
WHITE_BYTES = [int.from_bytes(chr(c).encode()) for c in range(0x3001) if re.match(f"[{WHITE}]", chr(c))]
SLICE_CHARACTERS = 1 << 20
WORDS_AT_ONCE = 500_000
KNOWN_WORDS = 600_000
WORDS_A_TEXT = 400
ROWS_AT_ONCE = 1000


class WordEncoder:
    """Ids of whole texts from a byte-level tokenizer that is asked once per distinct word.

    The tokenizer never joins a word with the space after it, so a text's ids
    are those of its words, each with the space before it.  Line breaks and
    marks behind a word are looked up by themselves.
    """

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.lengths[i] = len(token)  # one character stands for one byte
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.lengths[i] = len(token.content.encode())
        self.known: dict[bytes, bytes] = {}
        self.known_before: dict[bytes, bytes] = {}  # dropped unless met again

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes], plain: list[bool]) -> None:
        """Encode new words, many as one text, whose ids are told apart by the bytes that they stand for.

        ``plain`` marks words that are known to keep their ids beside others.
        """
        if len(self.known) > KNOWN_WORDS // 2:
            self.known, self.known_before = {}, self.known
        known, before = self.known, self.known_before
        apart: list[bytes] = []
        others: list[bytes] = []
        for w, sure in zip(words, plain, strict=True):
            if w in known:
                continue
            if w in before:
                known[w] = before[w]
            else:
                (apart if sure or APART.fullmatch(w.decode()) else others).append(w)
        for at in range(0, len(apart), WORDS_A_TEXT):
            some = apart[at : at + WORDS_A_TEXT]
            ids = self._ids([b"".join(some).decode()])[0]
            ends = np.cumsum(list(map(len, some)))
            cuts = (4 * (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            known.update(zip(some, [data[a:b] for a, b in zip([0, *cuts], cuts)], strict=True))
        known.update(zip(others, map(np.ndarray.tobytes, self._ids(list(map(bytes.decode, others)))), strict=True))

    def _look_up(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part; equal words are found together, so each is looked up once."""
        data, edges = b"".join(parts), np.cumsum([0, *map(len, parts)])
        starts = word_starts(data, edges)
        spans = Spans(data, starts, np.append(starts[1:], len(data)), np.zeros(len(starts), np.int64))
        order = np.argsort(spans.hashes)
        sorted_hashes = spans.hashes[order]
        new = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[: len(order)]
        first, word = order[new], np.empty(len(order), np.int64)
        word[order] = np.cumsum(new) - 1
        apart = np.flatnonzero(~spans.equal(np.arange(len(starts)), first[word]))  # other words with the same hash
        word[apart] = len(first) + np.arange(len(apart))
        first = np.append(first, apart)
        words = [data[a : a + n] for a, n in zip(starts[first].tolist(), spans.lengths[first].tolist())]
        kinds = KINDS[np.frombuffer(data + bytes(2), np.uint8)]
        inked = (kinds[starts[first] + 1] & kinds[starts[first] + spans.lengths[first] - 1] & INK) != 0
        self._learn(words, (inked & (spans.eight[starts[first]] & 0xFF == ord(" "))).tolist())
        found = [self.known[w] for w in words]
        sizes = np.array([len(x) // 4 for x in found], np.int64)
        counts = sizes[word]
        ends = np.append(0, np.cumsum(counts))
        places = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), np.uint32)[places].tobytes()
        cuts = (4 * ends[np.searchsorted(starts, edges)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        owners: list[int] = []
        parts: list[bytes] = []

        def look_up() -> None:
            for k, ids in zip(owners, self._look_up(parts), strict=True):
                found[k].append(ids)
            owners.clear()
            parts.clear()

        n = 0
        for k, text in enumerate(texts):
            for part in slices(text):
                owners.append(k)
                parts.append(part.encode())
                n += part.count(" ") + 1
                if n > WORDS_AT_ONCE:
                    look_up()
                    n = 0
        if parts:
            look_up()
        return [b"".join(ids) for ids in found]


def slices(text: str) -> Iterator[str]:
    """A text in parts of bounded size that begin where a word does."""
    at = 0
    while at < len(text):
        gap = WORD_GAP.search(text, at + SLICE_CHARACTERS) if len(text) - at > SLICE_CHARACTERS else None
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def word_starts(data: bytes, edges: np.ndarray) -> np.ndarray:
    """Where words begin, with the space before them, or line breaks and marks behind them.

    The texts lie one behind the other between ``edges``.
    """
    codes = np.frombuffer(data + bytes(3), np.uint8)
    ends = np.zeros(len(data) + 1, bool)
    ends[edges] = True
    gaps = np.flatnonzero(codes[: len(data)] == ord(" "))
    gaps = gaps[~ends[gaps + 1]]
    one = codes[gaps + 1].astype(np.int64)
    white = np.isin(one, WHITE_BYTES)
    wide = np.flatnonzero(one >= 0x80)
    two = one[wide] << 8 | codes[gaps[wide] + 2]
    white[wide] = np.isin(two, WHITE_BYTES) | np.isin(two << 8 | codes[gaps[wide] + 3], WHITE_BYTES)
    ends[gaps[~white]] = True
    kinds = KINDS[codes[: len(data)]]
    before, kinds = kinds[:-1], kinds[1:]
    ends[1:-1] |= ((kinds & MARK != 0) & (before & LETTER != 0)) | ((kinds & BREAK != 0) & (before & INK != 0))
    return np.flatnonzero(ends[:-1])


@cache
def encoder(tokenizer: bytes) -> WordEncoder:
    return WordEncoder(tokenizer)


def token_rows(docs: DataFrame, tokenizer: bytes, end_id: int = END_ID) -> DataFrame:
    """The rows of the token files, from documents that are already in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end, before = encoder(tokenizer), np.uint32(end_id).tobytes(), 0
        part = TaskContext.get().partitionId()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = [x + end for x in own.encode([(t or b"").decode(errors="replace") for t in batch.column(1).to_pylist()])]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                columns = [pa.array([part] * len(ids), pa.int32()), pa.array(before + ends[:-1]), batch.column(0), pa.array(np.diff(ends)), tokens]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "before", "doc_id", "n_tokens", "tokens"])
                before += int(ends[-1])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, FILE_COLUMNS)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    row_group_bytes: int = 64 << 20,
    page_rows: int = 1000,
) -> None:
    """Tokenize whole texts and write them to the new folder ``path`` in ascending doc_id order.

    ``tokenizer`` is a byte-level tokenizer file, by default that of the
    environment's TOKENIZER_DIR.  It is read where the query is planned and
    travels with the tasks.  Texts are put in order before they are tokenized,
    so sampling the ids for the order costs no tokenizing.  Texts reach the tasks
    in batches of bounded size.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), "rb") as f:
        model = f.read()
    spread = F.xxhash64("text")  # rows that repeat an id need not share a task
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", spread).sortWithinPartitions("doc_id", spread)
    writer = token_rows(ordered, model, end_id).write.option("parquet.writer.version", "PARQUET_2_0")
    for column in ("doc_id", "before"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files with ``start``, the number of ids before them in all files.

    Filters on doc_id and the choice of columns reach the files.
    """
    rows = spark.read.schema(FILE_COLUMNS).parquet(path)
    totals = sorted(rows.groupBy("part").agg(F.sum("n_tokens")).collect())
    sums = accumulate((n for _, n in totals), initial=0)
    firsts = spark.createDataFrame([(part, first) for (part, _), first in zip(totals, sums)], "part int, first long")
    start = (F.col("first") + F.col("before")).alias("start")
    return rows.join(F.broadcast(firsts), "part").select("doc_id", start, "n_tokens", "tokens")


def ids_checksum(tokens: str = "tokens") -> F.Column:
    """Unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""

    def run(lists: pa.Array) -> pa.Array:
        data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
        edges = (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())

    return F.arrow_udf(run, "long")(tokens)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files; what these hold per document, read back from them."""
    path = work_dir(spark, "token-files")
    write_tokens(read(spark, folder, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_checksum().alias("ids_crc32"))
