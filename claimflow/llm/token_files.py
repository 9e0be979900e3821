"""Token ids of a corpus in compact files: Simple-8b words with offsets.

The ids of consecutive documents form one stream. A 64-bit word holds a
selector in its top four bits and as many ids as fit in the other sixty, so
words with small ids hold more of them. Ids are packed in blocks of BLOCK_IDS
that each start with a new word; the offsets of these words let a reader decode
all words of a segment at once, or single blocks.

Segments are rows of a Parquet table, which every store that Spark writes to
can hold and which Spark commits as a whole. Columns: `file` and `first` (ids
before the segment in its file), `n_ids`, `doc_ids`, `sizes` (ids of each
document), `offsets` (first word of each block, unsigned 32-bit) and `words`
(unsigned 64-bit), both little-endian.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import broadcast_if_small, python_batches, read_table
from claimflow.sources.sinks import fresh_folder

VOCABULARY = "byte_bpe_50k.json"  # in the folder named by TOKENIZER_DIR
END_ID = 0
BLOCK_IDS = 4096
SEGMENT_DOCUMENTS = 1000

# What a word holds by selector, from 1 on: number of ids and bits of each. Selector 0 marks an
# id of more than 60 bits, whose two halves of 32 bits fill two words in a row.
PACKS = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7),
         (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
_COUNTS = np.array([1, *(n for n, _ in PACKS)])
_MOST = PACKS[-1][0]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, offsets) of a list of unsigned 64-bit ids."""
    blocks = -(-len(ids) // BLOCK_IDS)
    # Zeros after each block fill up its last word.
    grid = np.zeros((blocks + 1, BLOCK_IDS + _MOST), np.uint64)
    whole = np.zeros(blocks * BLOCK_IDS, np.uint64)
    whole[: len(ids)] = ids
    grid[:blocks, :BLOCK_IDS] = whole.reshape(blocks, BLOCK_IDS)
    flat, width = grid.ravel(), grid.shape[1]

    best = np.zeros(len(flat), np.uint8)
    narrow = flat.astype(np.uint32) if ids.max(initial=0) < 1 << 30 else flat
    for selector, (n, bits) in enumerate(PACKS, 1):
        fits, reach = (narrow <= narrow.dtype.type((1 << min(bits, 8 * narrow.itemsize)) - 1)), 1
        while reach < n:
            step = min(reach, n - reach)
            fits[:-step] &= fits[step:]
            reach += step
        np.putmask(best, fits, selector)
    # One word of every block at a time, as long as the block has ids left.
    starts, found = np.arange(blocks) * width, [np.empty(0, np.int64)]
    at, ends = starts, np.minimum(starts + BLOCK_IDS, len(ids) + np.arange(blocks) * _MOST)
    while len(at):
        found.append(at)
        at = at + _COUNTS[best[at]]
        at, ends = at[at < ends], ends[at < ends]
    at = np.sort(np.concatenate(found))
    selectors = best[at]
    sizes = np.where(selectors == 0, 2, 1)
    place = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    for selector, (n, bits) in enumerate(PACKS, 1):
        own = np.flatnonzero(selectors == selector)
        shifts = np.arange(n, dtype=np.uint64) * np.uint64(bits)
        words[place[own]] = (np.bitwise_or.reduce(flat[at[own][:, None] + np.arange(n)] << shifts, axis=1)
                             | np.uint64(selector << 60))
    large = np.flatnonzero(selectors == 0)
    words[place[large]] = flat[at[large]] & np.uint64(0xFFFFFFFF)
    words[place[large] + 1] = flat[at[large]] >> np.uint64(32)
    return words, place[np.searchsorted(at, starts)].astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that `pack` put into `words`; all words of a selector are read at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    halves = np.flatnonzero(selectors == 0)
    counts[halves[1::2]] = 0
    offsets = offsets.astype(np.int64)
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(offsets)), np.diff(offsets, append=len(words)))
    start = before - before[offsets][block] + block * BLOCK_IDS
    end = np.minimum((block + 1) * BLOCK_IDS, n_ids)
    out = np.zeros(n_ids, np.uint64)
    for selector, (n, bits) in enumerate(PACKS, 1):
        own = np.flatnonzero(selectors == selector)
        values = words[own][:, None] >> (np.arange(n, dtype=np.uint64) * np.uint64(bits)) & np.uint64((1 << bits) - 1)
        target = start[own][:, None] + np.arange(n)
        inside = target < end[own][:, None]
        out[target[inside]] = values[inside]
    out[start[halves[::2]]] = words[halves[::2]] | words[halves[1::2]] << np.uint64(32)
    return out


def _sums(values: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Sums over parts of `values` with the given numbers of values."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum([0, *sizes])])


class PieceEncoder:
    """Encodes whole texts with a tokenizer, but every distinct piece only once.

    The tokenizer never merges across a single space between visible
    characters, so texts are taken apart there. `encode` is the tokenizer's
    function for a list of texts. Beyond `most_pieces` all pieces are forgotten
    together.
    """

    _SPACE = re.compile(r"(?<=\S) (?=\S)")
    _UNEVEN = re.compile(r" (?:(?=\s|\Z)|(?<=\A )|(?<=\s ))")
    _PLAIN = re.compile(r" ?[^\s](?:[^\t]*[^\s])?")

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], most_pieces: int = 1_000_000):
        self.texts, self.most_pieces = encode, most_pieces
        self.tab = encode(["\t"])[0]
        self._forget()

    def _forget(self) -> None:
        # Pieces are named without the space before them; one at the start of a text, which has none, with one.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = np.empty(0, np.uint32)
        self.first = self.sizes = np.empty(0, np.int64)  # where the ids of each piece stand

    def _learn(self) -> None:
        """Encode the pieces that were numbered since the last time.

        Most go to the tokenizer as one text, with a tab after each, which is a token of its own there.
        """
        new = len(self.numbers) - len(self.sizes)
        pieces = [p[1:] if p.startswith(" ") else " " + p for p in islice(reversed(self.numbers), new)][::-1]
        plain = np.array([len(self.tab) == 1 and self._PLAIN.fullmatch(p) is not None for p in pieces], bool)
        known, sizes = [self.ids], np.zeros(new, np.int64)
        first = np.zeros(new, np.int64)
        total = len(self.ids)
        own = np.flatnonzero(plain)
        for chunk in np.array_split(own, len(own) // 10_000 + 1):
            if len(chunk):
                ids = np.array(self.texts(["\t".join([pieces[i] for i in chunk.tolist()]) + "\t."])[0], np.uint32)
                ends = np.flatnonzero(ids == self.tab[0])
                starts = np.concatenate([[0], ends[:-1] + 1])
                first[chunk], sizes[chunk] = total + starts, ends - starts
                known.append(ids)
                total += len(ids)
        rest = np.flatnonzero(~plain).tolist()
        for i, ids in zip(rest, self.texts([pieces[i] for i in rest]), strict=True):
            first[i], sizes[i] = total, len(ids)
            known.append(np.array(ids, np.uint32))
            total += len(ids)
        self.ids = np.concatenate(known)
        self.first, self.sizes = np.concatenate([self.first, first]), np.concatenate([self.sizes, sizes])

    def _even(self, text: str) -> bool:
        """Whether every space stands alone between visible characters; plain searches settle most texts."""
        if not text.isascii() or any(c in text for c in "\t\r\v\f\x1c\x1d\x1e\x1f"):
            return self._UNEVEN.search(text) is None
        return not ("  " in text or " \n" in text or "\n " in text or text.startswith(" ") or text.endswith(" "))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        if len(self.numbers) > self.most_pieces:
            self._forget()
        pieces, counts = [], []
        for text in texts:
            own = text.split(" ") if self._even(text) else self._SPACE.split(text)
            own[0] = " " + own[0]
            pieces += own
            counts.append(len(own))
        numbers = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        self._learn()
        sizes = self.sizes[numbers]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.first[numbers] - before, sizes) + np.arange(sizes.sum())]
        return ids, _sums(sizes, counts)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PieceEncoder:
    """The tokenizer with its known pieces, which all tasks of a Python process share."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # their names in a text are text
    return PieceEncoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def _writer(vocabulary, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = _encoder(vocabulary.value).encode(batch.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            words, offsets = pack(ids)
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([batch.column("file")[0].as_py()], pa.int32()), "first": pa.array([before], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()), "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "sizes": pa.array([sizes + 1], pa.list_(pa.int64())),
                "offsets": pa.array([offsets.astype("<u4").tobytes()], pa.binary()),
                "words": pa.array([words.astype("<u8").tobytes()], pa.binary())})
            before += len(ids)

    return write


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode the whole texts of `docs` and write their ids to `folder`, by ascending doc_id.

    `end_id` follows every document; null and empty texts are nothing else.
    Rows without a doc_id come first, rows with the same one in an order that
    their texts decide. `vocabulary` is a local tokenizer file, by default the
    one named VOCABULARY; its contents are sent to the executors. Other columns
    of `docs` are ignored.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    segments = (ordered.select(F.spark_partition_id().alias("file"), "doc_id", "text")
                .mapInArrow(_writer(shared, end_id), "file int, first long, n_ids long, doc_ids array<long>, "
                                                     "sizes array<long>, offsets binary, words binary"))
    with python_batches(docs.sparkSession, SEGMENT_DOCUMENTS):
        segments.write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["offsets"], "<u4"), row["n_ids"])
            ends = np.cumsum(row["sizes"])
            starts = ends - row["sizes"]
            data = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([row["file"]] * len(ends), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "in_file": pa.array(starts + row["first"], pa.int64()),
                "ids": pa.array([data[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of `folder`: doc_id, start (ids of all documents before it), ids.

    `ids` are little-endian unsigned 32-bit integers, the end id included.
    """
    segments = spark.read.parquet(folder)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("n_ids")).select(
        "file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    with python_batches(spark, 8):
        return (segments.mapInArrow(_documents, "file int, doc_id long, in_file long, ids binary")
                .join(broadcast_if_small(files), "file")
                .select("doc_id", (F.col("before") + F.col("in_file")).alias("start"), "ids"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of the token ids of every document, read back from new token files."""
    files = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files)
    return read_token_files(spark, files).select(
        "doc_id", "start", F.floor(F.length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
