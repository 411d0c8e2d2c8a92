"""Tokenized documents as length-delimited binary records with an offset index.

A shard is a file of records in ascending ``doc_id`` order. One record is

    length of the body, 8 bytes          masked CRC-32 of those 8 bytes, 4 bytes
    body                                 masked CRC-32 of the body, 4 bytes
    one line feed

and a body is 1 byte of flags, the ``doc_id`` in 8 bytes and the token ids. All
numbers are little-endian. Flag 1 says that the ``doc_id`` is null, flag 2 that
ids take 4 bytes instead of 2. A checksum is masked (rotated, then shifted by a
constant) so that checksums stored inside a body stay distinguishable from the
body's own.

The offset index is a Parquet table beside the shards with one row per record:
a loader that shuffles the corpus permutes index rows and fetches each record
by ``read_record``, touching only that record's bytes.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, punctuation
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from rollcall.sources.staging import stored

LENGTH = struct.Struct("<QI")
CHECKSUM = struct.Struct("<I")
BODY = struct.Struct("<Bq")
NULL_ID, WIDE_IDS = 1, 2

#: Records in a shard at most, so that a shard stays small enough to read whole.
RECORDS_PER_SHARD = 20_000

#: Up to this many shards, a row of about 100 bytes for each is sent to every executor.
BROADCAST_SHARDS = 500_000

#: Words whose ids a worker remembers, about; beyond it, only those of the latest texts stay.
REMEMBERED_WORDS = 300_000

#: Bytes of text split into words at a time, about.
BYTES_AT_ONCE = 2 << 20

#: Documents handed to a worker at a time; whole texts of Spark's usual 10,000 rows would fill much memory.
ROWS_PER_BATCH = 500

#: Plain words encoded as one text.
JOINED_WORDS = 100


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, wide: bool) -> bytes:
    """A record up to its line feed; ``ids`` holds 2 or, if ``wide``, 4 bytes per id."""
    flags = NULL_ID * (doc_id is None) | WIDE_IDS * wide
    body = BODY.pack(flags, doc_id or 0) + ids
    length = len(body).to_bytes(8, "little")
    return b"".join((length, CHECKSUM.pack(masked_crc(length)), body, CHECKSUM.pack(masked_crc(body))))


def unframe(data: bytes | memoryview, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """The ``doc_id`` and ids of the record at ``offset``, and where the next one starts."""
    length, check = LENGTH.unpack_from(data, offset)
    if check != masked_crc(bytes(data[offset:offset + 8])):
        raise ValueError(f"damaged record length at byte {offset}")
    start = offset + LENGTH.size
    body = bytes(data[start:start + length])
    if len(body) < length or CHECKSUM.unpack_from(data, start + length)[0] != masked_crc(body):
        raise ValueError(f"damaged record body at byte {start}")
    flags, doc_id = BODY.unpack_from(body)
    ids = np.frombuffer(body, "<u4" if flags & WIDE_IDS else "<u2", offset=BODY.size)
    return None if flags & NULL_ID else doc_id, ids, start + length + CHECKSUM.size + 1


def read_record(shard: BinaryIO, offset: int, length: int) -> tuple[int | None, np.ndarray]:
    """One record of an open shard, by the ``offset`` and ``length`` of its index row."""
    shard.seek(offset)
    return unframe(shard.read(length))[:2]


#: H, J, T, W or Y with a loose accent, maybe after others, that joins the small letter, but not the capital.
LOOSE_ACCENT = re.compile(rb"[HJTWY][\x80-\xff]*\xcc[\x88\x8a\x8c\xb1]")


def _whole(text: bytes) -> bool:
    """Whether a text must be encoded as it is, because lower-casing it first would change its ids."""
    return b"<|" in text or (b"\xcc" in text and LOOSE_ACCENT.search(text) is not None)


def _plain(words: pa.Array) -> np.ndarray:
    """Whether each word has letters only once it is normalised; some letters become one with a loose accent."""
    plain = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
    others = np.flatnonzero(~pc.string_is_ascii(words).to_numpy(zero_copy_only=False))
    plain[others] = [word.isalpha() and unicodedata.normalize("NFC", word).lower().isalpha()
                     for word in words.take(pa.array(others)).to_numpy(zero_copy_only=False)]
    return plain


class WordEncoder:
    """Encodes texts by their different words, remembering the ids of those already met.

    Valid for tokenizers that drop white space and never join characters across
    it and that ignore case: a text's ids are then those of its words in turn.
    A text that may hold a control string (``<|``) is encoded whole, because such
    strings are matched before case is folded, and so is one with certain accents.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.wide = max(end_id, self.tokenizer.get_vocab_size() - 1) > 0xFFFF
        self.kind = np.dtype("<u4" if self.wide else "<u2")
        self.end = self._packed([end_id])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a word
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.ascii_tokenizer = self._for_ascii_letters()
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())  # null for words that aren't plain

    def _for_ascii_letters(self) -> Tokenizer:
        """The tokenizer without the steps that leave words of the letters a to z as they are, which is faster."""
        full, words = self.tokenizer, f"{ascii_lowercase} {ascii_lowercase[::-1]}"
        if full.normalizer and full.normalizer.normalize_str(words) != words:
            return full
        if not full.pre_tokenizer or [part for part, _ in full.pre_tokenizer.pre_tokenize_str(words)] != words.split():
            return full
        short = Tokenizer(full.model)
        short.pre_tokenizer = WhitespaceSplit()
        return short

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def _encode(self, texts: list[str]) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([self._packed(x.ids) for x in found], pa.large_binary())

    def _encode_plain(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Ids of words of letters only, encoded many at a time and cut where a token ends a word."""
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(words), JOINED_WORDS), len(words)], pa.int32()), words)
        ids = [np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind)
               for text in pc.binary_join(groups, pa.scalar(" ", words.type)).to_pylist()]
        ids = np.concatenate([np.empty(0, self.kind), *ids])
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(words):  # a vocabulary without such tokens
            return self._encode(words.to_pylist())
        offsets = np.append(0, cuts) * ids.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        """Ids of each of different words, null where it isn't plain."""
        place = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        some = words.take(pa.array(new))
        plain, in_ascii = _plain(some), pc.string_is_ascii(some).to_numpy(zero_copy_only=False)
        groups = [new[plain & in_ascii], new[plain & ~in_ascii], new[~plain]]
        short, other, rest = (words.take(pa.array(group)) for group in groups)
        place[np.concatenate(groups)] = np.arange(len(self.known), len(self.known) + len(new))
        self.known = pa.concat_arrays([self.known, short, other, rest])
        self.known_ids = pa.concat_arrays([self.known_ids, self._encode_plain(short, self.ascii_tokenizer),
                                           self._encode_plain(other, self.tokenizer), pa.nulls(len(rest), pa.large_binary())])
        ids = self.known_ids.take(pa.array(place))
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.known_ids = words, ids
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of different words; punctuation after plain letters has tokens of its own."""
        letters = pc.ascii_rtrim(words, characters=punctuation)
        n_marks = pc.subtract(pc.binary_length(words), pc.binary_length(letters))
        stems = letters.dictionary_encode()
        ids = self._plain_ids(stems.dictionary).take(stems.indices)
        # What is left to encode: the punctuation, or else the whole word.
        n_left = pc.if_else(ids.is_valid(), n_marks, pc.binary_length(words)).to_numpy()
        at = np.flatnonzero(n_left)
        left = np.full(len(words), "", object)
        left[at] = [word[-n:] for word, n in zip(words.take(pa.array(at)).to_numpy(zero_copy_only=False), n_left[at].tolist())]
        left = pa.array(left, pa.large_string()).dictionary_encode()
        left_ids = self._encode(left.dictionary.to_pylist()).take(left.indices)
        none = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(ids.fill_null(none), left_ids, none)

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """The packed ids of each text, the end id included; null is an empty text."""
        whole = [text is not None and _whole(text) for text in texts]
        split = [None if alone else (text or b"").decode("utf-8", "replace") for text, alone in zip(texts, whole)]
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(split, pa.large_string()).fill_null("")))
        words = lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        _, starts, data = ids.buffers()
        bounds = np.frombuffer(starts, "int64")[lists.offsets.to_numpy()].tolist()
        for text, alone, start, end in zip(texts, whole, bounds, bounds[1:]):
            yield (self._encode([text.decode("utf-8", "replace")])[0].as_py() if alone else data[start:end].to_pybytes()) + self.end


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in portions of about ``BYTES_AT_ONCE`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype="int64") // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(batch)]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _frames(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if (path, end_id) not in _encoders:
            _encoders[path, end_id] = WordEncoder(path, end_id)
        encoder = _encoders[path, end_id]
        for batch in (portion for b in batches for portion in _portions(b)):
            texts = encoder.encode(batch.column(1).cast(pa.binary()).to_pylist())
            frames = [frame(i, ids, encoder.wide) for i, ids in zip(batch.column(0).to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
    return run


INDEX = pa.schema({"shard": pa.string(), "offset": pa.int64(), "length": pa.int64(),
                   "doc_id": pa.int64(), "n_tokens": pa.int64(), "before": pa.int64()})
RECORDS = pa.schema({"shard": pa.string(), "doc_id": pa.int64(), "before": pa.int64(),
                     "n_tokens": pa.int64(), "ids": pa.binary()})
INDEX_COLUMNS = "shard string, offset long, length long, doc_id long, n_tokens long, before long"
RECORD_COLUMNS = "shard string, doc_id long, before long, n_tokens long, ids binary"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.format("binaryFile").load(f"{folder}/shards")
            .select(F.element_at(F.split("path", "/"), -1).alias("shard"), "content"))


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
            while at < len(data):
                doc_id, ids, after = unframe(data, at)
                rows.append((shard, at, after - at, doc_id, len(ids), before))
                at, before = after, before + len(ids)
            yield _batch(rows, INDEX)


def _record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
            while at < len(data):
                doc_id, ids, at = unframe(data, at)
                rows.append((shard, doc_id, before, len(ids), ids.astype("<u4").tobytes()))
                before += len(ids)
                if len(rows) == 1000 or at >= len(data):
                    yield _batch(rows, RECORDS)
                    rows = []


@contextmanager
def _rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hands ``rows`` rows at a time to Python workers in the jobs run meanwhile."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write ``docs`` as shards in ``folder/shards`` and their index in ``folder/index``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read;
    see ``WordEncoder`` for the kinds that fit. Sampled ranges of ``doc_id``
    spread the documents over tasks, each of which writes its own shards through
    Spark's output committer, so a lost or repeated task leaves no partial or
    double shard. A null text is an empty document of just the end id, null
    ``doc_id``s come first, and repeated ``doc_id``s keep a record each, ordered
    by text. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    # The text sink writes a value's bytes as they are and adds each record's line feed.
    frames = ordered.mapInArrow(_frames(tokenizer, end_id), "frame binary").select(F.col("frame").cast("string"))
    with _rows_per_batch(spark, ROWS_PER_BATCH):
        frames.write.option("maxRecordsPerFile", RECORDS_PER_SHARD).text(f"{folder}/shards")
    with _rows_per_batch(spark, 1):  # a row is a whole shard
        _shards(spark, folder).mapInArrow(_index_rows, INDEX_COLUMNS).write.parquet(f"{folder}/index")


def shard_starts(index: DataFrame) -> DataFrame:
    """How many ids come before each shard; the window sees one row per shard."""
    shards = index.groupBy("shard").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.asc_nulls_first("first_id"), "shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of ``folder``, decoded from its shard with all checksums verified.

    Columns: ``doc_id``, ``start`` (ids of all records before it), ``n_tokens``
    and ``ids`` (4 little-endian bytes per id).
    """
    starts = stored(shard_starts(spark.read.schema(INDEX_COLUMNS).parquet(f"{folder}/index")), "shard-starts")
    if starts.count() <= BROADCAST_SHARDS:  # then the ids stay where they are read
        starts = F.broadcast(starts)
    records = _shards(spark, folder).mapInArrow(_record_rows, RECORD_COLUMNS)
    return (records.join(starts, "shard")
            .select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids"))
