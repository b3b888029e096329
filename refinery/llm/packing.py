"""Packs tokenised documents into sequences of one length by concatenating and cutting.

The first pass tokenises every document once and stores the tokens together with each document's
place inside its partition. Only the partitions' totals go through Spark's driver; their running
sum gives every document a place in one long row of tokens, which the second pass cuts into
sequences. No rows are shuffled, and only the very last sequence can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refinery.llm.words import Words, slices
from refinery.session import stored

LENGTH = 2048
END = 1
#: Words whose ids a worker remembers; about 200 bytes each.
WORDS_KEPT = 400_000


class _Encoder:
    """Encodes single words and remembers the first ``WORDS_KEPT`` different ones, which are mostly the
    frequent ones."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        new = [word for word in words if word not in self.known]
        made = [np.array(x.ids, self.kind).tobytes() for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        fresh = dict(zip(new, made))
        result = [self.known[word] if word in self.known else fresh[word] for word in words]
        self.known.update(islice(fresh.items(), max(0, WORDS_KEPT - len(self.known))))
        return result


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def token_ids(texts: pa.Array, encoder: _Encoder, end: int = END) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each text's followed by ``end``, and where each begins.

    For tokenizers that drop white space and never join what stands on both sides of it, nor letters
    or digits with a sign after them: then every different word needs to be tokenised only once.
    """
    words = Words(pc.replace_substring_regex(pc.fill_null(texts, ""), r"([A-Za-z0-9])([.,;:!?])", r"\1 \2"))
    codes, different = words.coded()
    made = encoder.encode(different.cast(pa.large_string()).to_pylist())
    made.append(np.array([end], encoder.kind).tobytes())
    ids = np.frombuffer(b"".join(made), encoder.kind)
    sizes = np.fromiter(map(len, made), np.int64, len(made)) // encoder.kind.itemsize
    row = np.insert(codes.astype(np.int64), words.first[1:], len(made) - 1)
    long = sizes[row]
    ends = np.cumsum(long)
    take = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[row] - (ends - long), long)
    return ids[take], np.concatenate([[0], ends[words.first[1:] + np.arange(len(texts))]])


def _token_batches(batches: Iterable[pa.RecordBatch], definition: str, end: int) -> Iterator[pa.RecordBatch]:
    part, done = TaskContext.get().partitionId(), 0
    for batch in slices(batches):
        ids, first = token_ids(batch.column("text"), _encoder(definition), end)
        raw, width = ids.tobytes(), ids.itemsize
        blobs = [raw[a:b] for a, b in zip((first[:-1] * width).tolist(), (first[1:] * width).tolist())]
        yield pa.record_batch([batch.column("doc_id"), pa.array(np.full(len(blobs), part)), pa.array(done + first[:-1]),
                               pa.array(np.diff(first)), pa.array(blobs, pa.binary())],
                              ["doc_id", "part", "place", "doc_tokens", "ids"])
        done += int(first[-1])


def _piece_batches(batches: Iterable[pa.RecordBatch], before: dict[int, int], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids"):
        sizes = batch.column("doc_tokens").to_numpy()
        begin = batch.column("place").to_numpy() + np.array([before[p] for p in batch.column("part").to_pylist()])
        count = (begin + sizes - 1) // length - begin // length + 1
        doc = np.repeat(np.arange(len(sizes)), count)
        sequence = np.arange(len(doc)) + np.repeat(begin // length - (np.cumsum(count) - count), count)
        low = np.maximum(begin[doc], sequence * length)
        high = np.minimum((begin + sizes)[doc], (sequence + 1) * length)
        blobs, cut = batch.column("ids").to_pylist(), []
        for k, a, b in zip(doc.tolist(), (low - begin[doc]).tolist(), (high - begin[doc]).tolist()):
            width = len(blobs[k]) // int(sizes[k])
            cut.append(np.frombuffer(blobs[k], f"<u{width}", b - a, a * width).astype("<u4").tobytes())
        yield pa.record_batch([batch.column("doc_id").take(pa.array(doc)), pa.array(low - begin[doc]), pa.array(high - low),
                               pa.array(cut, pa.binary()), pa.array(sizes[doc]), pa.array(sequence), pa.array(low % length)],
                              ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """One row for each piece of a document that lies in one sequence of ``length`` tokens.

    ``start`` counts the document's ids before the piece, ``offset`` those of the sequence; ``ids`` are
    little-endian unsigned 32-bit numbers. Every document ends with the id ``end``; a NULL or empty
    text is that id alone. ``tokenizer`` is a tokenizer's file; its content travels to the tasks.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    definition = Path(tokenizer).read_text(encoding="utf-8")
    tokens = stored(docs.select("doc_id", "text").mapInArrow(
        partial(_token_batches, definition=definition, end=end),
        f"doc_id {kind}, part long, place long, doc_tokens long, ids binary"), "tokens")
    totals = sorted(map(tuple, tokens.groupBy("part").agg(F.sum("doc_tokens")).collect()))
    before = dict(zip((part for part, _ in totals), accumulate((n for _, n in totals), initial=0)))
    return tokens.mapInArrow(partial(_piece_batches, before=before, length=length),
                             f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def word_tokenizer() -> str:
    """The tokenizer file that the named queries use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens, with a checksum."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
