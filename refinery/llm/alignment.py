"""How the tokens of two tokenizers line up, and how common every pairing is in a corpus.

Tokens of one text cover the same bytes. Where both tokenizers end a token, they cut the text into groups;
most groups hold one token on each side. For such pairs a table from each first token to the second
token of the same bytes is worked out beforehand, so they are counted in lists as long as the vocabulary. Only
pairs of tokens with different bytes are shuffled, once for each slice of documents that has them.

Neither tokenizer has a token that goes on over a space after other text. So texts are cut there, each
different piece is tokenised and aligned once a slice, and documents add up their pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from refinery.llm.words import WHITE_SPACE, slices
from refinery.session import stored

SPACE = 0x20
MARK = "▁"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of documents that are aligned together. Fewer take less memory, more have fewer new pieces.
SLICE_BYTES = 3 << 20
#: Bytes of text that are tokenised at once.
JOINED = 1 << 16
#: Last two bytes of white space outside ASCII, which can lie in one token with the space after it.
WIDE_FIRST = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
WIDE_LAST = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)


def _joined(texts: pa.Array, starts: np.ndarray, between: str) -> pa.Array:
    """Each run of texts, from one start to the next, as one."""
    return pc.binary_join(pa.LargeListArray.from_arrays(starts, texts), pa.scalar(between, pa.large_string()))


class Tokens(NamedTuple):
    """The ids of many pieces in a row, and how many each piece has."""
    ids: np.ndarray
    counts: np.ndarray


class _Vocabulary:
    """The bytes of every token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = _starts(self.sizes)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = pa.array(map(str, range(len(tokens))), pa.large_string())

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_ranges(self.starts[ids], self.sizes[ids])]


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, the
    others for the letters from 256 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class TwoTokenizers:
    """A byte-level tokenizer and a piece model, made from their files' contents. The first must number its
    tokens in the order in which they are merged and cut texts by the usual byte-level pattern."""

    def __init__(self, byte_level: str, pieces: bytes):
        model, cutter = json.loads(byte_level)["model"], json.loads(byte_level)["pre_tokenizer"]
        letters = _byte_letters()
        merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in model["merges"]]
        special = {token["content"] for token in json.loads(byte_level)["added_tokens"]}
        ranks = {bytes(letters[x] for x in name): k for name, k in model["vocab"].items() if name not in special}
        merged = [model["vocab"][merge.replace(" ", "")] for merge in merges]
        if merged != sorted(merged) or cutter["type"] != "ByteLevel" or cutter["add_prefix_space"]:
            raise ValueError("the byte-level tokenizer isn't of the kind that can be read")
        self.byte_level = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        named = {k: token for token, k in ranks.items()}
        self.a = _Vocabulary([named.get(k, b"") for k in range(max(named) + 1)])
        self.b = _Vocabulary([self._piece(k) for k in range(self.pieces.get_piece_size())])
        of_bytes = {token: k for k, token in reversed([*enumerate(self.b.tokens)]) if not self.pieces.is_byte(k)}
        of_bytes |= {token: k for k, token in enumerate(self.b.tokens) if token and token not in of_bytes}
        self.same = np.array([of_bytes.get(token, -1) if token else -1 for token in self.a.tokens])

    def _piece(self, k: int) -> bytes:
        name = self.pieces.id_to_piece(k)
        if self.pieces.is_byte(k):
            return bytes([int(name[3:5], 16)])
        return b"" if self.pieces.is_control(k) or self.pieces.is_unknown(k) else name.replace(MARK, " ").encode()

    def first_ids(self, text: str) -> np.ndarray:
        return self.byte_level.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int64)

    def second_ids(self, text: str) -> np.ndarray:
        """The piece model puts the space before a text itself, but not before an empty one."""
        return np.array(self.pieces.encode(text[1:]) if text != " " else [self.pieces.piece_to_id(MARK)], np.int64)


def _tokenised(pieces: list[str], sizes: np.ndarray, ids_of: Callable[[str], np.ndarray], vocabulary: _Vocabulary) -> Tokens:
    """Every piece's tokens; none where they don't give back its bytes. Pieces are tokenised together, but for
    those that end in white space, as the next piece's space could join them."""
    starts = _starts(sizes)
    apart = np.array([k for k, piece in enumerate(pieces) if piece[-1].isspace()], int)
    cuts = np.unique(np.concatenate([apart, apart + 1, [0, len(pieces)], np.searchsorted(starts, np.arange(0, starts[-1], JOINED))])).tolist()
    ids, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    todo = [*zip(cuts, cuts[1:])][::-1]
    while todo:
        begin, end = todo.pop()
        text = "".join(pieces[begin:end])
        made = ids_of(text)
        if vocabulary.text(made).tobytes() == text.encode():
            ids.append(made)
            counts.append(np.diff(np.searchsorted(np.cumsum(vocabulary.sizes[made]), starts[begin:end + 1] - starts[begin], side="right")))
        elif end - begin == 1:
            counts.append(np.zeros(1, np.int64))
        else:
            middle = (begin + end) // 2
            todo += [(middle, end), (begin, middle)]
    return Tokens(np.concatenate(ids), np.concatenate(counts))


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: bytes) -> TwoTokenizers:
    return TwoTokenizers(byte_level, pieces)


class Aligned:
    """The different pieces of some texts, aligned: ``links`` has, for each piece in turn, all pairs of tokens
    that share bytes, as first id * 2**32 + second id."""

    def __init__(self, texts: pa.Array, tokenizers: TwoTokenizers):
        self._cut(texts)
        names = self.pieces.cast(pa.large_string()).to_pylist()
        sizes = pc.binary_length(self.pieces).to_numpy().astype(np.int64)
        a = _tokenised(names, sizes, tokenizers.first_ids, tokenizers.a)
        b = _tokenised(names, sizes, tokenizers.second_ids, tokenizers.b)
        self.usable = (a.counts > 0) & (b.counts > 0)
        a, b = (Tokens(x.ids[np.repeat(self.usable, x.counts)], x.counts * self.usable) for x in (a, b))
        self.n_a, self.n_b = a.counts, b.counts
        self._group(a, b, tokenizers)

    def _cut(self, texts: pa.Array) -> None:
        none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        texts = pc.fill_null(texts.cast(pa.large_string()), none)
        led = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
        at = np.frombuffer(led.buffers()[1], np.int64)[led.offset:led.offset + len(led) + 1]
        raw = np.frombuffer(led.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        before, last = np.concatenate([[0, 0], raw])[:len(raw)], np.concatenate([[0], raw])[:len(raw)]
        joined = WHITE_SPACE[last] | WIDE_FIRST[before] & WIDE_LAST[last]
        cut = (raw == SPACE) & ~joined
        cut[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(cut)
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(raw)).astype(np.int64)), pa.py_buffer(raw)]).dictionary_encode()
        self.codes, self.pieces = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        self.first = np.searchsorted(starts, at)

    def _group(self, a: Tokens, b: Tokens, tokenizers: TwoTokenizers) -> None:
        a_size, b_size = tokenizers.a.sizes[a.ids], tokenizers.b.sizes[b.ids]
        a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_cut, b_cut = (np.concatenate([[0], np.searchsorted(x, ends) + 1]) for x in (a_end, b_end))
        piece_ends = np.concatenate([[0], a_end])[_starts(a.counts)]
        cut = np.searchsorted(ends, piece_ends, side="right")
        self.n_groups = np.diff(cut)
        sides = [_joined(v.names.take(pa.array(x.ids)), at, ",")
                 for at, v, x in ((a_cut, tokenizers.a, a), (b_cut, tokenizers.b, b))]
        groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
        self.groups = _joined(groups, cut, ";")
        low, high = np.searchsorted(b_end, a_end - a_size, side="right"), np.searchsorted(b_end - b_size, a_end)
        self.links = np.repeat(a.ids, high - low) << 32 | b.ids[_ranges(low, high - low)]
        self.n_links = np.diff(_starts(high - low)[_starts(a.counts)])


def _sorted_pairs(aligned: Aligned, doc: np.ndarray, codes: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different pairs, those of equal bytes first, and for each document and pair its number of links."""
    pairs, place = np.unique(aligned.links, return_inverse=True)
    equal = same[pairs >> 32] == pairs & 0xFFFFFFFF
    order = np.argsort(~equal, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    place = rank[place]
    held, times = np.unique(doc * max(1, len(aligned.pieces)) + codes, return_counts=True)
    piece = held % max(1, len(aligned.pieces))
    sizes = aligned.n_links[piece]
    key = np.repeat(held // max(1, len(aligned.pieces)), sizes) * max(1, len(pairs)) + place[_ranges(_starts(aligned.n_links)[piece], sizes)]
    order = np.argsort(key, kind="stable")
    key, links = key[order], np.repeat(times, sizes)[order]
    begin = np.flatnonzero(np.diff(key, prepend=-1))
    return pairs[np.argsort(~equal, kind="stable")], int(equal.sum()), key[begin], np.add.reduceat(links, begin) if len(begin) else links


def _slice_batches(batches: Iterable[pa.RecordBatch], byte_level: str, pieces: bytes) -> Iterator[pa.RecordBatch]:
    tokenizers = _tokenizers(byte_level, pieces)
    for number, batch in enumerate(slices(batches, most=SLICE_BYTES)):
        aligned = Aligned(batch.column("text"), tokenizers)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(aligned.first))
        whole = np.bincount(doc, ~aligned.usable[aligned.codes], batch.num_rows) == 0
        doc, codes = doc[whole[doc]], aligned.codes[whole[doc]]
        first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
        pairs, equal, key, links = _sorted_pairs(aligned, doc, codes, tokenizers.same)
        own, pair = np.divmod(key, max(1, len(pairs)))
        held = np.bincount(pair, minlength=len(pairs))
        texts = _joined(aligned.groups.take(pa.array(codes)), first, ";")
        digests = [hashlib.sha256(text.as_buffer()).hexdigest() if n else "" for text, n in zip(texts, np.diff(first).tolist())]
        columns = {name: np.diff(_starts(getattr(aligned, name)[codes])[first]) for name in ("n_a", "n_b", "n_groups", "n_links")}
        row = {"slice": [TaskContext.get().partitionId() << 32 | number], "doc_id": batch.column("doc_id"), **columns,
               "groups_sha256": digests, "n_pairs": np.bincount(own, minlength=batch.num_rows),
               "pair": [pair.astype(np.int32).tobytes()], "links": [links.astype(np.int32).tobytes()],
               "equal": pairs[:equal], "equal_docs": held[:equal], "other": pairs[equal:], "other_docs": held[equal:]}
        yield pa.record_batch([pa.array(value) if name in ("slice", "pair", "links") else _as_list(value) for name, value in row.items()], list(row))


def _as_list(values: pa.Array | np.ndarray | list) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays([0, len(values)], values)


def _total_batches(batches: Iterable[pa.RecordBatch], common: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Adds up each document's links, given how many documents have each pair of equal bytes and the most that any
    pair of a first token has."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name).slice(k, 1).flatten() for name in batch.schema.names if name not in ("pair", "links")}
            equal, other, sizes, docs = (row[c].to_numpy() for c in ("equal", "other", "n_pairs", "docs"))
            pair, links = (np.frombuffer(batch.column(c)[k].as_buffer(), np.int32) for c in ("pair", "links"))
            first = np.concatenate([equal, other]) >> 32
            docs = np.concatenate([common[equal >> 32], docs])
            at = _starts(sizes)
            total, top = (np.diff(_starts(links * value[pair])[at]) for value in (docs, docs == best[first]))
            yield pa.record_batch([*(row[c] for c in DOCUMENT), pa.array(top), pa.array(total)], [*DOCUMENT, "n_best", "count_sum"])


DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def _by_token(rows: DataFrame, size: int) -> np.ndarray:
    """(``token``, ``docs``) as a list over the vocabulary."""
    made = np.zeros(size, np.int64)
    table = rows.toArrow()
    made[table.column("token").to_numpy()] = table.column("docs").to_numpy()
    return made


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, ``n_best`` and ``count_sum`` for every row.

    ``byte_level`` and ``pieces`` are the files of the two tokenizers. Both see the text with one space before it. Two
    tokens that share bytes are linked; a pair's count is the number of rows that link it anywhere. ``count_sum`` adds up
    the counts of a text's links, and ``n_best`` counts the links whose pair is the most common one of its first token.
    The digest is that of all groups, written like ``1,2|3;4|5``. A text that is NULL or empty, or that either
    tokenizer doesn't give back byte for byte, has no tokens, zeros and no digest.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    files = {"byte_level": Path(byte_level).read_text(encoding="utf-8"), "pieces": Path(pieces).read_bytes()}
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    parts = stored(docs.select("doc_id", "text").mapInArrow(
        partial(_slice_batches, **files),
        f"slice long, doc_id array<{kind}>, {', '.join(f'{c} array<long>' for c in counts)}, groups_sha256 array<string>, n_pairs array<long>, "
        "pair binary, links binary, equal array<long>, equal_docs array<long>, other array<long>, other_docs array<long>"), "aligned")
    first = F.shiftright("pair", 32).alias("token")
    equal = (parts.select(F.explode(F.arrays_zip("equal", "equal_docs")).alias("x")).select(F.col("x.equal").alias("pair"), "x.equal_docs")
             .groupBy(first).agg(F.sum("equal_docs").alias("docs")))
    others = parts.select("slice", F.posexplode(F.arrays_zip("other", "other_docs")).alias("at", "x"))
    others = stored(others.select("slice", "at", F.col("x.other").alias("pair"), F.sum("x.other_docs").over(Window.partitionBy("x.other")).alias("docs")), "pairs")
    size = 1 + max(json.loads(files["byte_level"])["model"]["vocab"].values())
    common = _by_token(equal, size)
    best = np.maximum(common, _by_token(others.groupBy(first).agg(F.max("docs").alias("docs")), size))
    found = others.groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("at", "docs"))).alias("x")).select("slice", F.col("x.docs").alias("docs"))
    none = F.array().cast("array<long>")
    return parts.join(found, "slice", "left").withColumn("docs", F.coalesce("docs", none)).drop("slice", "equal_docs", "other_docs").mapInArrow(
        partial(_total_batches, common=common, best=best),
        f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How two public tokenizers cut every document, and how usual their pairings are."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
