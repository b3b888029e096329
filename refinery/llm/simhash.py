"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within r bits of each other both reach a common value by changing at most r/2
bits each. So every fingerprint emits all values within half the radius, the values are shuffled,
and fingerprints that share one are compared. A ball of radius 2 around 64 bits has 2,081 values;
to emit fewer, the bits are cut into three parts. Of 4 differing bits, at most 2 lie in the best
two parts, so a ball of radius 1 around each two parts is enough: 131 values in all, and none of
the pairs is lost. Equal fingerprints are one row from the start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.rows import row_key
from refinery.llm.words import Words, slices
from refinery.operators.components import connected_components
from refinery.session import stored

BITS = 64
PARTS = 3
MARK = 0x9E3779B97F4A7C15
#: Shingles whose bits are summed at once.
BLOCK = 1 << 15
#: Fingerprints sharing one value are compared inside a task up to this many; beyond it, they
#: are linked through whole balls, where sharing a value proves closeness without comparing.
COMPARED = 4096


def _fingerprints(words: Words, shingle: int, seed: int) -> np.ndarray:
    count = np.where(words.counts, np.maximum(words.counts - shingle + 1, 1), 0)
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    begin = np.arange(total) + np.repeat(words.first[:-1] - (ends - count), count)
    end = np.minimum(begin + shingle, np.repeat(words.first[1:], count))
    text, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    owner, ones = np.repeat(np.arange(len(count)), count), np.zeros((len(count), BITS), np.int64)
    for place in range(0, total, BLOCK):
        some = slice(place, place + BLOCK)
        hashes = np.fromiter((digest(text[a:b], seed) for a, b in zip(words.at[begin[some]].tolist(), (words.at[end[some]] - 1).tolist())),
                             "<u8", len(begin[some]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[some]
        firsts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        ones[own[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int64)
    most = np.packbits(2 * ones > count[:, None], axis=1, bitorder="little")
    made = most.view("<u8").ravel().astype(np.uint64)
    return made


def _print_batches(batches: Iterable[pa.RecordBatch], shingle: int, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        made = _fingerprints(Words(batch.column("text"), lower=True), shingle, seed)
        yield pa.record_batch([batch.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """(``doc_id``, ``fingerprint`` as a long) of every whole text of ``docs``.

    A-Z count as a-z; words are runs of other than ASCII white space. A bit is set if over half
    of the word shingles' hashes have it. A text of fewer words is one shingle; one without words,
    or NULL, has fingerprint 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_print_batches, shingle=shingle, seed=seed), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _ball(bits: list[int], radius: int) -> np.ndarray:
    """All patterns of at most ``radius`` of the given bits."""
    return np.array([sum(1 << b for b in some) for k in range(radius + 1) for some in combinations(bits, k)], np.uint64)


def _keys(distance: int) -> list[tuple[int, int, np.ndarray]]:
    """(mask, mark, flips) for each two of the three parts. The mark, a fixed pattern in the free
    part, keeps values of different parts apart; should some still meet, comparing settles it."""
    parts = [list(range(k * BITS // PARTS, (k + 1) * BITS // PARTS)) for k in range(PARTS)]
    inside = distance * (PARTS - 1) // PARTS
    made = []
    for k, free in enumerate(parts):
        bits = [b for part in parts if part is not free for b in part]
        made.append((sum(1 << b for b in bits), sum(1 << b for b in free if MARK >> b & 1), _ball(bits, (inside + 1) // 2)))
    return made


def _emit(batches: Iterable[pa.RecordBatch], keys: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 2000):
            prints = batch.column("fingerprint").slice(begin, 2000).to_numpy().view(np.uint64)
            for mask, mark, flips in keys:
                values = ((prints & np.uint64(mask)) | np.uint64(mark))[:, None] ^ flips
                yield pa.record_batch([pa.array(values.ravel().view(np.int64)),
                                       pa.array(np.repeat(prints.view(np.int64), len(flips)))], ["value", "fingerprint"])


def _group_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within reach inside one group, one less than members at most."""
    rest = np.unique(prints)
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            one = todo.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), one), found
                todo.extend(found)


def _links_batch(pairs: list[tuple[np.ndarray, np.ndarray]], crowded: list[np.ndarray]) -> pa.RecordBatch:
    none = [np.empty(0, np.uint64)]
    left = np.concatenate([a for a, _ in pairs] + crowded + none)
    right = np.concatenate([b for _, b in pairs] + crowded + none)
    alone = np.arange(len(left)) >= len(left) - sum(map(len, crowded))
    return pa.record_batch([pa.array(left.view(np.int64)), pa.array(right.view(np.int64), mask=alone)], ["a", "b"])


def _meet(batches: Iterable[pa.RecordBatch], distance: int, compared: int) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by value; returns links between close fingerprints. Those of a group of
    over ``compared`` come back alone (``b`` is NULL) as soon as they are read."""
    values, prints, crowd = np.empty(0, np.int64), np.empty(0, np.uint64), None
    for batch in chain(batches, [None]):
        end = None
        if batch is not None:
            values = np.concatenate([values, batch.column("value").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            end = int(np.searchsorted(values, values[-1])) if len(values) else 0
            if len(values) - end > compared:
                end = None
        done, group = values[:end], prints[:end]
        begins = np.flatnonzero(np.concatenate([[True], done[1:] != done[:-1]])) if len(done) else np.empty(0, int)
        sizes = np.diff(np.append(begins, len(done)))
        pair = (sizes == 2) & (done[begins] != crowd if crowd is not None else True)
        two = begins[pair]
        apart = np.bitwise_count(group[two] ^ group[two + 1])
        two = two[(apart > 0) & (apart <= distance)]
        pairs, crowded = [(group[two], group[two + 1])], []
        for begin, size in zip(begins[~pair].tolist(), sizes[~pair].tolist()):
            if size > compared or done[begin] == crowd:
                crowd = done[begin]
                crowded.append(group[begin:begin + size])
            elif size > 1:
                pairs.extend(_group_links(group[begin:begin + size], distance))
        values, prints = (values[:0], prints[:0]) if end is None else (values[end:], prints[end:])
        yield _links_batch(pairs, crowded)


def _shared(prints: DataFrame, keys: list[tuple[int, int, np.ndarray]]) -> DataFrame:
    return prints.select("fingerprint").mapInArrow(partial(_emit, keys=keys), "value long, fingerprint long")


def close_links(prints: DataFrame, distance: int = 4, compared: int = COMPARED) -> DataFrame:
    """(``a``, ``b``): links between different fingerprints that differ in at most ``distance``
    bits. They connect the same fingerprints as all such pairs do, without listing all pairs."""
    found = stored(_shared(prints, _keys(distance)).repartition("value").sortWithinPartitions("value")
                   .mapInArrow(partial(_meet, distance=distance, compared=compared), "a long, b long")
                   .distinct(), "simhash-links")
    crowded = found.filter(F.col("b").isNull()).select(F.col("a").alias("fingerprint"))
    whole = _shared(crowded, [((1 << BITS) - 1, 0, _ball(list(range(BITS)), (distance + 1) // 2))])
    # For an odd distance, two at the ball's edge may be too far apart, but one further inside is close to all.
    inside = F.bit_count(F.col("value").bitwiseXOR(F.col("fingerprint"))) <= distance // 2
    tops = whole.groupBy("value").agg(F.min(F.when(inside, F.col("fingerprint"))).alias("b"),
                                      F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
    stars = (whole.join(tops.filter(F.col("b").isNotNull() & (F.col("first") != F.col("last"))), "value")
             .select(F.col("fingerprint").alias("a"), "b").filter(F.col("a") != F.col("b")).distinct())
    return found.filter(F.col("b").isNotNull()).unionAll(stars)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``), one row per row of ``docs``.

    The component is the smallest ``doc_id`` reachable over links of at most ``distance`` bits,
    the document's own included. Texts without words have fingerprint 0 and are linked like any
    other. A row without ``doc_id`` belongs to its text's component and never names one. Other
    columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle, seed), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    linked = connected_components(close_links(classes, distance))
    rooted = (classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest ``doc_id``, or one without where none has any."""
    rows = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), shingle, distance, seed)
    first = F.col("doc_id") == F.col("component_id")
    listed = stored(rows.groupBy("doc_id", "component_id").count()
                    .filter(~first | (F.col("count") > 1)).select(F.col("doc_id").alias("row key"), first.alias("first")), "simhash-rows")
    kept = docs.join(listed, row_key() == listed["row key"], "left_anti").select(*docs.columns)
    repeated = listed.filter("first").select("row key")
    if repeated.isEmpty():
        return kept
    again = docs.withColumn("row key", row_key()).join(repeated, "row key", "left_semi").dropDuplicates(["row key"])
    return kept.unionAll(again.select(*docs.columns))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
