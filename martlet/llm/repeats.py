"""Removal of long strings that an earlier document already holds, byte for byte.

Comparing all suffixes of a corpus in one place can't scale, so strings are first brought
together: every string of 50 bytes is filed under the smallest hash among its 20-byte pieces.  Equal
strings have equal keys, and neighbours mostly share theirs, so a text falls into passages of
about 16 strings with one key.  Passages whose key occurs once are done, and equal passages need
one comparison.  Different passages with one key are sorted by suffixes, shard by shard, which
finds equal strings and the first document with each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.suffix_order import smallest_owners
from martlet.llm.tables import Steps, key_table, may_be_among, may_hold, read_table, repeated_keys, stored
from martlet.llm.words import mixed, runs_of_texts, text_bytes

LENGTH = 50
BLOCK_BYTES = 1 << 22
SCAN_BYTES = 1 << 19
SHARD_PASSAGES = 1 << 15
_PIECE = 20
_MOST_STRINGS = 64
_BYTES = mixed(np.arange(256))
_FACTOR = 0x9E3779B97F4A7C15


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of the ``size`` bytes from every place on."""
    out, power, done = None, _BYTES[data], 1
    shift = 0
    while done <= size:
        if size & done:
            if out is None:
                out = power
            else:
                n = len(data) - shift - done + 1
                out = out[:n] * np.uint64(pow(_FACTOR, done, 1 << 64)) + power[shift: shift + n]
            shift += done
        power = power[:-done] * np.uint64(pow(_FACTOR, done, 1 << 64)) + power[done:]
        done *= 2
    return out


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    done = 1
    while done * 2 <= size:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:len(values) - (size - done)], values[size - done:])


def passages(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, first byte, number of strings and key of every passage: strings in a row with one key."""
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    key = _least(mixed(_hashes(data, _PIECE)), length - _PIECE + 1)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    whole = text[:len(key)] == text[length - 1:]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    ends = np.flatnonzero(np.concatenate([new[1:] | ~whole[1:], [True]]) & whole) + 1
    parts = -(-(ends - first) // _MOST_STRINGS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + part * _MOST_STRINGS
    count = np.minimum(np.repeat(ends, parts) - begin, _MOST_STRINGS)
    return text[begin], begin, count, key[begin]


def _signature(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each passage's bytes."""
    total = np.concatenate([[0], np.cumsum(size)])
    place = np.arange(total[-1]) - np.repeat(total[:-1], size)
    factors = mixed(np.arange(int(size.max(initial=0))) + 999)
    terms = _BYTES[data[np.repeat(begin, size) + place]] * factors[place]
    return mixed(np.add.reduceat(terms, total[:-1]) + size.astype(np.uint64)) if len(size) else np.empty(0, np.uint64)


def _scan(docs: DataFrame, length: int, shared=None, wanted=None, marks=None) -> DataFrame:
    """Keys of all passages; or the passages whose key may be ``shared``, of these only those whose hash may be
    among ``marks`` if given; or the bytes of those whose hash, combined with the document, may be ``wanted``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in runs_of_texts(batch.column(2), SCAN_BYTES):
                ids = [batch.column(i).slice(done, len(run)).to_numpy() for i in (0, 1)]
                done += len(run)
                data, edges = text_bytes(run)
                text, begin, count, key = passages(data, edges, length)
                if shared is None:
                    yield pa.RecordBatch.from_pydict({"key": key.view(np.int64)})
                    continue
                keep = may_hold(shared.value, key)
                text, begin, count, key = text[keep], begin[keep], count[keep], key[keep]
                mark = _signature(data, begin, count + length - 1)
                if marks is not None:
                    keep = may_hold(marks.value, mark)
                    text, begin, count, key, mark = text[keep], begin[keep], count[keep], key[keep], mark[keep]
                columns = {"key": key.view(np.int64), "mark": mark.view(np.int64), "doc": ids[0][text],
                           "text_id": ids[1][text], "a": begin - edges[text],
                           "b": begin - edges[text] + count + length - 1}
                if wanted is not None:
                    keep = may_hold(wanted.value, mark ^ columns["doc"].view(np.uint64))
                    held, begin, end = data.tobytes(), begin[keep], (begin + count + length - 1)[keep]
                    columns = {n: c[keep] for n, c in columns.items() if n not in ("mark", "b")}
                    columns["passage"] = pa.array([held[i:j] for i, j in zip(begin.tolist(), end.tolist())], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(scan, "key long" if shared is None
                           else "key long, mark long, doc long, text_id int, a long, b long" if wanted is None
                           else "key long, doc long, text_id int, a long, passage binary")


def _held_earlier(rows: DataFrame, length: int) -> DataFrame:
    """Byte ranges of the passages whose strings a passage of an earlier document holds, found shard by shard."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = []

        def block(held: list[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray]:
            table = pa.Table.from_batches(held)
            places.append([table.column(i).to_numpy() for i in (1, 2, 3)])
            return table.column(4).to_pylist(), places[-1][0]

        def blocks() -> Iterator[tuple[list[bytes], np.ndarray]]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += batch.column(4).nbytes
                if size >= BLOCK_BYTES:
                    yield block(held)
                    held, size = [], 0
            if held:
                yield block(held)

        for number, (count, owner) in enumerate(smallest_owners(blocks(), length)):
            doc, text_id, start = places[number]
            passage = np.repeat(np.arange(len(count)), count)
            found = np.concatenate([[False], owner < doc[passage], [False]])
            parted = np.concatenate([[True], passage[1:] != passage[:-1], [True]])
            first = np.flatnonzero(found[1:-1] & (~found[:-2] | parted[:-1]))
            last = np.flatnonzero(found[1:-1] & (~found[2:] | parted[1:]))
            own = passage[first]
            base = start[own] - (np.cumsum(count) - count)[own]
            yield pa.RecordBatch.from_pydict({
                "doc": doc[own], "text_id": text_id[own], "a": base + first, "b": base + last + length})

    return rows.mapInArrow(sort, "doc long, text_id int, a long, b long")


_LEFT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """What is left of every text without its byte ranges, which may overlap and be NULL."""
    parts, done = [pa.array([], _LEFT)], 0
    for run in runs_of_texts(texts):
        data, edges = text_bytes(run)
        own, size = ranges.slice(done, len(run)), np.diff(edges)
        done += len(run)
        text = np.repeat(np.arange(len(run)), pc.fill_null(own.value_lengths(), 0).to_numpy(zero_copy_only=False))
        a, b = (edges[text] + np.minimum(column.to_numpy(), size[text]) for column in own.flatten().flatten())
        order = np.lexsort((a, text))
        text, a, b = text[order], a[order], np.maximum.accumulate(b[order])
        # A range that begins where an earlier one of its text ends, or before, goes on with it.
        new = np.ones(len(a) + 1, bool)
        new[1:-1] = (a[1:] > b[:-1]) | (text[1:] != text[:-1])
        text, a, b = text[new[:-1]], a[new[:-1]], b[new[1:]]
        change = np.zeros(len(data) + 1, np.int8)
        change[a] += 1
        change[b] -= 1
        removed = np.bincount(text, b - a, len(run)).astype(np.int64)
        cut = np.concatenate([[0], np.cumsum(size - removed)]).astype(np.int32)
        kept = data[np.cumsum(change[:-1], dtype=np.int8) == 0]
        parts.append(pa.StructArray.from_arrays([
            pa.array(size), pa.array(removed), pa.array(np.bincount(text, minlength=len(run))),
            pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(cut), pa.py_buffer(kept)])], fields=list(_LEFT)))
    return pa.concat_arrays(parts)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document its bytes without those in strings of ``length`` bytes that a document with a smaller id holds.

    ``docs`` needs an integer ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (binary: a cut may part a character).  Strings are judged on the input.
    NULL texts are empty.  Rows with the same doc_id don't take from each other; rows without one stay
    whole and take nothing from others.
    """
    if length < _PIECE + 8:
        raise ValueError(f"length must be at least {_PIECE + 8}")
    docs = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_id"), "text")
    whole = docs.where("doc_id is not null and text is not null")
    context, steps = docs.sparkSession.sparkContext, Steps(docs.sparkSession)
    shared = context.broadcast(repeated_keys(_scan(whole, length)))
    distinct = steps.stored(_scan(whole, length, shared).groupBy("key", "mark")
                            .agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "passages")
    # Equal passages are told by their hash; suffixes are sorted where different ones share a key.
    mixed_keys = (distinct.groupBy("key").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("last").alias("b"))
                  .where("n > 1 and a < b").select("key"))
    firsts = steps.stored(distinct.join(mixed_keys, "key", "left_semi")
                          .select(F.col("mark").bitwiseXOR(F.col("first")).alias("key")), "first-passages")
    wanted = context.broadcast(key_table(firsts))
    shards = max(8, -(-firsts.count() // SHARD_PASSAGES))
    parts = _held_earlier(_scan(whole, length, shared, wanted).repartition(shards, "key"), length)
    repeated = context.broadcast(key_table(distinct.where("last > first").select(F.col("mark").alias("key"))))
    copies = (_scan(whole, length, shared, marks=repeated)
              .join(distinct.where("last > first").select("key", "mark", "first"), ["key", "mark"])
              .where("doc > first").select("doc", "text_id", "a", "b"))
    covered = stored(copies.union(parts).groupBy(F.col("doc").alias("doc_id"), "text_id")
                     .agg(F.collect_list(F.struct("a", "b")).alias("ranges")), "covered-ranges")
    steps.remove()
    # Texts without a range stay where they are: only the others move to meet theirs.
    some = may_be_among(F.col("doc_id"), covered.select("doc_id"))
    rows = (docs.where(some).join(covered, ["doc_id", "text_id"], "left").select("doc_id", "text", "ranges")
            .union(docs.where(~some).select("doc_id", "text", F.lit(None).cast(covered.schema["ranges"].dataType))))
    without = F.arrow_udf(_without, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    return rows.select("doc_id", without("text", "ranges").alias("left_over")).select("doc_id", "left_over.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text in ``documents`` without strings of 50 bytes that an earlier one holds."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
