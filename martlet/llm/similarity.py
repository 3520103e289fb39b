"""Exact Jaccard join of documents on word shingles, and the groups that its links form.

Jaccard distance is a metric, so with a pivot's distances known, two documents within
``r`` of each other differ by ``r`` at most in their distance to the pivot.  Unrelated texts
all lie at distance 1 from any pivot, though, so pivots alone can't part a corpus.  Documents
first meet by an equally exact rule:

* Two linked sets of sizes up to b differ in at most d = (1 - t) b / t shingles.  Deal all
  shingles to d + 1 segments by hash: at least one segment of both sets is the same.

Documents that share a segment form a family; pivots and triangle windows then join each family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.tables import (connected_components, fresh_name, likely_among, may_hold, quoted, read_table,
                                repeated_keys, stored)
from martlet.llm.words import SHORT_RUN, SPACES, distinct_by_text, mixed, runs_of_texts, shingles, split_words

CELL_SHINGLES = 1 << 16
CELL_DOCUMENTS = 512
_SEEDS = 4
_LEAF = 256
_OWN_SHARE = 2.5


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower ends of classes of set sizes; linked sets lie in one class or in neighbours."""
    lower = [1]
    while lower[-1] <= largest:
        lower.append(lower[-1] * 100 // percent + 1)
    return np.array(lower)


def segment_keys(values: np.ndarray, edges: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which linked, unequal sets share at least one, and the set of each.

    A set gives a key per segment for its own size class and the next.  An empty segment says
    nothing, so a class has as many spare segments as its sets commonly leave empty: linked sets
    then share a filled one.  Sets with more empty ones are dealt again by other hashes, as are
    partners that only share those; the last deal keeps empty segments.
    """
    size = np.diff(edges)
    classes = size_classes(percent, int(size.max(initial=1)) * 2)
    own_class = np.searchsorted(classes, size, side="right") - 1
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for up in (0, 1):
        group = own_class + up
        differ = (100 - percent) * (classes[np.minimum(group + 1, len(classes) - 1)] - 1) // percent
        expected = (differ + 1) * np.exp(-classes[np.minimum(group, len(classes) - 1)] / (differ + 1))
        spare = np.where(expected < 0.1, 0, np.ceil(expected + 4 * np.sqrt(expected))).astype(np.int64)
        segments = np.where((size > 0) & (differ > 0), differ + 1 + spare, 0)
        active = np.flatnonzero(segments)
        for seed in range(_SEEDS):
            if not len(active):
                break
            count = segments[active]
            base = np.cumsum(count) - count
            place = np.repeat(edges[active] - (np.cumsum(size[active]) - size[active]), size[active]) \
                + np.arange(int(size[active].sum()))
            own = np.repeat(np.arange(len(active)), size[active])
            value = mixed(values[place] ^ np.uint64(seed * 0x51ED27 + 1))
            segment = ((value >> np.uint64(32)) * count[own].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(int(count.sum()), np.uint64)
            np.add.at(total, base[own] + segment, mixed(value))
            used = np.zeros(len(total), bool)
            used[base[own] + segment] = True
            owner = np.repeat(np.arange(len(active)), count)
            number = np.arange(len(total)) - base[owner]
            tag = mixed((group[active][owner] * _SEEDS + seed).astype(np.uint64) * np.uint64(1 << 32)
                        + number.astype(np.uint64))
            keep = used | (seed == _SEEDS - 1)
            keys.append(mixed(total ^ tag)[keep])
            owners.append(active[owner][keep])
            active = active[np.bincount(owner, ~used, minlength=len(active)) > spare[active]]
    return np.concatenate(keys), np.concatenate(owners)


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    value, text = shingles(split_words(texts, SPACES), words)
    return distinct_by_text(value, text, len(texts))


def _set_table(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and two hashes of the whole set."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in runs_of_texts(batch.column(1), SHORT_RUN):
                values, edges = _sets(run, words)
                sums = _set_hashes(values, edges)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(done, len(run)), "n_shingles": np.diff(edges),
                    "hash_a": sums[0], "hash_b": sums[1]})
                done += len(run)

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_shingles long, hash_a long, hash_b long")


def _set_hashes(values: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(values ^ np.uint64(s)))]) for s in (3, 5)]
    return [np.diff(total[edges]).view(np.int64) for total in sums]


def _key_table(docs: DataFrame, words: int, percent: int, repeated=None) -> DataFrame:
    """All segment keys; with a broadcast table of ``repeated`` ones only those, and whose they are."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in runs_of_texts(batch.column(1), SHORT_RUN):
                values, edges = _sets(run, words)
                key, owner = segment_keys(values, edges, percent)
                columns = {}
                if repeated is not None:
                    keep = may_hold(repeated.value, key)
                    key, owner = key[keep], owner[keep]
                    sums = _set_hashes(values, edges)
                    columns = {"doc_id": batch.column(0).slice(done, len(run)).take(pa.array(owner)),
                               "hash_a": sums[0][owner], "hash_b": sums[1][owner]}
                yield pa.RecordBatch.from_pydict(columns | {"key": key.view(np.int64)})
                done += len(run)

    return docs.select("doc_id", "text").mapInArrow(
        scan, "key long" if repeated is None else "doc_id long, hash_a long, hash_b long, key long")


def _checked_shingles(docs: DataFrame, words: int, share: float) -> DataFrame:
    """Each document's shingles whose hash lies in the lowest ``share`` of all hashes."""
    highest = np.uint64(min(int(share * (1 << 64)), (1 << 64) - 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in runs_of_texts(batch.column(1), SHORT_RUN):
                values, edges = _sets(run, words)
                keep = values <= highest
                owner = np.repeat(np.arange(len(run)), np.diff(edges))[keep]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(done, len(run)).take(pa.array(owner)),
                    "shingle": values[keep].view(np.int64)})
                done += len(run)

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, shingle long")


def linkable_documents(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The ids in ``docs`` that may link with a different set; no link is lost.

    A linked set shares ``percent`` % of its shingles at least, so one with more shingles that occur
    nowhere else is out.  Only a part of all hashes is looked at, which is enough for
    texts of which two fifths are their own.  ``sets`` holds all sets of these ids with ``n_shingles``:
    where an id has several, all but the smallest may be wholly its own.
    """
    share = _OWN_SHARE * (1 - percent / 100)
    own = (_checked_shingles(docs, words, share).groupBy("shingle")
           .agg(F.count("*").alias("times"), F.min("doc_id").alias("doc_id")).where("times = 1")
           .groupBy("doc_id").agg(F.count("*").alias("own")))
    size = sets.groupBy("doc_id").agg(F.sum("n_shingles").alias("all"), F.min("n_shingles").alias("least"))
    return (size.join(own, "doc_id", "left")
            .where(100 * F.coalesce("own", F.lit(0)) <= 100 * F.col("all") - percent * F.col("least")).select("doc_id"))


def member_sets(members: DataFrame, words: int) -> DataFrame:
    """The shingle set of each row's ``text``, as 64-bit integers in ascending order.

    Takes ``component``, ``vertex`` and ``text``; gives ``component``, ``doc``, ``size`` and ``shingles``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for run in runs_of_texts(batch.column(2), SHORT_RUN):
                values, edges = _sets(run, words)
                data, cut = values.tobytes(), (edges * 8).tolist()
                yield pa.RecordBatch.from_pydict({
                    "component": batch.column(0).slice(done, len(run)), "doc": batch.column(1).slice(done, len(run)),
                    "size": np.diff(edges), "shingles": [data[a:b] for a, b in zip(cut[:-1], cut[1:])]})
                done += len(run)

    return members.select("component", "vertex", "text").mapInArrow(
        scan, "component long, doc long, size long, shingles binary")


def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard distance of two sets; 0 where there is no second one."""
    out = np.zeros(len(a))
    for i, (x, y) in enumerate(zip(a, b)):
        if y.is_valid:
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out[i] = 1 - both / max(len(x) + len(y) - both, 1)
    return pa.array(out)


class _Family:
    """Sets of one region as a flat array, joined by pivots until few enough are left to compare."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.size = np.array([len(s) for s in sets])
        self.edges = np.concatenate([[0], np.cumsum(self.size)])
        _, self.value = np.unique(np.concatenate(sets), return_inverse=True)
        self.percent = percent
        self.root = np.arange(len(sets))

    def join(self, own: np.ndarray) -> None:
        """Link all documents of ``own`` within reach of each other.

        Each goes to the region of its nearest pivot, and to every region whose pivot is
        at most twice the reach further away: a linked pair then meets in the region of
        either.  Regions are joined in the same way; where pivots don't part them, directly."""
        if len(own) > _LEAF:
            pivots = own[:: max(1, len(own) // 8)][:8]
            distance = np.stack([self._distances(own, p) for p in pivots])
            inside = distance <= distance.min(axis=0) + 2 * (1 - self.percent / 100) + 1e-9
            if inside.sum(axis=1).max() < 0.7 * len(own):
                for region in inside:
                    self.join(own[region])
                return
        self._compare(own)

    def _flat(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = self.size[own]
        doc = np.repeat(np.arange(len(own)), size)
        return doc, self.value[np.repeat(self.edges[own] - (np.cumsum(size) - size), size) + np.arange(size.sum())]

    def _distances(self, own: np.ndarray, pivot: int) -> np.ndarray:
        doc, value = self._flat(own)
        among = np.zeros(self.value.max() + 1, bool)
        among[self.value[self.edges[pivot]: self.edges[pivot + 1]]] = True
        both = np.bincount(doc, among[value], minlength=len(own))
        return 1 - both / (self.size[own] + self.size[pivot] - both)

    def _compare(self, own: np.ndarray) -> None:
        doc, value = self._flat(own)
        _, column, times = np.unique(value, return_inverse=True, return_counts=True)
        shared = times[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        doc, both = doc[shared], np.zeros((len(own), len(own)), np.float32)
        order = np.argsort(column, kind="stable")
        doc, column = doc[order], column[order]
        for first in range(0, int(column.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            has = np.zeros((len(own), 4096), np.float32)
            has[doc[a:b], column[a:b] - first] = 1
            both += has @ has.T
        both = np.rint(both).astype(np.int32)
        either = self.size[own][:, None] + self.size[own] - both
        linked = 100 * both >= self.percent * either
        for i in range(len(own)):
            for root in np.unique(self.root[own[linked[i]]]):
                if root != self.root[own[i]]:
                    low, high = sorted((root, self.root[own[i]]))
                    self.root[self.root == high] = low


def _single_shingles(families: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _LEAF):
                rows = batch.slice(first, _LEAF)
                sets = [np.frombuffer(s.as_buffer(), np.int64) for s in rows.column(3)]
                owner = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
                yield pa.RecordBatch.from_pydict(
                    {name: rows.column(i).take(owner) for i, name in enumerate(("component", "doc", "size"))}
                    | {"shingle": np.concatenate(sets)})

    return families.select("component", "doc", "size", "shingles").mapInArrow(
        scan, "component long, doc long, size long, shingle long")


def families_by_rare_shingles(families: DataFrame, percent: int) -> DataFrame:
    """Cut families into smaller ones without parting linked documents; those that can't link are left out.

    Of a set of n shingles, a linked one lacks ``percent`` % at most.  With all shingles in one order, both
    sets then share one of their first n - ceil(percent n / 100) + 1.  The rarest come first, so a
    passage that many documents quote brings none of them together unless little else is in them.
    """
    single = _single_shingles(families)
    times = single.groupBy("component", "shingle").agg(F.count("*").alias("times"))
    rarest = Window.partitionBy("component", "doc").orderBy("times", "shingle")
    met = (single.join(times, ["component", "shingle"]).withColumn("place", F.row_number().over(rarest))
           .where(f"times > 1 and place <= size - ceil({percent} * size / 100) + 1")
           .withColumn("first", F.min("doc").over(Window.partitionBy("component", "shingle"))))
    parted = stored(connected_components(met.where("doc <> first").select("doc", "first").distinct(), "doc", "first"),
                    "parted-families")
    return families.drop("component").join(parted.withColumnRenamed("vertex", "doc"), "doc")


def _family_weights(families: DataFrame) -> DataFrame:
    return stored(families.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("size") / CELL_SHINGLES), F.ceil(F.count("*") / CELL_DOCUMENTS))
        .cast("int").alias("parts")), "families")


def family_links(families: DataFrame, percent: int) -> DataFrame:
    """Links between members of a family, enough to connect all that its links connect.

    Families too large for one task are first parted by their rare shingles.  One that is still large
    is cut into cells by distance to its pivot, its smallest document,
    in steps of the reach r, and by hash.  Cells whose distances lie more than r apart are never
    compared, and a task gets two cells at most.
    """
    families = families.select("component", "doc", "size", "shingles")
    weights = _family_weights(families)
    large = weights.where("parts > 1").select("component")
    if not large.isEmpty():
        parted = families_by_rare_shingles(families.join(large, "component", "left_semi"), percent)
        families = stored(families.join(large, "component", "left_anti").unionByName(parted), "parted-sets")
        weights = _family_weights(families)
    pivots = stored(families.where("doc = component").dropDuplicates(["component"])
                    .join(weights.where("parts > 1"), "component")
                    .select("component", F.col("shingles").alias("pivot")), "pivots")
    distance = F.arrow_udf(_distance, "double")
    placed = (families.join(weights, "component").join(pivots, "component", "left")
              .withColumn("ring", F.floor(distance("shingles", "pivot") / (1 - percent / 100) + 1e-9).cast("int"))
              .withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")))
    here = F.struct("ring", "part")
    partners = F.expr("""flatten(transform(if(parts = 1, array(ring), array(ring - 1, ring, ring + 1)),
                         r -> transform(sequence(0, parts - 1), p -> struct(r as ring, p as part))))""")
    meetings = (placed.withColumn("here", here).withColumn("other", F.explode(partners))
                .select("component", "doc", "shingles", F.least("here", "other").alias("first"),
                        F.greatest("here", "other").alias("second")))

    def join(rows: pa.Table) -> pa.Table:
        doc = rows["doc"].to_numpy()
        order = np.argsort(doc, kind="stable")
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
        if len(sets) == 2:  # most families are pairs
            both = len(np.intersect1d(*sets, assume_unique=True))
            linked = 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both)
            a, b = doc[order[1:]][:linked], doc[order[:1]][:linked]
        elif len(sets) > 2:
            family = _Family([sets[i] for i in order], percent)
            family.join(np.arange(len(sets)))
            moved = family.root != np.arange(len(sets))
            a, b = doc[order][moved], doc[order][family.root[moved]]
        else:
            a = b = doc[:0]
        return pa.table({"a": a, "b": b})

    return (meetings.select("component", "first", "second", "doc", "shingles").groupBy("component", "first", "second")
            .applyInArrow(join, "a long, b long"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document the size of its shingle set and the group that similar documents form.

    ``docs`` needs ``doc_id`` and ``text``.  A set holds the distinct runs of ``words`` words, A-Z
    in lower case, words parted by white space; a shorter text is one run.  Two documents link when
    their sets' intersection has at least ``percent`` % of the union's shingles; ``component_id`` is the
    smallest doc_id reachable by links.  Documents without words link with nothing.  Rows with
    the same doc_id are one document for links.  Equal sets are joined by a hash of 128 bits.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(_set_table(docs, words), "sets")
    whole = sets.where("n_shingles > 0 and doc_id is not null")
    equal = stored(whole.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    ids = equal.select("doc_id").distinct()
    linkable = stored(linkable_documents(likely_among(docs, "doc_id", ids), whole.join(ids, "doc_id", "left_semi"),
                                         words, percent), "linkable")
    # Most keys occur once and link nothing: only repeated ones are kept with their documents.
    firsts = likely_among(docs, "doc_id", linkable)
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_keys(_key_table(firsts, words, percent)))
    keys = (_key_table(firsts, words, percent, repeated).join(equal, ["doc_id", "hash_a", "hash_b"], "left_semi")
            .select("doc_id", "key"))
    met = keys.withColumn("first", F.min("doc_id").over(Window.partitionBy("key")))
    members = stored(connected_components(met.where("doc_id <> first").select("doc_id", "first").distinct(),
                                          "doc_id", "first"), "members")
    families = stored(member_sets(
        members.join(likely_among(docs, "doc_id", members).withColumnRenamed("doc_id", "vertex"), "vertex"), words), "member-sets")
    groups = connected_components(family_links(families, percent))
    named = stored(equal.join(groups.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "hash_a", "hash_b", F.coalesce("component", "doc_id").alias("component_id")), "groups")
    empty = F.col("n_shingles") == 0
    return (sets.select("doc_id", "n_shingles", "hash_a", "hash_b").join(named, ["hash_a", "hash_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones, columns unchanged.

    Rows that repeat a doc_id stay or go together, so repeats of a kept row are kept; rows without
    an id stay."""
    groups = similar_groups(docs, words, percent)
    name = fresh_name(docs, "copy")
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct(), "copies")
    return docs.join(copies, quoted("doc_id") == F.col(name), "left_anti")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents in ``documents`` that share 90 % of their three-word shingles."""
    return similar_groups(read_table(spark, root, "documents"), words=3, percent=90)
