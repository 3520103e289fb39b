"""Repetition within a text, read off a suffix array of its words.

Equal passages begin suffixes that are neighbours in sorted order.  The common prefix of two neighbours
is an interval of the suffix array; the deepest interval around a suffix gives the longest passage
from there on that the text holds elsewhere too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import fresh_name, quoted, read_table
from martlet.llm.words import SHORT_RUN, SPACES, runs_of_texts, split_words

SYMBOLS = "#*$%&|<>"
_WORD = r"[^\x20\x09-\x0D]"


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until no two are equal.

    A rank is the number of smaller suffixes, so equal ones share it.  Only suffixes that
    are still equal to another one are sorted further."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=-1) != 0)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, np.diff(first, append=n))
    ranks, reach = [rank], 1
    while True:
        open_ = np.bincount(rank, minlength=n)[rank] > 1
        if not open_.any():
            return ranks
        suffix = np.flatnonzero(open_)
        behind = suffix + reach
        after = np.where(behind < n, rank[np.minimum(behind, n - 1)], -1)
        order = np.lexsort((after, rank[suffix]))
        suffix, after, old = suffix[order], after[order], rank[suffix[order]]
        group = np.diff(old, prepend=-1) != 0
        new = group | (np.diff(after, prepend=-2) != 0)
        place = np.arange(len(suffix))
        # Within a group of equal suffixes, a new rank is the old one plus those sorted before.
        rank = rank.copy()
        rank[suffix] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(
            np.where(group, place, 0))
        ranks.append(rank)
        reach *= 2


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For every place, the length of the longest passage from there that also begins elsewhere."""
    n = len(symbols)
    if not n:
        return np.empty(0, np.int64)
    ranks = suffix_ranks(symbols)
    suffixes = np.argsort(ranks[-1])
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        same = (a < n) & (b < n)
        same[same] = ranks[level][a[same]] == ranks[level][b[same]]
        common += same << level
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(np.append(common, 0), np.insert(common, 0, 0))
    return longest


def _repetition(texts: pa.Array, least: int) -> pa.Array:
    words = split_words(texts, SPACES, lower=False)
    n = np.diff(words.edges)
    text = np.repeat(np.arange(len(n)), n)
    # One alphabet per text, so that passages of different texts never match.
    order = np.lexsort((words.hashes, text))
    new = np.diff(text[order], prepend=-1) != 0
    new[1:] |= np.diff(words.hashes[order]) != 0
    symbols = np.empty(len(text), np.int64)
    symbols[order] = np.cumsum(new)
    longest = longest_repeats(symbols)

    # Unite the passages: a word is covered if one that begins at or before it reaches beyond it.
    place = np.arange(len(text))
    reach = np.maximum.accumulate(np.where(longest >= least, place + longest, 0)) if len(place) else place
    covered = reach > place
    begins = np.flatnonzero(covered & ~np.insert(covered[:-1] & (text[1:] == text[:-1]), 0, False)) if len(place) else place
    ends = np.flatnonzero(covered & ~np.append(covered[1:] & (text[1:] == text[:-1]), False)) if len(place) else place
    characters = np.cumsum(np.append(0, (words.data & 0xC0) != 0x80))
    base = characters[words.text_edges[:-1]][text[begins]]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(text[begins], np.arange(len(n) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(characters[words.starts[begins]] - base),
                                    pa.array(characters[words.ends[ends]] - base)], ["start", "end"]))
    most = np.zeros(len(n), np.int64)
    np.maximum.at(most, text, longest)
    return pa.StructArray.from_arrays(
        [pa.array(n.astype(np.int64)), pa.array(np.bincount(text[covered], minlength=len(n)).astype(np.int64)),
         pa.array(most), spans], ["n_words", "n_repeat_words", "longest_repeat", "spans"])


def repetition(text: Column, least: int = 5) -> Column:
    """What a text repeats of itself, as a struct.

    ``n_words`` words; ``n_repeat_words`` of them in passages of ``least`` words or more that occur twice or more,
    the first time included; ``longest_repeat``, the words of the longest passage that occurs twice (also when shorter than
    ``least``; occurrences may overlap); ``spans`` of the united passages, by characters from 0, ``end`` exclusive.
    Words are parted by white space and compared as written.  NULL and empty texts have none.
    """
    @F.arrow_udf("n_words long, n_repeat_words long, longest_repeat long, spans array<struct<start: long, end: long>>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [_repetition(part, least) for part in runs_of_texts(texts, SHORT_RUN)]
        return pa.concat_arrays(parts) if parts else _repetition(texts, least)

    return found(text)


def quality_rules(docs: DataFrame, text_col: str = "text", min_words: int = 10, most_repeated: int = 20,
                  longest: int = 50) -> DataFrame:
    """``docs`` with a struct ``rules``: counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``most_repeated`` per cent of them in repeated passages of
    five words or more.  Other texts are kept unless one passage of more than ``longest`` words occurs twice.
    A column called ``rules`` is replaced."""
    text = F.coalesce(quoted(text_col), F.lit(""))
    found = fresh_name(docs, "found")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD))
    spaces = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    r = F.col(found)
    failed = (r.n_words < min_words) | (100 * r.n_repeat_words > most_repeated * r.n_words)
    return docs.withColumn(found, repetition(quoted(text_col))).withColumn("rules", F.struct(
        r.n_words.alias("n_words"), F.length(spaces).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        r.n_repeat_words.alias("n_repeat_words"), r.longest_repeat.alias("longest_repeat"), r.spans.alias("repeats"),
        failed.alias("base_failed"), (~failed & (r.longest_repeat <= longest)).alias("kept"))).drop(found)


def judged_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every text of ``documents``."""
    return quality_rules(read_table(spark, root, "documents")).select("doc_id", "rules.*").drop("repeats")
