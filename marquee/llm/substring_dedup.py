"""Removal of passages that an earlier document already has, by suffix automata.

A passage is a run of at least ``length`` words. Reference texts go into suffix automata, one
per shard; streaming a text through an automaton gives, at every word, the longest match that
ends there, and the automaton's state tells the first document that has it.

The references are the corpus itself, so they can't be sent to every task. Instead, text and
references meet: every window of ``length`` words is represented by the least hash among its
runs of four words, its anchor, and equal windows have equal anchors. Only stretches of text
whose anchor occurs in two documents are kept, equal stretches are reduced to one, and each
anchor belongs to one shard. Stretches at the edge of a common line hold words of their own
around it, so an anchor in very many places could gather them all; its stretches are cut into
single windows, which go to shards by their words. No automaton holds more than twice
``SHARD_STRETCHES`` stretches, whatever the corpus repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import run_hashes, word_hashes
from marquee.scratch import Scratch

LENGTH = 13
ANCHOR_WORDS = 4
#: Bits of the filter that spares most unrepeated text the shuffle; it never grows, and a full one only spares less.
FILTER_BITS = 27
SHARD_STRETCHES = 4_000
LAST = 2 ** 63 - 1


class SuffixAutomaton:
    """All runs of words of some texts, each with the least id of a text that has it."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.least = [-1], [0], [LAST]

    def _state(self, length: int, least: int) -> int:
        self.next.append({})
        self.link.append(0)
        self.length.append(length)
        self.least.append(least)
        return len(self.link) - 1

    def add(self, words: list, owner: int) -> None:
        after, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            known = after[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                self.least[last] = min(self.least[last], owner)
                continue
            new = self._copy(last, word, known) if known is not None else self._state(length[last] + 1, owner)
            if known is None:
                at = last
                while at >= 0 and word not in after[at]:
                    after[at][word] = new
                    at = link[at]
                if at >= 0:
                    known = after[at][word]
                    link[new] = known if length[known] == length[at] + 1 else self._copy(at, word, known)
            self.least[new] = min(self.least[new], owner)
            last = new

    def _copy(self, at: int, word: object, known: int) -> int:
        """Split the shorter runs off a state that the longer ones no longer share."""
        copy = self._state(self.length[at] + 1, LAST)
        self.next[copy] = dict(self.next[known])
        self.link[copy], self.link[known] = self.link[known], copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def finish(self) -> None:
        """Give every state the least id of all states that end with its runs."""
        for state in np.argsort(-np.array(self.length), kind="stable").tolist():
            if state and self.least[state] < self.least[self.link[state]]:
                self.least[self.link[state]] = self.least[state]

    def first_owners(self, words: list, length: int) -> list[int]:
        """For each run of ``length`` words, the least id of a text that has it, or ``LAST``."""
        state, matched, found = 0, 0, []
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.link[state] >= 0 and self.length[self.link[state]] >= length:
                state = self.link[state]
                matched = self.length[state]
            if at >= length - 1:
                found.append(self.least[state] if matched >= length else LAST)
        return found


def _stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and end of each run of successive windows with one anchor."""
    runs = run_hashes(word_hashes(text), ANCHOR_WORDS)
    if len(runs) < length - ANCHOR_WORDS + 1:
        return runs[:0].view(np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    anchors = sliding_window_view(runs, length - ANCHOR_WORDS + 1).min(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return anchors[starts].view(np.int64), starts, np.append(starts[1:], len(anchors))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Every text without the words of passages that a document with a smaller id has too.

    Returns ``id_col, n_words, n_removed, kept``, one row per input row. Words are separated
    by ASCII white space; a word goes when any run of ``length`` words around it also occurs
    in a document with a smaller id, wherever that may be and whatever was removed there.
    ``kept`` joins the others by one space. Null texts count as empty. Rows with one id don't
    take words from each other; null ids come after all others. Ids are integers.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "substrings")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("print"),
                       text.cast("binary").alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_stretches(t.as_py(), length)[0], return_counts=True) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f) for f, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f for f, _ in found])), pa.array(ids),
                                              pa.array(np.concatenate([n for _, n in found]))], names=["anchor", "id", "n"])

    repeated = (rows.select("id", "text").mapInArrow(anchors, "anchor long, id long, n long").groupBy("anchor")
                .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.sum("n").alias("n")).where("first < last"))
    place = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(anchor & 63 as int))")
    slots = (repeated.groupBy(F.shiftright(place, 6).cast("int").alias("slot"))
             .agg(F.bit_or(bit).alias("bits"), F.bit_or(F.when(F.col("n") > SHARD_STRETCHES, bit).otherwise(F.lit(0))).alias("common"))
             .toArrow())
    bits = np.zeros((2, 1 << (FILTER_BITS - 6)), dtype=np.int64)
    for row, name in zip(bits, ("bits", "common")):
        row[slots.column("slot").to_numpy()] = slots.column(name).to_numpy()
    shared = spark.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, anchor, first, words, apart = [], [], [], [], []
            for row, value in enumerate(batch.column(2)):
                data = value.as_py()
                own, starts, ends = _stretches(data, length)
                spot = own & ((1 << FILTER_BITS) - 1)
                repeats, common = (shared.value[:, spot >> 6] >> (spot & 63)) & 1
                maybe = np.flatnonzero(repeats)
                if len(maybe):
                    own, starts, ends, common = own[maybe], starts[maybe], ends[maybe], common[maybe]
                    if common.any():  # one row for each window of a common anchor
                        pieces = np.where(common, ends - starts, 1)
                        own, common, last = np.repeat(own, pieces), np.repeat(common, pieces), np.repeat(ends, pieces)
                        starts = np.repeat(starts, pieces) + np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                        ends = np.where(common, starts + 1, last)
                    split = data.split()
                    at += [row] * len(own)
                    anchor += own.tolist()
                    first += starts.tolist()
                    words += [b" ".join(split[s:e + length - 1]) for s, e in zip(starts, ends)]
                    apart += common.astype(bool).tolist()
            origin = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(origin), batch.column(1).take(origin), pa.array(anchor, pa.int64()),
                 pa.array(first, pa.int32()), pa.array(words, pa.binary()), pa.array(apart, pa.bool_())],
                names=["id", "print", "anchor", "at", "words", "apart"])

    found = scratch.write(rows.mapInArrow(cut, "id long, print long, anchor long, at int, words binary, apart boolean")
                          .withColumn("stretch", F.xxhash64("words")))
    distinct = (found.groupBy("anchor", "stretch", "words", "apart").agg(F.min("id").alias("owner"))
                .withColumn("meet", F.xxhash64("anchor", F.when(F.col("apart"), F.col("stretch")))).drop("apart"))
    shards = max(1, found.count() // SHARD_STRETCHES)

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by("meet")
        meet, owners = table.column("meet").to_numpy(), []
        # Rows that must meet stay together; none are more than SHARD_STRETCHES.
        parts = np.searchsorted(meet, meet) // SHARD_STRETCHES
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1)).tolist()
        for start, end in zip(edges, edges[1:]):
            automaton, part = SuffixAutomaton(), table.slice(start, end - start)
            texts = [w.split() for w in part.column("words").to_pylist()]
            for words, owner in zip(texts, part.column("owner").to_pylist()):
                automaton.add(words, owner)
            automaton.finish()
            owners += [automaton.first_owners(words, length) for words in texts]
        return pa.table({"anchor": table.column("anchor"), "stretch": table.column("stretch"),
                         "owners": pa.array(owners, pa.list_(pa.int64()))})

    owned = scratch.write(distinct.withColumn("shard", F.pmod("meet", F.lit(shards))).groupBy("shard")
                          .applyInArrow(match, "anchor long, stretch long, owners array<long>"))
    late = F.expr("filter(transform(owners, (o, i) -> if(o < id, at + i, -1)), x -> x >= 0)")
    windows = scratch.write(found.select("id", "print", "anchor", "stretch", "at").join(owned, ["anchor", "stretch"])
               .select("id", "print", late.alias("late")).where("size(late) > 0")
               .groupBy("id", "print").agg(F.flatten(F.collect_set("late")).alias("late")))
    scratch.drop(found)
    scratch.drop(owned)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, late in zip(batch.column(1), batch.column(2)):
                words = value.as_py().split()
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if late.is_valid:
                    starts = np.unique(late.values.to_numpy())
                    gone[starts] += 1
                    np.subtract.at(gone, starts + length, 1)
                    gone = np.cumsum(gone)
                    words, total = [w for w, g in zip(words, gone.tolist()) if not g], len(words)
                else:
                    total = len(words)
                counts.append(total)
                removed.append(total - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    return (rows.join(windows, ["id", "print"], "left").select("id", "text", "late")
            .mapInArrow(keep, "id long, n_words long, n_removed long, kept string")
            .select(F.expr(f"nullif(id, {LAST}L)").alias(id_col), "n_words", "n_removed", "kept"))
