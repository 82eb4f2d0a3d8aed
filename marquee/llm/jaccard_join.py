"""Documents with similar sets of word n-grams, by T-occurrence search.

Two sets whose Jaccard similarity reaches a threshold t share at least t times as many
elements as the larger one has. With a list of documents for each n-gram, a document's
partners are therefore those that occur in at least T of its n-grams' lists. The search
counts occurrences over the short lists only and looks candidates up in the few long ones,
so a passage that many documents share costs a look-up, not a pass over all of them.

The lists of a whole corpus don't fit one task. Documents first meet by min-hash keys, which
place all documents that could be linked in one cluster; a linked pair is missed with a
probability below one in a billion. Each cluster is then searched exactly, large ones in
pairs of blocks. Equal sets count as one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import BASE, mixed, run_hashes, word_hashes
from marquee.operators.graph import component_labels
from marquee.scratch import Scratch

GRAM_WORDS = 4
THRESHOLD_PERCENT = 85
BAND_ROWS = 4
#: Probability with which a pair at the threshold may share no min-hash key.
MISSED = 1e-10
BLOCK_GRAMS = 1_500_000


@cache
def _factors(bands: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2 ** 63, size=bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_count(percent: int) -> int:
    """Min-hash keys that a document needs to meet all that are similar by ``percent``."""
    return ceil(log(MISSED) / log(1 - (percent / 100) ** BAND_ROWS)) if percent < 100 else 1


def gram_set(text: bytes, words: int = GRAM_WORDS) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text.lower())
    width = min(words, len(hashes))
    if not width:
        return hashes
    return np.unique(run_hashes(hashes, width))


def set_key(grams: np.ndarray) -> bytes:
    return blake2b(grams.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pa.RecordBatch], words: int, count: int) -> Iterator[pa.RecordBatch]:
    factors = _factors(count)
    for batch in batches:
        sizes, keys, bands = [], [], []
        for text in batch.column(1):
            grams = gram_set(text.as_py(), words)
            sizes.append(len(grams))
            keys.append(set_key(grams) if len(grams) else None)
            least = np.full(len(factors), 2 ** 64 - 1, dtype=np.uint64)
            for at in range(0, len(grams), 4096):
                least = np.minimum(least, mixed(factors[:, None] * grams[None, at:at + 4096]).min(axis=1))
            key = np.arange(count, dtype=np.uint64)
            for part in least.reshape(BAND_ROWS, count):
                key = mixed(key * BASE + part)
            bands.append(key.view(np.int64) if len(grams) else [])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                          pa.array(bands, pa.list_(pa.int64()))], names=["id", "n", "key", "bands"])


class _Groups:
    """Disjoint groups of documents that grow as links are found."""

    def __init__(self, count: int):
        self.parent = np.arange(count)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def roots(self, members: np.ndarray) -> np.ndarray:
        found = self.parent[members]
        while (self.parent[found] != found).any():
            found = self.parent[found]
        return found

    def link(self, i: int, j: int) -> None:
        self.parent[self.root(i)] = self.root(j)


def _lists_of(tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, members: np.ndarray) -> np.ndarray:
    """The members of the given tokens' lists, one after the other."""
    own = lengths[tokens]
    ends = np.cumsum(own)
    return members[np.arange(ends[-1]) - np.repeat(ends - own - starts[tokens], own)] if len(own) else members[:0]


def linked_groups(sets: list[np.ndarray], percent: int = THRESHOLD_PERCENT) -> np.ndarray:
    """For each set, a member of its group; sets are linked when their similarity reaches ``percent``.

    Documents are searched from small to large, each among the smaller ones before it.
    Partners that are already in a document's group need no look-up.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    grams, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owners = np.repeat(np.arange(len(order)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    members, lengths = owners[by_token], np.bincount(tokens, minlength=len(grams))
    starts, bounds = np.cumsum(lengths) - lengths, np.concatenate([[0], np.cumsum(sizes)])
    groups = _Groups(len(order))
    for q in range(1, len(order)):
        own = tokens[bounds[q]:bounds[q + 1]]
        n = len(own)
        needed = -(-percent * n // 100)
        shared = own[lengths[own] > 1]
        if len(shared) < needed:
            continue
        shared = shared[np.argsort(lengths[shared], kind="stable")]
        longest = int(lengths[shared[-1]])
        aside = min(needed - 1, int(needed / (0.01 * np.log2(longest + 1) + 1)))
        short, long = shared[:len(shared) - aside], np.sort(shared[len(shared) - aside:])
        found = _lists_of(short, starts, lengths, members)
        candidates, counts = np.unique(found[found < q], return_counts=True)
        fits = (counts >= needed - aside) & (100 * sizes[candidates] >= percent * n)
        candidates, counts = candidates[fits], counts[fits]
        if len(candidates) > 64:  # cheaper to count the long lists as well
            rest = _lists_of(long, starts, lengths, members)
            counts = counts + np.bincount(rest, minlength=len(order))[candidates]
            links = 100 * counts >= percent * (n + sizes[candidates] - counts)
            if links.any():
                roots, at = np.unique(groups.roots(candidates[links]), return_index=True)
                for c in candidates[links][at]:
                    groups.link(q, int(c))
            continue
        for c, count in zip(candidates.tolist(), counts.tolist()):
            if groups.root(c) == groups.root(q):
                continue
            other = tokens[bounds[c]:bounds[c + 1]]
            at = np.searchsorted(other, long)
            count += int((other[np.minimum(at, len(other) - 1)] == long).sum())
            if 100 * count >= percent * (n + len(other) - count):
                groups.link(q, c)
    result = np.empty(len(order), dtype=np.int64)
    result[order] = order[groups.roots(np.arange(len(order)))]
    return result


def _search(table: pa.Table, words: int, percent: int) -> pa.Table:
    ids, keys = table.column("id"), table.column("key").to_pylist()
    sets = [gram_set(t.as_py(), words) for t in table.column("text")]
    # An id may belong to several texts; only the one that was chosen has the key.
    chosen = [i for i, s in enumerate(sets) if set_key(s) == keys[i]]
    groups = linked_groups([sets[i] for i in chosen], percent) if len(chosen) > 1 else np.zeros(len(chosen), dtype=np.int64)
    where = np.array(chosen, dtype=np.int64)
    return pa.table({"a": ids.take(pa.array(where)), "b": ids.take(pa.array(where[groups]))})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = GRAM_WORDS,
                      percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The component of linked documents that each row belongs to.

    Documents are linked when the Jaccard similarity of their sets of runs of ``words`` words
    reaches ``percent``. Returns ``id_col, n_shingles, component_id``, one row per input row:
    the number of distinct runs, and the smallest id that links reach. A text with fewer
    words is one run; null texts and those without a word have none and are linked with
    nothing. Ids are integers. Rows that repeat an id stay rows of their own. A row with a
    null id only takes part through its equals; without any that has an id, its component
    is null.
    """
    scratch = Scratch(docs.sparkSession, "similar")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    bands = band_count(percent)
    rows = scratch.write(texts.mapInArrow(lambda batches: _signatures(batches, words, bands), "id long, n long, key binary, bands array<long>"))
    classes = scratch.write(rows.where("n > 0").groupBy("key")
                            .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
                            .where("id is not null"))
    meetings = classes.select("id", F.explode("bands").alias("band"))
    first = meetings.groupBy("band").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("met")).where("met > 1")
    clusters = component_labels(meetings.join(first, "band").select("a", F.col("id").alias("b")))

    members = clusters.withColumnRenamed("node", "id").join(classes.select("id", "key", "n"), "id")
    sizes = members.groupBy("component").agg(F.sum("n").alias("grams"))
    packs = max(1, int((sizes.agg(F.sum("grams")).first()[0] or 0) // BLOCK_GRAMS))
    blocks = F.ceil(F.col("grams") * 2 / BLOCK_GRAMS).cast("int")
    dealt = (members.join(sizes, "component").withColumn("blocks", F.when(F.col("grams") > BLOCK_GRAMS, blocks).otherwise(1))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("pack", F.when(F.col("blocks") > 1, F.col("component"))
                         .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(packs)))))
    # A document of a large cluster goes to the pairs of its block with every other block.
    partner = F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x <> block))")).alias("other")
    tasks = (texts.join(dealt.select("id", "key", "pack", "block", "blocks"), "id")
             .select("id", "key", "text", "pack", "block", partner)
             .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    links = (tasks.select("id", "key", "text", "pack", "i", "j").groupBy("pack", "i", "j")
             .applyInArrow(lambda table: _search(table, words, percent), "a long, b long"))
    linked = component_labels(links)

    named = scratch.write(classes.select("key", "id").join(linked.withColumnRenamed("node", "id"), "id", "left")
                          .select("key", F.coalesce("component", "id").alias("component_id")))
    return (rows.select("id", "n", "key").join(named, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id")))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = GRAM_WORDS,
                 percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One document of each component of linked ones, the one with the smallest id.

    Rows that share an id stay or go together; rows with a null id go when an equal has one.
    """
    found = similar_documents(docs, id_col, text_col, words, percent)
    first = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("first")).distinct()
    own = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return own.join(first, F.col("id").eqNullSafe(F.col("first")), "left_semi").select("row.*")
