"""Rank all documents for many queries in one go.

Queries share terms, and often whole sets of them.  Such sets are mined first and become
the inner nodes of a graph that leads from terms to queries; a document's score for a set
is added up once and then used by every query above it.  Documents are scored in blocks,
so no term is ever a shuffle key, however common it is, and only the best few documents
of each task and query leave their task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.storage import stage

BLOCK_ITEMS = 1000    # queries that are answered in one pass over the documents
BLOCK_SCORES = 1 << 22   # partial scores held at once by a task
LENGTH_SHARE = 75     # per cent of a document's length that counts against it
#: What terms consist of, as bytes: letters in lower case, digits and everything beyond ASCII; the rest separates them.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of an array of texts, repeats included, and the place of the text that each stands in."""
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    split = pc.ascii_split_whitespace(pc.fill_null(pa.Array.from_buffers(
        texts.type, len(texts), [texts.buffers()[0], offsets, plain], offset=texts.offset), ""))
    terms, place = split.flatten(), pc.list_parent_indices(split)
    there = pc.greater(pc.binary_length(terms), 0)
    return terms.filter(there), place.filter(there).to_numpy()


class SharingPlan:
    """How the scores of many queries follow from shared partial sums.

    ``queries`` holds the number of occurrences of each term, by its code.  Repeats count by
    powers of two, so that a part is a term and a power.  Parts that stand in the same
    queries are summed into one node; then the two nodes that most queries have in common
    are joined to a new one, until no two nodes meet in more than one query.
    """

    def __init__(self, queries: list[Counter], n_terms: int):
        users = defaultdict(list)
        for q, counts in enumerate(queries):
            for code, n in counts.items():
                for power in range(n.bit_length()):
                    if n >> power & 1:
                        users[code, power].append(q)
        nodes = {}
        #: node of each term, by power of two; -1 where no query has the part
        self.node_of = np.full((1 + max((power for _, power in users), default=0), n_terms), -1)
        for (code, power), having in users.items():
            self.node_of[power, code] = nodes.setdefault(tuple(having), len(nodes))
        self.n_leaves = len(nodes)
        self.members: list[set[int]] = [set() for _ in queries]
        for having, node in nodes.items():
            for q in having:
                self.members[q].add(node)
        self.joined = self._join(list(map(set, nodes)))
        self.n_nodes = self.n_leaves + len(self.joined)

    def _join(self, users: list[set[int]]) -> list[tuple[int, int]]:
        """Pairs of nodes that are added up, in order; ``users`` has the queries of each node."""
        shared = Counter(pair for nodes in self.members for pair in combinations(sorted(nodes), 2))
        queue, joined = [(-n, pair) for pair, n in shared.items() if n > 1], []
        heapq.heapify(queue)
        while queue:
            n, (a, b) = heapq.heappop(queue)
            having = users[a] & users[b]
            if len(having) < -n:        # other pairs took some of its queries
                if len(having) > 1:
                    heapq.heappush(queue, (-len(having), (a, b)))
                continue
            new = self.n_leaves + len(joined)
            joined.append((a, b))
            users.append(having)
            users[a], users[b] = users[a] - having, users[b] - having
            for q in having:
                self.members[q] = self.members[q] - {a, b} | {new}
            met = Counter(node for q in having for node in self.members[q] if node != new)
            for node, n in met.items():
                if n > 1:
                    heapq.heappush(queue, (-n, (node, new)))
        return joined

    def scores(self, n_docs: int, doc: np.ndarray, code: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Score per query and document from the values of the terms that the documents hold."""
        sums = np.zeros((self.n_nodes, n_docs), np.int64)
        for power, node_of in enumerate(self.node_of):
            node = node_of[code]
            used = node >= 0
            np.add.at(sums, (node[used], doc[used]), value[used] << power)
        for at, (a, b) in enumerate(self.joined, self.n_leaves):
            np.add(sums[a], sums[b], out=sums[at])
        return np.stack([sums[sorted(nodes)].sum(axis=0) for nodes in self.members])


def best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each item, equal scores by document."""
    order = np.lexsort((doc, -score, item))
    starts = np.flatnonzero(np.diff(item[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def found_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, n_terms, codes array<int>, counts array<int>``: a text's length in terms and those in ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary, pa.string())
        for batch in batches:
            terms, place = terms_of(batch.column(1))
            code = pc.index_in(terms, value_set=wanted)
            known = code.is_valid().to_numpy(zero_copy_only=False)
            keys, counts = np.unique(place[known] * np.int64(len(vocabulary)) + code.drop_null().to_numpy(), return_counts=True)
            offsets = np.searchsorted(keys, np.arange(batch.num_rows + 1) * np.int64(len(vocabulary))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.bincount(place, minlength=batch.num_rows)),
                 *[pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (keys % max(len(vocabulary), 1), counts)]],
                ["doc_id", "n_terms", "codes", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
            .mapInArrow(run, "doc_id long, n_terms long, codes array<int>, counts array<int>"))


def search_block(docs: DataFrame, items: dict, k: int) -> DataFrame:
    """The best documents of each task for ``items``, a text's terms by item_id."""
    vocabulary = sorted(set().union(*items.values()))
    code_of = {term: code for code, term in enumerate(vocabulary)}
    plan = SharingPlan([Counter({code_of[t]: n for t, n in counts.items()}) for counts in items.values()], len(vocabulary))
    item_ids = np.array(list(items), np.int64)
    found = stage(found_terms(docs, vocabulary), "found-terms")
    n_docs, length = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for code, n in found.select(F.explode("codes").alias("code")).groupBy("code").count().collect():  # one row per term of the queries
        holding[code] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    step = max(1, BLOCK_SCORES // max(1, plan.n_nodes + len(items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, doc = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(item_ids), np.int64)  # what a document must reach to matter to an item
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch[at:at + step]
                place = pc.list_parent_indices(part.column(2)).to_numpy()
                codes, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                norm = 100 - LENGTH_SHARE + LENGTH_SHARE * part.column(1).to_numpy() * n_docs // length
                value = weight[codes] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[place]))
                scores = plan.scores(part.num_rows, place, codes, value)
                row, column = np.nonzero(scores >= least[:, None])
                item, score = np.append(item, row), np.append(score, scores[row, column])
                doc = np.append(doc, part.column(0).to_numpy()[column])
                top = best(item, score, doc, k)
                item, score, doc = item[top], score[top], doc[top]
                full = np.flatnonzero(np.bincount(item, minlength=len(least)) == k)
                last = np.searchsorted(item, full, side="right") - 1
                least[full] = score[last]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item_ids[item], doc, score)], ["item_id", "doc_id", "score"])

    return found.filter("size(codes) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank int, doc_id, score long``: the ``k`` best documents for each of ``items(item_id long, text)``.

    A document scores higher for rare terms, for terms it repeats, and if it is short; the
    weights are those of BM25 in whole numbers, so results don't depend on the order of
    additions.  Equal scores rank by doc_id, and documents that share no term with an item
    are left out.  Null and empty texts hold no terms.  Rows without an id are left out;
    rows with the same id are one item, or so many documents.

    Items are read in blocks, each of which takes one pass over the documents; what the
    driver and the tasks hold of them is bounded by the block.
    """
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("item_id is not null").distinct()
    texts = rows.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_list("text"))).alias("text")).orderBy("item_id")
    source, results = texts.toLocalIterator(), []
    while block := list(islice(source, BLOCK_ITEMS)):
        terms, place = terms_of(pa.array([r.text for r in block], pa.string()))
        counts = {r.item_id: Counter() for r in block}
        for at, term in zip(place.tolist(), terms.to_pylist()):
            counts[block[at].item_id][term] += 1
        counts = {item: terms for item, terms in counts.items() if terms}
        if counts:
            results.append(search_block(docs, counts, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best_of_all = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for result in results:
        best_of_all = best_of_all.unionByName(result)
    return (best_of_all.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
