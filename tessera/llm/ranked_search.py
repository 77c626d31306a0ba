"""Ranked lexical search: the best documents for each query text, by exact scores.

Documents are indexed for the words of the queries: for each word, a list of documents by falling
impact, their share of the score. Every group of documents is searched on its own by the Best Position
Algorithm, and Spark merges the groups' results.

The algorithm reads all lists of a query from the top. Each document it meets is scored at once by
direct access to the other lists, which marks its place in them too. The best position of a list is the
last one before its first unseen document. No unseen document can score more than the impacts at the
best positions add up to, so the search stops when that sum is strictly below the k-th score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import Scratch, written
from tessera.llm.similar_texts import letter_codes, word_codes
from tessera.sources.tables import table_path

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_LETTERS = letter_codes(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Queries that are searched for in one pass over the documents.
BLOCK = 5000
#: Documents that are searched together, at most, and cells of their table of direct accesses.
GROUP = 8192
CELLS = 1 << 23
#: List positions read before the stopping rule is tested again.
STEP = 64


def term_codes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, ASCII letters in lower case."""
    return word_codes((text or "").encode("utf-8", "replace"), _LETTERS)


def word_weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all ``documents`` have, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(tf: np.ndarray, n: np.ndarray, documents: int, words: int) -> np.ndarray:
    """Part of the score, before the word's weight, of ``tf`` occurrences in a document of ``n`` words.

    It grows with ``tf`` ever more slowly, and more slowly in documents that are longer than the average.
    """
    length = 75 + (25 * n * documents) // max(words, 1)
    return (1_000_000_000 * tf) // (1000 * tf + 12 * length)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents, as places in ``ids``, and their scores; equal scores by rising id.

    ``lists`` holds, for each word, places of documents and their impacts by falling impact.
    """
    direct = np.zeros((len(lists), len(ids)), np.int64)
    for row, (docs, impact) in zip(direct, lists):
        row[docs] = impact
    seen = np.zeros(len(ids), bool)
    best = np.zeros(len(lists), np.int64)  # documents before these positions have all been seen
    found, scores, depth = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    while depth < max((len(docs) for docs, _ in lists), default=0):
        new = np.unique(np.concatenate([docs[depth:depth + STEP] for docs, _ in lists]))
        new = new[~seen[new]]
        seen[new] = True
        found, scores = np.append(found, new), np.append(scores, direct[:, new].sum(axis=0))
        order = np.lexsort((ids[found], -scores))[:k]
        found, scores = found[order], scores[order]
        depth += STEP
        bound = 0
        for i, (docs, impact) in enumerate(lists):
            while best[i] < len(docs):
                ahead = ~seen[docs[best[i]:best[i] + STEP]]
                best[i] += ahead.argmax() if ahead.any() else len(ahead)
                if ahead.any():
                    bound += impact[best[i]]
                    break
        if len(found) == k and bound < scores[-1]:
            break
    return found[scores > 0], scores[scores > 0]


def _indexed(docs: DataFrame, vocabulary) -> DataFrame:
    """``doc_id``, number of words ``n``, and places in the ``vocabulary`` (``terms``) with occurrences (``tf``)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text in part.column(1):
                    codes = term_codes(text.as_py())
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    terms, tf = np.unique(at[known[at] == codes], return_counts=True)
                    rows.append((len(codes), terms.astype(np.int32), tf.astype(np.int32)))
                yield pa.record_batch([part.column(0), *map(pa.array, zip(*rows), schema.types[1:])], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, "doc_id bigint, n bigint, terms array<int>, tf array<int>")


def _search(docs: DataFrame, queries: list[tuple[int, Counter]], k: int) -> DataFrame:
    """Best documents for one block of queries, given as counted word hashes."""
    context = docs.sparkSession.sparkContext
    known = np.unique(np.array([code for _, terms in queries for code in terms], np.uint64))
    with Scratch(docs.sparkSession) as scratch:
        index = scratch.write(_indexed(docs, context.broadcast(known)), "search-index")
        total, words = index.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [word_weight(total, holding.get(i, 0)) for i in range(len(known))]
        wanted = context.broadcast([(item, [(int(np.searchsorted(known, np.uint64(code))), n) for code, n in terms.items()])
                                    for item, terms in queries])
        weights = context.broadcast(np.array(weights, np.int64))

        def best_of(ids: np.ndarray, n: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> pa.RecordBatch:
            impact = impacts(tf.astype(np.int64), n[doc], total, words) * weights.value[term]
            order = np.lexsort((-impact, term))
            doc, term, impact = doc[order], term[order], impact[order]
            rows = []
            for item, terms in wanted.value:
                lists = []
                for t, repeats in terms:
                    begin, end = np.searchsorted(term, (t, t + 1))
                    if begin < end:
                        lists.append((doc[begin:end], impact[begin:end] * repeats))
                found, scores = best_documents(lists, ids, k)
                rows += [(item, int(ids[d]), int(s)) for d, s in zip(found, scores)]
            return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))],
                                   ["item_id", "doc_id", "score"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = max(1, min(GROUP, CELLS // max(len(terms) for _, terms in wanted.value)))
            held: list[pa.RecordBatch] = []
            for batch in (b.slice(i, size) for b in batches for i in range(0, b.num_rows, size)):
                if sum(b.num_rows for b in held) + batch.num_rows > size:
                    yield group(held)
                    held = []
                held.append(batch)
            if held:
                yield group(held)

        def group(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, n = (table.column(c).to_numpy() for c in ("doc_id", "n"))
            terms, tf = (table.column(c).combine_chunks() for c in ("terms", "tf"))
            doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            return best_of(ids, n, doc, terms.flatten().to_numpy(), tf.flatten().to_numpy())

        found = index.where("n > 0 and doc_id is not null").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        return written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                       .select("item_id", "rank", "doc_id", "score"), "search-results")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each row of ``items`` (``item_id``, ``text``), all with a score above 0.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores by rising ``doc_id``.
    Items without words, or with none that a document has, find nothing; documents without words or id
    are never found. Repeated rows of ``docs`` are documents of their own; of repeated items, one
    counts. Queries are searched for in blocks of ``BLOCK``, with one pass over the documents each.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").dropDuplicates(["item_id"])
    blocks = -(-items.count() // BLOCK)
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        queries = [(item, Counter(term_codes(text).tolist())) for item, text in rows]
        if any(terms for _, terms in queries):
            result = result.unionByName(_search(docs, queries, k))
    return result


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_documents(spark.read.parquet(table_path(sf_dir, "documents")),
                            spark.read.parquet(table_path(sf_dir, "benchmark")))
