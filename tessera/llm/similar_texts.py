"""Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

First, sets are left out that can't have a partner: half of a set's shingles are looked up among those
of all other sets, and a similar set shares at least half of these. Texts that merely have a passage in
common go here.

The rest meet in a size-aware join. Two light sets (few shingles) that are similar share a subset of a
fixed size, so all such subsets are enumerated and matched. A heavy set meets its partners in inverted
lists of its rarest shingles. The boundary between light and heavy is where the estimated cost of
enumeration passes that of scanning lists.

Equal sets are one node. In each list, nodes are first compared with the most central one, whose
shingles most often occur elsewhere; what these links join needs no further comparison, so a group of
n near copies costs about n comparisons, not n squared. A set that lies too far from its group's centre
mostly has too many shingles of its own to be similar to any other, which its place in the list shows.
What is left of each list is compared pair by pair, and every link is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import Scratch, connected_components, row_code, small, with_marks, written
from tessera.sources.tables import table_path

SHINGLE = 5
#: Sets up to this size may be light.
MOST_LIGHT = 12
#: Shingles that a task gathers before it sends them on, 8 bytes each.
GATHERED = 1 << 19
#: Rounds in which groups that share lists are compared by one node each.
ROUNDS = 3
_CHUNK = 1 << 16
_BITS = 1024
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[1]
    return x ^ (x >> np.uint64(29))


def letter_codes(between: bytes) -> np.ndarray:
    """A random number for each byte: 0 for those ``between`` words, the same for both cases of an ASCII letter."""
    codes = _mixed(_mixed(np.arange(1, 257, dtype=np.uint64) * _MIX[0]))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(between)] = 0
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 1 to ``n``, modulo 2**64."""
    return np.cumprod(np.full(n, base, np.uint64))


_LETTERS = letter_codes(b" \t\n\v\f\r")
_BASE = int(_MIX[2])
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLES = _powers(_BASE, 1 << 20), _powers(_INVERSE, 1 << 20)


def word_codes(text: bytes, letters: np.ndarray = _LETTERS) -> np.ndarray:
    """64-bit hashes of the words of ``text``, which ASCII white space separates, or other ``letter_codes`` define.

    A word's hash sums its bytes' numbers, each times a power that grows with its place. Places count from
    the start of a block of words; dividing by the power at the word's start makes the hash independent of it.
    """
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = letters[raw] != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    codes = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _CHUNK):
        begin, end = starts[i], ends[i:i + _CHUNK][-1]
        first, size = starts[i:i + _CHUNK] - begin, end - begin
        up, down = _TABLES if size <= len(_TABLES[0]) else (_powers(_BASE, size), _powers(_INVERSE, size))
        codes[i:i + _CHUNK] = np.add.reduceat(letters[raw[begin:end]] * up[:size], first) * down[first]
    return _mixed(codes)


def word_sequences(text: str | None) -> np.ndarray:
    """Hashes of all five-word sequences, repeated ones too, or of the whole text if it has fewer words.

    Words are runs without ASCII white space, ASCII letters in lower case.
    """
    codes = word_codes((text or "").encode("utf-8", "replace"))
    if not len(codes):
        return codes
    width = min(SHINGLE, len(codes))
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for k in range(width):
        total += codes[k:k + len(total)] * _MIX[k]
    return _mixed(total)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct ``word_sequences``."""
    found = np.sort(word_sequences(text))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def set_code(found: np.ndarray) -> int:
    """A 64-bit hash that names a set of shingles."""
    return int(_mixed(np.add.reduce(_mixed(found * _MIX[2]), keepdims=True)).view(np.int64)[0])


def shared_least(a: int, b: int) -> int:
    """Fewest common elements of similar sets of sizes ``a`` and ``b``."""
    return -(-3 * (a + b) // 7)


def subset_sizes(size: int, most: int) -> set[int]:
    """Sizes of the subsets that a light set shares with similar sets of up to ``most`` elements."""
    return {shared_least(size, b) for b in range(-(-3 * size // 4), min(most, 4 * size // 3) + 1)}


def looked_up(n: int) -> int:
    """How many of ``n`` shingles, those with the smallest hashes, are looked up among other sets."""
    return min(n, n // 2 + 2)


def found_least(n: int) -> int:
    """How many of the ``looked_up`` shingles of a set are also among those of any similar set, at least."""
    return n // 4 + 1


def _packed(array: np.ndarray) -> bytes:
    return array.tobytes()


def _requests(parts: int):
    """For ``mapInArrow``: shingles to look up, gathered by ``part``, the remainder of their hash.

    ``nodes`` own ``sizes`` of the ``codes``. A shingle that several sets of the task have is sent once,
    among ``common``, so that even one that every text has makes few entries; its owners get their count
    (``known``) at once.
    """
    def packed(nodes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        names, codes = np.array(nodes, np.int64), np.concatenate(found)
        owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], owner[order]
        same = codes[1:] == codes[:-1]
        repeated = np.append(same, False) | np.insert(same, 0, False)
        known = np.bincount(owner[repeated], minlength=len(found)).astype(np.int32)
        common = np.unique(codes[repeated])
        codes, owner = codes[~repeated], owner[~repeated]
        part, common_part = (codes % np.uint64(parts)).astype(np.int64), common % np.uint64(parts)
        order = np.argsort(part * len(found) + owner, kind="stable")
        codes, owner, part = codes[order], owner[order], part[order]
        rows, told_part = [], nodes[0] % parts
        for k in np.unique(np.concatenate([part, common_part, [told_part]])).tolist():
            begin, end = np.searchsorted(part, (k, k + 1))
            mine, sizes = np.unique(owner[begin:end], return_counts=True)
            told = np.flatnonzero(known) if k == told_part else known[:0]
            rows.append((k, *map(_packed, (names[mine], sizes.astype(np.int32), codes[begin:end],
                                           common[common_part == k], names[told], known[told]))))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 6)],
                               ["part", "nodes", "sizes", "codes", "common", "told", "known"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py())
                if len(found) and (node := set_code(found)) not in sets:
                    sets[node] = found[:looked_up(len(found))].copy()
                    size += len(sets[node])
                if size >= GATHERED:
                    yield packed(list(sets), list(sets.values()))
                    sets, size = {}, 0
        if sets:
            yield packed(list(sets), list(sets.values()))

    return gather


def _unpacked(batches: Iterator[pa.RecordBatch], *kinds: type) -> list[np.ndarray]:
    """All rows' packed columns but the first, joined to one array for each."""
    columns: list[list[np.ndarray]] = [[] for _ in kinds]
    for batch in batches:
        for column, values, kind in zip(columns, batch.columns[1:], kinds):
            column += [np.frombuffer(v.as_py(), kind) for v in values]
    return [np.concatenate(c) if c else np.zeros(0, kind) for c, kind in zip(columns, kinds)]


def _answers(parts: int):
    """For ``mapInArrow`` over all requests of a part: how many shingles of each node others have too.

    The counts of many nodes are packed into one row, gathered by ``part`` of the nodes.
    """
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, sizes, codes, common, told, known = _unpacked(
            batches, np.int64, np.int32, np.uint64, np.uint64, np.int64, np.int32)
        order = np.argsort(codes)
        same = np.diff(codes[order]) == 0
        repeated = np.zeros(len(codes), bool)
        repeated[order[:-1][same]] = repeated[order[1:][same]] = True
        del order, same
        common = np.unique(common)
        if len(common):
            repeated |= common[np.minimum(np.searchsorted(common, codes), len(common) - 1)] == codes
        counts = np.add.reduceat(repeated, np.cumsum(sizes) - sizes, dtype=np.int32) if len(sizes) else known[:0]
        nodes, counts = np.append(nodes[counts > 0], told), np.append(counts[counts > 0], known)
        part = nodes % parts
        order = np.argsort(part, kind="stable")
        nodes, counts = nodes[order], counts[order]
        found, starts = np.unique(part[order], return_index=True)
        for k, n, c in zip(found, np.split(nodes, starts[1:]), np.split(counts, starts[1:])):
            yield pa.record_batch({"part": pa.array([k], pa.int32()), "nodes": [_packed(n)], "counts": [_packed(c)]})

    return answer


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, counts = _unpacked(batches, np.int64, np.int32)
    nodes, at = np.unique(nodes, return_inverse=True)
    found = np.bincount(at, counts, len(nodes)).astype(np.int64)
    for i in range(0, len(nodes), _CHUNK):
        yield pa.record_batch({"node": nodes[i:i + _CHUNK], "found": found[i:i + _CHUNK]})


def shingles_elsewhere(docs: DataFrame) -> DataFrame:
    """``node`` (hash of a shingle set) and ``found``, how many of its ``looked_up`` shingles other sets have."""
    parts = max(2, docs.rdd.getNumPartitions())
    asked = docs.select("text").mapInArrow(_requests(parts), "part int, nodes binary, sizes binary, codes binary, "
                                                             "common binary, told binary, known binary")
    answers = asked.repartition(parts, "part").mapInArrow(_answers(parts), "part int, nodes binary, counts binary")
    return answers.repartition(parts, "part").mapInArrow(_sums, "node bigint, found bigint")


def set_names(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``code`` (see ``row_code``), ``n`` shingles and ``node``, which names their set (null if empty)."""
    def name(texts: pa.Array) -> pa.Array:
        sets = (shingles(text.as_py()) for text in texts)
        return pa.array([{"n": len(s), "node": set_code(s) if len(s) else None} for s in sets],
                        pa.struct([("n", pa.int64()), ("node", pa.int64())]))

    named = F.arrow_udf(name, "struct<n:bigint,node:bigint>")("text")
    return docs.select(F.col("doc_id").cast("long"), row_code().alias("code"), named.alias("found")).select("doc_id", "code", "found.*")


def possible_sets(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Sets that may have a similar one: ``node``, ``n``, ``items`` and ``bits`` (parity of the elements by hash slot).

    Their texts are read again, one for each set.
    """
    kinds = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("items", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = []
                for text in batch.column(0)[start:start + 500]:
                    found = shingles(text.as_py())
                    odd = np.bincount((found >> np.uint64(40)) % np.uint64(_BITS), minlength=_BITS) & 1
                    rows.append((set_code(found), len(found), found.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

    nodes = rows.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.min("code").alias("code"))
    least = F.floor(F.col("n") / 4) + 1
    with Scratch(docs.sparkSession) as own:
        chosen = own.write(nodes.join(shingles_elsewhere(docs), "node").where(F.col("found") >= least).select("code"), "chosen")
        texts = docs.select("text", row_code().alias("code"))
        texts = texts.join(small(chosen), "code", "left_semi")
        built = texts.select("text").mapInArrow(build, "node bigint, n bigint, items array<bigint>, bits array<bigint>")
        return written(built.dropDuplicates(["node"]), "shingle-sets")


def _light_boundary(sets: DataFrame, heavy: DataFrame) -> int:
    """Largest size for which enumerating subsets is estimated to cost less than scanning lists."""
    heads = heavy.where(F.col("n") <= MOST_LIGHT)
    lists = heads.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    scans = {r[0]: r[1] for r in heads.join(lists, "key").groupBy("n").agg(F.sum("length")).collect()}
    counts = {r[0]: r[1] for r in sets.where(F.col("n") <= MOST_LIGHT).groupBy("n").count().collect()}
    best, least = 0, sum(scans.values())
    for most in range(1, MOST_LIGHT + 1):
        keys = sum(counts.get(n, 0) * comb(n, c) for n in range(1, most + 1) for c in subset_sizes(n, most))
        cost = keys + sum(v for n, v in scans.items() if n > most)
        if cost < least:
            best, least = most, cost
    return best


def _list_entries(sets: DataFrame) -> DataFrame:
    """Each set's rarest shingles, of which any similar set has one: ``key``, ``node``, ``n``, ``at`` and ``central``.

    All sets order their shingles alike, by the number of sets that have them. ``at`` is a shingle's
    place; those that no other set has come first. ``central`` is the share of the others.
    """
    items = sets.select("node", "n", F.explode("items").alias("key"))
    counts = items.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = items.join(counts, "key").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("shared"))
    entries = shared.select("node", "n", (F.size("shared") / F.col("n")).alias("central"), F.posexplode("shared").alias("place", "s"),
                            (F.col("n") - F.size("shared")).alias("own"))
    return entries.select("s.key", "node", "n", (F.col("own") + F.col("place")).alias("at"), "central").where((F.col("n") - F.col("at")) * 4 >= F.col("n") * 3)


def _lists(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """What similar sets have in common one of; see ``_list_entries``. Light sets have subsets instead of shingles."""
    heavy = scratch.write(_list_entries(sets), "entries")
    most = _light_boundary(sets, heavy)

    def subsets(rows: pa.Array) -> pa.Array:
        mask, out = (1 << 64) - 1, []
        for items in rows:
            codes = _mixed(np.array(items.as_py(), np.int64).view(np.uint64)).tolist()
            sums = [(sum(c) * (2 * size + 1) + size) & mask for size in subset_sizes(len(codes), most)
                    for c in combinations(codes, size)]
            out.append(np.array(sums, np.uint64).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    if most:
        # A light set meets heavy ones in the lists only if it is at least 3/4 of their size.
        light = sets.where(F.col("n") <= most).select(F.explode(F.arrow_udf(subsets, "array<bigint>")("items")).alias("key"), "node", "n")
        heavy = heavy.where(F.col("n") * 4 >= 3 * (most + 1)).unionByName(
            light.withColumns({"at": F.lit(0).cast("long"), "central": F.lit(1.0)}))
    lists = heavy.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.min("n").alias("least"))
    size = F.col("n") + F.greatest(F.col("least"), F.col("n") * 0.75)
    return scratch.write(heavy.join(lists.where("low < high"), "key").where((F.col("n") - F.col("at")) * 7 >= size * 3)
                         .select(*heavy.columns), "lists")


def _links(pairs: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) that are similar.

    Slots whose parity differs bound the size of the difference from below, which rules out most
    pairs before their sets are read.
    """
    def side(columns: list[str], name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, x: total + x)
    size = F.col("n_a") + F.col("n_b")
    with Scratch(pairs.sparkSession) as own:
        close = own.write(pairs.join(side(["n", "bits"], "a"), "a").join(side(["n", "bits"], "b"), "b")
                          .where((F.least("n_a", "n_b") * 4 >= F.greatest("n_a", "n_b") * 3) & (differing * 7 <= size))
                          .select("a", "b"), "pairs")
        shared = F.size(F.array_intersect("items_a", "items_b"))
        return scratch.write(close.join(side(["n", "items"], "a"), "a").join(side(["n", "items"], "b"), "b")
                             .where(shared * 7 >= size * 3).select("a", "b"), "links")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``code`` (see ``row_code``), ``n_shingles``, ``component_id`` and ``first``,
    which marks one document of each group, repeated rows of it included. ``component_id`` is the
    smallest id that links of similarity 0.75 or more reach. Texts that are null or without words stand
    alone. Other columns are ignored; texts may have any length.
    """
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.write(set_names(docs), "set-names")
        found = _connected_sets(possible_sets(docs, rows), scratch)
        members = written(rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")), "groups")
    place = F.struct("doc_id", "code")
    first = members.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"), F.min(place).alias("head"))
    return members.join(first, "component", "left").select(
        "doc_id", "code", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"),
        (F.col("head").isNull() | place.eqNullSafe(F.col("head"))).alias("first"))


def _connected_sets(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of each node that is similar to another."""
    lists = _lists(sets, scratch)
    best = F.max_by("node", F.struct("central", "node"))
    centers = lists.groupBy("key").agg(best.alias("b"))
    pairs = lists.select("key", F.col("node").alias("a")).join(centers, "key").where("a <> b")
    pairs = pairs.groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = _links(pairs, sets, scratch)
    found = connected_components(links, scratch)

    # Groups that share a list are compared by one node each, as long as few links can join many of them.
    for _ in range(ROUNDS):
        parts = scratch.write(_open_lists(lists, found).groupBy("key", "part").agg(
            best.alias("node"), F.max("central").alias("central")), "parts")
        top = parts.groupBy("key").agg(F.max_by(F.struct("part", "node"), F.struct("central", "node")).alias("top"))
        pairs = parts.join(top, "key").where(F.col("part") != F.col("top.part")).groupBy("part", "top.part").agg(
            F.min(F.struct(F.col("node").alias("a"), F.col("top.node").alias("b"))).alias("pair"))
        new = _links(pairs.select("pair.*"), sets, scratch)
        if new.isEmpty():
            break
        links = links.unionByName(new)
        found = connected_components(links, scratch)

    rest = scratch.write(_open_lists(lists, found), "rest")
    left, right = (rest.alias(side) for side in "lr")
    reach = F.least(F.col("l.n") - F.col("l.at"), F.col("r.n") - F.col("r.at"))
    rest = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.part") < F.col("r.part"))
                     & (reach * 7 >= (F.col("l.n") + F.col("r.n")) * 3))
    rest = rest.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    new = _links(rest, sets, scratch)
    return found if new.isEmpty() else connected_components(links.unionByName(new), scratch)


def _open_lists(lists: DataFrame, found: DataFrame) -> DataFrame:
    """Entries of ``lists`` whose nodes lie in several groups so far, each with its group ``part``."""
    rows = lists.join(found, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    mixed = rows.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y")
    return rows.join(mixed.select("key"), "key")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays, once.

    Texts that are null or without words have no duplicates and all stay. Of rows that agree in id and
    text but not in other columns, the smallest as JSON stays.
    """
    groups = similar_groups(docs).where("n_shingles > 0").groupBy("code")
    copies = groups.agg(F.first("first").alias("first"), F.count(F.lit(1)).alias("n")).where("not first or n > 1")
    marked, alone = with_marks(docs, copies)
    kept = marked.where("first").groupBy("code").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return alone.select("row.*").unionByName(kept.select("row.*"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    groups = similar_groups(spark.read.parquet(table_path(sf_dir, "documents")))
    return groups.select("doc_id", "n_shingles", "component_id")
