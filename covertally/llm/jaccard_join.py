"""Exact join of documents whose sets of word shingles are similar, and the groups that the links form.

Two linked sets share most of their shingles, so they also share some of the few
that are rarest in each. Each set is filed under its rarest shingles, and only
sets that are filed together often enough are compared. How rare a shingle is
comes from a table of counts with a fixed number of cells over all sets. The
order only has to be the same everywhere, so cells that several shingles share
cost some needless comparisons but lose no link. Common passages are seldom among
the rarest shingles of a text, and so bring few texts together.

The comparison is a T-occurrence search. A block holds query sets and sets that
were filed with them. Inverted lists tell which sets hold a shingle. Short
lists are merged with a heap; the long ones are only probed by binary search for
sets that the short ones leave possible (DivideSkip). Sets that reach the
required overlap are links.

Equal sets are one node from the start. Each file first links its sets to its
smallest one. Only sets that are still in different groups, and share as many
files as similar sets must, are then compared with each other. So a thousand near
copies need a thousand searches, not a million pairs, and no link between groups
is lost.

Null and empty texts have no shingles and link with nothing. A text of fewer
words than a shingle is one shingle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertally.llm.components import components
from covertally.llm.spark_io import checkpointed, small_or_shuffled, stored
from covertally.llm.tokens import Slice, mix, shingles, slices, words

SIZE, PERCENT = 4, 85
#: Sets in one block of the search, besides the queries.
BLOCK = 256
#: Shingles of the sets in one block of a wide file.
SHINGLES = 500_000
#: Sets in a file beyond which its pairs are compared in blocks and not listed.
WIDE = 24
#: Shared files are sent to all executors up to this many.
BROADCAST_FILES = 3_000_000
#: Cells of the table of shingle counts, which every executor holds (4 bytes each).
CELLS = 1 << 21
#: A set is filed under one more shingle for this many shingles it has, and must share that many more files.
PER_FILE = 20


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, ordered by row and hash, and where each row begins."""
    found = words(part)
    at, hashes = shingles(found, size)
    rows = found.row[at]
    n = np.bincount(found.row, minlength=part.rows)
    for few in range(1, size):
        short, value = shingles(found, few)
        whole = n[found.row[short]] == few
        rows = np.concatenate((rows, found.row[short][whole]))
        hashes = np.concatenate((hashes, mix(value[whole] + np.uint64(few))))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[first], hashes[first]
    return hashes, np.searchsorted(rows, np.arange(part.rows + 1))


def _rarest(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shingles under which each set is filed, and how many each set has.

    Linked sets of n shingles or more have at least `percent` of n in common. So
    if each leaves out one less than that, they still share a file; with k - 1
    more files for each, they share k.
    """
    n = np.diff(first)
    files = n + (percent * n // -100) + 1 + n // PER_FILE
    files[100 * n < percent * (n + 1)] = 0  # a single added shingle is already too much
    row = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((counts[hashes % np.uint64(len(counts))], row))
    kept = np.arange(len(hashes)) - first[row] < files[row]
    return order[kept], files


def inverted_lists(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of the sets, where the list of each begins, and the lists: places of the sets that hold it."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    order = np.lexsort((owner, elements))
    distinct, first = np.unique(elements[order], return_index=True)
    return distinct, np.append(first, len(elements)), owner[order]


def divide_skip(query: np.ndarray, index: tuple[np.ndarray, np.ndarray, np.ndarray], needed: np.ndarray) -> list[int]:
    """Places of the sets that share at least `needed` (one number for each set) elements with the query."""
    distinct, first, owner = index
    if not len(query) or not len(distinct):
        return []
    at = np.minimum(np.searchsorted(distinct, query), len(distinct) - 1)
    lists = [owner[first[i] : first[i + 1]] for i in at[distinct[at] == query].tolist()]
    lists.sort(key=len)
    least = int(needed.min())
    n_long = min(max(least - 1, 0), len(lists))
    short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
    counts: dict[int, int] = {}
    for member in heapq.merge(*[x.tolist() for x in short]):
        counts[member] = counts.get(member, 0) + 1
    possible = np.array([m for m, c in counts.items() if c + len(long) >= needed[m]], dtype=np.int64)
    total = np.array([counts[m] for m in possible.tolist()], dtype=np.int64)
    for i, members in enumerate(long):
        if not len(possible):
            break
        near = np.minimum(np.searchsorted(members, possible), len(members) - 1)
        total += members[near] == possible
        still = total + (len(long) - 1 - i) >= needed[possible]
        possible, total = possible[still], total[still]
    return possible[total >= needed[possible]].tolist()


def _describe(size: int):
    """Number of shingles and two checksums of each document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, first = shingle_sets(part, size)
                sums = []
                for values in (hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D))):
                    total = np.zeros(len(values) + 1, dtype=np.uint64)
                    np.cumsum(values, out=total[1:])
                    sums.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
                ids = batch.column("doc_id").slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), *sums], ["doc_id", "n", "one", "two"])

    return describe


def _count(size: int, cells: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                total += np.bincount((shingle_sets(part, size)[0] % np.uint64(cells)).astype(np.int64), minlength=cells)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total[cell])], ["cell", "n"])

    return count


def shingle_counts(texts: DataFrame, size: int, cells: int = CELLS) -> np.ndarray:
    """How many shingles of all sets fall into each cell; the table's size does not depend on the texts."""
    rows = texts.select("text").mapInArrow(_count(size, cells), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = rows.select("cell", F.least("n", F.lit((1 << 31) - 1)).cast("int").alias("n")).toArrow()
    counts = np.zeros(cells, dtype=np.int32)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts


def _file(size: int, percent: int, counts: Broadcast):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in slices(batch.column("text")):
                hashes, first = shingle_sets(part, size)
                at, times = _rarest(hashes, first, counts.value, percent)
                columns = (hashes[at].view(np.int64), np.repeat(ids[part.first : part.first + part.rows], times),
                           np.repeat(np.diff(first).astype(np.int32), times))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["file", "node", "n"])

    return file


def _together(n: Column, percent: int) -> Column:
    """Files that a set of n shingles shares at least with any similar one."""
    return 1 + F.floor(n * percent / (100 * PER_FILE))


def _search(size: int, percent: int):
    def search(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        sets = []
        for part in slices(block.column("text")):
            hashes, first = shingle_sets(part, size)
            sets += [hashes[a:b] for a, b in pairwise(first)]
        is_query = block.column("is_query").to_numpy()
        others = np.flatnonzero(~is_query)
        index = inverted_lists([sets[i] for i in others])
        sizes = np.array([len(sets[i]) for i in others], dtype=np.int64)
        a, b = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for query in np.flatnonzero(is_query).tolist():
            found = divide_skip(sets[query], index, -(-percent * (sizes + len(sets[query])) // (100 + percent)))
            a.append(nodes[others[found]])
            b.append(np.full(len(found), nodes[query]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return search


def _links(blocks: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Similar sets (a, b) in blocks (block, node, is_query): queries are compared with the other sets of their block."""
    return blocks.join(texts, "node").groupBy("block").applyInArrow(_search(size, percent), "a long, b long")


def _pair_blocks(pairs: DataFrame) -> DataFrame:
    """Blocks of one query and the sets that it is paired with, in pairs (query, node)."""
    sizes = pairs.groupBy("query").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = pairs.join(sizes, "query").select("query", "node", F.struct(
        F.col("query").alias("of"), F.lit(0).cast("long").alias("part"), F.pmod(F.xxhash64("node"), "blocks").alias("against")).alias("block"))
    queries = rows.select("block", F.col("query").alias("node"), F.lit(True).alias("is_query")).distinct()
    return rows.select("block", "node", F.lit(False).alias("is_query")).union(queries)


def _largest(shared: DataFrame) -> DataFrame:
    """(file, largest): the group with most sets in each file that holds several groups."""
    return shared.groupBy("file", "component").count().groupBy("file").agg(
        F.count("*").alias("groups"), F.max(F.struct("count", "component")).alias("most")).where("groups > 1").select(
        "file", F.col("most.component").alias("largest"))


def _across(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (query, node) in different groups that are filed together often enough to be similar.

    In each file the largest group is only looked at by the others, so that
    a file with a single group gives no pairs.
    """
    rows = shared.join(_largest(shared), "file")
    queries = rows.where("component <> largest").select(
        "file", F.col("node").alias("other"), F.col("component").alias("own"), F.col("n").alias("m"))
    pairs = queries.join(rows, "file").where("own <> component and (component = largest or other < node)")
    near = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    counted = pairs.where(near).groupBy(F.least("other", "node").alias("query"), F.greatest("other", "node").alias("node")).agg(
        F.sum("times").alias("together"), F.max(_together(F.greatest("n", "m"), percent)).alias("needed"))
    return counted.where("together >= needed").select("query", "node")


def _wide_blocks(shared: DataFrame) -> DataFrame:
    """Blocks that bring together all sets of different groups that share a file.

    Files with the same first set have much the same members, and so have files
    whose first sets are filed together; they are taken as one. The sets are dealt
    into blocks of about SHINGLES shingles, so that most texts are sent only once
    or twice, and each block of sets outside the largest group meets each block of
    all sets; pairs are never written out.
    """
    sets = shared.join(_largest(shared), "file").select("first", "node", "n", "component").distinct()
    for _ in range(2):
        sets = checkpointed(sets)
        lower = sets.groupBy(F.col("node").alias("first")).agg(F.min("first").alias("lower"))
        sets = sets.join(lower, "first", "left").withColumn("first", F.coalesce("lower", "first")).drop("lower").distinct()
    groups = sets.groupBy("first", "component").agg(F.count("*").alias("count"), F.sum("n").alias("n")).groupBy("first").agg(
        F.ceil(F.sum("n") / SHINGLES).alias("blocks"), F.max(F.struct("count", "component"))["component"].alias("largest"))
    dealt = sets.join(groups, "first").withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "each", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    block = lambda part, against: F.struct(F.col("first").alias("of"), F.col(part).alias("part"), F.col(against).alias("against"))
    queries = dealt.where("component <> largest").select(block("own", "each").alias("block"), "node", F.lit(True).alias("is_query"))
    return dealt.select(block("each", "own").alias("block"), "node", F.lit(False).alias("is_query")).union(queries)


def _with_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    return checkpointed(shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))


def similar_groups(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents joined by links of at least `percent` Jaccard similarity.

    Rows with the same doc_id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = checkpointed(texts.mapInArrow(_describe(size), "doc_id long, n long, one long, two long"))
    equal = ["n", "one", "two"]
    nodes = checkpointed(described.where("n > 0").groupBy(*equal).agg(F.min("doc_id").alias("node")))
    firsts = small_or_shuffled(nodes.where("node is not null").select(F.col("node").alias("doc_id")).distinct())
    distinct = texts.join(firsts, "doc_id")
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(distinct, size))
    filed = distinct.mapInArrow(_file(size, percent, counts), "file long, node long, n int")
    # Files with the same members ask for the same comparisons; one of them is enough.
    files = filed.groupBy("file").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.bit_xor(F.xxhash64("node")).alias("who")
                                      ).where("first < last")
    files = checkpointed(files.groupBy("first", "last", "who").agg(
        F.min("file").alias("file"), F.count("*").alias("times")).select("file", "first", "times"))
    shared = stored(filed.join(small_or_shuffled(files, BROADCAST_FILES), "file").select("file", "first", "times", "node", "n"))
    involved = small_or_shuffled(checkpointed(shared.select(F.col("node").alias("doc_id")).distinct()))
    compared = texts.join(involved, "doc_id").select(F.col("doc_id").alias("node"), "text")
    if not described.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        compared = stored(compared.dropDuplicates(["node"]))  # else the texts are read again where they are, which takes no disk
    stars = shared.where("node > first").groupBy(F.col("first").alias("query"), "node").agg(
        F.sum("times").alias("together"), F.max(_together(F.col("n"), percent)).alias("needed")).where("together >= needed")
    links = checkpointed(_links(_pair_blocks(stars.select("query", "node")), compared, size, percent))
    grouped = _with_groups(shared, components(links))
    # Pairs that share a wide file are all compared; the others are filed together in narrow files only.
    wide = small_or_shuffled(checkpointed(grouped.groupBy("file").count().where(F.col("count") > WIDE).select("file")))
    blocks = _pair_blocks(_across(grouped.join(wide, "file", "left_anti"), percent)).union(_wide_blocks(grouped.join(wide, "file")))
    groups = components(links.union(checkpointed(_links(blocks, compared, size, percent))))
    named = nodes.join(groups, "node", "left").select(*equal, F.coalesce("component", "node").alias("component_id"))
    return described.join(named, equal, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; columns unchanged."""
    extra = similar_groups(docs, size, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(small_or_shuffled(checkpointed(extra)), "doc_id", "left_anti")
