"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a threshold. The join finds
every such link without comparing all documents:

1. Shingles are ordered from rare to frequent by a table of counts over the whole corpus. Two sets
   above the threshold share a shingle among the first few of this order (the prefix), so only
   documents with a common prefix shingle meet. Documents with equal sets meet as one.
2. Those that meet are split into tiles by size band, since similar sets have similar sizes, and a
   crowded shingle is split further into pairs of blocks. Inside a tile, bitmaps of the sets are
   compared: every differing bit is a shingle that one set lacks, which bounds the overlap from
   above. Pairs that could link are followed breadth first, so a tile names a spanning forest and
   not all pairs of a group.
3. Documents connected by such pairs form a cluster, and every link lies inside one. The sorted sets
   of a cluster are brought together once, in blocks of bounded size, and intersected there. Again
   only a spanning forest of the true links leaves a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.membership import likely_members, without_members
from shoplens.llm.storage import saved
from shoplens.llm.texts import mixed, shingle_hashes
from shoplens.sources.tables import read_table

#: Counters of the corpus-wide table of shingle counts.
COUNTERS = 1 << 18
_COUNTER_BLOCK = 1 << 12
#: Fewest bits of a set's bitmap; larger sets have a power of two that is no less than their size.
BITMAP_BITS = 512
#: Documents of one block of a crowded shingle.
BLOCK_ROWS = 4000
#: Rows of tiles that are compared in one call, on average.
CALL_ROWS = 20000
#: Shingles of one block of a cluster, and of the blocks that are intersected in one call, on average.
BLOCK_SHINGLES = 1 << 20
CALL_SHINGLES = 1 << 21

_SETS = "id long, n long, set_a long, set_b long, prefix array<long>, bits binary"


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest shingles that a set shares with any set that it links with."""
    return (size * percent + 99) // 100


def could_link(size_a, size_b, differing, percent: int):
    """Whether sets of these sizes may reach the threshold if at least `differing` shingles are in
    only one of them; with the exact number this decides the link."""
    return (100 + percent) * differing <= (100 - percent) * (size_a + size_b)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """Occurrences of all shingles of the corpus in a table of COUNTERS cells by hash: a fixed-size
    summary in which shingles shared by many documents stand out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            runs = [np.zeros(0, np.uint64), *shingle_hashes(batch.column(0), words)]
            cells = np.concatenate(runs) & np.uint64(COUNTERS - 1)
            total += np.bincount(cells.astype(np.int64), minlength=COUNTERS)
        used = total.reshape(-1, _COUNTER_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(used)), "counts": list(used.astype(np.int32))})

    def add(blocks: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.stack(blocks["counts"].to_list()), axis=0, dtype=np.int64)
        return pd.DataFrame({"block": blocks["block"][:1], "counts": [total]})

    parts = docs.select("text").mapInArrow(count, "block long, counts array<int>")
    table = np.zeros((COUNTERS // _COUNTER_BLOCK, _COUNTER_BLOCK), np.int64)
    for row in parts.groupBy("block").applyInPandas(add, "block long, counts array<long>").collect():
        table[row["block"]] = row["counts"]
    return table.reshape(-1)


def set_name(shingles: np.ndarray) -> list[np.int64]:
    """Two hashes that name a set of distinct shingles, whatever their order."""
    return [mixed(x).sum(dtype=np.uint64).astype(np.int64) for x in (shingles, ~shingles)]


def set_bitmap(shingles: np.ndarray) -> bytes:
    """A bitmap in which every shingle of a set flips one bit."""
    width = max(BITMAP_BITS, 1 << len(shingles).bit_length())
    bit = (shingles >> np.uint64(32)) & np.uint64(width - 1)
    return np.packbits(np.bincount(bit.astype(np.int64), minlength=width) & 1).tobytes()


def named_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row of `docs` (`id`, `text`): set size `n` and the two hashes that name the set."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = map(np.unique, shingle_hashes(batch.column("text"), words))
            rows = np.array([(len(x), *set_name(x)) for x in sets], np.int64).reshape(-1, 3)
            columns = dict(zip(("n", "set_a", "set_b"), map(pa.array, rows.T.copy()), strict=True))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **columns})

    return docs.select("id", "text").mapInArrow(names, "id long, n long, set_a long, set_b long")


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of `docs` (`id`, `text`): set size `n`, two hashes that name the set, its prefix in
    rare-first order, and a bitmap in which each shingle flips one bit."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, words))

    def describe(runs: np.ndarray) -> tuple:
        shingles = np.unique(runs)
        n = len(shingles)
        rare_first = np.argsort(counts.value[shingles & np.uint64(COUNTERS - 1)], kind="stable")
        prefix = shingles[rare_first[: n - least_overlap(n, percent) + 1 if n else 0]]
        return n, *set_name(shingles), prefix.view(np.int64), set_bitmap(shingles)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(runs) for runs in shingle_hashes(batch.column("text"), words)]
            if found:
                n, set_a, set_b, prefix, bits = map(list, zip(*found, strict=True))
                columns = {"id": batch.column("id"), "n": n, "set_a": set_a, "set_b": set_b}
                ends = np.cumsum([0, *map(len, prefix)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefix)))
                yield pa.RecordBatch.from_pydict({**columns, "prefix": lists, "bits": pa.array(bits, pa.binary())})

    return docs.select("id", "text").mapInArrow(sets, _SETS)


def folded_bitmaps(bits: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of equal width: wider ones are folded in halves, which leaves a bitmap of the
    same set with fewer bits."""
    width = min(map(len, bits))
    rows = []
    for own in bits:
        row = np.frombuffer(own, np.uint64)
        while len(row) * 8 > width:
            row = row[: len(row) // 2] ^ row[len(row) // 2 :]
        rows.append(row)
    return np.stack(rows)


def spanning_forest(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all of `size` items which `near` connects; near(item, others) tells which of
    the others are linked with it."""
    left, queue = np.arange(size), []
    firsts, seconds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        pivot = queue.pop()
        linked = near(pivot, left)
        seconds.append(left[linked])
        firsts.append(np.full(len(seconds[-1]), pivot))
        queue.extend(seconds[-1])
        left = left[~linked]
    return np.concatenate(firsts), np.concatenate(seconds)


def possible_links(sizes: np.ndarray, bitmaps: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs of sets that the bitmaps don't rule out."""

    def near(pivot: int, others: np.ndarray) -> np.ndarray:
        differing = np.bitwise_count(bitmaps[others] ^ bitmaps[pivot]).sum(1, dtype=np.int64)
        return could_link(sizes[others], sizes[pivot], differing, percent)

    return spanning_forest(len(sizes), near)


def true_links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs of sorted sets that reach the threshold."""
    sizes = np.array(list(map(len, sets)), np.int64)
    bitmaps = folded_bitmaps([set_bitmap(x) for x in sets])

    def near(pivot: int, others: np.ndarray) -> np.ndarray:
        differing = np.bitwise_count(bitmaps[others] ^ bitmaps[pivot]).sum(1, dtype=np.int64)
        linked = could_link(sizes[others], sizes[pivot], differing, percent)
        own = sets[pivot]
        for part in np.array_split(np.flatnonzero(linked), 1 + sizes[others[linked]].sum() // BLOCK_SHINGLES):
            if len(part):
                shingles = np.concatenate([sets[k] for k in others[part]])
                begins = np.cumsum(sizes[others[part]]) - sizes[others[part]]
                found = own[np.minimum(np.searchsorted(own, shingles), len(own) - 1)] == shingles
                common = np.add.reduceat(found, begins, dtype=np.int64)
                both = sizes[others[part]] + sizes[pivot]
                linked[part] = could_link(sizes[others[part]], sizes[pivot], both - 2 * common, percent)
        return linked

    return spanning_forest(len(sets), near)


def tile_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Possible links (`a`, `b`) among documents that share a prefix shingle.

    `members` has `id`, `n`, `bits`, `shingle` and how many `holders` the shingle has. A row is in
    the tile of its own size band and in that of the band below; a shingle with more than BLOCK_ROWS
    holders is split into blocks, with a tile for every two blocks. Tiles are compared one by one,
    some thousand rows of them in a call."""
    blocks = F.ceil(F.col("holders") / BLOCK_ROWS).cast("int")
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")
    calls = members.agg(F.ceil(F.sum(blocks) * 2 / CALL_ROWS)).first()[0] or 1
    tiles = (
        members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("band", F.explode(F.array(band, band - 1)))
        .withColumn("tile", F.xxhash64("shingle", "band", F.least("block", "other"), F.greatest("block", "other")))
    )

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        # In the order of their ids, tiles with the same documents name the same pairs.
        order = np.lexsort((rows["id"].to_numpy(), rows["tile"].to_numpy()))
        tile, ids, sizes = (rows[c].to_numpy()[order] for c in ("tile", "id", "n"))
        bits = rows["bits"].to_numpy()[order]
        cuts = np.flatnonzero(np.diff(tile)) + 1
        found = [(np.zeros(0, np.int64),) * 2]
        for begin, end in zip([0, *cuts], [*cuts, len(tile)], strict=True):
            if end - begin > 1:
                links = possible_links(sizes[begin:end], folded_bitmaps(bits[begin:end]), percent)
                found.append(tuple(begin + x for x in links))
        first, second = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": ids[first], "b": ids[second]})

    call = F.pmod("tile", F.lit(calls)).alias("call")
    return tiles.select("id", "n", "bits", "tile", call).groupBy("call").applyInPandas(pairs, "a long, b long")


def open_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (`a`, `b`) that sizes and bitmaps of `sets` (`id`, `n`, `bits`) don't rule out."""
    pairs = pairs.distinct()
    sets = likely_members(sets, "id", pairs.select(F.explode(F.array("a", "b"))))
    one, other = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")

    def still_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = map(folded_bitmaps, zip(batch["bits_a"], batch["bits_b"], strict=True))
            differing = np.array([np.bitwise_count(a ^ b).sum() for a, b in both], np.int64)
            yield batch.loc[could_link(batch["n_a"], batch["n_b"], differing, percent), ["a", "b"]]

    ratio = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.join(one, "a").join(other, "b").where(ratio).mapInPandas(still_open, "a long, b long")


def cluster_links(clusters: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A spanning forest (`a`, `b`) of the links inside each cluster. `clusters` is a stored table of
    `id`, `cluster` and set size `n`; only the texts of its documents are read again.

    The documents of a large cluster are dealt to blocks, and every two blocks are a tile."""
    shingles = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("all"))
    calls = shingles.agg(F.ceil(F.sum(F.col("all") * F.greatest(F.col("blocks") - 1, F.lit(1))) / CALL_SHINGLES)).first()[0] or 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != block) | (F.col("blocks") == 1))
    tiles = F.transform(others, lambda x: F.xxhash64("cluster", F.least(x, block), F.greatest(x, block)))
    placed = clusters.join(shingles, "cluster").select("id", tiles.alias("tiles")).groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("tiles"))).alias("tiles")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(x).view(np.int64) for x in shingle_hashes(batch.column("text"), words)]
            for begin in range(0, len(found), 500):
                part = pa.array(found[begin : begin + 500], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[begin : begin + 500] for c in ("id", "tiles")), part], ["id", "tiles", "shingles"])

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tile", "id"], ignore_index=True)
        ids, sets = rows["id"].to_numpy(), [x.view(np.uint64) for x in rows["shingles"]]
        found = [(np.zeros(0, np.int64),) * 2]
        for own in rows.groupby("tile").indices.values():
            found.append(tuple(own[x] for x in true_links([sets[k] for k in own], percent)))
        first, second = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": ids[first], "b": ids[second]})

    texts = likely_members(docs, "id", placed.select("id")).join(placed, "id").select("id", "tiles", "text")
    placed_sets = texts.mapInArrow(sets, "id long, tiles array<long>, shingles array<long>").where("size(shingles) > 0")
    each = placed_sets.select("id", F.explode("tiles").alias("tile"), "shingles")
    return each.groupBy(F.pmod("tile", F.lit(calls)).alias("call")).applyInPandas(links, "a long, b long")


def component_members(found: DataFrame) -> DataFrame:
    """`id` and `component` of all documents in components, the smallest ones included."""
    smallest = found.select(F.col("component").alias("id"), "component").distinct()
    return found.select(F.col("node").alias("id"), "component").union(smallest)


def similar_documents(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", words: int = 5, percent: int = 80
) -> DataFrame:
    """`id`, `n_shingles` and `component_id` (smallest id reachable over links, its own included) per
    row of `docs`, where documents link at a Jaccard similarity of `percent` / 100 or more.

    Words are runs of characters other than white space, A-Z in lower case. A text with fewer than
    `words` words has its whole word sequence as its one shingle. Null texts and texts without
    words have no shingle and no link; rows without id have no link and no component. Rows that
    repeat an id count as one document that links wherever one of its texts does."""
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    # One document, the smallest id, stands for all with an equal set.
    classes = saved(
        shingle_sets(docs, words, percent).where("n > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min_by(F.struct("n", "prefix", "bits"), "id").alias("own"), F.min("id").alias("id"))
        .select("set_a", "set_b", "id", "own.*")
    )
    holders = classes.select("id", F.explode("prefix").alias("shingle"))
    shared = (
        holders.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("a"), F.max("id").alias("b"),
             F.bit_xor(F.xxhash64("id")).alias("names"))
        .where("holders > 1")
    )
    # Shingles held by the same documents say the same; one of them is enough.
    shared = saved(shared.groupBy("holders", "a", "b", "names").agg(F.min("shingle").alias("shingle")))
    crowded = shared.where("holders > 2").select("shingle", "holders")
    holders = likely_members(holders, "shingle", crowded.select("shingle"))
    members = saved(holders.join(crowded, "shingle").join(classes.select("id", "n", "bits"), "id"))
    alone = open_pairs(shared.where("holders = 2").select("a", "b"), classes.select("id", "n", "bits"), percent)
    possible = tile_pairs(members, percent).union(alone)
    clusters = component_members(connected_components(saved(possible.distinct()))).withColumnRenamed("component", "cluster")
    clusters = saved(clusters.join(classes.select("id", "n"), "id"))
    found = connected_components(saved(cluster_links(clusters, docs, words, percent)))
    found = found.withColumnsRenamed({"node": "id", "component": "grp"})

    by_set = classes.select("set_a", "set_b", "id").join(found, "id", "left")
    by_set = by_set.select("set_a", "set_b", F.coalesce("grp", "id").alias("grp"))
    same_id = F.when(F.col("id").isNotNull(), F.coalesce("grp", "id"))
    # Reading the texts again costs less than a second copy of all prefixes and bitmaps.
    return named_sets(docs, words).join(by_set, ["set_a", "set_b"], "left").select(
        "id", F.col("n").alias("n_shingles"), same_id.alias("component_id")
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity 0.85 or more."""
    found = similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """`docs` without near-duplicates: of every group linked at a similarity of 0.8 on five-word
    shingles, the document with the smallest id stays. Rows without id stay."""
    found = similar_documents(docs)
    gone = saved(found.where("component_id <> id").select("id").distinct())
    return without_members(docs, "doc_id", gone)
