"""Jaccard similarity join on word n-grams, exact and without comparing all pairs.

A document is the set of its distinct n-word shingles.  Documents whose sets overlap by
at least the threshold are linked, and linked documents form components.

1. Equal sets become one node.
2. A node with more shingles of its own than the threshold allows a partner to miss has
   no partner.  A fixed share of all hash values, looked at over all documents, proves
   this for most nodes.
3. The remaining sets are cut into parts by hash, more parts than two similar sets can
   differ in.  Similar sets thus agree in a whole part, and chains of such agreements
   give groups outside of which no link exists.
4. Groups are compared in tiles, large ones by bands of set size and blocks within a
   band.  Within a tile, the differing bits of two hashed bitmaps bound the overlap from
   above; sorted arrays are intersected only for pairs that pass, and only while the two
   are not yet connected.
5. The blocks of a large group first meet a few sets that represent the group.  What these
   connect is not compared again: only the sets left over meet all the others, so that the
   tiles of one large cluster grow with its size and not with its square.

Texts are lower-cased in A-Z only.  Texts with fewer words than a shingle are one shingle
as a whole; null and blank texts have none and are linked with nothing.  Repeated rows are
equal sets.  Rows are told apart by their place in the table, so repeated or missing doc_ids
do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.llm.components import connected_components
from termgrove.llm.words import whole_text
from termgrove.session import broadcast_if_bounded, checkpoint_table
from termgrove.sources.corpus import drop_rows
from termgrove.sources.tables import ROW_FILE, ROW_INDEX, with_row_identity

BLOCK = 4000
REPRESENTATIVES = 16
BITS = 2048
PRIMES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(PRIMES[3])
    return h ^ (h >> np.uint64(29))


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-word shingles."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mixed(total * np.uint64(PRIMES[4]) + hashes[k : len(words) - size + 1 + k])
    return np.unique(total)


def part_signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, such that two similar sets share at least one.

    Sets are compared within bands of size, so each set takes part in two bands.  In a
    band, similar sets differ in fewer elements than there are parts.  Parts of one
    element or none say little and are left out where enough others remain.
    """
    size, out = len(found), []
    ratio = 100 / percent
    band = int(np.log(size + 0.5) / np.log(ratio))
    differ = int(size * (100 - percent) / percent) + 1
    for b in (band - 1, band):
        largest = ratio ** (b + 2)
        parts = int(largest * (100 - percent) / percent * (1.0 if percent >= 88 else 1.5)) + 2
        part = (_mixed(found) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        count = np.bincount(part, minlength=parts)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(found + np.uint64(PRIMES[0]))[order])])
        ends = np.cumsum(count)
        content = sums[ends] - sums[ends - count]
        several = count > 1
        keep = np.flatnonzero(several) if several.sum() > differ else np.arange(parts)
        out.append(_mixed(content[keep] * np.uint64(PRIMES[1]) + _mixed(keep.astype(np.uint64) + np.uint64((b + 2) << 40))))
    return np.concatenate(out)


def _node(found: np.ndarray) -> int:
    return np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64).item()


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _text_key() -> Column:
    """A hash by which a text can be found again."""
    return F.xxhash64(whole_text())


def document_sets(docs: DataFrame, n: int, percent: int, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``ids``, text_key, n_shingles, node (equal for equal sets) and the looked-at share of the hashes."""
    share = np.uint64(min(0.9, 2 * (100 - percent) / 100) * 2**64)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, n) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in found], pa.int64()),
                    _longs([s[: np.searchsorted(s, share)] for s in found]),
                ],
                [*batch.schema.names[:-1], "n_shingles", "node", "looked"],
            )

    rows = docs.select(*ids, _text_key().alias("text_key"), whole_text().alias("text"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(collect, f"{kept}, n_shingles bigint, node bigint, looked array<bigint>")


def _possible_partners(sets: DataFrame, percent: int) -> DataFrame:
    """One row (node, text_key) for each node that may have a partner."""
    own = (
        sets.select("node", F.explode("looked").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("other"))
        .where("node = other")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    nodes = sets.where("node is not null").groupBy("node").agg(F.min("text_key").alias("text_key"), F.min("n_shingles").alias("n_shingles"))
    return (
        nodes.join(own, "node", "left")
        .where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
        .select("node", "text_key")
    )


def _candidate_sets(docs: DataFrame, partners: DataFrame, n: int, percent: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, n) for t in batch.column("text").to_pylist()]
            found = [s for s in found if len(s)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_node(s) for s in found], pa.int64()),
                    pa.array([len(s) for s in found], pa.int64()),
                    _longs([part_signatures(s, percent) for s in found]),
                    pa.array([s.tobytes() for s in found], pa.binary()),
                ],
                ["node", "size", "parts", "shingles"],
            )

    keys = broadcast_if_bounded(partners.select("text_key").distinct())
    texts = docs.select(_text_key().alias("text_key"), whole_text().alias("text")).join(keys, "text_key", "left_semi").select("text")
    return texts.mapInArrow(collect, "node bigint, size bigint, parts array<bigint>, shingles binary")


def _groups(candidates: DataFrame) -> DataFrame:
    """(node, component): nodes that agree in a part, directly or through others."""
    parts = candidates.select("node", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("node").alias("v"), F.max("node").alias("last")).where("v < last").select("part", "v")
    edges = parts.join(broadcast_if_bounded(shared), "part").select(F.col("node").alias("u"), "v")
    return connected_components(edges)


def link_sets(sizes: np.ndarray, arrays: list[np.ndarray], percent: int, known: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets: pairs of positions, at most one fewer than sets.

    Sets that are equal in ``known`` are connected already.
    """
    if len(known) and (known == known[0]).all():
        return []
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    bitmaps = np.stack(
        [np.packbits((np.bincount((arrays[i] >> np.uint64(7)).astype(np.int64) % BITS, minlength=BITS) & 1).astype(bool)) for i in order]
    ).view(np.uint64)
    label, links = known[order], []
    reach = np.searchsorted(100 * sizes, np.ceil(10000 * sizes / percent), side="right")
    for i in range(len(sizes)):
        others = i + 1 + np.flatnonzero(label[i + 1 : reach[i]] != label[i])
        if not len(others):
            continue
        differ = np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(1, dtype=np.int64)
        both = sizes[others] + sizes[i]
        most = (both - differ) // 2
        for j in others[100 * most >= percent * (both - most)].tolist():
            if label[j] != label[i]:
                common = len(np.intersect1d(arrays[order[i]], arrays[order[j]], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    label[label == label[j]] = label[i]
                    links.append((int(order[i]), int(order[j])))
    return links


def _places(bands: Column, blocks: Column, main: bool) -> Column:
    """All blocks of the given bands."""
    return F.flatten(
        F.transform(
            bands,
            lambda band: F.transform(
                F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: F.struct(F.lit(main).alias("main"), band.alias("band"), b.alias("block"))
            ),
        )
    )


def _near_bands() -> Column:
    """The bands of size that hold all similar sets."""
    return F.array(*[F.col("band") + d for d in (-1, 0, 1)])


def _grouped_sets(candidates: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Each candidate once, with its group, the group's number of blocks, and its band of size."""
    count = groups.groupBy("component").agg(F.count("*").alias("members"))
    placed = groups.join(broadcast_if_bounded(count), "component").withColumn("blocks", F.ceil(F.col("members") / BLOCK))
    band = F.floor(F.log(F.col("size") + 0.5) / F.log(F.lit(100 / percent)))
    rows = candidates.dropDuplicates(["node"]).drop("parts").join(broadcast_if_bounded(placed), "node")
    return rows.select("component", "node", F.col("node").alias("label"), "size", "shingles", "blocks", band.alias("band"))


def _first_tiles(rows: DataFrame, bundles: int) -> DataFrame:
    """Small groups as a whole, several to a tile; blocks of large groups with the group's representatives."""

    def block_of(band: Column, block: Column) -> Column:
        return F.xxhash64("component", band, block)

    own = block_of(F.col("band"), F.pmod(F.xxhash64("node"), F.col("blocks")))
    members = rows.withColumn("tile", F.when(F.col("blocks") > 1, own).otherwise(F.pmod(F.xxhash64("component"), F.lit(bundles))))
    turn = F.row_number().over(Window.partitionBy("component", "band").orderBy(F.xxhash64("node", F.lit(1)), "node"))
    chosen = rows.where("blocks > 1").withColumn("turn", turn).where(F.col("turn") <= REPRESENTATIVES).drop("turn")
    blocks = F.transform(_places(_near_bands(), F.col("blocks"), False), lambda p: block_of(p["band"], p["block"]))
    return members.unionByName(chosen.withColumn("tile", F.explode(blocks)))


def _remaining_tiles(large: DataFrame, components: DataFrame) -> DataFrame:
    """Sets of large groups that are not all connected yet.

    The sets outside of a group's largest component, in blocks, meet each other and that
    component's blocks, whose own sets need no comparison among themselves.
    """
    found = broadcast_if_bounded(components.withColumnRenamed("component", "found"))
    rows = large.join(found, "node", "left").withColumn("label", F.coalesce("found", "node")).drop("found")
    counts = rows.groupBy("component", "label").agg(F.count("*").alias("n"))
    split = counts.groupBy("component").agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("all")).where("all > top.n")
    split = split.select(
        "component",
        F.col("top.label").alias("main"),
        F.ceil(F.col("top.n") / BLOCK).alias("main_blocks"),
        F.ceil((F.col("all") - F.col("top.n")) / BLOCK).alias("rest_blocks"),
    )
    in_main = F.col("label") == F.col("main")
    block = F.pmod(F.xxhash64("node"), F.when(in_main, F.col("main_blocks")).otherwise(F.col("rest_blocks")))
    me = F.struct(in_main.alias("main"), F.col("band"), block.alias("block"))
    rest = _places(_near_bands(), F.col("rest_blocks"), False)
    others = F.when(in_main, rest).otherwise(F.concat(rest, _places(_near_bands(), F.col("main_blocks"), True)))
    tiles = F.transform(others, lambda o: F.xxhash64("component", F.least(me, o), F.greatest(me, o)))
    return rows.join(broadcast_if_bounded(split), "component").withColumn("tile", F.explode(tiles))


def _links(tiles: DataFrame, percent: int) -> DataFrame:
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in tile.groupby("component"):
            nodes = group["node"].to_numpy()
            arrays = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            found += [(nodes[i], nodes[j]) for i, j in link_sets(group["size"].to_numpy(), arrays, percent, group["label"].to_numpy())]
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    needed = tiles.select("tile", "component", "node", "label", "size", "shingles")
    return needed.groupBy("tile").applyInPandas(compare, "u bigint, v bigint")


def similar_pairs(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (u, v) between nodes that connect every two similar sets."""
    partners = checkpoint_table(_possible_partners(sets, percent), "ngram-partners")
    candidates = checkpoint_table(_candidate_sets(docs, partners, n, percent), "ngram-sets")
    groups = _groups(candidates)
    rows = _grouped_sets(candidates, groups, percent)
    bundles = groups.count() // BLOCK * 4 + 8
    if groups.groupBy("component").count().where(F.col("count") > BLOCK).isEmpty():
        return _links(_first_tiles(rows.where("blocks = 1"), bundles), percent)
    rows = checkpoint_table(rows, "ngram-groups")
    links = checkpoint_table(_links(_first_tiles(rows, bundles), percent), "ngram-links")
    remaining = _remaining_tiles(rows.where("blocks > 1"), connected_components(links))
    return links.unionByName(_links(remaining, percent))


def _linked_rows(docs: DataFrame, n: int, percent: int, *ids: str) -> DataFrame:
    """The columns ``ids`` with n_shingles and component, null for texts without words."""
    sets = checkpoint_table(document_sets(docs, n, percent, ids), "ngram-documents")
    components = connected_components(similar_pairs(docs, sets, n, percent))
    return (
        sets.select(*ids, "n_shingles", "node")
        .join(broadcast_if_bounded(components), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )


def link_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, and the smallest doc_id that links lead to."""
    rows = _linked_rows(docs, n, percent, "doc_id")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest doc_id (null last); columns unchanged."""
    rows = with_row_identity(docs)
    linked = checkpoint_table(_linked_rows(rows, n, percent, "doc_id", ROW_FILE, ROW_INDEX).where("component is not null"), "linked-rows")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW_FILE, ROW_INDEX)
    several = linked.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first")).where("n > 1")
    place = F.struct(ROW_FILE, ROW_INDEX)
    later = linked.join(broadcast_if_bounded(several.select("component", f"first.{ROW_FILE}", f"first.{ROW_INDEX}").select(
        "component", F.struct(ROW_FILE, ROW_INDEX).alias("stays"))), "component").where(place != F.col("stays"))
    return drop_rows(rows, later).select(*docs.columns)
