"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets.

The universe of n-gram hashes is cut into segments. Two sets that differ in at
most D elements agree on some segment when there are more than D of them, so
equal segment subsets find every candidate pair. A segment may also carry the
subsets with one element left out; it then tolerates one difference and counts
twice. The plan follows the sizes of the sets:

* size bands fix how many segments a set is cut into, and the larger set of a
  pair names the band, so each set is indexed under its own band and under those
  of larger sets that it may be linked to;
* per band, a cost model on the number of sets chooses how many segments carry
  one-deletion neighbourhoods;
* each set indexes all its segments but looks up only as many as its own bound
  needs, the fullest first, since sparse segments agree by chance.

Sets that share a key with a looked-up segment are compared exactly, gathered
around the smallest set of the bucket; groups too large for one task are dealt
out as pairs of blocks. What remains are links, which connect components.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import partial
from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tifo.llm.components import connected_components
from tifo.llm.tables import read_table, saved, small_side, with_package, without_ids
from tifo.llm.words import gram_sets, mix

BAND_RATIO = 1.35
SPARE_SEGMENTS = 1.15
#: Up to so many segments, chances are counted exactly; beyond, empty segments are rare and their mean number does.
FEW_UNITS = 24
#: A comparison task takes at most two blocks of so many sets or n-grams.
BLOCK_SETS, BLOCK_GRAMS = 1500, 1_500_000
#: Comparing a chance pair costs as much as writing so many index rows.
PAIR_COST = 20
POSITIVE = 0x7FFFFFFFFFFFFFFF


def most_different(sizes: int, percent: int) -> int:
    """Largest symmetric difference of two linked sets whose sizes add up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def band_edges(largest: int) -> list[int]:
    """First size of every band, up to the one that holds ``largest``."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, ceil(edges[-1] * BAND_RATIO)))
    return edges


def forced_empty(single: int, double: int, load: float, spare: int) -> float:
    """Chance that a set has to look up a given segment that says nothing about it.

    Such a segment is empty, or holds one element and carries neighbourhoods. It is
    passed over as long as all of them together weigh no more than ``spare``.
    """
    one, two = exp(-load), exp(-2 * load) * (1 + 2 * load)
    weight = np.ones(1)
    for step, number, chance in ((1, single, one), (2, double, two)):
        for _ in range(number):
            longer = np.zeros(min(len(weight) + step, spare + 1))
            longer[:len(weight)] += (1 - chance) * weight[:len(longer)]
            longer[step:] += chance * weight[:max(0, len(longer) - step)]
            weight = longer
    return max(0.0, 1 - weight.sum())


def segment_plan(needed: int, size: int, sets: int) -> tuple[int, int]:
    """Into how many units a band cuts its sets, and how many pairs of units form a
    segment with one-deletion neighbourhoods.

    Every choice is priced by its index rows and by the chance pairs of unrelated
    sets that look up a segment which says nothing about either. Sets that may
    differ in one element only are indexed whole with their neighbours, so
    unrelated ones never meet.
    """
    if needed <= 2:
        return needed, needed - 1
    most, best = ceil(needed * SPARE_SEGMENTS), (float("inf"), 0, 0)
    for units in range(needed, most + 1) if most <= FEW_UNITS else (most,):
        load = size / units
        for double in range(units // 2 + 1):
            single = units - 2 * double
            rows = single + double * (2 * load + 1)
            if units <= FEW_UNITS:
                chance = forced_empty(single, double, load, units - needed)
            else:
                chance = max(0.0, single * exp(-load) + 2 * double * exp(-2 * load) * (1 + 2 * load) - 0.8 * (units - needed))
            price = sets * rows + PAIR_COST * sets * sets * chance * max(exp(-load) if single else 0.0, exp(-2 * load) * (1 + 2 * load) if double else 0.0)
            best = min(best, (price, units, double))
    return best[1:]


def plan_bands(edges: list[int], counts: dict[int, int], percent: int) -> list[tuple]:
    """Per band: first size, last size, number of double segments, segment edges, salts."""
    bands = []
    for number, (low, after) in enumerate(zip(edges[:-1], edges[1:])):
        high = after - 1
        needed = most_different(2 * high, percent) + 1
        near = counts.get(number, 0) + counts.get(number - 1, 0)
        units, double = segment_plan(needed, (low + high) // 2, near)
        shares = np.array([2] * double + [1] * (units - 2 * double))
        inner = [int(share) * (1 << 64) // units for share in np.cumsum(shares)[:-1]]
        salts = np.random.default_rng(number).integers(0, 1 << 64, len(shares), dtype=np.uint64, endpoint=False)
        bands.append((low, high, double, np.array(inner, np.uint64), salts))
    return bands


def index_rows(grams: np.ndarray, edges: list[int], bands: list[tuple], percent: int):
    """Segment keys of one sorted set, and whether each is looked up or only indexed."""
    size = len(grams)
    own = bisect_right(edges, size) - 1
    values = mix(grams)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
    for low, high, double, inner, salts in bands[own:]:
        largest = min(high, 100 * size // percent)
        bound = most_different(size + largest, percent)
        if largest < low:  # sets of this band and the next ones are too large to be linked
            break
        if not bound:  # no different set of this band can be linked
            continue
        cuts = np.concatenate(([0], np.searchsorted(grams, inner), [size]))
        filled = np.diff(cuts)
        subset = sums[cuts[1:]] - sums[cuts[:-1]] + salts
        weights = np.where(np.arange(len(salts)) < double, 2, 1)
        order = np.argsort(-filled / weights, kind="stable")
        looked_up = np.zeros(len(salts), bool)
        looked_up[order[:int(np.searchsorted(np.cumsum(weights[order]), bound + 1)) + 1]] = True
        yield mix(subset), looked_up
        if double:
            of = np.repeat(np.arange(double), filled[:double])
            yield mix(subset[of] - values[:len(of)]), looked_up[of]


def set_identity(grams: np.ndarray) -> tuple[int, int]:
    """Two 63-bit hashes of a whole set."""
    sums = np.array([mix(grams).sum(), mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()], np.uint64)
    first, second = mix(sums + np.uint64(len(grams))).tolist()
    return first & POSITIVE, second & POSITIVE


def _profiles(batches, size):
    for batch in batches:
        rows = [(len(g), *set_identity(g)) for g in gram_sets(batch["text"], size)]
        n, first, second = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([batch["doc_id"], pa.array(n, pa.int64()), pa.array(first, pa.int64()),
                               pa.array(second, pa.int64())], ["doc_id", "n_shingles", "set_id", "set_id2"])


def _index(batches, size, percent, edges, bands):
    seen = set()  # copies within a task are indexed once
    for batch in batches:
        keys, members, waiting = [], [], 0
        for grams in gram_sets(batch["text"], size):
            if not len(grams):
                continue
            name = set_identity(grams)[0]
            if name in seen:
                continue
            if len(seen) < 200_000:
                seen.add(name)
            for key, looked_up in index_rows(grams, edges, bands, percent):
                keys.append(key)
                members.append(np.where(looked_up, np.int64(name | -1 << 63), np.int64(name)))
                waiting += len(key)
            if waiting > 500_000:
                yield _key_batch(keys, members)
                keys, members, waiting = [], [], 0
        if keys:
            yield _key_batch(keys, members)


def _key_batch(keys, members):
    return pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(members))],
                           ["key", "member"])


def _sets(batches, size):
    for batch in batches:
        found = list(gram_sets(batch["text"], size))
        yield pa.record_batch([batch["doc_id"], pa.array([set_identity(g)[0] for g in found], pa.int64()),
                               pa.array([g.tobytes() for g in found], pa.binary())], ["doc_id", "name", "grams"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets, without comparing them pair by pair."""
    n = len(sets)
    grams, rows = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    times = np.diff(np.append(first, len(grams)))
    each = np.repeat(times, times)
    shared = np.zeros(n * n, np.int64)
    few = (each > 1) & (each <= 8)
    gram, row = grams[few], rows[few]
    for step in range(1, 8):
        same = gram[step:] == gram[:-step]
        if same.any():
            shared += np.bincount(row[:-step][same] * n + row[step:][same], minlength=n * n)
    shared = shared.reshape(n, n)
    shared = shared + shared.T
    column, row = np.repeat(np.arange(len(times)), times)[each > 8], rows[each > 8]
    if len(column):
        column = np.unique(column, return_inverse=True)[1]
        for at in range(0, int(column[-1]) + 1, 2048):
            a, b = np.searchsorted(column, [at, at + 2048])
            block = np.zeros((n, 2048), np.float32)
            block[row[a:b], column[a:b] - at] = 1
            shared += (block @ block.T).astype(np.int64)
    return shared


def links_within(table: pa.Table, percent: int) -> pa.Table:
    """Each set of a group that is linked within it, with the smallest id it leads to."""
    ids = table["doc_id"].to_numpy()
    grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
    ids, first = np.unique(ids, return_index=True)
    if len(ids) > 1:
        grams = [grams[i] for i in first]
        sizes = np.array([len(g) for g in grams])
        shared = shared_counts(grams)
        a, b = np.nonzero(100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared))
        root = np.arange(len(ids))
        while True:
            low = root.copy()
            np.minimum.at(low, a, root[b])
            low = low[low]
            if (low == root).all():
                break
            root = low
        moved = root != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})
    return pa.table({"a": ids[:0], "b": ids[:0]})


def near_duplicate_sets(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document the size of its n-gram set and its component of linked documents.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Words are runs of non-space characters with A-Z lower-cased; a text
    with fewer than ``words`` of them is one n-gram. Two documents are linked
    when their sets share at least ``percent`` of a hundred parts of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links, for every row. A null or blank text has no n-grams and stands
    alone. A null doc_id is linked with nothing and has a null component. Rows
    that repeat a doc_id each get a row.
    """
    texts = with_package(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    profiles = saved(texts.mapInArrow(partial(_profiles, size=words),
                                      "doc_id long, n_shingles long, set_id long, set_id2 long"))
    sets = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "set_id2")
            .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size")))

    edges = band_edges(sets.agg(F.max("size")).first()[0] or 1)
    band = F.lit(0)
    for number, edge in enumerate(edges[1:], 1):
        band = F.when(F.col("size") >= edge, number).otherwise(band)
    counts = {r[0]: r[1] for r in sets.groupBy(band.alias("band")).count().collect()}
    bands = plan_bands(edges, counts, percent)

    keys = texts.where("doc_id is not null").mapInArrow(
        partial(_index, size=words, percent=percent, edges=edges, bands=bands), "key long, member long")
    # Members with a looked-up segment are negative and come first in a bucket.
    bucket = Window.partitionBy("key").orderBy("member")
    near = saved(keys.select(F.first("member").over(bucket).alias("pivot"), "member").where("pivot < 0")
                 .select(*(F.col(c).bitwiseAND(F.lit(POSITIVE)).alias(c) for c in ("pivot", "member")))
                 .where("pivot <> member").distinct())

    links = connected_components(_verified(texts, sets, near, words, percent))
    named = (sets.join(links, sets["first_id"] == links["id"], "left")
             .select("set_id", "set_id2", F.coalesce("component_id", "first_id").alias("component_id")))
    alone = F.expr("n_shingles = 0 or doc_id is null")
    return (profiles.where(~alone).join(named, ["set_id", "set_id2"]).select("doc_id", "n_shingles", "component_id")
            .union(profiles.where(alone).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def _verified(texts: DataFrame, sets: DataFrame, near: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among the sets gathered around each pivot, by exact comparison."""
    groups = near.union(near.select("pivot", F.col("pivot").alias("member")).distinct())
    sized = groups.join(sets.select(F.col("set_id").alias("member"), "size"), "member")
    blocks = (sized.groupBy("pivot").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS),
                                                    F.ceil(F.sum("size") / BLOCK_GRAMS)).alias("blocks")))
    own = F.pmod(F.xxhash64("member"), "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (groups.join(blocks, "pivot").select("pivot", "member", own.alias("own"), other.alias("other"))
             .select("pivot", "member", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    wanted = small_side(sets.join(groups.select(F.col("member").alias("set_id")).distinct(), "set_id")
                        .select(F.col("first_id").alias("wanted_id")))
    grams = (texts.join(wanted, texts["doc_id"] == wanted["wanted_id"], "left_semi")
             .mapInArrow(partial(_sets, size=words), "doc_id long, name long, grams binary"))

    def links(group: pa.Table) -> pa.Table:
        return links_within(group, percent)

    return (dealt.join(grams, dealt["member"] == grams["name"]).select("pivot", "one", "two", "doc_id", "grams")
            .groupBy("pivot", "one", "two").applyInArrow(links, "a long, b long"))


def document_components(spark: SparkSession, tables_root: str) -> DataFrame:
    """Documents linked by 85 of 100 shared four-word shingles, with their component."""
    return near_duplicate_sets(read_table(spark, tables_root, "documents"), words=4, percent=85)


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest doc_id, of every linked group.

    Documents without words and rows with a null doc_id stay.
    """
    found = near_duplicate_sets(docs, words, percent)
    return without_ids(docs, found.where("doc_id <> component_id").select("doc_id"))
