"""Dot products of all pairs of sparse vectors, block by block.

A join on the shared dimensions makes one row per pair and dimension, and all of
them have to be shuffled before they can be summed.  Here the items are dealt over
blocks, each packed into one row, and every task multiplies pairs of blocks.  The
sums of a pair are complete where they are made, so only results leave the task:
each item's best partners, or the finished pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.sources.workdir import materialize

# Values are ranked after rounding to this many decimals, so that floating-point
# noise in summation order cannot reorder ties.
RANK_DECIMALS = 6

# A task holds a few tables of BLOCK_ITEMS x BLOCK_ITEMS numbers.
BLOCK_ITEMS = 4096
BLOCK_CELLS = 3_000_000
# A task meets partners with so many cells, which it holds in memory.
TASK_CELLS = 12_000_000
# Small inputs are cut further, so that there is work for several tasks.
SMALL_BLOCK_CELLS = 20_000
SMALL_BLOCKS = 8
# So many products are formed, rows ranked and pairs handed on at once.
CHUNK = 4_000_000
STRIP = 256
ROWS = 100_000

PACKED = "block int, items binary, layers binary, dims binary, places binary, vals binary"
KINDS = {"items": np.int64, "layers": np.int64, "dims": np.int64, "places": np.int32, "vals": np.float64}


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block: its item ids in order, where each layer ends, and its cells by layer and dimension."""
    block, item, layer, dim, value = (table.column(c).to_numpy() for c in ("block", "item", "layer", "dim", "value"))
    items, places = np.unique(item, return_inverse=True)
    order = np.lexsort((dim, layer))
    packed = [items, np.cumsum(np.bincount(layer)), dim[order], places[order], value[order]]
    arrays = [pa.array([x.astype(kind).tobytes()], pa.binary()) for x, kind in zip(packed, KINDS.values())]
    return pa.table([pa.array(block[:1], pa.int32()), *arrays], names=["block", *KINDS])


def _packed(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Stores ``vectors`` as one row per block; also gives the number of blocks and of cells."""
    size = vectors.agg(F.countDistinct("item").alias("items"), F.count(F.lit(1)).alias("cells")).first()
    small = min(SMALL_BLOCKS, size["cells"] // SMALL_BLOCK_CELLS)
    n = 1 + max(size["items"] // BLOCK_ITEMS, size["cells"] // BLOCK_CELLS, small)
    block = F.pmod(F.xxhash64("item"), F.lit(n)).cast("int")
    cells = vectors.select(block.alias("block"), "item", "layer", "dim", "value").repartitionByRange(n, "block")
    return materialize(cells.groupBy("block").applyInArrow(_pack, PACKED)), n, size["cells"]


def _layers(batch: pa.RecordBatch, row: int, side: str, n: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """A packed block: its item ids, and ``dims, places, vals`` of each of ``n`` layers."""
    items, ends, *cells = (np.frombuffer(batch.column(side + c)[row].as_buffer(), kind) for c, kind in KINDS.items())
    ends = [0, *ends, *[len(cells[0])] * (n - len(ends))]
    return items, [tuple(x[i:j] for x in cells) for i, j in zip(ends, ends[1:])]


def _products(left: tuple, right: tuple, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of items that meet in a dimension, as ``place in left * width + place in right``, and their products."""
    (dims, places, values), (other_dims, other_places, other_values) = left, right
    starts = np.flatnonzero(np.diff(other_dims, prepend=other_dims[:1] - 1))
    if not len(starts):
        return
    shared = np.minimum(np.searchsorted(other_dims[starts], dims), len(starts) - 1)
    met = np.flatnonzero(other_dims[starts][shared] == dims)
    first, meets = starts[shared[met]], np.diff(starts, append=len(other_dims))[shared[met]]
    ends = np.cumsum(meets)
    start = done = 0
    while start < len(met):
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK, "right")))
        n, cells = meets[start:stop], met[start:stop]
        partner = np.arange(n.sum()) + np.repeat(first[start:stop] - (ends[start:stop] - n - done), n)
        pairs = np.repeat(places[cells].astype(np.int64) * width, n) + other_places[partner]
        yield pairs, np.repeat(values[cells], n) * other_values[partner]
        start, done = stop, ends[stop - 1]


def _ranked(dots: np.ndarray, distances: bool) -> np.ndarray:
    """Values as they are compared, in units of the last decimal that counts; as 1 - value if ``distances`` is set."""
    scale = 10**RANK_DECIMALS
    return scale - np.floor((1 - dots) * scale + 0.5) if distances else np.floor(dots * scale + 0.5)


def _promising(dots: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of the ``dots`` that aren't 0 and reach their row's floor.

    A row with many of them gets a higher floor, which its ``k`` largest still reach.
    """
    found = []
    for start in range(0, len(dots), STRIP):
        strip, floor = dots[start : start + STRIP], floors[start : start + STRIP]
        reached = (strip >= floor[:, None]) & (strip != 0)
        if (many := np.flatnonzero(reached.sum(1) > 2 * k)).size:
            least = np.partition(strip[many], -k, axis=1)[:, -k] - 2 * 10**-RANK_DECIMALS
            floor[many] = np.where(least > 0, np.maximum(least, floor[many]), floor[many])
            reached[many] &= strip[many] >= floor[many, None]
        row, place = np.nonzero(reached)
        found.append((row + start, place))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best(found: list[tuple[np.ndarray, ...]], floors: np.ndarray, k: int, distances: bool) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each row in ``found`` (``row, partner, dots``), and negative ones if fewer are positive.

    Sets the floors that further partners have to reach.
    """
    row, partner, dots = (np.concatenate(x, axis=-1) for x in zip(*found))
    rank = _ranked(dots.mean(0), distances)
    order = np.lexsort((partner, -rank, row))
    row, partner, dots, rank = row[order], partner[order], dots[:, order], rank[order]
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(floors)))[row]
    positive = np.bincount(row[rank > 0], minlength=len(floors))
    last = (place == k - 1) & (rank > 0)
    floors[row[last]] = (rank[last] - 1) / 10**RANK_DECIMALS
    keep = np.where(rank >= 0, place < k, positive[row] < k)
    return row[keep], partner[keep], dots[:, keep]


def _summed(left: tuple, right: tuple, height: int, width: int) -> np.ndarray:
    """Dot products of all items of two blocks, one row for each of ``left``."""
    dots = None
    for pairs, products in _products(left, right, width):
        sums = np.bincount(pairs, products, height * width)
        dots = sums if dots is None else np.add(dots, sums, out=dots)
    return (np.zeros(height * width) if dots is None else dots).reshape(height, width)


def _crossed(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of packed blocks, without a shuffle."""
    sides = [df.select([F.col(c).alias(side + c) for c in df.columns]) for df, side in ((left, "l_"), (right, "r_"))]
    return sides[0].hint("shuffle_replicate_nl").crossJoin(sides[1])


def best_pairs(
    vectors: DataFrame,
    k: int,
    names: tuple[str, ...] = ("dot",),
    distances: bool = False,
    queries: DataFrame | None = None,
    partners: DataFrame | None = None,
) -> DataFrame:
    """``a, b, <names>``: dot products of pairs that hold each item's ``k`` best partners ``b``.

    ``vectors`` is ``item, dim, value`` (numbers) and should be stored.  With several
    ``names`` it has a column ``layer`` from 0; each layer has its own product, and
    their mean decides.  Values are compared rounded to RANK_DECIMALS, as 1 - value if
    ``distances`` is set, ties by the smaller id.  A task compares its items with up to
    TASK_CELLS cells of partners and gives their best, so the result of larger inputs
    has to be ranked once more.  Pairs with product 0 are left out.  Pairs below 0 are
    all there for items with fewer than ``k`` above.

    ``queries`` and ``partners`` (``item``) restrict ``a`` and ``b``.
    """
    vectors = vectors if "layer" in vectors.columns else vectors.withColumn("layer", F.lit(0))

    def side(only: DataFrame | None) -> tuple[DataFrame, int, int]:
        return _packed(vectors if only is None else materialize(vectors.join(only.select("item").distinct(), "item", "left_semi")))

    left, n_blocks, _ = packed = side(queries)
    right, _, n_cells = packed if queries is None and partners is None else side(partners)
    parts = -(-n_cells // TASK_CELLS)
    if parts <= 1:
        # Few cells are read as few partitions; each block is to have a task of its own.
        left = left.repartitionByRange(n_blocks, "block")
    blocks = _crossed(left, right.coalesce(max(parts, 1)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((batch, i) for batch in batches for i in range(batch.num_rows))
        for _, group in groupby(rows, lambda r: r[0].column("l_block")[r[1]].as_py()):
            found, floors, ranked = [], None, 0
            for batch, i in group:
                (items, cells), (others, other_cells) = (_layers(batch, i, side, len(names)) for side in ("l_", "r_"))
                floors = np.full(len(items), -np.inf) if floors is None else floors
                dots = [_summed(*sides, len(items), len(others)) for sides in zip(cells, other_cells)]
                _, *same = np.intersect1d(items, others, assume_unique=True, return_indices=True)
                for layer in dots:
                    layer[tuple(same)] = 0
                row, place = _promising(np.mean(dots, axis=0) if len(names) > 1 else dots[0], floors, k)
                found.append((row, others[place], np.stack([layer[row, place] for layer in dots])))
                if sum(len(x[0]) for x in found) > 2 * ranked:
                    found = [_best(found, floors, k, distances)]
                    ranked = len(found[0][0])
            row, partner, dots = _best(found, floors, k, distances)
            yield pa.RecordBatch.from_arrays([items[row], partner, *dots], ["a", "b", *names])

    return blocks.mapInArrow(multiply, "a long, b long, " + ", ".join(f"{name} double" for name in names))


def all_pairs(vectors: DataFrame) -> DataFrame:
    """``a, b, dot, common`` for every ordered pair that shares a dimension; ``vectors`` as for ``best_pairs``.

    Each pair is computed once and given in both orders.
    """
    packed, _, _ = _packed(vectors.withColumn("layer", F.lit(0)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (items, [cells]), (others, [other_cells]) = (_layers(batch, i, side, 1) for side in ("l_", "r_"))
                dots, common = np.zeros(len(items) * len(others)), np.zeros(len(items) * len(others), np.int64)
                for pairs, products in _products(cells, other_cells, len(others)):
                    dots += np.bincount(pairs, products, len(dots))
                    common += np.bincount(pairs, minlength=len(dots))
                shared = np.flatnonzero(common)
                if batch.column("l_block")[i] == batch.column("r_block")[i]:
                    shared = shared[shared // len(others) < shared % len(others)]
                for start in range(0, len(shared), ROWS):
                    pair = shared[start : start + ROWS]
                    columns = [items[pair // len(others)], others[pair % len(others)], dots[pair], common[pair]]
                    yield pa.RecordBatch.from_arrays(columns, ["a", "b", "dot", "common"])

    pairs = _crossed(packed, packed).where("l_block <= r_block").mapInArrow(multiply, "a long, b long, dot double, common long")
    swapped = F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "dot", "common")
    both = F.explode(F.array(F.struct("a", "b", "dot", "common"), swapped)).alias("p")
    return pairs.select(both).select("p.*")
