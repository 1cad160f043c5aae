"""Per-pair sums over shared dates, as a blocked Gramian instead of a self-join on date.

Joining per-(date, code) cells on date emits every code pair for every date:
K^2 x D rows, all pairs of one date in one task. Here cells are grouped by
(date block, code-tile pair) instead. Each group holds at most
``block_days`` dates of two tiles of at most ``tile_codes`` codes, whatever
the data size; it turns them into small dense matrices and emits one row of
partial sums per code pair that shares a date in the block. A final
aggregation adds the blocks up. The intermediate is K^2 x D / block_days rows,
and no task ever holds more than one bounded block.

Cells carry the moments of their rows: c (rows), v (non-NULL values), s (sum)
and q (sum of squares). For a code pair (a, b) the sums over all row pairs on
shared dates are

    pairs = sum c_a c_b, n = sum v_a v_b, sx = sum s_a v_b, sy = sum v_a s_b,
    sxx = sum q_a v_b, syy = sum v_a q_b, sxy = sum s_a s_b,

which are entries of the matrix products C'C, V'V, S'V, Q'V and S'S.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMS = ("pairs", "n", "sx", "sy", "sxx", "syy", "sxy")
_PARTIAL_SCHEMA = ("currency1 string, currency2 string, "
                   + ", ".join(f"{c} double" for c in SUMS))


def _block_products(pdf):
    """Partial pair sums of one (date block, tile pair) group of cells."""
    left = pdf[pdf["_side"] == 0]
    right = pdf[pdf["_side"] == 1]
    dates = np.unique(pdf["trade_date"].to_numpy())
    pos = {d: i for i, d in enumerate(dates)}

    def dense(part):
        codes = np.unique(part["code"].to_numpy())
        col = {c: i for i, c in enumerate(codes)}
        r = np.fromiter((pos[d] for d in part["trade_date"]), dtype=np.int64, count=len(part))
        k = np.fromiter((col[c] for c in part["code"]), dtype=np.int64, count=len(part))
        mats = {}
        for name in ("c", "v", "s", "q"):
            m = np.zeros((len(dates), len(codes)))
            m[r, k] = part[name].to_numpy(dtype=float)
            mats[name] = m
        return codes, mats

    a_codes, a = dense(left)
    b_codes, b = dense(right)
    same_tile = bool(pdf["_same"].iloc[0])
    sums = {
        "pairs": a["c"].T @ b["c"], "n": a["v"].T @ b["v"],
        "sx": a["s"].T @ b["v"], "sy": a["v"].T @ b["s"],
        "sxx": a["q"].T @ b["v"], "syy": a["v"].T @ b["q"],
        "sxy": a["s"].T @ b["s"],
    }
    ia, ib = np.nonzero(sums["pairs"] > 0)
    ca, cb = a_codes[ia], b_codes[ib]
    keep = ca < cb if same_tile else ca != cb
    ia, ib, ca, cb = ia[keep], ib[keep], ca[keep], cb[keep]
    swap = ca > cb
    out = {"currency1": np.where(swap, cb, ca), "currency2": np.where(swap, ca, cb)}
    mirrored = {"sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx"}
    for name in SUMS:
        own = sums[name][ia, ib]
        other = sums[mirrored.get(name, name)][ia, ib]
        out[name] = np.where(swap, other, own)
    return pd.DataFrame(out, columns=["currency1", "currency2", *SUMS])


def tile_count(cells: DataFrame, key: str, tile_codes: int) -> Column:
    """So many tiles that each holds about ``tile_codes`` codes, as a value that the query itself computes."""
    # A constant key keeps the last step of the count out of a single-partition exchange.
    tiles = cells.groupBy(F.lit(1)).agg(F.ceil(F.count_distinct(key) / tile_codes).cast("int").alias("tiles"))
    return F.greatest(F.coalesce(tiles.select("tiles").scalar(), F.lit(1)), F.lit(1))


def routed(cells: DataFrame, key: str, tiles: Column) -> DataFrame:
    """Every cell once for each pair of tiles that it takes part in: columns _t1 <= _t2, _side and _same.

    A cell of tile t meets every tile u in group (min(t, u), max(t, u)), on the left side when
    t <= u; in its own tile's group it plays both sides. One explode keeps a single pass over the cells.
    """
    cells = cells.withColumn("_tiles", tiles).withColumn("_t", F.pmod(F.xxhash64(key), F.col("_tiles")).cast("int"))
    t = F.col("_t")

    def route(u: Column, side: Column) -> Column:
        return F.struct(F.least(t, u).alias("t1"), F.greatest(t, u).alias("t2"), side.alias("side"), (t == u).alias("same"))

    routes = F.concat(F.transform(F.sequence(F.lit(0), F.col("_tiles") - 1), lambda u: route(u, F.when(t <= u, 0).otherwise(1))),
                      F.array(route(t, F.lit(1))))
    return cells.withColumn("_r", F.explode(routes)).withColumns(
        {"_t1": F.col("_r.t1"), "_t2": F.col("_r.t2"), "_side": F.col("_r.side"), "_same": F.col("_r.same")}).drop("_r", "_t", "_tiles")


def pair_sums(cells: DataFrame, key: str = "target_currency", block_days: int = 32,
              tiles: int | None = None, tile_codes: int = 256) -> DataFrame:
    """Per code pair (currency1 < currency2) sharing a date: the seven pair sums.

    ``cells`` has one row per (trade_date, key) with moments c, v, s, q and a
    non-NULL key. Codes are hashed into ``tiles`` tiles (by default enough for
    about ``tile_codes`` codes each, counted within the query);
    each cell is sent to the groups of the tile pairs that contain its tile.
    """
    days = F.datediff("trade_date", F.lit("1970-01-01").cast("date"))
    count = tile_count(cells, key, tile_codes) if tiles is None else F.lit(tiles)
    groups = routed(cells.select("trade_date", F.col(key).alias("code"), "c", "v", "s", "q",
                                 F.floor(days / block_days).alias("_block")), "code", count)
    partial = groups.groupBy("_block", "_t1", "_t2").applyInPandas(_block_products, _PARTIAL_SCHEMA)
    return partial.groupBy("currency1", "currency2").agg(
        *[(F.sum(c).cast("long") if c == "pairs" else F.sum(c)).alias(c) for c in SUMS])


MOMENTS = "currency1 string, currency2 string, S1 double, Q1 double, const1 boolean, S2 double, Q2 double, const2 boolean, P double"


def full_matrix_moments(cells: DataFrame, key: str = "target_currency", value: str = "daily_return",
                        tiles: int | None = None, tile_codes: int = 256) -> DataFrame:
    """For every ordered pair of codes: sums S and sums of squares Q of both, whether each is constant, and the product sum P.

    ``cells`` has one non-NULL value per (trade_date, key) and ``D``, the number of dates of the
    grid; missing cells are 0. Each pair of tiles is one group that writes its whole block of the
    matrix, so the number of tasks grows with the codes. A group is read in date order, so a task holds
    the sums of two tiles and a few dates at a time, however long the calendar is.
    """
    count = tile_count(cells, key, tile_codes) if tiles is None else F.lit(tiles)
    groups = routed(cells.select(F.unix_date("trade_date").alias("day"), F.col(key).alias("code"), F.col(value).alias("x"), "D"),
                    "code", count)
    in_order = groups.repartition("_t1", "_t2").sortWithinPartitions("_t1", "_t2", "day")
    return in_order.groupBy("_t1", "_t2").applyInPandas(_matrix_block, MOMENTS)


def _whole_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, which come by day, in frames that never part the rows of a day."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        if not rows["day"].is_monotonic_increasing:
            raise ValueError("the cells of a pair of tiles must come in date order")
        last = rows["day"] == rows["day"].iloc[-1]
        if not last.all():
            yield rows[~last]
        rest = rows[last]
    if rest is not None:
        yield rest


class _Tile:
    """Running sums, sums of squares, minima and maxima of one tile's codes; a code is 0 on days without a cell."""

    def __init__(self):
        self.places, self.moments = {}, np.zeros((4, 0))

    def add(self, codes: pd.Series, at: np.ndarray, x: pd.Series, days: int, first: bool) -> np.ndarray:
        """Take in the next ``days`` days; returns their values, one column for each code so far."""
        for code in codes.unique():
            self.places.setdefault(code, len(self.places))
        start = np.array([[0.0], [0.0], [np.inf], [-np.inf]]) if first else np.zeros((4, 1))
        self.moments = np.hstack([self.moments, np.repeat(start, len(self.places) - self.moments.shape[1], axis=1)])
        grid = np.zeros((days, len(self.places)))
        grid[at, codes.map(self.places).to_numpy(dtype=int)] = x
        total, squares, low, high = self.moments
        self.moments = np.stack([total + grid.sum(axis=0), squares + (grid**2).sum(axis=0),
                                 np.minimum(low, grid.min(axis=0)), np.maximum(high, grid.max(axis=0))])
        return grid

    def columns(self, gaps: bool) -> tuple[np.ndarray, ...]:
        """Codes, sums, sums of squares, and whether each code is constant; ``gaps``: some days had no cell of any code."""
        total, squares, low, high = self.moments
        if gaps:
            low, high = np.minimum(low, 0), np.maximum(high, 0)
        return np.array(list(self.places), dtype=object), total, squares, low == high


def _matrix_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One block of the matrix, and its mirror image unless it lies on the diagonal."""
    tiles, product, seen = (_Tile(), _Tile()), np.zeros((0, 0)), 0
    for rows in _whole_days(batches):
        days, at = np.unique(rows["day"], return_inverse=True)
        grids = []
        for side, tile in enumerate(tiles):
            own = (rows["_side"] == side).to_numpy()
            grids.append(tile.add(rows["code"][own], at[own], rows["x"][own], len(days), first=not seen))
        new = grids[0].T @ grids[1]
        new[:product.shape[0], :product.shape[1]] += product
        product, seen = new, seen + len(days)
        same, total = rows["_same"].iloc[0], rows["D"].iloc[0]
    left, right = (tile.columns(gaps=seen < total) for tile in tiles)
    yield from _matrix_rows(left, right, product)
    if not same:
        yield from _matrix_rows(right, left, product.T)


def _matrix_rows(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], product: np.ndarray,
                 step: int = 32) -> Iterator[pd.DataFrame]:
    """The block in long form, ``step`` of its left codes at a time."""
    names = [field.split(" ")[0] for field in MOMENTS.split(", ")]
    for start in range(0, len(product), step):
        part = product[start:start + step]
        i, j = (k.reshape(-1) for k in np.indices(part.shape))
        (code1, *of1), (code2, *of2) = ([m[start:][i] for m in left], [m[j] for m in right])
        yield pd.DataFrame(dict(zip(names, [code1, code2, *of1, *of2, part.reshape(-1)])))
