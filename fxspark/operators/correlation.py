"""Return correlations: pooled by region or market group, per currency pair, and full matrices.

Everything is computed from per-cell moments instead of materialised row
pairs. A cell is one (trade_date, currency); its moments are

    c = rows, v = non-NULL returns, s = sum of returns, q = sum of squared returns.

For two cells on the same date, the sums over all row pairs whose returns are
both non-NULL are products of these moments (pairs = c_a c_b, n = v_a v_b,
sum x = s_a v_b, sum xy = s_a s_b, ...), so repeated rows (revised rates)
are counted exactly as a row-level self-join would count them.

* Pooled correlations (regions, market groups) first add cell moments up per
  (date, label), then join labels on date: G^2 x D small rows instead of
  K^2 x D row pairs.
* Pair correlations and the zero-filled matrices need one value per currency
  pair. They sum cell products as a blocked Gramian over (date block, code
  tile) groups of bounded size, never joining all currencies of a date with
  each other. The output is quadratic in the number of currencies by
  definition; pass a watchlist of codes to bound it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxspark import lookups
from fxspark.functions.columns import label_lookup, pearson_from_moments, round_half_up, strength_band
from fxspark.operators.pairwise import full_matrix_moments, pair_sums


def cell_moments(rates: DataFrame, key: str = "target_currency",
                 value: str = "daily_return") -> DataFrame:
    """Per (trade_date, key): rows c, non-NULL values v, sum s and sum of squares q."""
    x = F.col(value)
    return rates.groupBy("trade_date", key).agg(
        F.count(F.lit(1)).alias("c"),
        F.count(x).alias("v"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("s"),
        F.coalesce(F.sum(x * x), F.lit(0.0)).alias("q"),
    )


def _pooled_label_correlation(rates: DataFrame, label: Column, same_label: bool,
                              names: tuple[str, str, str, str], digits: int | None,
                              exclude: Sequence[str] = ()) -> DataFrame:
    """Pooled correlation over all same-day pairs of distinct currencies of two labels.

    With ``same_label`` the pair (label, label) is included and every ordered
    pair of distinct currencies inside it counts, as a row-level self-join on
    ``x.code <> y.code`` would count them; the products of a currency with
    itself are subtracted through the per-label self terms.
    """
    l1, l2, corr_name, count_name = names
    rows = rates.where(F.col("target_currency").isNotNull())
    if exclude:
        rows = rows.where(~F.col("target_currency").isin(*exclude))
    cells = cell_moments(rows).withColumn("label", label)
    per_label = cells.groupBy("trade_date", "label").agg(
        F.sum("c").alias("C"), F.sum("v").alias("V"), F.sum("s").alias("S"), F.sum("q").alias("Q"),
        F.sum(F.col("c") * F.col("c")).alias("cc"), F.sum(F.col("v") * F.col("v")).alias("vv"),
        F.sum(F.col("s") * F.col("v")).alias("sv"), F.sum(F.col("q") * F.col("v")).alias("qv"),
        F.sum(F.col("s") * F.col("s")).alias("ss"),
    )
    a, b = per_label.alias("a"), per_label.alias("b")
    cond = (F.col("a.trade_date") == F.col("b.trade_date")) & (
        (F.col("a.label") <= F.col("b.label")) if same_label else (F.col("a.label") < F.col("b.label")))
    joined = a.join(b, cond)
    e = (F.col("a.label") == F.col("b.label")).cast("double") if same_label else F.lit(0.0)

    def ab(x: str, y: str) -> Column:
        return F.col(f"a.{x}") * F.col(f"b.{y}")

    sums = joined.groupBy(F.col("a.label").alias(l1), F.col("b.label").alias(l2)).agg(
        F.sum(ab("C", "C") - e * F.col("a.cc")).cast("long").alias("pairs"),
        F.sum(ab("V", "V") - e * F.col("a.vv")).alias("n"),
        F.sum(ab("S", "V") - e * F.col("a.sv")).alias("sx"),
        F.sum(ab("V", "S") - e * F.col("a.sv")).alias("sy"),
        F.sum(ab("Q", "V") - e * F.col("a.qv")).alias("sxx"),
        F.sum(ab("V", "Q") - e * F.col("a.qv")).alias("syy"),
        F.sum(ab("S", "S") - e * F.col("a.ss")).alias("sxy"),
    ).where(F.col("pairs") > 0)
    r = pearson_from_moments(*[F.col(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    return sums.select(l1, l2, round_half_up(r, digits).alias(corr_name),
                       F.col("pairs").alias(count_name))


def region_correlation(rates: DataFrame,
                       regions: dict[str, tuple[str, ...]] = lookups.REGIONS,
                       exclude: Sequence[str] = (lookups.DEFAULT_BASE,)) -> DataFrame:
    """Pooled same-day return correlation between currencies of two different regions.

    ``overlapping_days`` counts row pairs, including those with NULL returns.
    Unrounded; ordered by absolute correlation, strongest first, NULLs last.
    """
    out = _pooled_label_correlation(
        rates, label_lookup("target_currency", regions), same_label=False,
        names=("region1", "region2", "inter_region_correlation", "overlapping_days"),
        digits=None, exclude=exclude)
    return out.orderBy(F.abs("inter_region_correlation").desc_nulls_last(), "region1", "region2")


def group_correlation(rates: DataFrame,
                      groups: dict[str, tuple[str, ...]] = lookups.MARKET_GROUPS,
                      digits: int | None = 4) -> DataFrame:
    """Pooled return correlation between and within market groups, rounded to ``digits``."""
    out = _pooled_label_correlation(
        rates, label_lookup("target_currency", groups), same_label=True,
        names=("group1", "group2", "inter_group_correlation", "overlapping_pairs"),
        digits=digits)
    return out.orderBy("group1", "group2")


def pair_moments(rates: DataFrame, codes: Sequence[str] | None = None,
                 watchlist: Sequence[str] | None = None) -> DataFrame:
    """Per currency pair (currency1 < currency2) with a shared date: pair count and moments.

    Cells are pre-aggregated per (date, currency), so repeated rows never
    multiply rows, and the pairs are summed as a blocked Gramian (see
    ``pairwise.pair_sums``) rather than by joining every currency of a date
    with every other. ``codes`` keeps pairs within a list, ``watchlist`` pairs
    with at least one member on it.
    """
    rows = rates.where(F.col("target_currency").isNotNull())
    if codes is not None:
        rows = rows.where(F.col("target_currency").isin(*codes))
    cells = cell_moments(rows)
    sums = pair_sums(cells) if watchlist is None else watched_pair_sums(cells, watchlist)
    return sums.withColumnRenamed("pairs", "overlapping_days")


def watched_pair_sums(cells: DataFrame, watchlist: Sequence[str]) -> DataFrame:
    """The sums of ``pairwise.pair_sums`` for pairs with a currency on the watchlist.

    Only the listed currencies' cells meet the others of their date, so the work
    grows with the panel times the list, not with the square of the panel.
    """
    marked = cells.withColumn("watched", F.coalesce(F.col("target_currency").isin(*watchlist), F.lit(False)))
    a, b = marked.where("watched").alias("a"), marked.alias("b")
    own, other = F.col("a.target_currency"), F.col("b.target_currency")
    # Two listed currencies meet once, in text order.
    pairs = a.join(b, (F.col("a.trade_date") == F.col("b.trade_date")) & (own != other)
                   & ((own < other) | ~F.col("b.watched")))
    # x is the first currency of the pair in text order, y the second.
    x = {m: F.when(own < other, F.col(f"a.{m}")).otherwise(F.col(f"b.{m}")) for m in "cvsq"}
    y = {m: F.when(own < other, F.col(f"b.{m}")).otherwise(F.col(f"a.{m}")) for m in "cvsq"}
    products = {"pairs": ("c", "c"), "n": ("v", "v"), "sx": ("s", "v"), "sy": ("v", "s"),
                "sxx": ("q", "v"), "syy": ("v", "q"), "sxy": ("s", "s")}
    return pairs.groupBy(F.least(own, other).alias("currency1"), F.greatest(own, other).alias("currency2")).agg(
        *(F.sum(x[i] * y[j]).alias(name) for name, (i, j) in products.items()))


def pair_correlations(rates: DataFrame, codes: Sequence[str] | None = None,
                      watchlist: Sequence[str] | None = None) -> DataFrame:
    """Unfiltered, unrounded shared-date correlation per currency pair."""
    m = pair_moments(rates, codes, watchlist)
    r = pearson_from_moments(*[F.col(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    return m.select("currency1", "currency2", r.alias("correlation"), "overlapping_days")


def pair_correlation(rates: DataFrame, min_overlap: int = 50, min_abs: float = 0.3,
                     digits: int | None = 4, codes: Sequence[str] | None = None,
                     watchlist: Sequence[str] | None = None) -> DataFrame:
    """Shared-date return correlation per pair, kept above both thresholds, with a strength label.

    Thresholds and the label use the unrounded value; the published value is
    rounded to ``digits``; ordered by absolute rounded value, strongest first.
    """
    pairs = pair_correlations(rates, codes, watchlist)
    kept = pairs.where((F.col("overlapping_days") > min_overlap) & (F.abs("correlation") > min_abs))
    out = kept.select(
        "currency1", "currency2",
        round_half_up("correlation", digits).alias("correlation"),
        "overlapping_days",
        strength_band("correlation").alias("correlation_strength"),
    )
    return out.orderBy(F.abs("correlation").desc_nulls_last(), "currency1", "currency2")


def return_cells(frame: DataFrame) -> DataFrame:
    """Mean non-NULL return per (trade_date, currency); cells with none are left out."""
    return (frame.where(F.col("target_currency").isNotNull() & F.col("daily_return").isNotNull())
            .groupBy("trade_date", "target_currency")
            .agg(F.avg("daily_return").alias("daily_return")))


def return_dates(frame: DataFrame) -> DataFrame:
    """Dates with at least one non-NULL return (rows of any code, NULL included)."""
    return frame.where(F.col("daily_return").isNotNull()).select("trade_date").distinct()


def returns_pivot(frame: DataFrame) -> DataFrame:
    """Long form of the date x currency return grid: duplicates averaged, gaps 0.

    Dates and currencies are those having at least one non-NULL return. Every currency unfolds the
    calendar, one array of all dates, so the grid is made by as many tasks as hold currencies.
    """
    cells = return_cells(frame)
    calendar = return_dates(frame).groupBy(F.lit(1)).agg(F.collect_list("trade_date").alias("dates")).select("dates").scalar()
    grid = cells.select("target_currency").distinct().select("target_currency", F.explode(calendar).alias("trade_date"))
    return (grid.join(cells, ["trade_date", "target_currency"], "left")
            .select("trade_date", "target_currency",
                    F.coalesce("daily_return", F.lit(0.0)).alias("daily_return")))


def zero_filled_moments(frame: DataFrame) -> DataFrame:
    """Per ordered pair (currency1, currency2): D, per-code sums S and sums of squares Q,
    the product sum P over shared dates, and whether each column is constant."""
    d = return_dates(frame).groupBy(F.lit(1)).agg(F.count(F.lit(1)).alias("D")).select("D").scalar()
    return full_matrix_moments(return_cells(frame).withColumn("D", d)).withColumn("D", d)


def covariance_from_moments(m: DataFrame) -> DataFrame:
    """Covariance matrix in long form from ``zero_filled_moments``."""
    d = F.col("D").cast("double")
    cov = F.when(F.col("D") >= 2, (F.col("P") - F.col("S1") * F.col("S2") / d) / (d - 1))
    return m.select("currency1", "currency2", cov.alias("covariance"))


def correlation_from_moments(m: DataFrame) -> DataFrame:
    """Correlation matrix in long form from ``zero_filled_moments``."""
    d = F.col("D").cast("double")
    cov = F.col("P") - F.col("S1") * F.col("S2") / d
    var1 = F.col("Q1") - F.col("S1") * F.col("S1") / d
    var2 = F.col("Q2") - F.col("S2") * F.col("S2") / d
    r = F.when((F.col("D") >= 2) & ~F.col("const1") & ~F.col("const2") & (var1 > 0) & (var2 > 0),
               cov / F.sqrt(var1 * var2))
    return m.select("currency1", "currency2", r.alias("correlation"))


def covariance_matrix(frame: DataFrame) -> DataFrame:
    """Sample covariance of zero-filled returns for every ordered currency pair.

    cov(i, j) = (sum over shared dates of x_i x_j - S_i S_j / D) / (D - 1):
    zeros add nothing to the product sum, so no dense grid is built.
    """
    return covariance_from_moments(zero_filled_moments(frame))


def correlation_matrix(frame: DataFrame) -> DataFrame:
    """Pearson correlation of zero-filled returns for every ordered pair, diagonal included.

    NULL when either column is constant or fewer than two dates exist.
    """
    return correlation_from_moments(zero_filled_moments(frame))
