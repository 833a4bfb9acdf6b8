"""Pairwise Pearson and Spearman correlation and variance inflation factors of numeric columns.

Pair statistics are per-partition co-moment sums (NumPy over Arrow batches inside each task,
one small row per pair per partition) added up in Spark; covariance for VIF is one aggregation
pass. Only a columns x columns matrix ever reaches the driver.

Spearman uses pairwise-complete rows: the ranks of column ``a`` in pair ``(a, b)`` are taken
over the rows where both are finite. So each distinct value has one exact average rank among all
rows, and one among the rows where ``g`` is finite for each column ``g`` with gaps. Every task holds
the ranks of the most frequent values, which most cells have; only the other cells are joined with
their ranks. The ranked rows are correlated with the same pair sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowaudit.operators.distribution import finite_or_null, ranks_within
from flowaudit.session import new_folder, require_checkpoint_dir

PAIR_SCHEMA = "column_a string, column_b string, rows bigint, pearson double, spearman double"
# Every task holds at most so many ranks of frequent values.
FREQUENT_RANKS = 500_000


def column_pairs(columns: list[str]) -> list[tuple[str, str]]:
    """(a, b) with a before b in the given order."""
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def _nan_to_null(c):
    return F.when(~F.isnan(c), c)


def safe_corr(a, b):
    """Sample correlation over rows where both are non-null; null for a constant side or n < 2."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    return _nan_to_null(F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))


def finite_frame(df: DataFrame, columns: list[str], keep: list[str] = ()) -> DataFrame:
    return df.select(*keep, *[finite_or_null(F.col(c)).alias(c) for c in columns])


def columns_with_gaps(fin: DataFrame, columns: list[str]) -> list[str]:
    """Columns with at least one null (after non-finite cells were nulled), in order."""
    row = fin.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return [c for c in columns if row[c] > 0]


MOMENT_SCHEMA = ("pair int, n bigint, sx double, sy double, sxx double, syy double, sxy double, "
                 "minx double, maxx double, miny double, maxy double")


def _pair_partials(ix: np.ndarray, iy: np.ndarray, shift: np.ndarray, to_matrix):
    """mapInPandas body: per partition, shifted co-moment sums of every pair over complete rows."""
    def run(batches):
        p = len(ix)
        acc = np.zeros((6, p))
        lo = np.full((2, p), np.inf)
        hi = np.full((2, p), -np.inf)
        for pdf in batches:
            if not len(pdf):
                continue
            mat = to_matrix(pdf) - shift
            known = ~np.isnan(mat)
            full = known.all(0)
            gap = ~(full[ix] & full[iy])
            # Pairs of columns without gaps share sums per column and one product of matrices.
            cols, place = np.unique(np.concatenate([ix[~gap], iy[~gap]]), return_inverse=True)
            a, b = np.split(place, 2)
            m = mat[:, cols]
            products, sums, least, most = m.T @ m, m.sum(0), m.min(0), m.max(0)
            squares = products.diagonal()
            acc[:, ~gap] += np.stack([np.full(len(a), len(m)), sums[a], sums[b], squares[a], squares[b], products[a, b]])
            lo[:, ~gap] = np.minimum(lo[:, ~gap], [least[a], least[b]])
            hi[:, ~gap] = np.maximum(hi[:, ~gap], [most[a], most[b]])

            x, y = mat[:, ix[gap]], mat[:, iy[gap]]
            ok = known[:, ix[gap]] & known[:, iy[gap]]
            x0, y0 = np.where(ok, x, 0.0), np.where(ok, y, 0.0)
            acc[:, gap] += np.stack([ok.sum(0), x0.sum(0), y0.sum(0), (x0 * x0).sum(0), (y0 * y0).sum(0),
                                     (x0 * y0).sum(0)])
            lo[:, gap] = np.minimum(lo[:, gap], [np.where(ok, v, np.inf).min(0) for v in (x, y)])
            hi[:, gap] = np.maximum(hi[:, gap], [np.where(ok, v, -np.inf).max(0) for v in (x, y)])
        yield pd.DataFrame({"pair": np.arange(p, dtype="int32"), "n": acc[0].astype("int64"),
                            "sx": acc[1], "sy": acc[2], "sxx": acc[3], "syy": acc[4], "sxy": acc[5],
                            "minx": lo[0], "maxx": hi[0], "miny": lo[1], "maxy": hi[1]})
    return run


def pair_correlations(frame: DataFrame, ix: list[int], iy: list[int], shift: np.ndarray,
                      to_matrix) -> DataFrame:
    """(pair, rows, r): sample correlation of each (ix, iy) column pair over complete rows.

    Each partition turns its rows into a dense matrix (``to_matrix``) and emits one row of
    shifted sums per pair; the sums are added in Spark over partitions x pairs rows. A side
    that is constant on the complete rows (min == max) gives null, as does n < 2.
    """
    parts = frame.mapInPandas(_pair_partials(np.asarray(ix), np.asarray(iy), shift, to_matrix),
                              MOMENT_SCHEMA)
    tot = parts.groupBy("pair").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ("sx", "sy", "sxx", "syy", "sxy")],
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"))
    n = F.col("n").cast("double")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    live = (F.col("n") >= 2) & (F.col("minx") < F.col("maxx")) & (F.col("miny") < F.col("maxy"))
    r = F.when(live, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(vx * vy))))
    return tot.select("pair", F.col("n").alias("rows"), _nan_to_null(r).alias("r"))


def _pairs_frame(spark, pairs: list[tuple[str, str]], res: DataFrame, name: str) -> DataFrame:
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                                  "pair int, column_a string, column_b string")
    return names.join(F.broadcast(res), "pair").drop("pair")


def pearson_table(fin: DataFrame, columns: list[str]) -> DataFrame:
    """(column_a, column_b, rows, pearson) over pairwise-complete finite rows."""
    pairs = column_pairs(columns)
    pos = {c: i for i, c in enumerate(columns)}
    means = fin.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = np.array([means[c] if means[c] is not None else 0.0 for c in columns])

    def to_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return pdf[columns].to_numpy(dtype="float64", na_value=np.nan)

    res = pair_correlations(fin.select(*columns), [pos[a] for a, _ in pairs], [pos[b] for _, b in pairs],
                            shift, to_matrix)
    return _pairs_frame(fin.sparkSession, pairs, res.withColumnRenamed("r", "pearson"), "pearson")


def value_ranks(fin: DataFrame, columns: list[str], gaps: list[str]) -> DataFrame:
    """(place, value, n, ranks): each distinct value of the column at ``place`` and its rows.

    ``ranks`` are its average ranks among all rows and among those where each of ``gaps`` is known.
    """
    known = F.array(F.lit(True), *[F.col(g).isNotNull() for g in gaps])
    cells = F.posexplode(F.array(*columns)).alias("place", "value")
    counts = (fin.select(known.alias("known"), cells).where(F.col("value").isNotNull()).groupBy("place", "value")
              .agg(*[F.count_if(F.col("known")[i]).alias(f"n{i}") for i in range(len(gaps) + 1)]).checkpoint())
    return ranks_within(counts, ["place"], [f"n{i}" for i in range(len(gaps) + 1)]).select(
        "place", "value", F.col("n0").alias("n"), "ranks").checkpoint()


def spearman_table(fin: DataFrame, columns: list[str], row_id: str) -> DataFrame:
    """(column_a, column_b, spearman) over pairwise-complete rows, ties at average rank."""
    require_checkpoint_dir(fin.sparkSession)
    gaps = columns_with_gaps(fin, columns)
    width, depth = len(columns), len(gaps) + 1
    ranks = value_ranks(fin, columns, gaps)
    top = ranks.orderBy(F.desc("n"), "place", "value").limit(FREQUENT_RANKS // depth).toPandas()
    frequent = []
    for c in range(width):
        own = top[top["place"] == c].sort_values("value")
        frequent.append((own["value"].to_numpy(), np.array(own["ranks"].tolist()).reshape(-1, depth)))

    def looked_up(values: np.ndarray, c: int) -> tuple[np.ndarray, np.ndarray]:
        """Which values are frequent ones of column ``c``, and their places there."""
        own = frequent[c][0]
        if not len(own):
            return np.zeros(len(values), bool), np.zeros(len(values), int)
        at = np.minimum(np.searchsorted(own, values), len(own) - 1)
        return own[at] == values, at

    def rare_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for c, name in enumerate(columns):
                values = pdf[name].to_numpy(dtype="float64", na_value=np.nan)
                rare = ~looked_up(values, c)[0] & ~np.isnan(values)
                if rare.any():
                    yield pd.DataFrame({row_id: pdf[row_id][rare], "place": c, "value": values[rare]})

    id_type = fin.schema[row_id].dataType.simpleString()
    cells = fin.mapInPandas(rare_cells, f"`{row_id}` {id_type}, place int, value double")
    per_row = cells.join(ranks.drop("n"), ["place", "value"]).groupBy(row_id).agg(
        F.collect_list(F.struct("place", "ranks")).alias("_rare")).select(
        row_id, F.col("_rare.place").alias("_places"), F.flatten("_rare.ranks").alias("_ranks"))

    def to_matrix(pdf: pd.DataFrame) -> np.ndarray:
        mat = np.full((len(pdf), depth, width), np.nan)
        for c, name in enumerate(columns):
            found, at = looked_up(pdf[name].to_numpy(dtype="float64", na_value=np.nan), c)
            mat[found, :, c] = frequent[c][1][at[found]]
        some = pdf["_places"].notna().to_numpy()
        if some.any():
            places = pdf["_places"][some]
            rows = np.repeat(np.flatnonzero(some), places.map(len))
            mat[rows, :, np.concatenate(places.to_numpy())] = np.concatenate(
                pdf["_ranks"][some].to_numpy()).reshape(-1, depth)
        for i, g in enumerate(gaps):
            mat[pdf[g].isna().to_numpy(), i + 1] = np.nan
        return mat.reshape(len(pdf), -1)

    gapset = {g: i + 1 for i, g in enumerate(gaps)}
    pos = {c: i for i, c in enumerate(columns)}
    pairs = column_pairs(columns)
    ix = [gapset.get(b, 0) * width + pos[a] for a, b in pairs]
    iy = [gapset.get(a, 0) * width + pos[b] for a, b in pairs]
    # Mean rank of n values is (n + 1) / 2; shifting by a common centre keeps the sums small.
    n_rows = fin.count()
    shift = np.full(depth * width, (n_rows + 1) / 2.0)
    res = pair_correlations(fin.join(per_row, row_id, "left"), ix, iy, shift, to_matrix)
    return _pairs_frame(fin.sparkSession, pairs, res.drop("rows").withColumnRenamed("r", "spearman"),
                        "spearman")


def correlation_pairs(df: DataFrame, columns: list[str], row_id: str) -> DataFrame:
    """Pearson and Spearman for every pair (a before b) of ``columns``; non-finite cells skipped.

    Rows are numbered anew under the name ``row_id``, as ids may repeat.
    """
    # Several passes read these columns, so they are prepared once.
    folder = new_folder(df.sparkSession, "finite-columns")
    finite_frame(df, columns).withColumn(row_id, F.monotonically_increasing_id()).write.parquet(folder)
    fin = df.sparkSession.read.parquet(folder)
    pear = pearson_table(fin, columns)
    spear = spearman_table(fin, columns, row_id)
    return (pear.join(spear, ["column_a", "column_b"])
                .select("column_a", "column_b", "rows", "pearson", "spearman"))


def flag_pairs(pairs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs whose |pearson| or |spearman| reaches ``threshold``; a null never does."""
    p = F.coalesce(F.abs("pearson") >= threshold, F.lit(False))
    s = F.coalesce(F.abs("spearman") >= threshold, F.lit(False))
    return (pairs.where(p | s)
                 .withColumn("flagged_by", F.when(p & s, "both").when(p, "pearson").otherwise("spearman"))
                 .select("column_a", "column_b", "pearson", "spearman", "flagged_by"))


def covariance_matrix(df: DataFrame, columns: list[str]) -> tuple[np.ndarray, int]:
    """Sample covariance matrix over rows where every column is finite, and that row count."""
    fin = finite_frame(df, columns)
    complete = fin.dropna(subset=columns)
    idx = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in idx]
    row = complete.agg(*aggs).first()
    k = len(columns)
    cov = np.full((k, k), np.nan)
    for i, j in idx:
        v = row[f"c{i}_{j}"]
        cov[i, j] = cov[j, i] = np.nan if v is None else v
    return cov, int(row["n"])


def vif_from_covariance(cov: np.ndarray, columns: list[str], tol: float = 1e-12) -> list[tuple]:
    """(column_name, vif, status) from a covariance matrix via least squares on the others.

    R2 of column c on the rest (with intercept) is r_cX R_XX^+ r_Xc over the correlation matrix; constant
    predictors carry no information and are left out of S_XX.
    """
    var = np.diag(cov)
    live = [i for i in range(len(columns)) if np.isfinite(var[i]) and var[i] > 0]
    out = []
    for i, c in enumerate(columns):
        if i not in live:
            out.append((c, None, "zero_variance"))
            continue
        others = [j for j in live if j != i]
        if not others:
            out.append((c, 1.0, "ok"))
            continue
        # Work on correlations so columns of very different scale do not fall under the
        # singular-value cutoff of the solver.
        sd = np.sqrt(var)
        rxx = cov[np.ix_(others, others)] / np.outer(sd[others], sd[others])
        rxc = cov[others, i] / (sd[others] * sd[i])
        beta = np.linalg.lstsq(rxx, rxc, rcond=None)[0]
        r2 = float(rxc @ beta)
        if r2 >= 1 - tol:
            out.append((c, float("inf"), "perfect_collinearity"))
        else:
            out.append((c, max(1.0, 1.0 / (1.0 - r2)), "ok"))
    return out
