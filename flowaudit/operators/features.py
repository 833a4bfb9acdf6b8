"""Feature preparation fitted on training rows only: rare-category grouping, one indicator per
kept category, log1p for skewed columns, and z-scaling with training means and population
standard deviations.

Fitting runs two aggregations over the training frame (category counts, then moments); the
fitted parameters are bounded by the columns, not the rows: at most ``1 / threshold``
frequent values per categorical column, and one mean and sd per numeric column. Applying
them is a single projection that stays in whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"
RARE_THRESHOLD = 0.01

LEVEL_SCHEMA = "column_name string, value string, rows bigint, share double, frequent boolean"


class FitError(ValueError):
    """Raised when a preparation cannot be fitted as asked."""


def long_values(df: DataFrame, columns: list[str], keep: list[str] = ()) -> DataFrame:
    """(keep..., column_name, value) for every cell of ``columns``, nulls included."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(*keep, F.explode(cells).alias("_cell")).select(*keep, "_cell.*")


def category_levels(train: DataFrame, columns: list[str], threshold: float = RARE_THRESHOLD) -> DataFrame:
    """Rows and share of every non-null value per column; frequent when share >= threshold.

    The share's denominator is all rows, nulls included; the comparison is exact in integers.
    """
    t = Fraction(str(threshold))
    total = train.count()
    counts = (long_values(train, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return counts.select(
        "column_name", "value", "rows", (F.col("rows") / F.lit(total)).alias("share"),
        (F.col("rows") * F.lit(t.denominator) >= F.lit(t.numerator * total)).alias("frequent"))


@dataclass(frozen=True)
class FittedPrep:
    """Everything needed to apply the preparation to any partition."""

    categories: dict  # column -> sorted fitted categories (frequent values, maybe 'other')
    frequent: dict  # column -> frequent values
    skewed: list
    numeric: list
    means: dict
    sds: dict

    def names(self) -> list[tuple[str, str]]:
        """(feature_name, block) of every design column, in order."""
        cat = [(f"{c}_{v}", "categorical") for c, vals in self.categories.items() for v in vals]
        return cat + [(c, "skewed") for c in self.skewed] + [(c, "numeric") for c in self.numeric]

    def param_rows(self) -> list[tuple]:
        """(kind, column_name, value, number) rows of the fitted parameters, for storage."""
        rows = [("category", c, v, None) for c, vals in self.categories.items() for v in vals]
        rows += [("mean", c, None, self.means[c]) for c in self.skewed + self.numeric]
        rows += [("sd", c, None, self.sds[c]) for c in self.skewed + self.numeric]
        return rows


def usable_rows(df: DataFrame, skewed: list[str], numeric: list[str]) -> Column:
    """Rows whose used numeric inputs are all present and finite, and skewed ones above -1."""
    # Zero times a number is zero only if it is finite, so one short sum tells it for all columns. Java never compiles
    # the very long method that a test of each column by itself makes.
    zero = reduce(add, [F.col(c).cast("double") * 0.0 for c in skewed + numeric], F.lit(0.0))
    least = [F.col(c).cast("double") for c in skewed]
    above = (F.least(*least) if len(least) > 1 else least[0]) > -1 if least else F.lit(True)
    return F.coalesce((zero == 0.0) & above, F.lit(False))


def _scaled_inputs(skewed: list[str], numeric: list[str]) -> dict:
    return {**{c: F.log1p(F.col(c).cast("double")) for c in skewed},
            **{c: F.col(c).cast("double") for c in numeric}}


def fit(train: DataFrame, categorical: list[str], skewed: list[str], numeric: list[str],
        levels: DataFrame) -> FittedPrep:
    """Fit on training rows: categories from ``levels`` (see :func:`category_levels`), moments
    over the usable rows."""
    freq = levels.where("frequent").select("column_name", "value").collect()
    if any(r.value == OTHER for r in freq):
        raise FitError(f"'{OTHER}' is itself a frequent value; it cannot name the rare group")
    frequent = {c: sorted(r.value for r in freq if r.column_name == c) for c in categorical}
    covered = {r.column_name: r.n for r in levels.where("frequent").groupBy("column_name")
               .agg(F.sum("rows").alias("n")).collect()}
    total = train.count()
    categories = {}
    for c in categorical:
        has_other = covered.get(c, 0) < total
        categories[c] = sorted(frequent[c] + ([OTHER] if has_other else []), key=lambda v: v.encode())
    inputs = _scaled_inputs(skewed, numeric)
    ok = train.where(usable_rows(train, skewed, numeric))
    aggs = [F.avg(e).alias(f"m_{c}") for c, e in inputs.items()] + [
        F.stddev_pop(e).alias(f"s_{c}") for c, e in inputs.items()]
    row = ok.agg(*aggs).first() if inputs else None
    means = {c: row[f"m_{c}"] for c in inputs}
    sds = {c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in inputs}
    return FittedPrep(categories, frequent, list(skewed), list(numeric), means, sds)


def grouped(c: str, frequent: list[str]) -> Column:
    """The value when frequent, else 'other' (null and unseen values included)."""
    if not frequent:
        return F.lit(OTHER)
    return F.when(F.col(c).isin(*frequent), F.col(c)).otherwise(F.lit(OTHER))


def with_gaps_filled(df: DataFrame, prep: FittedPrep) -> DataFrame:
    """Put the training mean where a numeric input is missing, not finite or out of range, so that no row is left out."""
    def filled(c: str) -> Column:
        x, mean = F.col(c).cast("double"), F.lit(prep.means[c])
        return F.when(usable_rows(df, [c] if c in prep.skewed else [], [c]), x).otherwise(
            F.expm1(mean) if c in prep.skewed else mean)

    return df.withColumns({c: filled(c) for c in prep.skewed + prep.numeric})


def transform(df: DataFrame, prep: FittedPrep, keep: list[str]) -> DataFrame:
    """(keep..., features): usable rows of ``df`` as design vectors in :meth:`FittedPrep.names` order."""
    cells = []
    for c, vals in prep.categories.items():
        kept = F.coalesce(F.col(c).isin(prep.frequent[c]), F.lit(False))
        cells += [(~kept if v == OTHER else F.coalesce(F.col(c) == v, F.lit(False))).cast("double") for v in vals]
    inputs = _scaled_inputs(prep.skewed, prep.numeric)
    cells += [(e - F.lit(prep.means[c])) / F.lit(prep.sds[c]) for c, e in inputs.items()]
    ok = df.where(usable_rows(df, prep.skewed, prep.numeric))
    return ok.select(*keep, F.array(*cells).alias("features"))
