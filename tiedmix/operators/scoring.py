"""Per-row scoring under a fixed mixture model: memberships, hard labels, distances, densities.

Each function adds or derives columns with an Arrow UDF that holds the factorised model in its
closure. Rows are scored where they sit: nothing shuffles and no model-sized join is planned.
Rows that are not usable get NULL (or, for the long-form outputs, no rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiedmix.functions import kernels
from tiedmix.functions.vectors import is_usable, usable_or_null
from tiedmix.model import MixtureModel

FORMULAS = ("standard", "as_written")


def _check_formula(formula: str) -> None:
    if formula not in FORMULAS:
        raise ValueError(f"formula must be one of {FORMULAS}")


def _arrow(fn, return_type: str):
    return F.arrow_udf(fn, return_type)


def membership_column(points: Column, model: MixtureModel, formula: str = "standard") -> Column:
    """Memberships of a usable-or-NULL vector column.

    ``standard``: z_ij proportional to w_j exp(-m_ij / 2). ``as_written``: the weight sits inside
    the exponent, z_ij proportional to exp(-w_j m_ij / 2), so at equal distance a heavier
    component gets less membership. Both are normalised in log space (no 0/0 underflow).
    """
    _check_formula(formula)
    return _arrow(kernels.membership_fn(model.spec(), formula), "array<double>")(points)


def memberships(df: DataFrame, model: MixtureModel, points: str = "points", dim=None,
                out: str = "cluster_membership", formula: str = "standard") -> DataFrame:
    """Add the membership array of every row; NULL when the row is not usable."""
    dim = model.d if dim is None else dim
    return df.withColumn(out, membership_column(usable_or_null(points, dim), model, formula))


def hard_assign(df: DataFrame, model: MixtureModel, points: str = "points", formula: str = "standard") -> DataFrame:
    """Add ``cluster_id`` (most probable component, ties lowest) and its ``membership``."""
    _check_formula(formula)
    fn = _arrow(kernels.hard_assign_fn(model.spec(), formula), "struct<cluster_id:int,membership:double>")
    tmp = "_assign"
    return (
        df.withColumn(tmp, fn(usable_or_null(points, model.d)))
        .withColumn("cluster_id", F.col(f"{tmp}.cluster_id"))
        .withColumn("membership", F.col(f"{tmp}.membership"))
        .drop(tmp)
    )


def log_density(df: DataFrame, model: MixtureModel, points: str = "points", out: str = "log_density") -> DataFrame:
    """Add ln sum_j w_j phi(x; mu_j, S): finite for every usable row, NULL otherwise."""
    fn = _arrow(kernels.log_density_fn(model.spec()), "double")
    return df.withColumn(out, fn(usable_or_null(points, model.d)))


def observed_log_likelihood(df: DataFrame, model: MixtureModel, points: str = "points") -> DataFrame:
    """One row: usable row count and sum of their log mixture densities (0 when none)."""
    scored = log_density(df.where(is_usable(points, model.d)), model, points)
    return scored.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("log_density"), F.lit(0.0)).alias("log_likelihood"),
    )


def mahalanobis_distances(df: DataFrame, model: MixtureModel, points: str = "points",
                          keep: tuple[str, ...] = ("pid",)) -> DataFrame:
    """One row per usable row and component: squared Mahalanobis distance under the shared covariance."""
    fn = _arrow(kernels.mahalanobis_fn(model.spec()), "array<double>")
    rows = df.where(is_usable(points, model.d)).select(*keep, fn(F.col(points)).alias("_m"))
    return rows.select(*keep, F.posexplode_outer("_m").alias("component", "mahalanobis_sq")).select(
        *keep, F.col("component").cast("int"), "mahalanobis_sq"
    )


def membership_mass(df: DataFrame, model: MixtureModel, group: str, points: str = "points",
                    formula: str = "standard") -> DataFrame:
    """Per (group, component): usable rows of the group and the sum of their memberships.

    The sum is a partial aggregate, so a group holding a large share of rows is summed on the
    map side and never gathered in one task.
    """
    scored = df.where(is_usable(points, model.d)).select(
        group, membership_column(F.col(points), model, formula).alias("_z")
    )
    cells = scored.select(group, F.posexplode_outer("_z").alias("component", "_zv"))
    sums = cells.groupBy(group, "component").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("_zv").alias("membership_sum")
    )
    return sums.select(group, F.col("component").cast("int"), F.col("n_points").cast("bigint"), "membership_sum")
