"""Named jobs that score points under a saved model or aggregate stored memberships."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.functions.vectors import layout_dims
from tiedmix.model import MixtureModel
from tiedmix.operators import em, mstep, scoring
from tiedmix.plans.common import layout, named_model, read, run_dir, space_points

DEFAULT_SPACE = "probe2"
DEFAULT_MODEL = "probe2-uniform-identity"


def _scored_input(spark, root, space, model_name):
    model = named_model(spark, root, model_name)
    dim = layout(spark, root, space)["dim"]
    if model.d != dim:
        raise ValueError(f"model {model_name!r} is {model.d}-dimensional, layout {space!r} is {dim}")
    return model, space_points(spark, root, space)


def gmm_memberships(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
                    formula: str = "standard") -> DataFrame:
    """pid and the membership array of every row of the layout (NULL when not usable)."""
    model, rows = _scored_input(spark, root, space, model_name)
    return scoring.memberships(rows.select("pid", "points"), model, formula=formula).select("pid", "cluster_membership")


def gmm_memberships_as_written(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                               model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Memberships with the weight inside the exponent."""
    return gmm_memberships(spark, root, space, model_name, formula="as_written")


def gmm_hard_assign(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                    model_name: str = DEFAULT_MODEL) -> DataFrame:
    """pid, most probable component and its membership."""
    model, rows = _scored_input(spark, root, space, model_name)
    return scoring.hard_assign(rows.select("pid", "points"), model).select("pid", "cluster_id", "membership")


def membership_mass_by_group(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                             model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Per sending source and component: usable rows and summed membership."""
    model, rows = _scored_input(spark, root, space, model_name)
    return scoring.membership_mass(rows, model, "source")


def mahalanobis_distances(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                          model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Squared Mahalanobis distance of every usable row to every component mean."""
    model, rows = _scored_input(spark, root, space, model_name)
    return scoring.mahalanobis_distances(rows, model)


def point_log_density(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                      model_name: str = DEFAULT_MODEL) -> DataFrame:
    """pid and log mixture density of every row (NULL when not usable)."""
    model, rows = _scored_input(spark, root, space, model_name)
    return scoring.log_density(rows.select("pid", "points"), model).select("pid", "log_density")


def gmm_observed_log_likelihood(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                                model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Usable row count and observed-data log-likelihood of the layout under the model."""
    model, rows = _scored_input(spark, root, space, model_name)
    return scoring.observed_log_likelihood(rows, model)


def score_points(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
                 out_dir: str | None = None) -> DataFrame:
    """Write the membership table of the layout's points (unique row_id per row) and return it."""
    model, rows = _scored_input(spark, root, space, model_name)
    scored = scoring.memberships(rows, model).select(
        F.monotonically_increasing_id().alias("row_id"), "pid", F.col("points").alias("data_point"),
        "cluster_membership",
    )
    path = f"{run_dir(spark, 'score_points', out_dir)}/memberships"
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _membership_dims(spark, root) -> dict:
    dims = layout_dims(read(spark, root, "spaces"))
    if dims is None:
        raise ValueError("layout table too large to inline")
    return dims


def gmm_update_weight(spark: SparkSession, root: str) -> DataFrame:
    """Per layout: counted rows, mixing weights and membership-weighted means."""
    return mstep.update_weight(read(spark, root, "memberships"), _membership_dims(spark, root))


def gmm_update_covariance(spark: SparkSession, root: str, pooling: str = "balanced") -> DataFrame:
    """Per layout: the shared covariance, components counting equally."""
    return mstep.update_covariance(read(spark, root, "memberships"), _membership_dims(spark, root), pooling=pooling)


def gmm_update_covariance_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Per layout: the shared covariance pooled by component weight."""
    return gmm_update_covariance(spark, root, pooling="weighted")


def gmm_log_likelihood(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
                       formula: str = "standard") -> DataFrame:
    """Membership-weighted log-likelihood of the model over the layout's stored memberships."""
    model = named_model(spark, root, model_name)
    rows = read(spark, root, "memberships").where(F.col("space") == space)
    q = mstep.log_likelihood(rows, model, formula=formula)
    return spark.createDataFrame([(float(q),)], "log_likelihood double")


def gmm_log_likelihood_as_written(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                                  model_name: str = DEFAULT_MODEL) -> DataFrame:
    """The objective with the determinant scaled by d/2."""
    return gmm_log_likelihood(spark, root, space, model_name, formula="as_written")


def gmm_em_step(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
                reg: float = 0.0) -> DataFrame:
    """One EM iteration from the saved model: new parameters and their objective."""
    model, rows = _scored_input(spark, root, space, model_name)
    res = em.em_step(rows, model, reg=reg)
    row = res.as_row()
    row.pop("num_iterations")
    return spark.createDataFrame(
        [row], "weight_vector array<double>, mean_matrix array<array<double>>, "
               "covariance_matrix array<array<double>>, log_likelihood double")


# Fixed three-component model on the first two embedding dimensions.
EMBEDDING_MODEL = MixtureModel(
    np.array([0.5, 0.3, 0.2]),
    np.array([[-0.1, 0.0], [0.1, 0.1], [0.0, -0.1]]),
    np.array([[0.02, 0.005], [0.005, 0.01]]),
)


def embedding_label_membership(spark: SparkSession, root: str) -> DataFrame:
    """Membership each component of a fixed 2-D model holds for each embedding label."""
    emb = read(spark, root, "embeddings")
    first_two = F.when(F.size("embedding") >= 2, F.slice(F.col("embedding").cast("array<double>"), 1, 2))
    rows = emb.select("label", first_two.alias("points"))
    return scoring.membership_mass(rows, EMBEDDING_MODEL, "label")


def log_density_by_source_day(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                              model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Per sending source and measurement day: usable rows and their mean and lowest log density.

    A source whose points stop fitting a stored model shows a falling mean log density; rows
    with no measurement time fall in a NULL day. Row-level scores are summed where they sit and
    only (source, day) partial aggregates are shuffled.
    """
    model, rows = _scored_input(spark, root, space, model_name)
    from tiedmix.functions.vectors import is_usable

    scored = scoring.log_density(rows.where(is_usable("points", model.d)).select(
        "source", F.to_date("measured_at").alias("day"), "points"), model)
    return scored.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("log_density").alias("mean_log_density"),
        F.min("log_density").alias("min_log_density"),
    )


def membership_entropy_by_source(spark: SparkSession, root: str, space: str = DEFAULT_SPACE,
                                 model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Per sending source: usable rows and the mean and largest entropy of their memberships.

    Entropy is -sum_j z_ij ln z_ij (0 ln 0 = 0), between 0 (a point wholly in one component) and
    ln k (equally shared). A source with high mean entropy sends points that sit between
    clusters. The entropy is a Spark expression over each row's membership array; sources are
    aggregated partially before the shuffle.
    """
    model, rows = _scored_input(spark, root, space, model_name)
    from tiedmix.functions.vectors import is_usable

    scored = rows.where(is_usable("points", model.d)).select(
        "source", scoring.membership_column(F.col("points"), model).alias("_z"))
    entropy = F.aggregate(F.transform("_z", lambda v: F.when(v > 0, -v * F.log(v)).otherwise(F.lit(0.0))),
                          F.lit(0.0), lambda acc, v: acc + v)
    return scored.select("source", entropy.alias("_h")).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("_h").alias("mean_entropy"), F.max("_h").alias("max_entropy"))
