"""Jobs built on trimmed training, which keeps faulty measurements from distorting the mixture.

Each iteration leaves out the ``share`` of points that are least likely under its starting parameters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.functions import kernels
from tiedmix.functions.vectors import all_finite, is_usable
from tiedmix.model import MixtureModel, ModelError, SingularCovarianceError
from tiedmix.operators import em, scoring
from tiedmix.operators.trimming import density_cuts
from tiedmix.plans.common import TRAIN_SCHEMA, layout, named_model, read, run_dir, space_points, write_rows
from tiedmix.plans.train_jobs import DEFAULT_SPACE
from tiedmix.sources.tables import require_free, write_table


def _start(spark: SparkSession, root: str, space: str, model_name: str | None, **args) -> MixtureModel:
    """The starting model, after all checks that need no points."""
    em.check_args(**args)
    model = named_model(spark, root, model_name or f"{space}-uniform-identity")
    if model.d != layout(spark, root, space)["dim"]:
        raise ModelError(f"the starting model does not fit layout {space!r}")
    model.spec()
    return model


def outlier_points(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str | None = None,
                   share: float = 0.01, max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0,
                   output_table: str | None = None, overwrite: bool = False) -> DataFrame:
    """The points of a layout that do not fit its mixture, with their log density: the least likely ``share``.

    Writes the learnt model. Rows with equal points are listed together or not at all.
    """
    args = {"share": share, "max_iterations": max_iterations, "tolerance": tolerance, "reg": reg}
    model = _start(spark, root, space, model_name, **args)
    path = output_table or f"{run_dir(spark, 'outlier_points', None)}/learnt_model"
    require_free(spark, path, overwrite)
    rows = space_points(spark, root, space)
    res = em.train(rows, model, **args)
    write_rows(spark, [res.as_row()], TRAIN_SCHEMA, path, overwrite)
    spec = res.model.spec()
    usable = rows.where(is_usable("points", model.d))
    cut = density_cuts(usable.select(F.lit(0).alias("g"), F.col("points").alias("x")), {0: spec}, share, {0: usable.count()})[0]
    density = F.arrow_udf(kernels.ranked_log_density_fn(spec), "double")
    return usable.select("pid", "source", "loaded_at", "points", density(F.col("points")).alias("log_density")).where(
        F.col("log_density") < cut)


def fill_missing_values(spark: SparkSession, root: str, space: str = "assay13", model_name: str | None = None,
                        share: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """All rows of a layout, missing values replaced by what the mixture expects from the values present.

    Filled are points of the right length that hold a NULL and no NaN or infinity; others stay as
    stored, with ``n_filled`` 0. The completed table is written and read back.
    """
    rows = space_points(spark, root, space)
    model = em.train(rows, _start(spark, root, space, model_name, share=share), share=share).model
    points = F.col("points")
    missing = F.size(F.filter(points, lambda v: v.isNull()))
    fillable = F.coalesce((F.size(points) == model.d) & (missing > 0) & all_finite(F.filter(points, lambda v: v.isNotNull())), F.lit(False))
    fill = F.arrow_udf(kernels.expected_values_fn(model.weights, model.means, model.covariance), "array<double>")
    completed = rows.select("pid", "loaded_at", F.coalesce(fill(F.when(fillable, points)), points).alias("points"),
                            F.when(fillable, missing).otherwise(0).cast("int").alias("n_filled"))
    return write_table(completed, f"{run_dir(spark, 'fill_missing_values', out_dir)}/completed_points")


def monthly_refit(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str | None = None,
                  share: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """The mixture of every month, each trained from the month before, and how far each component moved.

    ``shift`` is the distance between a component's means in units of the spread that the month started
    with. A month whose covariance turns singular keeps the model it started from. Writes all models.
    """
    model = _start(spark, root, space, model_name, share=share)
    rows = space_points(spark, root, space).withColumn("month", F.trunc(F.to_date("loaded_at"), "month"))
    cached = em.prepare_points(rows, "points", model.d, keep=("month",))
    out, models = [], []
    try:
        for month, n in sorted(map(tuple, cached.groupBy("month").count().collect())):
            res = em.train_groups(cached.where(F.col("month") == F.lit(month)), {0: model}, share=share)[0]
            before, trained = model, res.status == "ok"
            model = res.model if trained else before
            moved = (model.means - before.means) @ before.spec()["W"].T
            models.append({"month": month, **model.as_dict()})
            out += [(month, j, n, trained, float(model.weights[j]), [float(v) for v in model.means[j]],
                     float(np.sqrt((moved[j] ** 2).sum()))) for j in range(model.k)]
    finally:
        cached.unpersist()
    write_rows(spark, models, "month date, weight_vector array<double>, mean_matrix array<array<double>>, "
                              "covariance_matrix array<array<double>>", f"{run_dir(spark, 'monthly_refit', out_dir)}/models")
    return spark.createDataFrame(out, "month date, component int, n_points bigint, trained boolean, weight double, "
                                      "mean array<double>, shift double")


def relabel_points(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str | None = None,
                   share: float = 0.01) -> DataFrame:
    """Labelled points whose label the mixture contradicts, or that lack one, with the label it suggests.

    A component suggests the label that most of its points carry (ties: the lowest).
    """
    model = em.train(space_points(spark, root, space), _start(spark, root, space, model_name, share=share), share=share).model
    labelled = read(spark, root, "labelled_samples").where((F.col("space") == space) & is_usable("points", model.d))
    checked = scoring.hard_assign(labelled.select("pid", F.col("cluster_id").alias("label"), "points"), model).drop("points")
    counts = checked.where(F.col("label").isNotNull()).groupBy("cluster_id", "label").count()
    labels = counts.groupBy("cluster_id").agg(F.max_by("label", F.struct("count", -F.col("label"))).alias("suggested_id"))
    # One row per component of the model.
    found = checked.join(F.broadcast(labels), "cluster_id").where(~F.col("label").eqNullSafe(F.col("suggested_id")))
    return found.select("pid", F.col("label").alias("cluster_id"), "suggested_id", "membership")


def model_standard_errors(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str | None = None,
                          groups: int = 20, share: float = 0.01) -> DataFrame:
    """Weights and means of a mixture with their standard errors, from retraining without each group of points.

    Points are grouped by ``pid`` modulo ``groups``, so copies of a point leave together.
    """
    if groups is None or groups < 2:
        raise ValueError("groups must be at least 2")
    start = _start(spark, root, space, model_name, share=share)
    rows = space_points(spark, root, space).withColumn("part", F.pmod("pid", F.lit(groups)))
    cached = em.prepare_points(rows, "points", start.d, keep=("part",))

    def trained(points: DataFrame, models: dict, **how) -> list[MixtureModel]:
        found = em.train_groups(points, models, share=share, **how)
        for res in found.values():
            if res.status != "ok":
                raise SingularCovarianceError(f"training ended with status {res.status}")
        return [found[g].model for g in models]

    try:
        parts = sorted(r["part"] for r in cached.select("part").distinct().collect())
        if len(parts) < 2:
            raise ValueError("the usable points fall into fewer than two groups")
        (full,) = trained(cached, {0: start})
        # One pass over the points serves all trainings.
        without = trained(cached.select(F.col("part").alias("g"), "x"), {p: full for p in parts}, left_out=True)
    finally:
        cached.unpersist()

    def error(values: list[np.ndarray]) -> np.ndarray:
        return np.sqrt((len(values) - 1) * np.var(values, axis=0))

    weight_errors, mean_errors = error([m.weights for m in without]), error([m.means for m in without])
    out = [(j, a, float(full.weights[j]), float(weight_errors[j]), float(full.means[j, a]), float(mean_errors[j, a]))
           for j in range(full.k) for a in range(full.d)]
    return spark.createDataFrame(out, "component int, dim_idx int, weight double, weight_error double, mean double, mean_error double")
