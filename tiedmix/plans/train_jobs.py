"""Named training jobs: EM from saved, labelled, k-means or text-loaded starts, per group and per layout."""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix import __version__
from tiedmix.functions.vectors import all_finite, has_no_null, is_usable, layout_dims
from tiedmix.model import MixtureModel, ModelError, uniform_start
from tiedmix.operators import em, scoring
from tiedmix.operators.grouped import train_each
from tiedmix.plans.common import (TRAIN_SCHEMA, START_SCHEMA, layout, named_model, read, run_dir,
                                  space_points, write_rows)
from tiedmix.plans.model_jobs import init_models_from_labels, kmeans_start
from tiedmix.session import shared_dir, table_path
from tiedmix.sources.models import load_model
from tiedmix.sources.tables import table_state
from tiedmix.sources.tables import require_free
from tiedmix.sources.text import PointFileLoader

DEFAULT_SPACE = "probe2"
DEFAULT_MODEL = "probe2-uniform-identity"

GROUP_SCHEMA = ("{key} string, status string, weight_vector array<double>, mean_matrix array<array<double>>, "
                "covariance_matrix array<array<double>>, log_likelihood double, num_iterations int")


def _store_result(spark, res: em.TrainResult, path: str, overwrite: bool) -> DataFrame:
    return write_rows(spark, [res.as_row()], TRAIN_SCHEMA, path, overwrite)


def gmm_train(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
              max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0, formula: str = "standard",
              pooling: str = "balanced", output_table: str | None = None, overwrite: bool = False) -> DataFrame:
    """Fit the layout's points by EM from a saved model, store the learnt model and return it.

    Arguments and the starting model are checked before any point is read; unusable rows are
    left out; the output table is replaced only with ``overwrite``.
    """
    em.check_args(max_iterations, tolerance, 1, reg, formula, pooling)
    model = named_model(spark, root, model_name)
    if model.d != layout(spark, root, space)["dim"]:
        raise ModelError(f"model {model_name!r} does not fit layout {space!r}")
    model.spec()
    path = output_table or f"{run_dir(spark, 'gmm_train', None)}/learnt_model"
    require_free(spark, path, overwrite)
    res = em.train(space_points(spark, root, space), model, max_iterations=max_iterations, tolerance=tolerance,
                   formula=formula, pooling=pooling, reg=reg)
    return _store_result(spark, res, path, overwrite)


def gmm_train_as_written(spark: SparkSession, root: str, **kw) -> DataFrame:
    """gmm_train with the weight inside the membership exponent and the d/2-scaled determinant."""
    return gmm_train(spark, root, formula="as_written", **kw)


def gmm_train_weighted(spark: SparkSession, root: str, **kw) -> DataFrame:
    """gmm_train with the covariance pooled by component weight (maximum likelihood)."""
    return gmm_train(spark, root, pooling="weighted", **kw)


def gmm_train_regularized(spark: SparkSession, root: str, space: str = "assay13",
                          model_name: str = "assay13-uniform-identity", reg: float = 1e-6, **kw) -> DataFrame:
    """gmm_train with a ridge added to the covariance diagonal after every update."""
    return gmm_train(spark, root, space=space, model_name=model_name, reg=reg, **kw)


def gmm_train_restart(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
                      max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0,
                      state_dir: str | None = None, on_mismatch: str = "fail", on_iteration=None,
                      output_table: str | None = None, overwrite: bool = False) -> DataFrame:
    """gmm_train that stores every iteration and resumes a stopped run where it left off.

    The state folder defaults to one derived from the arguments under the shared folder, so the
    same call started again continues (or returns the finished result) instead of starting over.
    """
    em.check_args(max_iterations, tolerance, 1, reg)
    model = named_model(spark, root, model_name)
    args = {"root": root, "space": space, "model": model_name, "max": max_iterations, "tol": tolerance, "reg": reg,
            "version": __version__}
    key = hashlib.sha256(json.dumps(args, sort_keys=True).encode()).hexdigest()[:16]
    state = state_dir or f"{shared_dir(spark).rstrip('/')}/tiedmix-train-state/{key}"
    res = em.train(space_points(spark, root, space), model, max_iterations=max_iterations, tolerance=tolerance,
                   reg=reg, store_path=f"{state}/iterations", on_mismatch=on_mismatch, on_iteration=on_iteration,
                   input_key=f"{root}|samples|space={space}|{table_state(spark.read.parquet(table_path(root, 'samples')))}")
    return _store_result(spark, res, output_table or f"{run_dir(spark, 'gmm_train_restart', None)}/learnt_model",
                         overwrite)


def gmm_train_history(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
                      max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0) -> DataFrame:
    """Objective, its change, observed-data log-likelihood and weights after every iteration."""
    model = named_model(spark, root, model_name)
    res = em.train(space_points(spark, root, space), model, max_iterations=max_iterations, tolerance=tolerance,
                   reg=reg, record_history=True)
    rows = [(h.iteration, float(h.log_likelihood), None if h.change is None else float(h.change),
             float(h.observed_log_likelihood), [float(v) for v in h.model.weights]) for h in res.history]
    return spark.createDataFrame(rows, "iteration int, log_likelihood double, change double, "
                                       "observed_log_likelihood double, weight_vector array<double>")


def gmm_train_from_labels(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, scale: float = 1.0,
                          max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0,
                          out_dir: str | None = None) -> DataFrame:
    """Start from label means (weights 1/k, scale x identity) and train on all usable rows of the layout."""
    em.check_args(max_iterations, tolerance, 1, reg)
    labelled = read(spark, root, "labelled_samples").where(F.col("space") == space)
    spaces = read(spark, root, "spaces")
    out = run_dir(spark, "gmm_train_from_labels", out_dir)
    starts = init_models_from_labels(labelled, spaces, scale).collect()
    if not starts:
        raise ValueError(f"no labelled usable rows for {space!r}")
    start = MixtureModel.from_row(starts[0])
    write_rows(spark, [start.as_dict()], START_SCHEMA, f"{out}/start_model")
    res = em.train(labelled, start, max_iterations=max_iterations, tolerance=tolerance, reg=reg)
    return _store_result(spark, res, f"{out}/learnt_model", False)


def gmm_kmeans_init_train(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, k: int | None = None,
                          seed: int = 0, max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0,
                          out_dir: str | None = None) -> DataFrame:
    """Raw points to k-means centres, a start model from the labelled rows, then EM."""
    em.check_args(max_iterations, tolerance, 1, reg)
    lay = layout(spark, root, space)
    out = run_dir(spark, "gmm_kmeans_init_train", out_dir)
    rows = space_points(spark, root, space)
    start, _ = kmeans_start(rows, k or lay["components"], lay["dim"], seed, out_dir=out)
    res = em.train(rows, start, max_iterations=max_iterations, tolerance=tolerance, reg=reg)
    return _store_result(spark, res, f"{out}/learnt_model", False)


def gmm_train_from_text(spark: SparkSession, root: str, space: str = "assay13", k: int | None = None, seed: int = 0,
                        max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0,
                        out_dir: str | None = None) -> DataFrame:
    """Delivered text files of one layout loaded once, then k-means start and EM."""
    em.check_args(max_iterations, tolerance, 1, reg)
    lay = layout(spark, root, space)
    out = run_dir(spark, "gmm_train_from_text", out_dir)
    lines = read(spark, root, "sample_lines").where(F.col("file_name").contains(f"/{space}_"))
    loader = PointFileLoader(spark, f"{out}/loaded")
    loader.load(lines)
    pts = loader.points().withColumn("space", F.lit(space))
    pts.where(~is_usable("points", lay["dim"])).write.mode("errorifexists").parquet(f"{out}/unusable_points")
    usable = pts.where(is_usable("points", lay["dim"]))
    start, _ = kmeans_start(usable, k or lay["components"], lay["dim"], seed, out_dir=out)
    res = em.train(usable, start, max_iterations=max_iterations, tolerance=tolerance, reg=reg)
    return _store_result(spark, res, f"{out}/learnt_model", False)


def _group_rows(key: str, names: dict, results: dict, extra: dict | None = None) -> list[dict]:
    rows = []
    for g, name in names.items():
        res = results.get(g)
        if res is None:
            row = em.TrainResult(None, None, 0, (extra or {}).get(name, "no_rows")).as_row()
            row.update({key: name, "status": (extra or {}).get(name, "no_rows")})
        else:
            row = res.as_row()
            row.update({key: name, "status": res.status})
        rows.append(row)
    return rows


def gmm_train_per_group(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL,
                        max_iterations: int = 20, tolerance: float = 0.01, reg: float = 0.0) -> DataFrame:
    """One mixture per sending source of the layout, all from the same saved model."""
    em.check_args(max_iterations, tolerance, 1, reg)
    model = named_model(spark, root, model_name)
    model.spec()
    if model.d != layout(spark, root, space)["dim"]:
        raise ModelError(f"model {model_name!r} does not fit layout {space!r}")
    return train_each(space_points(spark, root, space), "source", model, max_iterations=max_iterations, tolerance=tolerance, reg=reg)


def gmm_train_all_spaces(spark: SparkSession, root: str, max_iterations: int = 20, tolerance: float = 0.01,
                         reg: float = 0.0) -> DataFrame:
    """One mixture per layout from its uniform-weight identity model, all layouts in shared passes."""
    em.check_args(max_iterations, tolerance, 1, reg)
    spaces = read(spark, root, "spaces")
    dims = layout_dims(spaces)
    models_table = read(spark, root, "start_models")
    codes = {s: i for i, s in enumerate(sorted(dims))}
    models, bad = {}, {}
    for s, i in codes.items():
        try:
            m, _ = load_model(models_table, spaces, f"{s}-uniform-identity")
            m.spec()
            models[i] = m
        except ModelError:
            bad[s] = "bad_model"
        except ValueError:
            bad[s] = "singular"
    dim_col = F.create_map(*[x for s, d in dims.items() for x in (F.lit(s), F.lit(d))])[F.col("space")]
    cached = em.prepare_points(read(spark, root, "samples").where(F.col("space").isin(
        [s for s in codes if codes[s] in models])), "points", dim_col, group="space",
        codes={s: i for s, i in codes.items() if i in models})
    try:
        results = em.train_groups(cached, models, max_iterations=max_iterations, tolerance=tolerance, reg=reg)
    finally:
        cached.unpersist()
    names = {i: s for s, i in codes.items()}
    return spark.createDataFrame(_group_rows("space", names, results, bad), GROUP_SCHEMA.format(key="space"))


def _finite_vector(*cols) -> F.Column:
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return F.when(has_no_null(arr) & all_finite(arr), arr)


def embedding_soft_clusters(spark: SparkSession, root: str, max_iterations: int = 20,
                            tolerance: float = 0.01) -> DataFrame:
    """Memberships of every embedding under a mixture trained from label means (covariance I/d)."""
    emb = read(spark, root, "embeddings").select("vec_id", "label",
                                                  F.col("embedding").cast("array<double>").alias("points"))
    d = emb.where(F.col("points").isNotNull()).groupBy(F.size("points").alias("n")).count().orderBy(
        F.desc("count"), "n").first()["n"]
    from tiedmix.functions.vectors import is_usable

    counted = emb.where(is_usable("points", d))
    means = counted.where(F.col("label").isNotNull()).select("label", F.posexplode("points").alias("a", "v")).groupBy(
        "label", "a").agg(F.avg("v").alias("v")).collect()
    labels = sorted({r["label"] for r in means})
    M = np.zeros((len(labels), d))
    for r in means:
        M[labels.index(r["label"]), r["a"]] = r["v"]
    start = uniform_start(M, 1.0 / d)
    res = em.train(counted, start, max_iterations=max_iterations, tolerance=tolerance)
    return scoring.hard_assign(scoring.memberships(counted, res.model), res.model).select(
        "vec_id", "cluster_membership", "cluster_id")


# Start model of the order-line workload: scaled measures, three components on the diagonal.
LINEITEM_SCALES = (50.0, 1e5, 0.1, 0.08)
LINEITEM_START = MixtureModel(np.full(3, 1.0 / 3.0), np.array([[0.2] * 4, [0.5] * 4, [0.8] * 4]), 0.1 * np.eye(4))


def lineitem_points(spark: SparkSession, root: str) -> DataFrame:
    li = read(spark, root, "lineitem").select(
        *[(F.col(c) / s).alias(c) for c, s in zip(("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
                                                   LINEITEM_SCALES)])
    return li.select(_finite_vector(*li.columns).alias("points")).where(F.col("points").isNotNull())


def lineitem_measure_mixture(spark: SparkSession, root: str, max_iterations: int = 20,
                             tolerance: float = 0.01) -> DataFrame:
    """Three-component mixture of scaled quantity, price, discount and tax over every order line."""
    res = em.train(lineitem_points(spark, root), LINEITEM_START, max_iterations=max_iterations, tolerance=tolerance)
    return spark.createDataFrame([res.as_row()], TRAIN_SCHEMA)


def events_value_mixture(spark: SparkSession, root: str, max_iterations: int = 20,
                         tolerance: float = 0.01) -> DataFrame:
    """Two-component mixture of event values, started at mean -/+ one standard deviation."""
    pts = read(spark, root, "events").select(_finite_vector("value").alias("points")).where(
        F.col("points").isNotNull())
    st = pts.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("points")[0]).alias("m"),
                 F.stddev_pop(F.col("points")[0]).alias("s")).first()
    if not st["n"] or not st["s"]:
        raise ValueError("event values need at least two distinct finite values")
    m, s = float(st["m"]), float(st["s"])
    start = MixtureModel(np.array([0.5, 0.5]), np.array([[m - s], [m + s]]), np.array([[s * s]]))
    res = em.train(pts, start, max_iterations=max_iterations, tolerance=tolerance)
    return spark.createDataFrame([res.as_row()], TRAIN_SCHEMA)


def gmm_train_tables(spark: SparkSession, data_table: str, data_column: str, initial_model_table: str,
                     output_model_table: str, k: int, max_iterations: int = 20, tolerance: float = 0.01,
                     formula: str = "standard", pooling: str = "balanced", reg: float = 0.0,
                     overwrite: bool = False) -> DataFrame:
    """Train from named tables, the way a database user calls a trainer.

    ``data_table`` holds the points in ``data_column``; ``initial_model_table`` holds exactly one
    row of weight_vector, mean_matrix and covariance_matrix with ``k`` components. Checks run
    before any job, in this order: iterations, tolerance and k; the data table, the model
    table, the data column and the model columns exist; the output name is given. The learnt
    model (all five fields) is written to ``output_model_table`` (a path or catalog name).
    """
    from tiedmix.sources import tables

    em.check_args(max_iterations, tolerance, k, reg, formula, pooling)
    if not tables.table_exists(spark, data_table):
        raise ValueError(f"data table {data_table!r} does not exist")
    if not tables.table_exists(spark, initial_model_table):
        raise ValueError(f"model table {initial_model_table!r} does not exist")
    data = tables.open_table(spark, data_table)
    tables.require_columns(data, [data_column], data_table)
    models = tables.open_table(spark, initial_model_table)
    tables.require_columns(models, ["weight_vector", "mean_matrix", "covariance_matrix"], initial_model_table)
    tables.check_output_name(output_model_table)
    tables.require_free(spark, output_model_table, overwrite)
    rows = models.select("weight_vector", "mean_matrix", "covariance_matrix").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"model table {initial_model_table!r} must hold exactly one row, not {len(rows)}")
    model = MixtureModel.from_row(rows[0])
    if model.k != k:
        raise ValueError(f"model has {model.k} components, k is {k}")
    res = em.train(data, model, data_column, max_iterations=max_iterations, tolerance=tolerance,
                   formula=formula, pooling=pooling, reg=reg)
    out = spark.createDataFrame([res.as_row()], TRAIN_SCHEMA).coalesce(1)
    return tables.write_table(out, output_model_table, overwrite)


def gmm_model_selection(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, max_iterations: int = 20,
                        tolerance: float = 0.01, reg: float = 0.0) -> DataFrame:
    """Train from every valid saved model of a layout and compare the fits by BIC.

    For each start model: its component count k, the learnt model's objective Q, the
    observed-data log-likelihood L of the usable rows under the learnt model, the number of
    free parameters p = (k - 1) + k d + d (d + 1) / 2 and BIC = -2 L + p ln N (lower is better).
    Models that fail validation are skipped; a fit whose covariance turns singular gets status
    'singular' and NULL scores.
    """
    from tiedmix.sources.models import model_status

    em.check_args(max_iterations, tolerance, 1, reg)
    spaces = read(spark, root, "spaces")
    dim = layout(spark, root, space)["dim"]
    checked = model_status(read(spark, root, "start_models").where(F.col("space") == space), spaces)
    valid = checked.where(F.col("status") == "ok").collect()
    rows = space_points(spark, root, space)
    cached = em.prepare_points(rows, "points", dim)
    out = []
    try:
        n = int(cached.count())
        for r in sorted(valid, key=lambda x: x["model_name"]):
            start = MixtureModel.from_row(r, dim)
            res = em.train_groups(cached, {0: start}, max_iterations=max_iterations, tolerance=tolerance,
                                  reg=reg, record_history=True).get(0)
            row = {"model_name": r["model_name"], "k": start.k, "status": res.status if res else "no_rows",
                   "log_likelihood": None, "observed_log_likelihood": None, "n_points": None,
                   "n_parameters": None, "bic": None}
            if res is not None and res.status == "ok":
                p = (start.k - 1) + start.k * dim + dim * (dim + 1) // 2
                obs = res.history[-1].observed_log_likelihood
                row.update(log_likelihood=float(res.log_likelihood), observed_log_likelihood=float(obs),
                           n_points=n, n_parameters=p, bic=float(-2.0 * obs + p * np.log(n)))
            out.append(row)
    finally:
        cached.unpersist()
    return spark.createDataFrame(out, "model_name string, k int, status string, log_likelihood double, "
                                      "observed_log_likelihood double, n_points bigint, n_parameters int, bic double")


def fit(df: DataFrame, points: str = "points", initial_model: MixtureModel | None = None, k: int | None = None,
        seed: int = 0, max_iterations: int = 20, tolerance: float = 0.01, formula: str = "standard",
        pooling: str = "balanced", reg: float = 0.0) -> em.TrainResult:
    """Fit a shared-covariance mixture to ``df[points]``, from ``initial_model`` or, without one,
    from k-means++ over the usable rows (weights 1/k, label means, identity covariance).

    The vector length is the model's, or the most common length among the rows.
    """
    if initial_model is not None:
        return em.train(df, initial_model, points, max_iterations=max_iterations, tolerance=tolerance,
                        formula=formula, pooling=pooling, reg=reg)
    if k is None or k < 1:
        raise ValueError("k is needed when no starting model is given")
    em.check_args(max_iterations, tolerance, k, reg, formula, pooling)
    common = (df.where(F.col(points).isNotNull()).groupBy(F.size(points).alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    if common is None:
        raise ValueError("no usable rows")
    start, _ = kmeans_start(df, k, int(common["n"]), seed)
    return em.train(df, start, points, max_iterations=max_iterations, tolerance=tolerance, formula=formula,
                    pooling=pooling, reg=reg)
