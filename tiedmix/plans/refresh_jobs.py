"""Keeping a current model in a catalog table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiedmix.model import MixtureModel, ModelError, SingularCovarianceError
from tiedmix.operators import em
from tiedmix.plans.common import TRAIN_SCHEMA, layout, named_model, space_points, write_rows
from tiedmix.plans.train_jobs import DEFAULT_MODEL, DEFAULT_SPACE
from tiedmix.sources.tables import check_output_name, require_free, table_exists

CUT_OFFS = (dt.datetime(2026, 4, 1), None)


def refresh_model(points: DataFrame, table: str, first_model: MixtureModel, column: str = "points", **args) -> DataFrame:
    """Train from the model that ``table`` holds, or from ``first_model`` while there is none, and make the result its only row.

    Trained on too few or degenerate points, it fails and the table stays as it was. Readers find the
    old or the new model at any time, never none or both. ``args`` are those of ``em.train``.
    """
    spark = points.sparkSession
    check_output_name(table)
    require_free(spark, table, overwrite=True)
    start = first_model
    if table_exists(spark, table):
        rows = spark.table(table).limit(2).collect()
        if len(rows) != 1:
            raise ModelError(f"table {table!r} does not hold exactly one model")
        start = MixtureModel.from_row(rows[0], first_model.d)
    learnt = em.train(points, start, column, **args)
    return write_rows(spark, [learnt.as_row()], TRAIN_SCHEMA, table, overwrite=True)


def refresh_model_table(spark: SparkSession, root: str, space: str = DEFAULT_SPACE, model_name: str = DEFAULT_MODEL, table: str | None = None,
                        cut_offs: tuple[dt.datetime | None, ...] = CUT_OFFS, share: float = 0.01, max_iterations: int = 20,
                        tolerance: float = 0.01, reg: float = 0.0) -> DataFrame:
    """Refresh a layout's model once per cut-off with the points loaded before it, and return the table's row.

    A refresh that fails leaves the table alone and the next one goes on; if the last one fails, so does the job.
    Without a name, a new table is made.
    """
    first = named_model(spark, root, model_name)
    if first.d != layout(spark, root, space)["dim"]:
        raise ModelError(f"model {model_name!r} does not fit layout {space!r}")
    table = table or f"current_model_{uuid.uuid4().hex[:12]}"
    points = space_points(spark, root, space)
    for place, cut_off in enumerate(cut_offs, 1):
        loaded = points if cut_off is None else points.where(F.col("loaded_at") < F.lit(cut_off.isoformat(sep=" ")).cast("timestamp_ntz"))
        try:
            refresh_model(loaded, table, first, share=share, max_iterations=max_iterations, tolerance=tolerance, reg=reg)
        except (ValueError, SingularCovarianceError):
            if place == len(cut_offs):
                raise
    return spark.table(table)
