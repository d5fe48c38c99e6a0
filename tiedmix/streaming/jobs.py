"""Structured Streaming jobs over arriving point, line and membership files.

Stateless jobs append to parquet file sinks, whose commit log makes them exactly-once across
restarts; jobs with two outputs read each micro-batch once and write both to write-once
per-batch folders committed by a marker, so a replayed batch is counted once. Stateful jobs keep small
sufficient statistics in Spark's state store (a streaming groupBy over the same per-batch
partial sums the batch jobs use) and write the whole, small aggregate after every micro-batch
to a new snapshot folder; the latest committed snapshot is the result. Nothing is deleted. Nothing is
dropped for lateness: no job uses a watermark, because every row must count.

Every job takes a streaming source folder, the source schema, and a folder for its sinks and
checkpoints; by default it runs until the files present are processed (``availableNow``) and
returns the result read back from its sink.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiedmix.functions import kernels
from tiedmix.functions.vectors import has_no_null, is_usable, point_status, usable_or_null
from tiedmix.model import MixtureModel
from tiedmix.operators.em import GroupStats, objective
from tiedmix.operators.scoring import membership_column
from tiedmix.sources.tables import committed_children, new_attempt
from tiedmix.sources.text import PointFileLoader

STATS_AGG_SCHEMA = "g int, j int, pos int, v double, lo double, hi double"


def read_stream(spark: SparkSession, source: str, schema: StructType | str, files_per_batch: int | None = 1) -> DataFrame:
    """A parquet file stream; files are taken oldest first, ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run(queries, once: bool):
    if once:
        for q in queries:
            q.awaitTermination()
            if q.exception():
                raise q.exception()
    return queries


def _file_sink(df: DataFrame, path: str, checkpoint: str, once: bool):
    return _start(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, once)


def _split_sink(stream: DataFrame, outputs: dict, out: str, name: str, once: bool):
    """One streaming query writing several outputs of each micro-batch.

    ``outputs`` maps an output name to a function of the batch DataFrame. The batch is read
    once (kept for the writes); every output goes to ``out/<output>/batch-<id>.<attempt>``,
    written once, and ``out/_commits/<name>/batch-<id>.<attempt>`` is written last. A batch
    found committed is skipped when replayed; readers take one committed attempt per batch, so
    each row counts exactly once and nothing is deleted.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:09d}"
        if key in committed_children(spark, f"{out}/_commits/{name}", prefix="batch-"):
            return
        folder = f"batch-{key}.{new_attempt()}"
        batch = batch.persist()
        try:
            for label, fn in outputs.items():
                fn(batch).write.mode("errorifexists").parquet(f"{out}/{label}/{folder}")
        finally:
            batch.unpersist()
        spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("errorifexists").parquet(
            f"{out}/_commits/{name}/{folder}")

    q = _start(stream.writeStream.foreachBatch(write), f"{out}/_checkpoints/{name}", once)
    return _run([q], once)


def read_output(spark: SparkSession, out: str, label: str, schema, name: str | None = None) -> DataFrame:
    """All committed batches of one output of a split sink (``name`` defaults to the sink's only name)."""
    commits = f"{out}/_commits"
    names = [name] if name else (_child_names(spark, commits) if _exists(spark, commits) else [])
    folders = []
    for n in names:
        folders += sorted(committed_children(spark, f"{commits}/{n}", prefix="batch-").values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{out}/{label}/{f}" for f in folders])


def _child_names(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def stream_memberships(stream: DataFrame, model: MixtureModel, space: str, dim: int, out: str,
                       once: bool = True) -> DataFrame:
    """Score arriving rows of one layout with a fixed model.

    Usable rows go to ``out/memberships`` (pid, cluster_membership); the others go to
    ``out/quarantine`` with their status. Each arriving batch is read once for both.
    """

    def scored(batch: DataFrame) -> DataFrame:
        return batch.where(is_usable("points", dim)).select(
            "pid", membership_column(F.col("points"), model).alias("cluster_membership"))

    def bad(batch: DataFrame) -> DataFrame:
        return batch.select("pid", "space", "loaded_at", point_status("points", dim).alias("status")).where(
            F.col("status") != "ok")

    rows = stream.where(F.col("space") == space)
    _split_sink(rows, {"memberships": scored, "quarantine": bad}, out, "memberships", once)
    return read_output(stream.sparkSession, out, "memberships", "pid bigint, cluster_membership array<double>")


def stream_nearest_centroid(stream: DataFrame, centroids: np.ndarray, space: str, dim: int, out: str,
                            once: bool = True) -> DataFrame:
    """Label arriving rows of one layout with their nearest centroid; appended to ``out/labelled``."""
    fn = F.arrow_udf(kernels.nearest_fn(centroids), "int")
    labelled = stream.where(F.col("space") == space).withColumn("cluster_id", fn(usable_or_null("points", dim)))
    _run([_file_sink(labelled, f"{out}/labelled", f"{out}/_checkpoints/labelled", once)], once)
    return stream.sparkSession.read.parquet(f"{out}/labelled")


def stream_valid_points(stream: DataFrame, dims: dict, out: str, once: bool = True) -> DataFrame:
    """Split arriving rows: usable rows unchanged to ``out/points``, the rest with status to ``out/quarantine``.

    Each arriving batch is read once for both outputs.
    """
    lookup = F.create_map(*[x for k, v in dims.items() for x in (F.lit(k), F.lit(v))])
    columns = stream.columns

    def tagged(batch: DataFrame) -> DataFrame:
        return batch.withColumn("_status", point_status("points", lookup[F.col("space")]))

    def good(batch: DataFrame) -> DataFrame:
        return tagged(batch).where(F.col("_status") == "ok").select(*columns)

    def bad(batch: DataFrame) -> DataFrame:
        return tagged(batch).where(F.col("_status") != "ok").select(
            "pid", "space", "loaded_at", F.col("_status").alias("status"))

    _split_sink(stream, {"points": good, "quarantine": bad}, out, "split", once)
    return read_output(stream.sparkSession, out, "points", stream.schema)


def stream_load_point_lines(stream: DataFrame, out: str, once: bool = True) -> DataFrame:
    """Parse arriving text lines into the point table under ``out/table``, each line once.

    Every micro-batch is one load of a ``PointFileLoader`` keyed by the batch id, so a batch
    replayed after a restart rewrites its own load; files already loaded by earlier batches are
    skipped however late they are delivered again.
    """
    loader = PointFileLoader(stream.sparkSession, f"{out}/table")

    def load(batch: DataFrame, batch_id: int) -> None:
        loader.load(batch, load_id=f"batch-{batch_id:09d}")

    q = _start(stream.writeStream.foreachBatch(load), f"{out}/_checkpoints/lines", once)
    _run([q], once)
    return loader.points()


def _stats_stream(stats: DataFrame, out: str, name: str, once: bool):
    """Keep running sums of the kernel vectors in the state store, one cell per position, and
    write the whole small table after each micro-batch to its own write-once folder; the latest
    committed snapshot is the result."""
    cells = stats.select("g", "j", F.posexplode("v").alias("pos", "val"))
    agg = cells.groupBy("g", "j", "pos").agg(F.sum("val").alias("v"), F.min("val").alias("lo"),
                                             F.max("val").alias("hi"))
    path = f"{out}/{name}"
    _snapshots(agg, path, f"{out}/_checkpoints/{name}", once)
    return path


def _snapshots(agg: DataFrame, path: str, checkpoint: str, once: bool) -> None:
    def snapshot(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:09d}"
        if key in committed_children(batch.sparkSession, path, prefix="snapshot-"):
            return
        batch.write.mode("errorifexists").parquet(f"{path}/snapshot-{key}.{new_attempt()}")

    q = _start(agg.writeStream.outputMode("complete").foreachBatch(snapshot), checkpoint, once)
    _run([q], once)


def _latest_snapshot(spark: SparkSession, path: str) -> str | None:
    done = committed_children(spark, path, prefix="snapshot-")
    return f"{path}/{done[max(done)]}" if done else None


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_stats(spark: SparkSession, path: str, dims: dict) -> dict[int, GroupStats]:
    latest = _latest_snapshot(spark, path)
    if latest is None:
        return {}
    rows = spark.read.schema(STATS_AGG_SCHEMA).parquet(latest).collect()
    cells: dict[tuple, dict] = {}
    k_range: dict[int, tuple] = {}
    for r in rows:
        cells.setdefault((r["g"], r["j"]), {})[r["pos"]] = r["v"]
        if r["j"] == -1 and r["pos"] == 2:
            k_range[r["g"]] = (r["lo"], r["hi"])
    out: dict[int, GroupStats] = {}
    for g, (lo, hi) in k_range.items():
        if lo != hi:
            raise ValueError("cluster_membership lengths differ within a group")
        vec = {j: np.array([c[i] for i in range(len(c))]) for (gg, j), c in cells.items() if gg == g}
        scalars = vec.pop(-1)
        scalars[2] = hi
        n, obs, changed, _, N, s_, T = kernels.unpack_stats(scalars, vec, dims[g])
        out[g] = GroupStats(n, obs, changed, N, s_, T)
    return out


def _membership_rows(stream: DataFrame, codes: dict) -> DataFrame:
    lookup = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return stream.where(has_no_null("data_point") & has_no_null("cluster_membership")).select(
        lookup[F.col("space")].cast("int").alias("g"), F.col("data_point").alias("x"),
        F.col("cluster_membership").alias("z")).where(F.col("g").isNotNull())


def stream_weight_update(stream: DataFrame, dims: dict, out: str, once: bool = True) -> DataFrame:
    """Running weights and membership-weighted means per layout over arriving membership rows."""
    spark = stream.sparkSession
    codes = {s: i for i, s in enumerate(sorted(dims))}
    cdims = {codes[s]: d for s, d in dims.items()}
    stats = _membership_rows(stream, codes).mapInArrow(kernels.given_z_stats_fn(cdims), kernels.STATS_SCHEMA)
    path = _stats_stream(stats, out, "weight_stats", once)
    rows = []
    for g, st in sorted(_read_stats(spark, path, cdims).items()):
        name = next(s for s, i in codes.items() if i == g)
        means = [None if st.N[j] <= 0 else [float(v) for v in st.s[j] / st.N[j]] for j in range(len(st.N))]
        rows.append((name, int(st.n), [float(v) for v in st.N / st.n], means))
    return spark.createDataFrame(rows, "space string, n_points bigint, weight_vector array<double>, "
                                       "mean_matrix array<array<double>>")


def stream_log_likelihood(stream: DataFrame, model: MixtureModel, space: str, out: str,
                          once: bool = True) -> DataFrame:
    """Running membership-weighted log-likelihood of a fixed model over arriving membership rows."""
    spark = stream.sparkSession
    model.spec()
    rows = _membership_rows(stream.where(F.col("space") == space), {space: 0})
    stats = rows.mapInArrow(kernels.given_z_stats_fn({0: model.d}, {0: model.means}, with_scatter=True),
                            kernels.STATS_SCHEMA)
    path = _stats_stream(stats, out, "likelihood_stats", once)
    st = _read_stats(spark, path, {0: model.d}).get(0)
    q = 0.0
    if st is not None and st.n > 0:
        if len(st.N) != model.k:
            raise ValueError("membership length does not match the model's components")
        C = np.zeros((model.k, model.d, model.d))
        for j in np.flatnonzero(st.N > 0):
            C[j] = st.T[j] / st.N[j]
        q = objective(st.N, model.weights, C, model.covariance, "standard")
    return spark.createDataFrame([(float(q),)], "log_likelihood double")


def stream_cluster_means(stream: DataFrame, dims: dict, out: str, once: bool = True) -> DataFrame:
    """Running element-wise mean per (layout, label) over arriving labelled rows."""
    spark = stream.sparkSession
    lookup = F.create_map(*[x for k, v in dims.items() for x in (F.lit(k), F.lit(v))])
    rows = stream.where(F.col("cluster_id").isNotNull()).where(is_usable("points", lookup[F.col("space")]))
    cells = rows.select("space", "cluster_id", F.posexplode("points").alias("pos", "val"))
    agg = cells.groupBy("space", "cluster_id", "pos").agg(F.sum("val").alias("total"), F.count(F.lit(1)).alias("n"))
    path = f"{out}/mean_cells"
    _snapshots(agg, path, f"{out}/_checkpoints/means", once)
    latest = _latest_snapshot(spark, path)
    if latest is None:
        return spark.createDataFrame([], "space string, cluster_id int, n_points bigint, cluster_avg array<double>")
    snap = spark.read.parquet(latest)
    return snap.groupBy("space", "cluster_id").agg(
        F.max("n").cast("bigint").alias("n_points"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", (F.col("total") / F.col("n")).alias("m")))),
                    lambda e: e["m"]).alias("cluster_avg"),
    ).select("space", F.col("cluster_id").cast("int"), "n_points", "cluster_avg")


def stream_log_density_by_source_day(stream: DataFrame, model: MixtureModel, space: str, dim: int, out: str,
                                     once: bool = True) -> DataFrame:
    """Keep the per-source, per-day log-density report of a fixed model over arriving samples.

    The state store holds, per (source, measurement day), the usable row count, the summed and
    the lowest log density; the result is the latest committed snapshot with the mean.
    """
    from tiedmix.operators.scoring import log_density

    spark = stream.sparkSession
    rows = stream.where((F.col("space") == space) & is_usable("points", dim)).select(
        "source", F.to_date("measured_at").alias("day"), "points")
    agg = log_density(rows, model).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("log_density").alias("total"),
        F.min("log_density").alias("min_log_density"))
    path = f"{out}/density_by_day"
    _snapshots(agg, path, f"{out}/_checkpoints/density_by_day", once)
    latest = _latest_snapshot(spark, path)
    schema = "source string, day date, n_points bigint, mean_log_density double, min_log_density double"
    if latest is None:
        return spark.createDataFrame([], schema)
    snap = spark.read.parquet(latest)
    return snap.select("source", "day", "n_points", (F.col("total") / F.col("n_points")).alias("mean_log_density"),
                       "min_log_density")
