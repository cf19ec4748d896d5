"""Solder-paste inspection analytics: feature vectors, clustering, mixtures and quantiles.

A point is an SPI record whose READINGS text is exactly three decimal numbers
(paste volume %, area %, height mm). Models are fitted with Spark ML on the
raw values (Euclidean distance, no scaling). Scores that need every point
(cluster sizes, cost, silhouette) are computed as DataFrame aggregations
against the k centres, which are broadcast as a k-row table, so no per-point
data ever reaches the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel, KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import fresh_path, read_table

SPI = "SPI"
# Three decimal numbers separated by runs of spaces, with optional surrounding spaces.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
THREE_NUMBERS = rf"^ *{_NUM} +{_NUM} +{_NUM} *\z"
KMEANS_K = 2
KMEANS_MAX_ITER = 20
SWEEP_KS = (2, 3, 4, 5, 6)
# Seeds tried for each k of the sweep: at least, and at most while no fit has converged.
SWEEP_SEEDS = (3, 10)
MIXTURE_K = 2
SEED = 7
QUANTILES = (0.01, 0.5, 0.99)
# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A daily mean must leave its control limits by more than this, so that rounding raises no alarm.
ROUNDING = 1e-9


def spi_points(insp: DataFrame) -> DataFrame:
    """SPI records with well-formed readings: INSP_ID, MACHINE, RESULT and ``features``."""
    spi = insp.where((F.col("STATION") == SPI) & F.col("READINGS").rlike(THREE_NUMBERS))
    parts = F.split(F.trim(F.col("READINGS")), " +")
    features = F.transform(parts, lambda p: p.cast("double"))
    return spi.select("INSP_ID", "MACHINE", "RESULT", features.alias("features"))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return spi_points(read_table(spark, folder, "inspection"))


def spi_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per well-formed SPI record: INSP_ID and (volume, area, height)."""
    return _points(spark, folder).select("INSP_ID", "features")


def _with_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("vec", array_to_vector("features"))


def fit_kmeans(points: DataFrame, k: int, max_iter: int = KMEANS_MAX_ITER, seed: int = SEED) -> KMeansModel:
    km = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec", predictionCol="cluster", tol=1e-6)
    return km.fit(_with_vector(points))


def centers_frame(spark: SparkSession, centers: list) -> DataFrame:
    """The k centres as a small table (cluster, center)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>")


def _sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def assign(model: KMeansModel, points: DataFrame) -> DataFrame:
    """Adds ``cluster``: the label of the nearest centre (ties go to the lower label)."""
    out = model.transform(_with_vector(points)).drop("vec")
    return out.withColumn("cluster", F.col("cluster").cast("int"))


def cluster_summary(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    """Per centre: size (points nearest to it) and the total cost over all points."""
    joined = assigned.join(F.broadcast(centers.withColumnRenamed("center", "_c")), "cluster")
    per = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum(_sq_dist(F.col("features"), F.col("_c"))).alias("_cost")
    )
    out = centers.join(per, "cluster", "left")
    total = F.sum(F.coalesce("_cost", F.lit(0.0))).over(Window.partitionBy())
    return out.select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), total.alias("cost")
    )


def _kmeans_model(spark: SparkSession, folder: str, points: DataFrame) -> KMeansModel:
    """Fits k-means, saves the model, and returns the reloaded copy that all scoring uses."""
    model = fit_kmeans(points, KMEANS_K)
    path = fresh_path(spark, "models", "spi_kmeans")
    model.write().overwrite().save(path)
    return KMeansModel.load(path)


def spi_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Two-cluster k-means of SPI readings: centre, size and total cost per cluster."""
    points = _points(spark, folder)
    model = _kmeans_model(spark, folder, points)
    centers = centers_frame(spark, model.clusterCenters())
    return cluster_summary(assign(model, points), centers)


def spi_cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every SPI point with the label of its nearest k-means centre."""
    points = _points(spark, folder)
    model = _kmeans_model(spark, folder, points)
    return assign(model, points).select("INSP_ID", "features", "cluster")


def silhouette(assigned: DataFrame, dims: int = 3) -> DataFrame:
    """Mean silhouette with squared Euclidean distance, computed exactly from per-cluster sums.

    For a point x and cluster C with n points, sum of |x - y|^2 over y in C is
    n|x|^2 - 2 x.S + Q, where S and Q are the cluster's coordinate sums and sum
    of squared norms. Those k small rows are broadcast; every point then gets
    a (own cluster, excluding itself) and b (nearest other cluster) without any
    pairwise comparison.
    """
    sq = F.aggregate(F.transform("features", lambda v: v * v), F.lit(0.0), lambda a, v: a + v)
    pts = assigned.select("cluster", "features", sq.alias("_q"))
    stats = pts.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("features")[i]) for i in range(dims)]).alias("s"),
        F.sum("_q").alias("q"),
    )
    # One row holding the k cluster summaries, used as a scalar subquery.
    all_stats = stats.agg(F.collect_list(F.struct("cluster", "n", "s", "q"))).scalar()
    joined = pts.withColumn("_stats", all_stats)

    def total_sq(st: Column) -> Column:
        dot = F.aggregate(F.zip_with("features", st["s"], lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return st["n"] * F.col("_q") - 2 * dot + st["q"]

    own = F.filter("_stats", lambda st: st["cluster"] == F.col("cluster"))[0]
    others = F.filter("_stats", lambda st: st["cluster"] != F.col("cluster"))
    a = F.when(own["n"] > 1, total_sq(own) / (own["n"] - 1))
    b = F.array_min(F.transform(others, lambda st: total_sq(st) / st["n"]))
    s = F.when(own["n"] <= 1, F.lit(0.0)).when(b.isNull(), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return joined.agg(F.avg(s).alias("silhouette"))


def spi_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the two-cluster k-means assignment; the assignment is kept as a side output."""
    assigned = spi_cluster_assign(spark, folder)
    path = fresh_path(spark, "scores", "spi_assignment")
    assigned.write.mode("overwrite").parquet(path)
    return silhouette(spark.read.parquet(path))


def spi_k_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = SWEEP_KS) -> DataFrame:
    """k-means for each k in ``ks``: total cost and the k centres, to help choose k.

    The fits are independent, so they run as concurrent Spark jobs over the
    same cached points; only each fit's k centres and one cost reach the driver.
    A fit cut off by the iteration limit leaves centres that are not the means of
    their points, so each k is fitted from several seeds and the cheapest fit that
    converged is kept.
    """
    points = _points(spark, folder).persist()

    def fit(k: int):
        fits = []
        for seed in range(SEED, SEED + SWEEP_SEEDS[1]):
            model = fit_kmeans(points, k, seed=seed)
            converged = model.summary.numIter < KMEANS_MAX_ITER
            fits.append((not converged, model.summary.trainingCost, seed, model))
            if len(fits) >= SWEEP_SEEDS[0] and not min(fits)[0]:
                break
        model = min(fits)[3]
        centers = centers_frame(spark, model.clusterCenters())
        cost = cluster_summary(assign(model, points), centers).first()["cost"]
        return k, float(cost), [[float(x) for x in c] for c in model.clusterCenters()]

    try:
        with ThreadPoolExecutor(max_workers=min(len(ks), 4)) as pool:
            rows = list(pool.map(fit, ks))
    finally:
        points.unpersist()
    schema = T.StructType([
        T.StructField("k", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("centers", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])
    return spark.createDataFrame(rows, schema)


def fit_mixture(points: DataFrame, k: int = MIXTURE_K, seed: int = SEED) -> GaussianMixtureModel:
    gm = GaussianMixture(k=k, seed=seed, featuresCol="vec", maxIter=1000, tol=1e-9, probabilityCol="prob")
    return gm.fit(_with_vector(points))


def mixture_components(spark: SparkSession, model: GaussianMixtureModel) -> DataFrame:
    """Weight, mean and row-major covariance of each component."""
    rows = []
    for i, (w, g) in enumerate(zip(model.weights, model.gaussians)):
        cov = g.cov.toArray()
        rows.append((i, float(w), [float(x) for x in g.mean], [[float(x) for x in r] for r in cov]))
    schema = T.StructType([
        T.StructField("component", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("cov", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])
    return spark.createDataFrame(rows, schema)


def spi_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Two-component Gaussian mixture of SPI readings, fitted to convergence, saved and reloaded."""
    points = _points(spark, folder)
    model = fit_mixture(points)
    path = fresh_path(spark, "models", "spi_mixture")
    model.write().overwrite().save(path)
    return mixture_components(spark, GaussianMixtureModel.load(path))


def mixture_probabilities(model: GaussianMixtureModel, points: DataFrame) -> DataFrame:
    """Per point, the posterior probability of each component."""
    out = model.transform(_with_vector(points))
    return out.select("INSP_ID", vector_to_array("prob").alias("probability"))


def spi_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per SPI machine: 1st, 50th and 99th percentile of paste volume from a quantile sketch."""
    points = _points(spark, folder)
    q = F.percentile_approx(F.col("features")[0], list(QUANTILES), QUANTILE_ACCURACY)
    out = points.groupBy("MACHINE").agg(q.alias("_q"))
    return out.select("MACHINE", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q01", "q50", "q99"))])


def spi_libsvm_points(points: DataFrame) -> DataFrame:
    """LIBSVM rows: label 1.0 for a passing record (any case), else 0.0, and the dense features."""
    label = F.when(F.upper(F.col("RESULT")) == "PASS", 1.0).otherwise(0.0)
    return points.select(label.alias("label"), array_to_vector("features").alias("features"))


def libsvm_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Writes labelled SPI feature vectors as LIBSVM text and reads them back with three features."""
    path = fresh_path(spark, "exports", "spi_libsvm")
    spi_libsvm_points(_points(spark, folder)).write.mode("overwrite").format("libsvm").save(path)
    back = spark.read.format("libsvm").option("numFeatures", 3).load(path)
    return back.select(F.col("label").cast("double"), vector_to_array("features").alias("features"))


def paste_defect_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of boards failing optical inspection per band of solder-paste volume, to set paste limits.

    A board counts once: its latest well-formed paste reading against its first optical
    result. Bands are 5 wide and named by their lower end; boards lacking either are left out.
    """
    return defect_rate_by_volume(read_table(spark, folder, "inspection"))


def defect_rate_by_volume(insp: DataFrame) -> DataFrame:
    """``band, boards, failed, fail_rate`` over inspection records."""
    read = (F.col("STATION") == SPI) & F.col("READINGS").rlike(THREE_NUMBERS)
    volume = F.split(F.trim("READINGS"), " +")[0].try_cast("double")
    boards = insp.where(F.col("sn").isNotNull()).groupBy("sn").agg(
        F.max(F.when(read, F.struct("INSPECT_TIME", "INSP_ID", volume.alias("volume")))).alias("paste"),
        F.min(F.when(F.col("STATION") == "AOI", F.struct("INSPECT_TIME", "INSP_ID", "RESULT"))).alias("optical"),
    ).where(F.col("paste").isNotNull() & F.col("optical").isNotNull())
    band = (F.floor(F.col("paste.volume") / 5) * 5).cast("bigint")
    bands = boards.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("boards"), F.count(F.when(F.upper("optical.RESULT") == "FAIL", 1)).alias("failed")
    )
    return bands.withColumn("fail_rate", F.col("failed") / F.col("boards"))


def paste_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean paste volume of every machine against its control limits."""
    return control_chart(read_table(spark, folder, "inspection"))


def control_chart(insp: DataFrame) -> DataFrame:
    """Per machine and day: ``readings, mean, centre, lower, upper, alarm`` of the paste volume.

    The limits lie three standard errors of the day's mean around the machine's mean. They come
    from the spread within days, so that a drift between days doesn't widen them. They are NULL
    for a machine that has one reading a day. Copies of a record count once.
    """
    read = (F.col("STATION") == SPI) & F.col("READINGS").rlike(THREE_NUMBERS)
    volume = F.split(F.trim("READINGS"), " +")[0].try_cast("double")
    once = insp.where(read).select(
        "INSP_ID", "MACHINE", F.to_date("INSPECT_TIME").alias("day"), volume.alias("volume")
    ).distinct()
    days = once.groupBy("MACHINE", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.mean("volume").alias("mean"), F.var_pop("volume").alias("_variance")
    )
    machine = Window.partitionBy("MACHINE")
    total = F.sum("readings").over(machine)
    freedom = total - F.count(F.lit(1)).over(machine)
    within = F.sum(F.col("_variance") * F.col("readings")).over(machine) / F.nullif(freedom, F.lit(0))
    chart = days.select(
        "MACHINE", "day", "readings", "mean",
        (F.sum(F.col("mean") * F.col("readings")).over(machine) / total).alias("centre"),
        (3 * F.sqrt(within / F.col("readings"))).alias("_reach"),
    )
    outside = F.abs(F.col("mean") - F.col("centre")) > F.col("_reach") + ROUNDING
    return chart.select(
        "MACHINE", "day", "readings", "mean", "centre",
        (F.col("centre") - F.col("_reach")).alias("lower"), (F.col("centre") + F.col("_reach")).alias("upper"),
        F.coalesce(outside, F.lit(False)).alias("alarm"),
    )
