"""kWh forecasting: feature table, time split, model suite, metrics and leaderboard.

Least squares (plain and ridge) is solved from the Gram matrix of
[1, features, label]: every task reduces its rows to one small matrix, Spark
sums those partial matrices, and only the (p+2)^2 totals reach the driver,
whatever the number of rows.  Tree ensembles are those of ``trees``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.electricity import development_panel
from quarry.operators.trees import Trees, boosted, forest

BASE_FEATURES = ["lag_1_kwh", "lag_12_kwh", "rolling_mean_3_kwh", "avg_billing_days"]
CATEGORIES = ["borough", "dominant_rate_class"]
KEYS = ["development_name", "borough", "revenue_month"]
REGISTRY = ["linear_regression", "ridge", "random_forest", "gradient_boosting", "deep_boosting"]
# Partitions of the tree learners' training set: one for each LEAST_ROWS rows up to SPREAD, then
# no more until each has MOST_ROWS.
LEAST_ROWS, SPREAD, MOST_ROWS = 10_000, 48, 200_000
# Largest category vocabulary accepted for one-hot encoding (it is collected).
MAX_LEVELS = 10_000


def category_levels(rows: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a category (a bounded vocabulary)."""
    levels = rows.select(col).where(F.col(col).isNotNull()).distinct().limit(MAX_LEVELS + 1)
    values = sorted(r[0] for r in levels.collect())
    if len(values) > MAX_LEVELS:
        raise ValueError(f"{col} has more than {MAX_LEVELS} levels; one-hot encoding refused")
    return values


def forecast_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with complete history (lags, rolling mean, billing days, target)."""
    return panel.dropna(subset=BASE_FEATURES + ["consumption_kwh"])


def feature_columns(levels: dict[str, list[str]]) -> list[Column]:
    """Feature expressions in order: base, month encodings, one-hot groups with a null flag."""
    month = F.col("month_of_year").cast("double")
    cols = [F.col(c).cast("double") for c in BASE_FEATURES]
    cols += [F.sin(F.lit(2 * np.pi) * month / F.lit(12.0)), F.cos(F.lit(2 * np.pi) * month / F.lit(12.0))]
    for cat in CATEGORIES:
        cols += [F.when(F.col(cat) == F.lit(v), 1.0).otherwise(0.0) for v in levels[cat]]
        cols.append(F.when(F.col(cat).isNull(), 1.0).otherwise(0.0))
    return cols


def all_category_levels(panel: DataFrame) -> dict[str, list[str]]:
    """The levels of every category among the rows that a forecast can use."""
    rows = forecast_rows(panel)
    return {cat: category_levels(rows, cat) for cat in CATEGORIES}


def feature_groups(levels: dict[str, list[str]]) -> dict[str, list[int]]:
    """Positions in the feature vector of each base feature, of the month encodings and of each category."""
    sizes = {**dict.fromkeys(BASE_FEATURES, 1), "season": 2, **{cat: len(levels[cat]) + 1 for cat in CATEGORIES}}
    groups, at = {}, 0
    for name, size in sizes.items():
        groups[name] = list(range(at, at + size))
        at += size
    return groups


def forecast_features(panel: DataFrame, with_inputs: bool = False,
                      levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Training table: keys, label and the feature vector as array<double>.

    A fitted model needs the ``levels`` that it was fitted with; by default they are those of ``panel``.
    """
    rows = forecast_rows(panel)
    if levels is None:
        levels = all_category_levels(panel)
    extra = [*BASE_FEATURES, "dominant_rate_class"] if with_inputs else []
    return rows.select(*KEYS, F.col("consumption_kwh").cast("double").alias("label"),
                       F.array(*feature_columns(levels)).alias("features"), *extra)


def holdout_split(features: DataFrame, holdout_months: int = 12) -> DataFrame:
    """is_test = month after (latest month - holdout_months)."""
    latest = features.agg(F.max("revenue_month")).scalar()
    return features.withColumn("is_test", F.col("revenue_month") > F.add_months(latest, -holdout_months))


def next_month_rows(panel: DataFrame) -> DataFrame:
    """One unbilled row after the last of each development that has bills in the panel's latest month.

    The row is for the month after, with the last row's borough, rate class and billing days; its
    lags and rolling mean come from the panel's own windows.  Developments with too short a
    history for one of them get no row.
    """
    latest = panel.agg(F.max("revenue_month")).scalar()
    last = Window.partitionBy("development_name").orderBy(F.desc("revenue_month"), F.col("borough").desc_nulls_first())
    billed = panel.select("development_name", "borough", "revenue_month", "consumption_kwh",
                          "dominant_rate_class", "avg_billing_days")
    coming = (billed.where(F.col("revenue_month") == latest)
              .withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")
              .withColumn("revenue_month", F.add_months("revenue_month", 1))
              .withColumn("consumption_kwh", F.lit(None).cast("double")))
    return (development_panel(billed.unionByName(coming)).where(F.col("revenue_month") > latest)
            .dropna(subset=BASE_FEATURES))


# --- least squares ---------------------------------------------------------------

# Rows whose mean is taken off every row before squares are summed.
CENTRE_ROWS = 1000


def gram_totals(df: DataFrame, features: str = "features", label: str = "label") -> tuple[np.ndarray, np.ndarray]:
    """Z'Z for Z = [1, features - centre, label - centre] over all rows, and the centre.

    The centre is the mean of some rows.  Any centre gives the same fit; one near the
    data keeps the sums of squares small, so that they lose no digits over many rows.
    """
    some = df.select(features, label).limit(CENTRE_ROWS).collect()
    if not some:
        return np.zeros((0, 0)), np.zeros(0)
    centre = np.mean([[*row[0], row[1]] for row in some], axis=0)
    k = len(centre) + 1

    def partial(batches):
        import numpy as np
        import pandas as pd
        acc = np.zeros((k, k))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[features].to_numpy()).astype("float64")
            z = np.column_stack([np.ones(len(pdf)), x, pdf[label].to_numpy(dtype="float64")])
            z[:, 1:] -= centre
            acc += z.T @ z
        yield pd.DataFrame({"g": [acc.ravel().tolist()]})

    sums = (df.select(features, label).mapInPandas(partial, "g array<double>")
            .select(F.posexplode("g").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")))
    flat = np.zeros(k * k)
    for row in sums.collect():
        flat[row["i"]] = row["v"]
    return flat.reshape(k, k), centre


def solve_least_squares(gram: np.ndarray, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and coefficients minimising SSE + alpha * |w|^2 (intercept unpenalised).

    With alpha = 0 the minimum-norm solution of the centred problem is taken, so
    collinear one-hot groups get their predictions (which are unique) without a
    singular solve; all-zero columns get coefficient 0.
    """
    n = gram[0, 0]
    p = gram.shape[0] - 2
    if n == 0:
        return 0.0, np.zeros(p)
    mx = gram[0, 1:p + 1] / n
    my = gram[0, p + 1] / n
    cxx = gram[1:p + 1, 1:p + 1] - n * np.outer(mx, mx)
    cxy = gram[1:p + 1, p + 1] - n * mx * my
    if alpha > 0:
        w = np.linalg.solve(cxx + alpha * np.eye(p), cxy)
    else:
        scale = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
        live = scale > 1e-12 * max(1.0, float(scale.max(initial=0.0)))
        w = np.zeros(p)
        if live.any():
            s = scale[live]
            a = cxx[np.ix_(live, live)] / np.outer(s, s)
            b = cxy[live] / s
            w[live] = (np.linalg.pinv(a, rcond=1e-10, hermitian=True) @ b) / s
    return float(my - mx @ w), w


def linear_prediction(intercept: float, coefficients: Sequence[float], features: str = "features") -> Column:
    """intercept + features . coefficients, evaluated in the JVM."""
    coef = F.array(*[F.lit(float(c)) for c in coefficients])
    dot = F.aggregate(F.zip_with(F.col(features), coef, lambda x, c: x * c), F.lit(0.0), lambda acc, v: acc + v)
    return F.lit(float(intercept)) + dot


class LinearForecast:
    """A fitted least-squares model: scoring is a JVM expression, storage a JSON row."""

    kind = "linear"

    def __init__(self, intercept: float, coefficients: Sequence[float]):
        self.intercept = float(intercept)
        self.coefficients = [float(c) for c in coefficients]

    @classmethod
    def fit(cls, train: DataFrame, alpha: float = 0.0) -> "LinearForecast":
        gram, centre = gram_totals(train)
        return cls.solve(gram, centre, alpha) if gram.size else cls(0.0, [])

    @classmethod
    def solve(cls, gram: np.ndarray, centre: np.ndarray, alpha: float = 0.0,
              without: Sequence[int] = ()) -> "LinearForecast":
        """The fit from totals that ``gram_totals`` made; features at the positions ``without`` get no weight."""
        p = len(centre) - 1
        held = np.setdiff1d(np.arange(p), without)
        rows = np.concatenate(([0], held + 1, [p + 1]))
        intercept, weights = solve_least_squares(gram[np.ix_(rows, rows)], alpha)
        coefficients = np.zeros(p)
        coefficients[held] = weights
        return cls(intercept + centre[p] - centre[:p] @ coefficients, coefficients)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; a model fitted on no rows predicts none."""
        if not self.coefficients:
            return df.where(F.lit(False)).withColumn("prediction", F.lit(0.0))
        return df.withColumn("prediction", linear_prediction(self.intercept, self.coefficients))

    def save(self, spark, path: str) -> None:
        body = json.dumps({"intercept": self.intercept, "coefficients": self.coefficients})
        spark.createDataFrame([(body,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark, path: str) -> "LinearForecast":
        body = json.loads(spark.read.text(path).first()[0])
        return cls(body["intercept"], body["coefficients"])


def settled_rows(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Training rows in partitions and an order that depend on the rows alone.

    Tree learners draw samples by partition and position, so the same rows give the same
    trees on any cluster.  Partitions are few, since every level and boosting round is a job of
    its own, but enough for the cores of a cluster to share the rows.
    """
    rows = train.count()
    parts = max(1, min(-(-rows // LEAST_ROWS), SPREAD), -(-rows // MOST_ROWS))
    return train.repartition(parts, *keys).sortWithinPartitions(*keys)


class TreeForecast:
    """A fitted tree ensemble over the array<double> feature column."""

    kind = "tree"

    def __init__(self, trees: Trees):
        self.trees = trees

    @classmethod
    def fit(cls, name: str, train: DataFrame, seed: int = 42) -> "TreeForecast":
        rows = settled_rows(train, KEYS).select("features", "label").cache()
        try:
            if name == "random_forest":
                return cls(forest(rows, trees=300, depth=12, seed=seed))
            if name == "gradient_boosting":
                return cls(boosted(rows, rounds=300, depth=3, rate=0.05))
            if name == "deep_boosting":
                return cls(boosted(rows, rounds=400, depth=5, rate=0.05))
            raise ValueError(name)
        finally:
            rows.unpersist()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; a model fitted on no rows predicts none."""
        if not self.trees.edges:
            return df.where(F.lit(False)).withColumn("prediction", F.lit(0.0))
        return df.withColumn("prediction", self.trees.score())

    def save(self, spark, path: str) -> None:
        self.trees.save(spark, path)

    @classmethod
    def load(cls, spark, path: str) -> "TreeForecast":
        return cls(Trees.load(spark, path))


def fit_model(name: str, train: DataFrame):
    if name == "linear_regression":
        return LinearForecast.fit(train, 0.0)
    if name == "ridge":
        return LinearForecast.fit(train, 1.0)
    return TreeForecast.fit(name, train)


def load_model(spark, path: str, name: str):
    if name in ("linear_regression", "ridge"):
        return LinearForecast.load(spark, path)
    return TreeForecast.load(spark, path)


def feature_ablation(split: DataFrame, groups: dict[str, list[int]]) -> DataFrame:
    """Holdout errors of the least-squares model without each of ``groups``, beside the whole model.

    ``split`` has features, label, is_test and the category columns.  The training rows are
    read once: each smaller model is solved from the same totals without the group's rows and
    columns.  Test rows with a category that no training row has are left out.
    """
    train, test = split.where("not is_test"), split.where("is_test")
    for cat in CATEGORIES:
        known = train.select(F.col(cat).alias("_known")).distinct()
        test = test.join(F.broadcast(known), F.col(cat).eqNullSafe(F.col("_known")), "left_semi")
    gram, centre = gram_totals(train)
    spark = split.sparkSession
    if not gram.size:
        return spark.createDataFrame([], "left_out string, test_rows bigint, rmse double, mae double, rmse_ratio double")
    models = {"none": LinearForecast.solve(gram, centre)}
    models.update((name, LinearForecast.solve(gram, centre, without=at)) for name, at in groups.items())
    errors = test.select(*[(linear_prediction(m.intercept, m.coefficients) - F.col("label")).alias(name)
                           for name, m in models.items()])
    rows = errors.agg(F.array(*[
        F.struct(F.lit(name).alias("left_out"), F.count("*").alias("test_rows"),
                 F.sqrt(F.avg(F.col(name) * F.col(name))).alias("rmse"), F.avg(F.abs(name)).alias("mae"),
                 F.sqrt(F.avg(F.col("none") * F.col("none"))).alias("whole"))
        for name in models]).alias("row")).select(F.inline("row")).where("test_rows > 0")
    return rows.select("left_out", "test_rows", "rmse", "mae",
                       F.try_divide("rmse", F.nullif("whole", F.lit(0.0))).alias("rmse_ratio"))


# --- metrics ---------------------------------------------------------------------

def regression_metrics(pred: DataFrame, order: Sequence[str], model_col: str = "model_name",
                       actual: str = "actual_kwh", predicted: str = "predicted_kwh",
                       tolerance: float = 0.10) -> DataFrame:
    """rmse, mae, mape, r2 and hit rate per model, with is_best on the lowest rmse.

    MAPE skips zero actuals; the hit rate counts them as misses.  Every model in
    ``order`` gets a row (NULL metrics for an empty holdout); ties on rmse go to
    the model listed first.
    """
    e = F.col(predicted) - F.col(actual)
    nonzero = F.col(actual) != 0
    rel = F.abs(e / F.when(nonzero, F.col(actual)))
    stats = pred.groupBy(model_col).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        (F.avg(rel) * 100.0).alias("mape"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.var_pop(F.col(actual)) * F.count(F.lit(1)))).alias("r2"),
        (F.avg(F.when(nonzero & (rel <= tolerance), 1.0).otherwise(0.0)) * 100.0).alias("hit_rate_10pct"))
    spark = pred.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(order)], f"{model_col} string, registry_rank int")
    full = names.join(stats, model_col, "left")
    best = full.where(F.col("rmse").isNotNull()).agg(
        F.min_by(model_col, F.struct("rmse", "registry_rank"))).scalar()
    return (full.withColumn("is_best", F.coalesce(F.col(model_col) == best, F.lit(False)))
            .orderBy("registry_rank")
            .select(model_col, "rmse", "mae", "mape", "r2", "hit_rate_10pct", "is_best"))
