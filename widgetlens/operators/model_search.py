"""Choosing a forecast model: splits, searched settings, boosting that stops in time.

The rows are days, so they fit in one partition whatever the size of the event table; the
searches run many small fits side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.operators import forecast

FOREST_SETTINGS = (
    {"maxDepth": 3, "numTrees": 60, "minInstancesPerNode": 1},
    {"maxDepth": 5, "numTrees": 60, "minInstancesPerNode": 1},
    {"maxDepth": 5, "numTrees": 60, "minInstancesPerNode": 4},
)
BOOSTED_SETTINGS = (
    {"maxDepth": 2, "stepSize": 0.2, "minInstancesPerNode": 1},
    {"maxDepth": 3, "stepSize": 0.2, "minInstancesPerNode": 4},
    {"maxDepth": 4, "stepSize": 0.1, "minInstancesPerNode": 4},
)
SEARCH_ROUNDS = 20  # boosting rounds of each fit in a search
PATIENCE = 50  # further rounds without a lower validation error that end boosting


def three_parts(rows: DataFrame, split: str = "random", seed: int = 42) -> DataFrame:
    """Add ``part``: the first 7 of 10 rows train, the next validate, the rest test.

    Rows are in random order (by a hash of the day and the seed, so that the same seed gives
    the same parts however the rows are stored) or, with split "date", in order of day.
    Train rows also get a fold from 0 to 4, at random in both cases.
    """
    shuffled = [F.xxhash64("day", F.lit(seed)), F.col("day")]
    order = {"random": shuffled, "date": [F.col("day")]}[split]
    everything = Window.partitionBy(F.lit(0))
    number, n = F.row_number().over(everything.orderBy(*order)), F.count("*").over(everything)
    part = F.when(number <= F.floor(n * 7 / 10), "train").when(number <= F.floor(n * 8 / 10), "validation").otherwise("test")
    rows = rows.withColumn("part", part)
    fold = (F.row_number().over(Window.partitionBy("part").orderBy(*shuffled)) - 1) % 5
    return rows.withColumn("fold", F.when(F.col("part") == "train", fold).cast("int"))


def relative_weight() -> Column:
    """Weights by which errors count relative to the day's value; days near zero count as a tenth of the mean."""
    mean = F.avg(F.abs("label")).over(Window.partitionBy(F.lit(0)))
    return F.coalesce(F.try_divide(mean, F.greatest(F.abs("label"), mean / 10)), F.lit(1.0))


def _estimator(kind: str, seed: int, **settings):
    common = {"featuresCol": "scaled", "labelCol": "label", "weightCol": "weight", "seed": seed, **settings}
    return RandomForestRegressor(**common) if kind == "forest" else GBTRegressor(**common)


def best_settings(train: DataFrame, kind: str, settings: tuple[dict, ...], seed: int = 42, parallelism: int = 5):
    """The settings with the lowest mean five-fold error relative to the days' values, and their fitted pipeline.

    Fewer rows than folds can't be searched; the first settings are taken then.
    """
    start = {"maxIter": SEARCH_ROUNDS} if kind == "boosted" else {}
    estimator = _estimator(kind, seed, **start)
    pipeline = Pipeline(stages=[*forecast.preparation(), estimator])
    if train.select("fold").distinct().count() < 5:
        return settings[0], Pipeline(stages=[*forecast.preparation(), _estimator(kind, seed, **start, **settings[0])]).fit(train)
    grid = [{estimator.getParam(name): value for name, value in s.items()} for s in settings]
    error = RegressionEvaluator(labelCol="label", metricName="mae", weightCol="weight")
    found = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=error, numFolds=5, foldCol="fold",
                           parallelism=parallelism).fit(train)
    return settings[min(range(len(settings)), key=found.avgMetrics.__getitem__)], found.bestModel


def boost(train: DataFrame, validation: DataFrame, settings: dict, seed: int = 42, patience: int = PATIENCE) -> PipelineModel:
    """Boosted trees with as many rounds as give the lowest validation error.

    Rounds are added until ``patience`` further ones bring no lower error. The same seed grows
    the same trees, so fitting again with the best number of rounds keeps the best model.
    Without validation rows the number of rounds is ``patience``.
    """
    ready = Pipeline(stages=forecast.preparation()).fit(train)
    train, validation = ready.transform(train).persist(), ready.transform(validation).persist()
    fit = lambda rounds: _estimator("boosted", seed, **settings, maxIter=rounds).fit(train)
    try:
        best, rounds = patience, patience
        while validation.count():
            rounds += patience
            errors = fit(rounds).evaluateEachIteration(validation, "absolute")
            best = errors.index(min(errors)) + 1
            if best + patience <= rounds:
                break
        return PipelineModel(stages=[*ready.stages, fit(best)])
    finally:
        train.unpersist()
        validation.unpersist()


def candidates(rows: DataFrame, forest: tuple[dict, ...] = FOREST_SETTINGS, boosted: tuple[dict, ...] = BOOSTED_SETTINGS,
               seed: int = 42) -> dict[str, tuple[dict | None, PipelineModel]]:
    """Settings and fitted model of each kind, from rows with ``part``, ``fold`` and ``weight``."""
    train, validation = (rows.where(F.col("part") == part).persist() for part in ("train", "validation"))

    def boosting():
        settings, _ = best_settings(train, "boosted", boosted, seed)
        model = boost(train, validation, settings, seed)
        return settings | {"rounds": model.stages[-1].getNumTrees}, model

    try:
        with ThreadPoolExecutor(3) as pool:
            jobs = {"linear": pool.submit(lambda: (None, forecast.fit_models(train, names=("linear",))["linear"])),
                    "forest": pool.submit(best_settings, train, "forest", forest, seed), "boosted": pool.submit(boosting)}
            return {name: job.result() for name, job in jobs.items()}
    finally:
        train.unpersist()
        validation.unpersist()


def compare(rows: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """One row per model: days in each part, and mean relative errors on validation and test days."""
    error = F.abs(F.col("label") - F.col("predicted")) / F.abs("label")
    on = lambda part: F.round(F.avg(F.when((F.col("part") == part) & (F.col("label") != 0), error)), 3).alias(f"{part}_mape")
    days = lambda part: F.count_if(F.col("part") == part).alias(f"{part}_days")
    return forecast.predict(models, rows).groupBy("model").agg(
        days("train"), days("validation"), days("test"), on("validation"), on("test"))
