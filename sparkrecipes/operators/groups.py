"""Groups of similar vectors, learned once and kept to place new ones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrecipes.sources.interim import stored


def learn_groups(vectors: DataFrame, vec: str, k: int, path: str, starts: int = 4, rounds: int = 40) -> None:
    """Learn `k` groups of close vectors and store them as a new model at
    `path`. k-means finds a local optimum, so the best of several `starts` is
    kept: the one with the lowest sum of squared distances to the centres."""
    points = stored(vectors.select(array_to_vector(vec).alias("features")), "groups")
    if points.isEmpty():
        raise ValueError("no vectors to learn groups from")
    models = [KMeans(k=k, seed=seed, maxIter=rounds, initSteps=5).fit(points) for seed in range(1, starts + 1)]
    min(models, key=lambda m: m.summary.trainingCost).save(path)


def place_in_groups(vectors: DataFrame, vec: str, path: str, name: str = "group") -> DataFrame:
    """`vectors` with the number of the closest group stored at `path`."""
    model = KMeansModel.load(path).setFeaturesCol("_features").setPredictionCol(name)
    return model.transform(vectors.withColumn("_features", array_to_vector(F.col(vec)))).drop("_features")
