"""Models learned from the tables: survival classifier and movie recommendations.

Both train with Spark MLlib on the distributed data; nothing is collected to
the driver except metrics and a bounded list of grid values.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.operators.joins import broadcast_if_small
from fieldwork.operators.sequence import with_global_row_number
from fieldwork.plans.ratings import complete_movies, latest_per_pair
from fieldwork.session import checkpoint_root

SEED = 42
HOLDOUT_SHARE = 0.2


def survival_features(passengers: DataFrame) -> DataFrame:
    """Label and raw features; sex is trimmed and lower-cased, missing text becomes its own value."""
    return passengers.select(
        F.col("survived").cast("double").alias("label"),
        F.col("pclass").cast("double").alias("pclass"),
        F.coalesce(F.lower(F.trim("sex")), F.lit("missing")).alias("sex_norm"),
        F.col("age").cast("double").alias("age"),
        F.col("sibsp").cast("double").alias("sibsp"),
        F.col("parch").cast("double").alias("parch"),
        F.col("fare").cast("double").alias("fare"),
        F.coalesce(F.col("embarked"), F.lit("missing")).alias("embarked_norm"),
    )


def survival_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["sex_norm", "embarked_norm"], outputCols=["sex_idx", "embarked_idx"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["sex_idx", "embarked_idx"], outputCols=["sex_vec", "embarked_vec"],
                      handleInvalid="keep"),
        Imputer(inputCols=["age", "fare"], outputCols=["age_f", "fare_f"], strategy="median"),
        VectorAssembler(inputCols=["pclass", "sex_vec", "age_f", "sibsp", "parch", "fare_f", "embarked_vec"],
                        outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01),
    ])


def survival_model_job(spark: SparkSession, passengers: DataFrame, model_path: str, predictions_path: str,
                       seed: int = SEED) -> DataFrame:
    """Fit on 80% of the distinct rows, report AUC and accuracy on the held-out 20%.

    Saves the fitted pipeline and the held-out predictions with the
    probability of survival.
    """
    checkpoint_root(spark)
    distinct = survival_features(passengers.dropDuplicates()).checkpoint(eager=True)
    train, test = distinct.randomSplit([1 - HOLDOUT_SHARE, HOLDOUT_SHARE], seed)
    model = survival_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test)
    (scored.select("label", "pclass", "sex_norm", "age", "sibsp", "parch", "fare", "embarked_norm",
                   vector_to_array("probability")[1].alias("p_survived"), "prediction")
     .write.mode("overwrite").parquet(predictions_path))
    scored = spark.read.parquet(predictions_path)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_survived",
                                        metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    train_rows = train.count()
    return spark.createDataFrame([(train_rows, stats["n"], float(auc), float(stats["acc"]))],
                                 "train_rows bigint, test_rows bigint, auc double, accuracy double")


TOP_K = 10
# A task scores a block of users against a block of movies. Large blocks keep the copies of factors that travel few.
USERS_PER_BLOCK, MOVIES_PER_BLOCK = 16_384, 131_072
# Within a task, scores are held for this many users and movies at a time, one matrix product each.
USERS_AT_ONCE, MOVIES_AT_ONCE = 1024, 4096
# Factors are sent to every block of ratings that needs them, so blocks are as few as memory allows.
RATINGS_PER_BLOCK = 10_000_000


def numbered(df: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct values of a column, each with an integer of its own as the ALS model needs them."""
    return with_global_row_number(df.select(column).distinct(), [column], out).withColumn(out, F.col(out).cast("int"))


def _block_scorer(k: int, users_at_once: int = USERS_AT_ONCE,
                  movies_at_once: int = MOVIES_AT_ONCE) -> Callable[[pa.Table], pa.Table]:
    """Scores one block of users against one block of movies and keeps each user's ``k`` best unrated ones."""
    def first_k(user: np.ndarray, movie: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each user's ``k`` rows with the highest scores, the lower movie first among equals, in order of users."""
        order = np.lexsort((movie, -score, user))
        ordered = user[order]
        kept = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
        return user[kept], movie[kept], score[kept]

    def best_of(tastes: np.ndarray, traits: np.ndarray, rated: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Positions of users and movies and the score of each user's ``k`` best movies outside ``rated`` (ordered by movie)."""
        best = np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0)
        least = np.full(len(tastes), -np.inf)  # what a later movie must exceed
        for start in range(0, len(traits), movies_at_once):
            scores = tastes @ traits[start:start + movies_at_once].T
            low, high = np.searchsorted(rated[1], (start, start + movies_at_once))
            scores[rated[0][low:high], rated[1][low:high] - start] = -np.inf
            better = scores > least[:, None]
            if scores.shape[1] > k and np.count_nonzero(better) > 4 * k * len(tastes):
                better &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
            row, column = np.nonzero(better)
            if len(row):
                best = first_k(*map(np.concatenate, zip(best, (row, column + start, scores[row, column]))))
                last = np.searchsorted(best[0], np.arange(len(tastes)), "right") - 1
                full = np.bincount(best[0], minlength=len(tastes)) == k
                least[full] = best[2][last[full]]
        return best

    def vectors(block: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        ids = block.column(f"{name}_ids")[0].values.to_numpy()
        features = block.column(f"{name}_features")[0].values.to_numpy().reshape(len(ids), -1).astype("float64")
        order = np.argsort(ids)
        return ids[order], features[order]

    def score(block: pa.Table) -> pa.Table:
        (users, tastes), (movies, traits) = vectors(block, "user"), vectors(block, "movie")
        rated = np.sort(block.column("rated")[0].values.to_numpy())
        user, movie = np.searchsorted(users, rated >> 32), np.searchsorted(movies, rated & 0xFFFFFFFF)
        found = []
        for start in range(0, len(users), users_at_once):
            own = slice(*np.searchsorted(user, (start, start + users_at_once)))
            by_movie = np.argsort(movie[own])
            row, column, scores = best_of(tastes[start:start + users_at_once], traits,
                                          (user[own][by_movie] - start, movie[own][by_movie]))
            found.append(pa.table({"user": users[row + start], "movie": movies[column], "score": scores}))
        return pa.concat_tables(found)

    return score


def best_unrated(users: DataFrame, movies: DataFrame, rated: DataFrame, k: int, users_per_block: int = USERS_PER_BLOCK,
                 movies_per_block: int = MOVIES_PER_BLOCK) -> DataFrame:
    """``user``, ``movie``, ``score`` and ``rank`` of each user's ``k`` unrated movies with the highest scores.

    ``users`` and ``movies`` hold an integer ``id`` and ``features``. Every user
    meets every movie, but in blocks: a task multiplies small matrices and
    passes on ``k`` movies a user, so pairs of rows are never built. Memory is
    bounded by the block sizes; the work grows with users times movies. Equal
    scores go to the lower movie number.
    """
    def block(number: str, size: int) -> Column:
        return F.floor(F.col(number) / size).alias(f"{number}_block")

    def in_blocks(factors: DataFrame, number: str, size: int) -> DataFrame:
        held = factors.withColumn(number, F.col("id")).groupBy(block(number, size)).agg(
            F.collect_list(F.struct("id", "features")).alias("held"))
        return held.select(f"{number}_block", F.col("held.id").alias(f"{number}_ids"),
                           F.flatten("held.features").alias(f"{number}_features"))

    pair = F.shiftleft(F.col("user").cast("bigint"), 32) + F.col("movie")  # takes a quarter of a struct's memory
    seen = (rated.groupBy(block("user", users_per_block), block("movie", movies_per_block))
            .agg(F.collect_list(pair).alias("rated")))
    last = movies.agg(F.max("id")).first()[0] or 0
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last // movies_per_block).cast("bigint")))
    met = (in_blocks(users, "user", users_per_block).withColumn("movie_block", every_block)
           .join(broadcast_if_small(in_blocks(movies, "movie", movies_per_block)), "movie_block")
           .join(seen, ["user_block", "movie_block"], "left")
           .withColumn("rated", F.coalesce("rated", F.array().cast(seen.schema["rated"].dataType))))
    scored = met.groupBy("user_block", "movie_block").applyInArrow(
        _block_scorer(k), "user int, movie int, score double")
    best_first = Window.partitionBy("user").orderBy(F.col("score").desc(), "movie")
    return scored.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def recommend_movies(ratings: DataFrame, movies: DataFrame, k: int = TOP_K, rank: int = 12, max_iter: int = 10,
                     reg: float = 0.1, seed: int = SEED) -> DataFrame:
    """``k`` unrated movies per user by ALS factors, learned from each user's current rating per movie.

    Every user gets ``k`` movies if the catalogue holds that many unrated ones.
    """
    checkpoint_root(ratings.sparkSession)
    ids = broadcast_if_small(complete_movies(movies).select("movie_id"))
    kept = (latest_per_pair(ratings).join(ids, "movie_id", "left_semi").filter("user_id IS NOT NULL")
            .select("user_id", "movie_id", F.col("rating").cast("float")).checkpoint(eager=True))
    user_numbers, movie_numbers = numbered(kept, "user_id", "user"), numbered(kept, "movie_id", "movie")
    current = (kept.join(user_numbers, "user_id").join(movie_numbers, "movie_id")
               .select("user", "movie", "rating").checkpoint(eager=True))
    blocks = max(10, current.count() // RATINGS_PER_BLOCK)
    model = ALS(userCol="user", itemCol="movie", ratingCol="rating", rank=rank, maxIter=max_iter, regParam=reg,
                seed=seed, nonnegative=True, numUserBlocks=blocks, numItemBlocks=blocks).fit(current)
    best = best_unrated(model.userFactors, model.itemFactors, current.select("user", "movie"), k)
    return (best.join(user_numbers, "user").join(movie_numbers, "movie")
            .select("user_id", "rank", "movie_id", "score"))


def passenger_survival_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                             predictions_path: str | None = None) -> DataFrame:
    """Fit and evaluate the survival model on the passenger table; outputs go to the checkpoint area by default."""
    from fieldwork.session import scratch_path
    from fieldwork.tables import load_table

    return survival_model_job(spark, load_table(spark, data_dir, "passengers"),
                              model_path or scratch_path(spark, "survival-model"),
                              predictions_path or scratch_path(spark, "survival-predictions"))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unrated movies per user from ALS factors over all current ratings."""
    from fieldwork.tables import load_table

    return recommend_movies(load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies"))
