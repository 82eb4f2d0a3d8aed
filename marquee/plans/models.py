"""Learning a title's rating from its catalogue fields with Spark MLlib.

Examples are rated titles (one per tconst, label the mean of its rating rows).
Features are the title type (one-hot), start year and runtime (each with a
missing-value flag, runtime on a log scale), the genre set (multi-hot)
and the adult flag. A ridge-regularised linear model keeps the fit stable when the
fields say little about the rating, so it never does much worse than predicting
the mean. Titles whose numeric id ends in 0 are held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.scratch import Scratch

def rating_examples(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated title: tconst, features' raw columns, label and held-out flag."""
    label = ratings.groupBy("tconst").agg(F.avg(F.col("averageRating").cast("double")).alias("label"))
    titles = basics.select("tconst", "titleType", "startYear", "runtimeMinutes", "genres", "isAdult") \
        .dropDuplicates(["tconst"])
    ex = titles.join(label, "tconst")
    digits = F.regexp_replace("tconst", "[^0-9]", "")
    return ex.withColumn("held_out", F.substring(digits, -1, 1) == F.lit("0"))


def _prepared(ex: DataFrame) -> DataFrame:
    runtime = F.col("runtimeMinutes").cast("double")
    return ex.select(
        "tconst", "label", "held_out",
        F.coalesce("titleType", F.lit("<null>")).alias("type_s"),
        F.coalesce(F.col("startYear").cast("double"), F.lit(0.0)).alias("year"),
        F.col("startYear").isNull().cast("double").alias("year_missing"),
        F.coalesce(F.log1p(F.greatest(runtime, F.lit(0.0))), F.lit(0.0)).alias("log_runtime"),
        F.col("runtimeMinutes").isNull().cast("double").alias("runtime_missing"),
        F.coalesce(F.array_distinct("genres"), F.array().cast("array<string>")).alias("genre_set"),
        F.col("isAdult").cast("double").alias("adult"))


REG_PARAMS = (0.001, 0.01, 0.1, 1.0, 10.0)


def rating_regression(basics: DataFrame, ratings: DataFrame, *, reg_params=REG_PARAMS,
                      seed: int = 7) -> DataFrame:
    """Fit on the training titles and predict the held-out ones: ``tconst, predicted, label``.

    The ridge strength is chosen on a validation split of the training titles, so
    when the fields carry little signal the model shrinks toward the mean.
    """
    data = _prepared(rating_examples(basics, ratings))
    year_center = F.col("year") - F.lit(1990.0) * (F.lit(1.0) - F.col("year_missing"))
    # Every pass of the fit reads the examples again.
    data = Scratch(basics.sparkSession, "rating-examples").write(data.withColumn("year_c", year_center / F.lit(50.0)))
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    lr = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, standardization=True)
    features = Pipeline(stages=[
        StringIndexer(inputCol="type_s", outputCol="type_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_i"], outputCols=["type_v"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_set", outputCol="genre_v", binary=True, minDF=1.0,
                        vocabSize=2 ** 31 - 1),
        VectorAssembler(inputCols=["type_v", "year_c", "year_missing", "log_runtime", "runtime_missing",
                                   "genre_v", "adult"], outputCol="features"),
    ]).fit(train)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    tuned = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=seed,
                                 evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"))
    model = tuned.fit(features.transform(train)).bestModel
    scored = model.transform(features.transform(test))
    return scored.select("tconst", F.col("prediction").alias("predicted"), "label")
