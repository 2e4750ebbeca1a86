"""Predict a title's rating from its attributes.

The model is a ridge regression over categorical features such as 'type=short', 'decade=199' or
'genre=war', with no minimum feature frequency. Features are hashed into about a million buckets to
bound the model size. The L-BFGS solver is used because it does not limit the number of features.
"""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strataweave.functions.typed_text import integer_or_null
from strataweave.plans.films.splits import SPLITS
from strataweave.sinks.layers import Warehouse
from strataweave.sinks.scratch import Scratch
from strataweave.sources.tables import read_table

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
# Titles whose ID ends in one of these digits are held out as the test set.
TEST_ID_PATTERN = r"[37]\z"

NUM_HASH_FEATURES = 1 << 20
RUNTIME_BUCKET_MINUTES = 20
# L2 penalty: shrinks each feature's weight as if this many extra titles showed it had no effect.
RIDGE_PENALTY = 3.0
# Rounding masks floating-point differences from summation order, keeping reruns reproducible.
RATING_DIGITS = 2


def hash_title_features() -> Column:
    """Hash a title's features to buckets. A missing or malformed attribute gets its own feature."""
    runtime = integer_or_null(F.col("runtime_minutes"))
    attributes = {
        "type": F.col("title_type"),
        "adult": F.col("is_adult"),
        "decade": F.floor(F.col("start_year") / 10),
        "runtime": F.floor(runtime / RUNTIME_BUCKET_MINUTES),
    }
    base_features = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in attributes.items())
    )
    genres = F.coalesce(F.array_distinct(SPLITS["genres"].items()), F.array())
    # A genre is more informative when it is the title's only one, so encode that case separately.
    genre_prefix = F.when(F.col("genres").contains(","), "genre=").otherwise(
        "only genre="
    )
    features = F.concat(
        base_features, F.transform(genres, lambda genre: F.concat(genre_prefix, genre))
    )
    return F.transform(
        features,
        lambda feature: F.pmod(F.xxhash64(feature), NUM_HASH_FEATURES).cast("string"),
    )


def _clip_rating(rating: Column) -> Column:
    return F.least(F.greatest(rating, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))


def with_predicted_ratings(titles: DataFrame, train_df: DataFrame) -> DataFrame:
    """Regress `average_rating` on `traits` in `train_df` and add `predicted_rating` to `titles`."""
    train_df = train_df.withColumn(
        "average_rating", _clip_rating(F.col("average_rating"))
    )
    row_count, min_rating, max_rating = train_df.agg(
        F.count("*"), F.min("average_rating"), F.max("average_rating")
    ).first()
    if min_rating == max_rating:
        return titles.withColumn("predicted_rating", F.lit(min_rating).cast("double"))
    vocabulary = [
        bucket
        for (bucket,) in train_df.select(F.explode("traits")).distinct().collect()
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        sorted(vocabulary), "traits", "features"
    )
    model = LinearRegression(
        labelCol="average_rating",
        solver="l-bfgs",
        standardization=False,
        regParam=RIDGE_PENALTY / row_count,
    ).fit(vectorizer.transform(train_df))
    prediction = F.round(_clip_rating(F.col("prediction")), RATING_DIGITS).alias(
        "predicted_rating"
    )
    return model.transform(vectorizer.transform(titles)).select(
        *titles.columns, prediction
    )


def compute_test_rmse(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the test RMSE of the model and of a baseline predicting the mean training rating."""
    rating = F.col("average_rating")
    train_mean = predictions.filter("role = 'train'").agg(F.avg(rating)).scalar()
    residuals = predictions.filter("role = 'test'").select(
        (rating - F.col("predicted_rating")).alias("model_rmse"),
        (rating - train_mean).alias("mean_rmse"),
    )
    rmse_exprs = [
        F.sqrt(F.avg(F.col(name) ** 2)).alias(name) for name in residuals.columns
    ]
    return residuals.agg(F.count("*").alias("test_rows"), *rmse_exprs).first().asDict()


def predict_title_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model on title attributes and predict a rating for every title, rated or not.

    The `models` layer report records the test RMSE of both the model and the mean baseline.
    """
    ratings = read_table(spark, data_dir, "title_ratings").select(
        "tconst", "average_rating"
    )
    dataset_split = (
        F.when(F.isnull("average_rating"), "unrated")
        .when(F.col("tconst").rlike(TEST_ID_PATTERN), "test")
        .otherwise("train")
    )
    labelled = (
        read_table(spark, data_dir, "title_basics")
        .join(ratings, "tconst", "left")
        .select(
            "tconst",
            dataset_split.alias("role"),
            "average_rating",
            hash_title_features().alias("traits"),
        )
    )
    with Scratch(spark) as scratch, Warehouse(spark, output_dir).layer(
        "models"
    ).draft() as draft:
        titles = scratch.materialize(labelled)
        train_df = titles.filter("role = 'train' AND NOT isnan(average_rating)")
        predictions = with_predicted_ratings(titles, train_df).drop("traits")
        written = draft.replace({"predicted_ratings": predictions})["predicted_ratings"]
        draft.report = compute_test_rmse(written)
    return written.drop("average_rating")
