"""Link prediction: estimate which user pairs will co-occur on a post again in the following month."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin.concurrency import run_concurrently
from threadkin.operators.joins import lookup_join
from threadkin.operators.stripes import build_cooccurrences_by_user
from threadkin.storage.scratch import materialize
from threadkin.storage.store import Store, Table

# Aggregates over a user pair's shared posts. "Recent" means the last month of the feature window.
_COOCCURRENCE_AGGREGATES = {
    "past_weight": "count_if(least(months, neighbor_months) > 0)",
    "recent_weight": "count_if(recent AND neighbor_recent)",
    "exchanges": "sum(least(comments, neighbor_comments))",
    "recent_exchanges": "sum(if(recent AND neighbor_recent, least(comments, neighbor_comments), 0))",
    "return_visits": "sum(greatest(least(months, neighbor_months) - 1, 0))",
}

# These counts are log-transformed to produce the model's features.
FEATURES = {f"log_{name}": name for name in _COOCCURRENCE_AGGREGATES} | {
    "log_lighter_posts": "least(posts, neighbor_posts)",
    "log_heavier_posts": "greatest(posts, neighbor_posts)",
    "log_lighter_recent_posts": "least(recent_posts, neighbor_recent_posts)",
}

PREDICTIONS = Table(
    "predictions",
    "user1 string, user2 string, past_weight bigint, met_again boolean, probability double",
)


def predict_links(monthly_members: DataFrame, store: Store) -> DataFrame:
    """Score every pair that co-occurred before the latest month, and evaluate the scores on that month.

    The training window is shifted back one month, so the test month cannot leak into the predictions.
    The model is saved under ``store``, and its path and ROC AUC are recorded in ``store.notes``.
    """
    latest_months = (
        monthly_members.select("year_month")
        .distinct()
        .orderBy(F.desc("year_month"))
        .take(3)
    )
    # Pad missing months with the empty string, which sorts before any real month.
    test_month, label_month, feature_month = [month for (month,) in latest_months] + [
        ""
    ] * (3 - len(latest_months))

    model, test_examples = run_concurrently(
        store.spark,
        [
            lambda: train(build_examples(monthly_members, feature_month, label_month)),
            lambda: build_examples(monthly_members, label_month, test_month),
        ],
    )
    model_path = store.new_folder("model")
    model.save(model_path)
    with store.transaction(model=model_path):
        store.replace(
            PREDICTIONS, test_examples.withColumn("probability", probability(model))
        )
        store.notes["area_under_roc"] = _area_under_roc(store.read(PREDICTIONS))
    return store.read(PREDICTIONS)


def build_examples(
    monthly_members: DataFrame, cutoff_month: str, label_month: str
) -> DataFrame:
    """Build features and the ``met_again`` label for pairs that co-occurred in or before ``cutoff_month``.

    Rows from the label month are paired together with earlier rows, so one shuffle yields both features and labels.
    """
    month = F.col("year_month")
    is_past = month <= cutoff_month
    members = materialize(
        monthly_members.filter(is_past | (month == label_month))
        .groupBy("url", "user_name")
        .agg(
            F.sum(F.when(is_past, F.col("comments")).otherwise(0)).alias("comments"),
            F.count_if(is_past).alias("months"),
            F.max(month == cutoff_month).alias("recent"),
            F.max(month == label_month).alias("later"),
        )
    )
    activity = members.groupBy("user_name").agg(
        F.expr("count_if(months > 0) AS posts"),
        F.count_if("recent").alias("recent_posts"),
    )
    active_members = materialize(
        lookup_join(members, activity.filter("posts > 0"), "user_name")
    )
    agg_exprs = [
        F.expr(sql).alias(name) for name, sql in _COOCCURRENCE_AGGREGATES.items()
    ]
    pairs = (
        build_cooccurrences_by_user(
            active_members, active_members.drop("url", "user_name").columns, once=True
        )
        .groupBy(
            "user_name",
            "salt",
            "neighbor",
            "posts",
            "recent_posts",
            "neighbor_posts",
            "neighbor_recent_posts",
        )
        .agg(*agg_exprs, F.expr("bool_or(later AND neighbor_later) AS met_again"))
        .filter("past_weight > 0")
        .withColumnsRenamed({"user_name": "user1", "neighbor": "user2"})
    )
    # Binning log2 values in steps of 0.5 leaves few distinct examples, so training can use their counts as weights.
    features = {
        name: F.expr(f"floor(2 * log2(1 + {count})) / 2")
        for name, count in FEATURES.items()
    }
    return pairs.withColumns(features)


def train(examples: DataFrame) -> PipelineModel:
    """Fit logistic regression on all examples. One pseudo-example per class keeps it defined on empty input."""
    counts = examples.groupBy(
        *FEATURES, F.col("met_again").cast("double").alias("label")
    ).count()
    priors = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        *["0D"] * len(FEATURES), "double(id)", "1"
    )
    train_df = materialize(counts.union(priors).orderBy(*counts.columns))
    regression = LogisticRegression(weightCol="count", regParam=0.001, maxIter=30)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            regression,
        ]
    ).fit(train_df)


def probability(model: PipelineModel) -> Column:
    """Return the predicted probability as a column expression.

    Coefficients are rounded to six decimals to suppress floating-point noise from nondeterministic summation order.
    """
    regression = model.stages[-1]
    intercept, *weights = (
        round(float(value), 6)
        for value in (regression.intercept, *regression.coefficients.toArray())
    )
    return 1 / (
        1
        + F.exp(
            -sum(
                (F.col(name) * weight for name, weight in zip(FEATURES, weights)),
                intercept,
            )
        )
    )


def _area_under_roc(predictions: DataFrame) -> float | None:
    counts = materialize(
        predictions.groupBy(
            "probability", F.col("met_again").cast("double").alias("label")
        ).count()
    )
    if counts.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count", numBins=0
    ).evaluate(counts)
