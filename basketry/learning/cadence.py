"""Regression model for the number of days until a user's next order."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, when

from basketry.learning import targets as task
from basketry.learning.evaluation import report_metrics
from basketry.learning.linear import LinearModel
from basketry.models.sales import Sales
from basketry.sources.scratch import materialize, materialize_with_metrics
from basketry.sources.warehouse import Warehouse

MODEL_TABLE = "order_gap_model"

# The source data caps order gaps at this many days.
MAX_GAP = 30.0

# Exponential decay applied to a gap's weight for each subsequent order.
DECAY_FACTORS = {"recent": 0.7, "lifetime": 1.0}


def _clip_gap(days: Column) -> Column:
    return least(greatest(days, lit(0.0)), lit(MAX_GAP))


def build_gap_histories(sales: Sales) -> DataFrame:
    """Return one row per user with a non-null target gap, with decay-weighted sums of their prior gaps."""
    targets = materialize(
        task.get_target_orders(sales).filter(col("target_gap").isNotNull())
    )
    gap = col("days_since_prior_order")
    agg_exprs = []
    for name, decay in DECAY_FACTORS.items():
        weight = F.pow(decay, col("age") - 1)
        agg_exprs += [
            F.sum(weight).alias(f"{name}_gaps"),
            F.sum(weight * _clip_gap(gap)).alias(f"{name}_days"),
        ]
    prior_orders = task.get_orders_with_age(
        sales, targets, "days_since_prior_order"
    ).filter(gap.isNotNull())
    return targets.join(
        prior_orders.groupBy("user_id").agg(*agg_exprs), "user_id", "left"
    ).fillna(0.0)


def gap_features() -> dict[str, Column]:
    """Return mean gaps smoothed with one pseudo-observation, along with that pseudo-observation's weight.

    The model learns the pseudo-observation's value, which shrinks predictions for users with little or no
    history towards the typical user.
    """
    features = {}
    for name in DECAY_FACTORS:
        smoothing_weight = 1 / (col(f"{name}_gaps") + 1)
        features |= {
            f"{name}_mean": col(f"{name}_days") * smoothing_weight,
            f"{name}_unknown": smoothing_weight,
        }
    return features


def next_order_gap_prediction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the days until each user's target order from the gaps between their prior orders.

    Reports mean squared error on the holdout users against a baseline that always predicts the training mean.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    actual = col("actual_days")
    split = col("role")
    model_table = warehouse.table(MODEL_TABLE)
    histories = build_gap_histories(Sales(spark, data_dir)).withColumnRenamed(
        "target_gap", "actual_days"
    )
    users, train_stats = materialize_with_metrics(
        histories.withColumn("role", task.user_split()),
        usual=avg(when(split == "fit", actual)),
    )
    estimator = LinearRegression(solver="normal", regParam=0.01)
    LinearModel.fit(
        estimator, users.filter(split == "fit"), gap_features(), "actual_days"
    ).store(model_table)

    predicted = _clip_gap(LinearModel.load(model_table).apply(gap_features()))
    mse_exprs = (
        avg((estimate - actual) ** 2)
        for estimate in (predicted, lit(train_stats["usual"]))
    )
    metrics = {
        "holdout_squared_error": users.filter(split == "holdout")
        .agg(*mse_exprs)
        .first()
    }
    report_metrics(warehouse, "next_order_gap_prediction", metrics)
    return users.select(
        "user_id", "target_order_id", split, actual, predicted.alias("predicted_days")
    )
