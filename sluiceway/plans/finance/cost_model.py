"""Predict the typical cost of a work order from its description, zone and contractor."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from sluiceway.operators.totals import estimate_log_medians, summarize
from sluiceway.session import checkpoint

# Work completed before this date is used for training; work completed on or after it is scored.
FIRST_SCORED_DAY = "2024-10-01"

# Terms are hashed into this many features, which avoids building a vocabulary.
_NUM_FEATURES = 1 << 18
_ITERATIONS = 30
# Shrinks each coefficient towards zero as if this many extra orders had shown it has no effect.
_L2_PENALTY = 0.2
# Groups whose absolute residual in the first fit exceeds this (on the natural log scale) are
# heavily downweighted in the second.
_OUTLIER_THRESHOLD = 1.0
_OUTLIER_WEIGHT = 1e-3


@dataclass(frozen=True)
class CostModel:
    """A linear model of log cost with one coefficient per term, clipped to [`lowest`, `highest`].

    A term is a description token, the zone or the contractor. If all training orders cost the
    same, no regression is fitted and the two bounds are equal.
    """

    lowest: float
    highest: float
    regression: PipelineModel | None = None

    def apply(self, work_orders: DataFrame) -> DataFrame:
        """Add `expected_cost_sgd` to the work orders. It is positive even for unseen terms."""
        scored_df = work_orders
        log_cost = lit(self.lowest)
        if self.regression:
            scored_df = self.regression.transform(
                work_orders.withColumn("terms", _feature_terms())
            )
            log_cost = least(greatest("prediction", log_cost), lit(self.highest))
        return scored_df.select(
            *work_orders.columns, exp(log_cost).alias("expected_cost_sgd")
        )


def predict_costs(
    work_orders: DataFrame, cutoff_date: str = FIRST_SCORED_DAY
) -> DataFrame:
    """Score charged work orders from `cutoff_date` onwards with a model trained on earlier ones."""
    charged_orders = work_orders.where("cost_sgd > 0")
    is_scored = col("completion_date") >= lit(cutoff_date).cast("date")
    model = fit_cost_model(charged_orders.where(~is_scored))
    return model.apply(charged_orders.where(is_scored)).select(
        "contractor_id",
        "work_order_id",
        "completion_date",
        "cost_sgd",
        "expected_cost_sgd",
    )


def fit_cost_model(work_orders: DataFrame) -> CostModel:
    """Fit a ridge regression of log cost on terms. The work orders must have positive costs.

    Orders with the same terms are grouped into one training example, labelled with their median
    log cost. This keeps misparsed costs, such as 1 for `$1,234.50`, from skewing the fit.
    A second fit downweights rare groups with large residuals.
    """
    train_df = checkpoint(
        work_orders.select(_feature_terms(), log("cost_sgd")).toDF("terms", "label")
    )
    stats = summarize(
        train_df,
        [],
        orders=count("*"),
        low=F.min("label"),
        high=F.max("label"),
    ).first()
    if not stats.orders:
        return CostModel(0.0, 0.0)
    if stats.low == stats.high:
        return CostModel(stats.low, stats.high)

    vectorizer = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    medians_df = estimate_log_medians(
        vectorizer.transform(train_df), ["features"], col("label")
    )
    medians_df = checkpoint(medians_df.toDF("features", "label", "weight"))
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=_ITERATIONS,
        weightCol="weight",
        regParam=_L2_PENALTY / stats.orders,
        standardization=False,
    )
    is_outlier = F.abs(col("label") - col("prediction")) > _OUTLIER_THRESHOLD
    weight = col("weight") * when(is_outlier, _OUTLIER_WEIGHT).otherwise(1.0)
    reweighted_df = (
        ridge.fit(medians_df).transform(medians_df).withColumn("weight", weight)
    )
    ridge_model = ridge.fit(reweighted_df.drop("prediction"))
    return CostModel(stats.low, stats.high, PipelineModel([vectorizer, ridge_model]))


def _feature_terms() -> Column:
    tokens = regexp_extract_all(lower("description"), lit(r"\p{L}+"), 0)
    categories = [
        concat_ws("=", lit(f"[{name}]"), name) for name in ("zone", "contractor_id")
    ]
    return array_union(coalesce(tokens, array()), array(*categories))
