"""Which customers will order again within a quarter, learned from the quarters before it.

Every earlier quarter is an example: what was known of a customer on its first day, and whether an
order followed. One aggregation gathers all quarters of a customer, so a customer with a large share of
the orders is reduced before the shuffle."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.writers import written_once

#: Earlier quarters that teach the model: a year, so that every season counts once.
QUARTERS = 4
#: Days before a quarter's first day in which orders are counted apart.
PERIODS = [30, 91, 182, 365]


def quarter_histories(orders: DataFrame, cutoff: str, quarters: int = QUARTERS) -> DataFrame:
    """Per customer and quarter what was known on the quarter's first day: `customer_id`, how many
    quarters `back` from `cutoff` it lies, `facts` (array of numbers), and whether the customer ordered
    `again` in it. A customer without an order before a quarter has no row for it. Orders dated on or
    after `cutoff` are not read."""
    cut = F.lit(cutoff).cast("date")
    each = []
    for back in range(quarters + 1):
        start = F.add_months(cut, -3 * back)
        days = F.datediff(start, "order_date")
        past = F.when(days > 0, days)
        counts = [F.count(F.when(days.between(1, most), 1)) for most in PERIODS]
        facts = F.array(*[F.log1p(x.cast("double")) for x in (F.count(past), F.min(past), F.max(past), *counts)])
        again = F.count(F.when((days <= 0) & (F.col("order_date") < F.add_months(start, 3)), 1)) > 0
        each.append(F.struct(F.lit(back).alias("back"), facts.alias("facts"), again.alias("again"), F.count(past).alias("orders")))
    known = orders.where(F.col("order_date") < cut).groupBy("customer_id").agg(F.array(*each).alias("quarters"))
    return known.select("customer_id", F.inline("quarters")).where("orders > 0").drop("orders")


def reorder_probabilities(orders: DataFrame, cutoff: str) -> DataFrame:
    """`customer_id` and `probability` of an order in the three months from `cutoff` on, for every customer
    with an order before it. If the earlier quarters show only one outcome, or none, all customers have
    the same probability, the share of that outcome with one customer of each kind added."""
    known = written_once(quarter_histories(orders, cutoff))
    examples = known.where("back > 0").select(F.col("again").cast("double").alias("label"), array_to_vector("facts").alias("features"))
    now = known.where("back = 0").select("customer_id", array_to_vector("facts").alias("features"))
    again, total = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("label")).first()
    if again in (0, total):
        return now.select("customer_id", F.lit((again + 1) / (total + 2)).alias("probability"))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(examples)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("probability"))


def reorder_quality(predicted: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """How good predictions were, in one row: `pairs_in_order`, the share of pairs of a customer who did order
    and one who didn't in which the first has the higher probability (equal ones count half);
    `mean_probability`; and `true_share`, the share of customers who did order. Without any order on or
    after the quarter's last day the outcome isn't known yet: then the first and the last are NULL."""
    start = F.lit(cutoff).cast("date")
    end = F.add_months(start, 3)
    complete = orders.agg(F.max("order_date") >= F.date_sub(end, 1)).first()[0]
    came = orders.where((F.col("order_date") >= start) & (F.col("order_date") < end)).select("customer_id").distinct()
    judged = predicted.join(came.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"])
    mean, share = judged.agg(F.avg("probability"), F.avg("label")).first()
    ordered = None
    if complete and share not in (None, 0.0, 1.0):
        ordered = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(judged)
    values = {"pairs_in_order": ordered, "mean_probability": mean, "true_share": share if complete else None}
    return orders.sparkSession.range(1).select(*[F.lit(v).cast("double").alias(k) for k, v in values.items()])
