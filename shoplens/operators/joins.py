"""Joins of the order fact table to lookups and to other facts.

Which joins broadcast their small side is left to Spark, which compares sizes in bytes with its
broadcast threshold and decides again at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def lookup_join(orders: DataFrame, lookup: DataFrame, key: str = "category") -> DataFrame:
    """Inner join of the orders to a lookup on `key`. A small lookup is sent to every task, so the
    order rows stay where they are. Each order row appears once per matching lookup row;
    a NULL key matches nothing; the key appears once."""
    extra = [c for c in lookup.columns if c != key]
    return orders.join(lookup, key, "inner").select(*orders.columns, *extra)


def copartitioned_join(left: DataFrame, right: DataFrame, key: str = "order_id", n: int = 16) -> DataFrame:
    """Inner join after hashing both sides on `key` into the same `n` partitions. The sort-merge
    join reads the two layouts as they are, adding no exchange of its own; reuse the
    partitioned sides for further joins or aggregations on the same key."""
    # A NULL key matches nothing; dropping it first keeps those rows out of one partition.
    lp = left.where(F.col(key).isNotNull()).repartition(n, key)
    rp = right.where(F.col(key).isNotNull()).repartition(n, key)
    return lp.join(rp.hint("merge"), key, "inner")


def salted_join(big: DataFrame, small: DataFrame, key: str = "category", salts: int | None = None) -> DataFrame:
    """Inner join on `key` that spreads every key value over `salts` shuffle partitions, by default
    all of them.

    Each row of the big side gets a salt from a hash of the whole row (repeatable, and spread
    within a key); the small side is copied once per salt. Joining on (key, salt) splits a hot
    key over `salts` tasks. Helper columns are dropped; the key appears once."""
    salts = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    left = big.withColumn("_salt", salt)
    right = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = left.join(right.hint("shuffle_hash"), [key, "_salt"], "inner")
    extra = [c for c in small.columns if c != key]
    return joined.select(*big.columns, *extra)


def star_enrich(orders: DataFrame, customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders with customer name and city and category description: seven columns. Each order
    joins every distinct (customer_id, name, city) and (category, description); unmatched orders
    are dropped. A customer with a large
    share of the orders is split over tasks by adaptive execution."""
    o = orders.select("order_id", "customer_id", "amount", "category")
    c = customers.select("customer_id", "name", "city").distinct()
    d = categories.select("category", "description").distinct()
    return (
        o.join(c, "customer_id", "inner")
        .join(d, "category", "inner")
        .select("order_id", "customer_id", "amount", "category", "name", "city", "description")
    )


def tax_enrich(orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders with their category's tax rate (the greatest when a category is listed twice), tax
    and gross amount; orders without a rate keep NULLs. The rates are one row per category."""
    rates = categories.groupBy("category").agg(F.max("tax_rate").alias("tax_rate"))
    tax = F.col("amount") * F.col("tax_rate")
    return (
        orders.select("order_id", "customer_id", "category", "amount")
        .join(rates, "category", "left")
        .select("order_id", "customer_id", "category", "amount", "tax_rate")
        .withColumn("tax_amount", tax)
        .withColumn("gross_amount", F.col("amount") + F.col("tax_amount"))
    )
