"""Row-wise operators: derived columns, filters, flattening and union of order batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.functions.dates import parse_iso_date
from shoplens.functions.labels import order_tier
from shoplens.functions.text import ascii_zip


def add_line_total(orders: DataFrame, amount: str = "amount", quantity: str = "quantity",
                   out: str = "total") -> DataFrame:
    """Add `total` = amount x quantity as a double; NULL if either is NULL."""
    return orders.withColumn(out, (F.col(amount) * F.col(quantity)).cast("double"))


def filter_sort(orders: DataFrame, min_amount: float = 100, sort_col: str = "amount",
                amount: str = "amount") -> DataFrame:
    """Rows with amount at or above `min_amount` (NULL amounts left out), ascending by
    `sort_col` with NULLs first. The filter reaches the Parquet scan as a pushed filter."""
    return orders.where(F.col(amount) >= F.lit(min_amount)).orderBy(F.col(sort_col).asc_nulls_first())


def add_order_tier(orders: DataFrame, high: float = 500, low: float = 100,
                   amount: str = "amount") -> DataFrame:
    """Add `order_tier`: Premium at or above `high`, Standard at or above `low`, else Basic."""
    return orders.withColumn("order_tier", order_tier(amount, high, low))


def add_delivery_days(orders: DataFrame, order_date: str = "order_date",
                      delivery_date: str = "delivery_date") -> DataFrame:
    """Add `delivery_days` = delivery date minus order date in days, negative values kept;
    NULL when either text is not a valid yyyy-MM-dd date."""
    days = F.datediff(parse_iso_date(delivery_date), parse_iso_date(order_date))
    return orders.withColumn("delivery_days", days.cast("int"))


def add_zip_code(df: DataFrame, address: str = "address_raw") -> DataFrame:
    """Add `zip_code`: first five consecutive ASCII digits, '' if none, NULL for NULL."""
    return df.withColumn("zip_code", ascii_zip(address))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace each top-level struct column, in place, by `<struct>_<field>` columns in field
    order. One level only. A generated name that clashes with another column is an error."""
    taken = {f.name for f in df.schema.fields if not isinstance(f.dataType, StructType)}
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                name = f"{field.name}_{sub.name}"
                if name in taken:
                    raise ValueError(f"flattened column {name!r} clashes with an existing column")
                taken.add(name)
                cols.append(F.col(field.name).getField(sub.name).alias(name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def aligned_union(first: DataFrame, second: DataFrame, amount: str = "amount",
                  column_order: list[str] | None = None) -> DataFrame:
    """Append two batches by column name after casting `amount` to double on both sides; text
    that is not a number becomes NULL. Repeats are kept. A column missing on either side is an
    error. Columns come in `column_order`, or in the first batch's order."""
    a = first.withColumn(amount, F.col(amount).try_cast("double"))
    b = second.withColumn(amount, F.col(amount).try_cast("double"))
    out = a.unionByName(b)
    return out.select(*(column_order or first.columns))
