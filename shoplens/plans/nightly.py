"""The shop's nightly batch: loads first, then the reports that read them, in order.

Each step writes its table below one output folder and replaces what an earlier run left
there, so rerunning the night gives the same tables. The returned DataFrame lists the
tables written, with their paths and row counts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import joins, sales, txns
from shoplens.plans.loads import load_customers, load_orders
from shoplens.plans.txns import load_transactions
from shoplens.sources.storage import output_path
from shoplens.sources.tables import read_table
from shoplens.sources.writers import overwrite_table


def nightly_batch(spark: SparkSession, data_dir: str, out_root: str | None = None,
                  parallel_jobs: int = 4) -> DataFrame:
    """Run the nightly loads and reports over the exports in `data_dir`."""
    out = out_root or output_path(spark, data_dir, "nightly")

    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    written: dict[str, DataFrame] = {}

    # Loads: clean orders (with quarantine), flat customers, clean transactions.
    clean_orders = load_orders(t("shop_orders"), f"{out}/orders")
    written["orders/clean"] = clean_orders
    written["customers"] = load_customers(t("shop_customers"), f"{out}/customers")
    clean_txns = load_transactions(t("account_txns"), f"{out}/transactions")
    written["transactions/clean"] = clean_txns

    # Order reports over the raw export, every row counted as the exports define.
    orders, returns, customers = t("shop_orders"), t("order_returns"), t("shop_customers")
    reports = {
        "category_revenue": sales.category_revenue(orders),
        "net_revenue": sales.net_revenue(orders, returns),
        "category_refunds": sales.category_refund_full(orders, returns),
        "return_rates": sales.return_rate_by_category(orders, returns),
        "customer_segments": sales.customer_segments(orders, customers),
        "product_ranking": sales.product_sales_ranking(orders, t("product_catalog")),
        "monthly_growth": sales.monthly_growth(orders),
        "taxed_orders": joins.tax_enrich(orders, t("category_info")),
        "customer_lifetime": sales.customer_lifetime_summary(clean_orders),
        "txn_by_type": txns.monthly_report(clean_txns, "tx_type"),
        "txn_by_category": txns.monthly_report(clean_txns, "category"),
        "txn_by_account": txns.account_monthly_summary(clean_txns),
    }
    # The reports are independent: their jobs are submitted from a few threads at once, so small
    # jobs share the cluster instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        done = pool.map(lambda item: (item[0], overwrite_table(item[1], f"{out}/{item[0]}")), reports.items())
        written.update(dict(done))
        counts = dict(pool.map(lambda item: (item[0], item[1].count()), written.items()))

    paths = {"orders/clean": f"{out}/orders/clean", "transactions/clean": f"{out}/transactions/clean"}
    rows = [(name, paths.get(name, f"{out}/{name}"), counts[name]) for name in written]
    return spark.createDataFrame(rows, "table string, path string, rows bigint")
