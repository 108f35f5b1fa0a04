"""Contents of the tables that loads and batches write beside the one they return."""

from shoplens.operators import sales, txns
from shoplens.plans.logs import ingest_shipped_lines
from shoplens.plans.nightly import nightly_batch
from shoplens.plans.txns import transaction_reports
from shoplens.plans.layout import partitioned_write
from shoplens.sources.tables import read_table

# A made-up export: a decimal comma, an empty category next to a missing one, an exact repeat, and a
# line break inside quotes, which cuts a record in two.
ORDERS_CSV = """order_id,customer_id,product_id,category,amount,quantity,order_date,delivery_date,status,region
O1,C1,P1,"",10.50,1,2023-01-05,2023-01-07,delivered,01
O1,C1,P1,"",10.50,1,2023-01-05,2023-01-07,delivered,01
O2,C1,P1,\\N,3.00,1,2023-01-05,soon,shipped,1
O3,C1,P1,Toys,"12,50",1,2023-01-05,\\N,shipped,1
O4,C1,P1,Toys,1.00,1,2023-02-30,\\N,shipped,1
O5,C1,P1,"To
ys",1.00,1,2023-02-03,\\N,shipped,1
"""


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_shipped_lines_keep_tabs_of_the_log_line(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a.log\t7\t10.0.0.1 odd\tline\na.log\t7\t10.0.0.1 odd\tline\na.log\t8\t\n")
    out = ingest_shipped_lines(spark, str(tmp_path / "lines.txt"), str(tmp_path / "out"))
    assert _rows(out, "source", "line_no", "line") == [("a.log", 7, "10.0.0.1 odd\tline"), ("a.log", 8, "")]


def test_transaction_reports_write_every_report(spark, odd_dir, tmp_path):
    transaction_reports(spark, odd_dir, str(tmp_path))
    clean, invalid = txns.split_txns(read_table(spark, odd_dir, "account_txns"))
    wanted = {
        "load/quarantine": invalid,
        "by_category": txns.monthly_report(clean, "category"),
        "by_account": txns.account_monthly_summary(clean),
    }
    for name, want in wanted.items():
        assert _rows(spark.read.parquet(str(tmp_path / name)), *want.columns) == _rows(want), name


def test_nightly_tables_hold_their_reports(spark, odd_dir, tmp_path):
    written = {r.table: r for r in nightly_batch(spark, odd_dir, str(tmp_path)).collect()}
    orders, returns = (read_table(spark, odd_dir, t) for t in ("shop_orders", "order_returns"))
    wanted = {
        "category_revenue": sales.category_revenue(orders),
        "net_revenue": sales.net_revenue(orders, returns),
        "monthly_growth": sales.monthly_growth(orders),
        "product_ranking": sales.product_sales_ranking(orders, read_table(spark, odd_dir, "product_catalog")),
    }
    for name, want in wanted.items():
        rows = _rows(want)
        assert _rows(spark.read.parquet(written[name].path), *want.columns) == rows, name
        assert written[name].rows == len(rows)


def test_a_run_over_another_folder_leaves_earlier_results_readable(spark, sf001, odd_dir):
    first = partitioned_write(spark, sf001)
    rows = first.count()
    partitioned_write(spark, odd_dir)
    assert first.count() == rows == read_table(spark, sf001, "shop_orders").count()
