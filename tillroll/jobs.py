"""One entry point per query: ``job(spark, tables_folder) -> DataFrame``.

Each job reads the stored tables it needs from ``tables_folder`` (Parquet files
named after the tables) and returns its result as a lazy DataFrame, except
where the job's work is a write: those run their writes into a fresh table
store under the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import upper_case_columns
from tillroll.functions.ratings import parse_rating, rating_to_json
from tillroll.functions.times import parse_timestamp_text
from tillroll.operators import aggregates, joins, merge, ordering, quality, query_log, result_cache, rollups, windows
from tillroll.operators import prices as price_operators
from tillroll.plans import checks, customers, generate, loads, masked_copy, pipeline, prices, reports, views
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import FACT_SALES, LANDED_FILES, QUERY_HISTORY, STG_PRODUCTS_RAW, TABLE_SCHEMAS
from tillroll.session import utc_now
from tillroll.sources import api, csv_files, fallback, landed_csv
from tillroll.sources.http_fetch import Transport
from tillroll.sources.tables import TableSet, read_table, table_path
from tillroll.streaming import monthly_units as monthly_units_stream
from tillroll.streaming import product_files as product_files_stream
from tillroll.streaming import query_audit as query_audit_stream
from tillroll.streaming import sales_files as sales_files_stream
from tillroll.streaming.common import table_stream

# The category the dashboard's single-category panels show by default. Its
# apostrophe is part of the value and travels as a bound literal.
DEFAULT_CATEGORY = "kid's toys"


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


# -- star-schema reports -------------------------------------------------------

def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's top three titles by units sold (ties share a rank)."""
    t = _tables(spark, folder)
    return reports.top_products_by_category(t.fact_sales, t.dim_products)


def units_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per category and title over the fact-dimension join."""
    t = _tables(spark, folder)
    return aggregates.units_by_product(t.fact_sales, t.dim_products).select(
        "category", "product_name", "total_units_sold"
    )


def dense_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every category-and-title total with its dense rank within the category."""
    t = _tables(spark, folder)
    return windows.dense_rank_in_category(aggregates.units_by_product(t.fact_sales, t.dim_products))


def filter_on_rank(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Category-and-title totals with dense rank at most ``n``."""
    t = _tables(spark, folder)
    return windows.top_ranks_in_category(aggregates.units_by_product(t.fact_sales, t.dim_products), n)


def filter_bound_param(spark: SparkSession, folder: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """Top-products rows of one category, passed as a bound value."""
    return reports.filter_bound_param(top_products_by_category(spark, folder), category)


def category_leaders(spark: SparkSession, folder: str, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """The dashboard's top-three panel for one category."""
    return reports.category_leaders(top_products_by_category(spark, folder), category)


def category_leaders_all(spark: SparkSession, folder: str) -> DataFrame:
    """The top-three panel for every category at once."""
    return reports.category_leaders_all(top_products_by_category(spark, folder))


def uppercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The top-products report with upper-case column names."""
    return upper_case_columns(top_products_by_category(spark, folder))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: sale ids, units and revenue over the fact-dimension join."""
    t = _tables(spark, folder)
    return aggregates.category_totals(t.fact_sales, t.dim_products)


def order_by(spark: SparkSession, folder: str) -> DataFrame:
    """Category totals by revenue, then category, numbered from 1."""
    return ordering.order_category_totals(category_totals(spark, folder))


def top_k(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` categories with the largest revenue."""
    return ordering.top_k(category_totals(spark, folder), k, ordering.category_totals_order())


def validate_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The five top-revenue categories, as a check that the star join works."""
    t = _tables(spark, folder)
    return reports.validate_star_schema(t.fact_sales, t.dim_products)


def category_month_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per category and calendar month over the fact-dimension join."""
    t = _tables(spark, folder)
    return aggregates.category_month_units(t.fact_sales, t.dim_products)


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose product is missing from the dimension, per product id."""
    t = _tables(spark, folder)
    return joins.orphan_sales(t.fact_sales, t.dim_products)


def distinct_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct customers per category."""
    t = _tables(spark, folder)
    return aggregates.distinct_customers_by_category(t.fact_sales, t.dim_products)


def approx_distinct_customers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per category from mergeable sketches."""
    t = _tables(spark, folder)
    return aggregates.approx_distinct_customers_by_category(t.fact_sales, t.dim_products)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with its product's title, category and price."""
    t = _tables(spark, folder)
    return joins.star_join(t.fact_sales, t.dim_products)


def price_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with its product's current catalogue price (null if unknown)."""
    t = _tables(spark, folder)
    return joins.price_lookup_join(t.fact_sales, t.dim_products)


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension's categories, sold or not."""
    return aggregates.distinct_categories(_tables(spark, folder).dim_products)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and customers by category and month, with all subtotals."""
    t = _tables(spark, folder)
    return rollups.sales_rollup(t.fact_sales, t.dim_products)


def units_rolling_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's units and active customers over three calendar months, months without sales included."""
    t = _tables(spark, folder)
    return rollups.units_rolling_quarter(t.fact_sales, t.dim_products)


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the customer dimension from the sales and publish it."""
    return customers.publish_customers(_seeded_store(spark, folder, "dim-customers", CORE_TABLES))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every price that a product has had, with the time it was valid."""
    t = _tables(spark, folder)
    store = _seeded_store(spark, folder, "price-history", ("dim_products",))
    return prices.publish_price_history(store, t.landed_files, t.api_responses)


def sales_at_valid_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with the catalogue price in force at its time, and what it charged too much."""
    t = _tables(spark, folder)
    observed = prices.observed_prices(t.dim_products, t.landed_files, t.api_responses)
    return price_operators.sales_at_valid_price(t.fact_sales, price_operators.price_versions(observed))


# -- monthly reports -----------------------------------------------------------

def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units per calendar month of the sale time, from the fact alone."""
    return aggregates.monthly_totals(_tables(spark, folder).fact_sales)


def lag_previous_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units with the previous row's units."""
    return windows.lag_previous_month(monthly_totals(spark, folder))


def safe_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units with the percent change to the previous row."""
    return windows.safe_pct_change(lag_previous_month(spark, folder))


def month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month units report."""
    return reports.month_over_month(_tables(spark, folder).fact_sales)


def month_over_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month money report on line totals."""
    return reports.month_over_month(_tables(spark, folder).fact_sales, measure="total_amt")


def growth_series(spark: SparkSession, folder: str) -> DataFrame:
    """Growth percent in month order with month labels."""
    return reports.growth_series(month_over_month(spark, folder))


def head_numbered(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` months of the month-over-month report, numbered."""
    return reports.head_numbered_months(month_over_month(spark, folder), n)


# -- per-row conversions -------------------------------------------------------

def format_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale time as full text and as a month label."""
    return reports.format_timestamp(_tables(spark, folder).fact_sales)


def date_trunc_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale time with its month start."""
    return reports.date_trunc_month(_tables(spark, folder).fact_sales)


def round_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed line totals and whether the stored total matches."""
    return reports.round_amount(_tables(spark, folder).fact_sales)


# -- query log -----------------------------------------------------------------

def query_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The query log as a typed table, exact repeats once."""
    return reports.query_history_scan(_tables(spark, folder).query_history)


def filter_role_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion role's logged queries that have a schema."""
    return reports.filter_role_not_null(_tables(spark, folder).query_history)


def greatest_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed time in seconds with a floor of zero."""
    return reports.greatest_seconds(_tables(spark, folder).query_history)


def query_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Query count and mean milliseconds per schema and type."""
    return aggregates.query_count_avg(_tables(spark, folder).query_history)


def query_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion role's query audit, busiest first."""
    return reports.query_audit(_tables(spark, folder).query_history)


def query_failures_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and running queries and the failure share per schema and type."""
    return reports.query_failures_by_type(_tables(spark, folder).query_history)


def approx_query_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile run time per schema and type."""
    return aggregates.query_runtime_quantiles(_tables(spark, folder).query_history)


def warehouse_credit_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse and day: how long logged queries kept it running, and the credits."""
    return query_log.warehouse_credit_burn(_tables(spark, folder).query_history)


def query_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's logged queries grouped into sessions."""
    return query_log.query_sessions(_tables(spark, folder).query_history)


def audit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Queries outside the granted schemas, and sudden spikes in a user's data volume."""
    return query_log.audit_anomalies(_tables(spark, folder).query_history)


def result_cache_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged query: the runs that a 24-hour result cache could have answered, and the time saved."""
    return result_cache.result_cache_savings(_tables(spark, folder).query_history)


# -- product upsert, loads, tables and files ------------------------------------
# Jobs that write run in a fresh table store under the session's shared folder.

STAGING_TABLES = ("stg_products_raw", "stg_sales_raw")
CORE_TABLES = ("dim_products", "fact_sales")


def _seeded_store(spark: SparkSession, folder: str, label: str, tables: tuple[str, ...]) -> Warehouse:
    """A fresh table store whose first version of ``tables`` is the data in ``folder``.

    The tables are registered in place; the store copies one only before its
    first append, so ``folder`` is never written.
    """
    store = Warehouse.for_run(spark, label)
    for name in tables:
        layer = "staging" if name in STAGING_TABLES else "core"
        store.adopt(layer, name, table_path(folder, name), TABLE_SCHEMAS[name])
    return store


def merge_products(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Upsert staged products into the dimension and return the published dimension."""
    store = _seeded_store(spark, folder, "merge-products", ("stg_products_raw", "dim_products"))
    return pipeline.merge_into_dimension(store, run_time)


def run_transformation(spark: SparkSession, folder: str) -> DataFrame:
    """The merge routine on the stored tables at the current time; one status row."""
    store = _seeded_store(spark, folder, "run-transformation", ("stg_products_raw", "dim_products"))
    return pipeline.run_transformation(store)


def merge_match_join(spark: SparkSession, folder: str) -> DataFrame:
    """Staged and dimension products split into matched, insert and keep rows."""
    t = _tables(spark, folder)
    return joins.merge_match_join(t.stg_products_raw, t.dim_products)


def audit_timestamps(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """The merge's created_at and updated_at per matched, inserted and kept row."""
    t = _tables(spark, folder)
    return merge.audit_timestamps(t.stg_products_raw, t.dim_products, run_time or utc_now())


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products shaped as dimension rows."""
    return merge.project_rename(_tables(spark, folder).stg_products_raw)


def json_path_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The rating text of each staged product parsed into rate, count and validity."""
    staged = _tables(spark, folder).stg_products_raw
    rating = parse_rating(F.col("rating"))
    return staged.select(
        "id", "rating",
        rating.getField("rate").alias("rate"),
        rating.getField("count").alias("count"),
        rating.getField("valid").alias("valid"),
    )


def dedupe_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact without exact repeated rows; return the new version."""
    store = _seeded_store(spark, folder, "dedupe-fact", ("fact_sales",))
    return loads.dedupe_fact(store)


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all staged sales to the fact; return the fact afterwards."""
    store = _seeded_store(spark, folder, "fact-append", ("stg_sales_raw", "fact_sales"))
    return loads.fact_append(store)


def fact_append_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged sales the fact lacks; return the appended rows."""
    store = _seeded_store(spark, folder, "fact-append-idempotent", ("stg_sales_raw", "fact_sales"))
    return loads.fact_append_idempotent(store)


def load_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed product file into product staging; return the good records."""
    store = Warehouse.for_run(spark, "load-products")
    return loads.load_product_files(store, _tables(spark, folder).landed_files)


def load_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed sales files and append the new sales to the fact; return them."""
    store = _seeded_store(spark, folder, "load-sales", ("fact_sales",))
    return loads.load_sales_files(store, _tables(spark, folder).landed_files)


def _first_file(spark: SparkSession, folder: str, prefix: str) -> str:
    files = _tables(spark, folder).landed_files.filter(F.col("file_name").startswith(prefix))
    first = files.orderBy("landed_at", "file_name").select("file_name").first()
    return first["file_name"] if first else f"{prefix}missing.csv"


def copy_into_products(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Load one landed product file (by default the earliest) into product staging."""
    store = Warehouse.for_run(spark, "copy-products")
    name = file_name or _first_file(spark, folder, "products_raw_")
    return loads.copy_into_products(store, _tables(spark, folder).landed_files, name)


def copy_into_sales(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Load one landed sales file (by default the earliest) into sales staging."""
    store = Warehouse.for_run(spark, "copy-sales")
    name = file_name or _first_file(spark, folder, "sales_raw_")
    return loads.copy_into_sales(store, _tables(spark, folder).landed_files, name)


def copy_skip_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every landed record that cannot load; return them."""
    store = Warehouse.for_run(spark, "quarantine")
    return loads.reject_bad_records(store, _tables(spark, folder).landed_files)


def sales_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: records read, loaded and rejected."""
    files = _tables(spark, folder).landed_files
    return landed_csv.reconciliation(landed_csv.landed_records(files), files)


def create_or_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reset product staging to empty with its fixed schema; return it."""
    store = _seeded_store(spark, folder, "create-or-replace", ("stg_products_raw",))
    return store.create_or_replace_table("staging", "stg_products_raw", STG_PRODUCTS_RAW)


def create_reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the two reporting views over copies of the fact and dimension."""
    store = _seeded_store(spark, folder, "views", CORE_TABLES)
    return views.create_reporting_views(store)


# The session setting that holds the secret for masked copies.
MASKING_SECRET = "spark.tillroll.maskingSecret"


def clone_masked_warehouse(spark: SparkSession, folder: str, name: str = "masked", secret: str | None = None) -> DataFrame:
    """Copy the stored products and sales with customers masked; return the copy's sales.

    Without ``secret`` the session's ``spark.tillroll.maskingSecret`` counts. If that is unset
    too, it gets a new random secret, so tokens then agree within this session only.
    """
    secret = secret or spark.conf.get(MASKING_SECRET, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(MASKING_SECRET, secret)
    store = _seeded_store(spark, folder, "masked-copy", STAGING_TABLES + CORE_TABLES)
    return masked_copy.masked_sales(masked_copy.clone_masked_warehouse(store, name, secret))


STORED_TABLES = ("stg_products_raw", "stg_sales_raw", "dim_products", "fact_sales", "api_responses",
                 "landed_files", "query_history")


def validate_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and pass flag of each stored table."""
    return checks.validate_record_count(spark, STORED_TABLES, lambda name: read_table(spark, folder, name))


def validate_load(spark: SparkSession, folder: str) -> DataFrame:
    """The load checks: staging counts and the star-join sample."""
    return checks.validate_load(spark, lambda name: read_table(spark, folder, name))


# Fixed parameters of the registered generator run, so that its rows repeat.
GENERATOR_SEED = 7
GENERATOR_AS_OF = "2025-06-30 12:00:00"


def generate_sales(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """Generate ``n`` mock sales from the dimension, write them as CSV and read them back."""
    store = Warehouse.for_run(spark, "generate-sales")
    sales = generate.generate_sales(
        spark, _tables(spark, folder).dim_products, n=n, seed=GENERATOR_SEED, as_of=GENERATOR_AS_OF
    )
    return csv_files.csv_sink(sales, f"{store.root}/landing/sales_raw.csv")


def rest_json_source(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows of every recorded 200 response whose body is a JSON array."""
    return api.rest_json_source(_tables(spark, folder).api_responses)


def rest_fetch_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Each endpoint's attempts, total wait and outcome under the retry policy."""
    return api.replay_fetches(_tables(spark, folder).api_responses).drop("response_id")


def nested_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each API product's rating written as JSON text."""
    rows = api.rest_json_source(_tables(spark, folder).api_responses)
    return rows.select("response_id", "position", rating_to_json(F.col("rating")).alias("rating_json"))


def ingest_products_api(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the API fetches, land, stage and load the products; return the records."""
    store = Warehouse.for_run(spark, "ingest-products")
    return pipeline.ingest_products_api(store, _tables(spark, folder).api_responses)


def run_elt(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job on copies of the stored tables; the rows that each table and view then holds.

    Step failures are recorded in the run log rather than raised.
    """
    store = _seeded_store(spark, folder, "elt", CORE_TABLES)
    t = _tables(spark, folder)
    return pipeline.run_elt(store, t.api_responses, t.landed_files, strict=False)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write product staging as a header CSV folder and read it back."""
    store = Warehouse.for_run(spark, "csv-sink")
    return csv_files.csv_sink(_tables(spark, folder).stg_products_raw, f"{store.root}/export/stg_products_raw")


def stage_gzip(spark: SparkSession, folder: str) -> DataFrame:
    """Land sales staging in a gzip stage and read it back."""
    store = Warehouse.for_run(spark, "stage-gzip")
    return csv_files.stage_gzip(_tables(spark, folder).stg_sales_raw, f"{store.root}/stage", "stg_sales_raw")


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """All landed files read by column name with types inferred from the values."""
    return csv_files.csv_scan_inferred(_tables(spark, folder).landed_files)


# -- streams -------------------------------------------------------------------

# New files taken into one micro-batch: large enough that a backlog is worked
# off in few batches, small enough to bound a batch.
FILES_PER_BATCH = 1000

def stream_monthly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fact's rows into monthly unit totals; return the totals."""
    store = Warehouse.for_run(spark, "stream-monthly-units")
    sales = table_stream(spark, table_path(folder, "fact_sales"), FACT_SALES, FILES_PER_BATCH)
    return monthly_units_stream.run_monthly_units(store, sales, f"{store.root}/_checkpoints/monthly_units")


def stream_query_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the query log into the ingestion role's audit; return it."""
    store = Warehouse.for_run(spark, "stream-query-audit")
    rows = table_stream(spark, table_path(folder, "query_history"), QUERY_HISTORY, FILES_PER_BATCH)
    return query_audit_stream.run_query_audit(store, rows, f"{store.root}/_checkpoints/query_audit")


def stream_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing catalogue into the fact; return every appended sale."""
    store = _seeded_store(spark, folder, "stream-sales-files", ("fact_sales",))
    files = table_stream(spark, table_path(folder, "landed_files"), LANDED_FILES, FILES_PER_BATCH)
    return sales_files_stream.run_sales_files(store, files, f"{store.root}/_checkpoints/sales_files")


def stream_merge_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing catalogue's product files into the dimension; return it."""
    store = _seeded_store(spark, folder, "stream-merge-products", ("dim_products",))
    files = table_stream(spark, table_path(folder, "landed_files"), LANDED_FILES, FILES_PER_BATCH)
    return product_files_stream.run_product_files(store, files, f"{store.root}/_checkpoints/product_files")


def cast_timestamp_ntz(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sale-time text converted to timestamps; any non-conforming text fails the job."""
    staged = _tables(spark, folder).stg_sales_raw
    return staged.select(
        "sales_id",
        F.col("transaction_date").alias("date_text"),
        parse_timestamp_text(F.col("transaction_date"), "sale time").alias("ts"),
    )


def query_with_fallback(spark: SparkSession, folder: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The one-category top-products panel, live, with an offline snapshot behind it.

    The job first saves the report as the offline snapshot (as the dashboard's
    export would), then runs the live query; the same category filter and
    columns apply to whichever source answers.
    """
    store = Warehouse.for_run(spark, "query-with-fallback")
    snapshot = f"{store.root}/snapshots/vw_sales_by_prod_ctgry"
    report = top_products_by_category(spark, folder)
    csv_files.write_csv_folder(upper_case_columns(report), snapshot)
    return fallback.query_with_fallback(
        spark,
        lambda: top_products_by_category(spark, folder),
        snapshot,
        report.schema,
        lambda df: reports.filter_bound_param(df, category),
    )


# The dashboard's panels: the name of each one's snapshot, and its live query.
DASHBOARD_PANELS = {
    "product_cat": distinct_categories,
    "vw_sales_by_prod_ctgry": top_products_by_category,
    "vw_month_to_month_revenue": month_over_month,
    "query_history": query_audit,
}


def offline_dashboard(spark: SparkSession, folder: str, online: bool = False) -> DataFrame:
    """Save every dashboard panel as a CSV snapshot, then serve all panels in one table.

    Each panel comes from its live query if ``online`` and it runs, else from
    its snapshot; ``panel`` names it, and columns it lacks are null.
    """
    store = Warehouse.for_run(spark, "offline-dashboard")
    served = None
    for name, job in DASHBOARD_PANELS.items():
        live = job(spark, folder)
        snapshot = f"{store.root}/snapshots/{name}"
        csv_files.write_csv_folder(live, snapshot)
        panel = fallback.query_with_fallback(spark, (lambda live=live: live) if online else None, snapshot, live.schema)
        panel = panel.withColumn("panel", F.lit(name))
        served = panel if served is None else served.unionByName(panel, allowMissingColumns=True)
    return served.select("panel", *[c for c in served.columns if c != "panel"])


def ingest_products_live(spark: SparkSession, folder: str, base_url: str, transport: Transport | None = None) -> DataFrame:
    """Fetch anew every product page that the recorded attempts name, then land and stage the products."""
    store = Warehouse.for_run(spark, "ingest-live")
    store.create_layers()
    endpoints = _tables(spark, folder).api_responses.select("endpoint").distinct()
    return pipeline.ingest_products_live(store, endpoints, base_url, transport)


# -- data quality --------------------------------------------------------------

def late_sales_by_load(spark: SparkSession, folder: str, days: int = quality.LATE_DAYS) -> DataFrame:
    """Per load batch, the sales that were more than ``days`` days old when loaded."""
    return quality.late_sales_by_load(_tables(spark, folder).sales_load_log, days)



def price_drift_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: sales sold at a price other than the current catalogue price."""
    t = _tables(spark, folder)
    return quality.price_drift_by_product(t.fact_sales, t.dim_products)


def duplicate_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sales ids the fact holds more than once, and whether the copies agree."""
    return quality.duplicate_sales_audit(_tables(spark, folder).fact_sales)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected landed records per file and reason."""
    files = _tables(spark, folder).landed_files
    return quality.quarantine_summary(landed_csv.rejected_records(landed_csv.landed_records(files)))


def repeat_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: customers, and how many bought again the following month."""
    return quality.repeat_customers_by_month(_tables(spark, folder).fact_sales)
