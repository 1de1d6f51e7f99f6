"""Named queries that run the summary and the reports on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.functions.dates import format_date, month_start
from tillroll.operators.modes import group_mode
from tillroll.plans import (
    audits,
    changes,
    customers,
    estimates,
    exports,
    retention,
    series,
    spend_index,
    summary,
    survival,
    trading,
    trials,
)
from tillroll.sources import tables


def _format_period_start(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("period_start", format_date("period_start"))


def _aggregate_by_customer_week(orders: DataFrame, *measures: Column) -> DataFrame:
    period_orders = summary.assign_order_periods(orders)
    return _format_period_start(period_orders.groupBy(*summary.KEYS).agg(*measures))


def _compute_weekly_mode(orders: DataFrame, column: str, alias: str) -> DataFrame:
    period_orders = summary.assign_order_periods(orders)
    return _format_period_start(group_mode(period_orders, summary.KEYS, column, alias))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24-column summary per customer and week."""
    return summary.summarise(tables.order_history(spark, data_dir))


def weekly_summary_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly summary with order counts per status and the actual top payment method."""
    return summary.summarise(
        tables.order_history(spark, data_dir),
        payment_column="payment_source",
        extra_measures=summary.status_order_count_columns(),
    )


def monthly_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 24-column summary per customer and calendar month."""
    return summary.summarise(tables.order_history(spark, data_dir), month_start)


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the first page of the weekly summary."""
    return summary.print_first_page(weekly_summary(spark, data_dir))


def missing_measure_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary's means and sums for legacy orders, defaulting missing columns to 0."""
    orders = summary.add_missing_numeric_columns(tables.legacy_orders(spark, data_dir))
    return _aggregate_by_customer_week(orders, *summary.overall_measures())


def customer_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct customer-weeks with at least one order."""
    period_orders = summary.assign_order_periods(tables.order_history(spark, data_dir))
    return _format_period_start(period_orders.select(*summary.KEYS).distinct())


def status_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue and profit per customer-week for each known status."""
    return _aggregate_by_customer_week(
        tables.order_history(spark, data_dir), *summary.status_avg_columns()
    )


def status_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the items ordered per customer-week for each known status."""
    return _aggregate_by_customer_week(
        tables.order_history(spark, data_dir), *summary.status_item_total_columns()
    )


def discount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether a discount was used in each customer-week."""
    return _aggregate_by_customer_week(
        tables.order_history(spark, data_dir), summary.discount_flag()
    )


def last_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address of the latest order in each customer-week."""
    orders = tables.order_history(spark, data_dir)
    return _aggregate_by_customer_week(orders, summary.last_address(orders))


def top_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent address per customer-week."""
    return _compute_weekly_mode(
        tables.order_history(spark, data_dir), "address_id", "top_address"
    )


def top_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sales channel per customer-week, aliased as in the summary."""
    return _compute_weekly_mode(
        tables.order_history(spark, data_dir), "order_source", "payment_source_top"
    )


def delivery_fee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a delivery fee per customer-week."""
    orders = tables.order_history(spark, data_dir)
    return _aggregate_by_customer_week(orders, summary.fee_count("delivery_fee"))


def packaging_fee_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with a packaging fee per customer-week."""
    orders = tables.order_history(spark, data_dir)
    return _aggregate_by_customer_week(orders, summary.fee_count("packaging_fee"))


def dense_customer_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's weekly time series with inactive weeks filled in."""
    return series.fill_missing_weeks(tables.order_history(spark, data_dir))


def rolling_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 4-week, rolling 12-week and cumulative totals per customer-week."""
    return series.compute_rolling_metrics(tables.order_history(spark, data_dir))


def prior_week_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with metrics from the customer's previous active week."""
    return series.add_prior_week(tables.order_history(spark, data_dir)).select(
        "order_id", "customer_id", "dt", "prior_week", "prior_orders", "prior_revenue"
    )


def ordering_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's streaks of consecutive weeks with orders."""
    return series.find_order_streaks(tables.order_history(spark, data_dir))


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's address history as validity intervals."""
    return series.build_address_intervals(tables.order_history(spark, data_dir))


def smoothed_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exponentially smoothed spend, which decays over inactive weeks."""
    return series.compute_smoothed_spend(tables.order_history(spark, data_dir))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a customer's spend is unusually high or low."""
    return series.detect_spend_anomalies(tables.order_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of new customers."""
    return retention.cohort_retention(tables.order_history(spark, data_dir))


def weekly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per week."""
    return retention.customer_flows(tables.order_history(spark, data_dir))


def channel_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales channel transitions between customers' successive active weeks."""
    return retention.count_channel_transitions(tables.order_history(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lifetime profile per customer from legacy and current orders."""
    return customers.build_lifetime_profiles(
        tables.legacy_orders(spark, data_dir), tables.order_history(spark, data_dir)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(tables.order_history(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and assign ABC classes."""
    return customers.revenue_concentration(tables.order_history(spark, data_dir))


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that are linked through shared addresses."""
    return customers.households(tables.order_history(spark, data_dir))


def shop_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales metrics per shop."""
    return trading.compute_weekly_shop_metrics(tables.order_history(spark, data_dir))


def shop_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week and year-over-year growth in each shop's weekly revenue."""
    return trading.shop_week_comparison(tables.order_history(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, city and shop, with subtotals and a grand total."""
    return trading.revenue_rollup(tables.order_history(spark, data_dir))


def top_customers_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable customers per shop and week."""
    return trading.rank_top_customers(tables.order_history(spark, data_dir))


def basket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of order value per channel and week."""
    return trading.basket_percentiles(tables.order_history(spark, data_dir))


def discount_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discounted and full-price orders by week."""
    return trading.discount_comparison(tables.order_history(spark, data_dir))


def fee_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery and packaging fees by city and order value."""
    return trading.fee_incidence(tables.order_history(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mix of payment methods within each channel."""
    return trading.payment_mix(tables.order_history(spark, data_dir))


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for a large share of all orders (heavy hitters)."""
    return trading.frequent_addresses(tables.order_history(spark, data_dir))


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly spend index adjusted for changes in customer mix."""
    return spend_index.like_for_like_index(tables.order_history(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per shop and month."""
    return estimates.basket_quantiles(tables.order_history(spark, data_dir))


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored orders, which the summary counts more than once."""
    return audits.find_duplicate_orders(tables.order_history(spark, data_dir))


def order_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order days whose reported gap or first-order flag conflicts with the order history."""
    return audits.find_order_gap_violations(tables.order_history(spark, data_dir))


def order_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with inconsistent fields per shop and week."""
    return audits.count_consistency_violations(tables.order_history(spark, data_dir))


def missing_shop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a shop has no orders."""
    return audits.missing_shop_days(tables.order_history(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in each input file."""
    return exports.detect_header_drift(tables.order_files(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, cardinality and value length for each column of the staged export."""
    return exports.profile_columns(tables.raw_orders(spark, data_dir))


def latest_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged export, keeping the latest row for each order."""
    return exports.deduplicate_orders(tables.raw_orders(spark, data_dir))


def reconcile_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged orders as new, unchanged or changed relative to the order history."""
    staged_orders = tables.raw_orders(spark, data_dir)
    return exports.reconcile(staged_orders, tables.order_history(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays for each day's export and count the customer-weeks they affect."""
    return exports.summarise_late_arrivals(tables.raw_orders(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status history as validity intervals from the change feed."""
    return changes.status_intervals(tables.order_changes(spark, data_dir))


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile order-to-delivery time per shop and week."""
    return changes.delivery_lead_times(tables.order_changes(spark, data_dir))


def reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-reorder survival curves, accounting for right-censoring."""
    return survival.reorder_survival(tables.order_history(spark, data_dir))


def discount_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the discount offer's lift in revenue, profit and discount per two-week period."""
    campaign = tables.discount_trials(spark, data_dir)
    orders = tables.order_history(spark, data_dir)
    return trials.compute_trial_lift(campaign, orders, *tables.BASELINE_DATE_RANGE)
