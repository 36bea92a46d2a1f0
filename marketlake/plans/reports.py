"""Business reports and weather summaries as plans over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import baskets, buyers, complaints, history, lateness, mismatches, places, reports, weather
from ..streaming import balances
from .inputs import Inputs


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items, revenue and freight per purchase month ('YYYY-MM')."""
    i = Inputs(spark, source_dir)
    return reports.monthly_revenue(i.orders, i.current_items)


def category_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows and revenue per purchase month and English category (NULL is a group)."""
    i = Inputs(spark, source_dir)
    return reports.category_revenue_by_month(i.orders, i.current_items, i.dim_product)


def category_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month of the year and English category: item rows, revenue over every year
    covered and that month's share of the category's revenue, to plan stock by season."""
    i = Inputs(spark, source_dir)
    return reports.category_seasonality(i.orders, i.current_items, i.dim_product)


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The n sellers with the highest revenue, ties by seller id, ranked 1..n."""
    return reports.top_sellers_by_revenue(Inputs(spark, source_dir).current_items)


def seller_rank_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The n highest-revenue sellers within each cleaned seller state (NULL is a state)."""
    i = Inputs(spark, source_dir)
    return reports.seller_rank_by_state(i.current_items, i.sellers)


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late orders per buyer state."""
    i = Inputs(spark, source_dir)
    return reports.delivery_performance_by_state(i.orders, i.customers)


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered on a calendar day after the estimated day, with days late."""
    return reports.late_deliveries(Inputs(spark, source_dir).orders)


def review_score_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, mean score and low scores per English category of the order's items."""
    i = Inputs(spark, source_dir)
    return reports.review_score_by_category(i.order_reviews, i.current_items, i.dim_product)


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders, value and mean instalments per payment type; exact repeats once."""
    return reports.payment_mix(Inputs(spark, source_dir).order_payments)


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with at least two orders, with first and last purchase times."""
    i = Inputs(spark, source_dir)
    return reports.repeat_buyers(i.orders, i.customers)


def buyer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: orders, current items of those orders, and spend including freight."""
    i = Inputs(spark, source_dir)
    return reports.buyer_value(i.orders, i.customers, i.current_items)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active persons per first-purchase month and months since that month."""
    i = Inputs(spark, source_dir)
    return reports.cohort_retention(i.orders, i.customers)


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows and distinct orders from each seller state to each buyer state."""
    i = Inputs(spark, source_dir)
    return reports.seller_customer_state_flows(i.current_items, i.sellers, i.orders, i.customers)


def freight_by_state_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller state and buyer state: item rows, freight total, weighed items, their kilograms
    and freight per kilogram, to compare what shipping costs on each lane."""
    i = Inputs(spark, source_dir)
    return reports.freight_by_state_lane(i.current_items, i.sellers, i.orders, i.customers, i.products)


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price total, freight total and freight share of what was paid, per category."""
    i = Inputs(spark, source_dir)
    return reports.freight_share_by_category(i.current_items, i.dim_product)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: items, orders, revenue, reviews of their orders and late deliveries."""
    i = Inputs(spark, source_dir)
    return reports.seller_scorecard(i.current_items, i.orders, i.order_reviews)


def buyer_profile_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person: the buyer record of the most recent purchase, and the record count."""
    i = Inputs(spark, source_dir)
    return reports.buyer_profile_by_person(i.customers, i.orders)


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and status, status compared exactly (NULL a group)."""
    return reports.order_status_funnel(Inputs(spark, source_dir).orders)


def distinct_buyers_by_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and estimated distinct persons per purchase month."""
    i = Inputs(spark, source_dir)
    return reports.distinct_buyers_by_month_approx(i.orders, i.customers)


def order_value_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and approximate 50th, 90th and 99th percentile order value per buyer state."""
    i = Inputs(spark, source_dir)
    return reports.order_value_quantiles_approx(i.orders, i.customers, i.current_items)


def delivery_days_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and approximate median and 90th percentile delivery days per month."""
    return reports.delivery_days_quantiles_approx(Inputs(spark, source_dir).orders)


def weather_typed_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per distinct measurement_id."""
    return weather.weather_typed_readings(Inputs(spark, source_dir).raw("weather"))


def weather_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and calendar day: readings, temperature range and mean, mean humidity, peak wind
    and hours with rain."""
    return weather.weather_daily_summary(weather_typed_readings(spark, source_dir))


def weather_reading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximal runs of whole hours with no reading, per station, between its first and last reading."""
    return weather.weather_reading_gaps(weather_typed_readings(spark, source_dir))


def weather_delivery_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery day: orders delivered and late, beside the day's rainy station-hours over all
    stations, to see whether wet days coincide with late deliveries (deliveries meet the weather
    by calendar day only; stations carry no link to buyers' places)."""
    i = Inputs(spark, source_dir)
    return reports.weather_delivery_impact(i.orders, weather_typed_readings(spark, source_dir))


def review_score_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per days from the estimated to the actual delivery day (negative when early, NULL when not
    delivered or without an estimate): reviews, mean score and low scores (two or less)."""
    i = Inputs(spark, source_dir)
    return reports.review_score_by_lateness(i.order_reviews, i.orders)


def review_answer_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review score (as given, NULL a group): reviews, answered reviews and the mean hours from
    review creation to answer over answered reviews."""
    return reports.review_answer_delay(Inputs(spark, source_dir).order_reviews)


def seller_dispatch_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller (stripped, non-empty id): orders handed to the carrier, mean hours from approval
    to carrier hand-over over those orders, and items whose order reached the carrier after the
    item's shipping limit."""
    i = Inputs(spark, source_dir)
    return reports.seller_dispatch_delay(i.current_items, i.orders)


def payment_mismatch_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month (NULL a group): orders with both items and payments, those whose totals
    differ by more than one cent, and that share. Totals follow the payment reconciliation
    check: every silver item row, exact cents."""
    i = Inputs(spark, source_dir)
    return reports.payment_mismatch_by_month(i.orders, i.order_items, i.order_payments)


def payment_installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment type and instalment count: payment rows, orders, value, and how many of
    those orders fail the payment reconciliation (item and payment totals more than one
    cent apart), to see which payment plans carry the mismatches."""
    i = Inputs(spark, source_dir)
    return reports.payment_installment_profile(i.order_items, i.order_payments)


def delivery_stage_times_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchase month: orders, and mean hours of each delivery stage (purchase to approval,
    approval to carrier hand-over, hand-over to delivery), each over the orders that reached
    both ends of the stage; out-of-order times count as negative."""
    return reports.delivery_stage_times_by_month(Inputs(spark, source_dir).orders)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product categories with no English name in the translation list, with the number of products
    in each and of current item rows selling them."""
    i = Inputs(spark, source_dir)
    return reports.untranslated_categories(i.products, i.categories, i.current_items)


def split_payments_over_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per item and payment type, what was paid for the item, to the cent."""
    i = Inputs(spark, source_dir)
    return baskets.split_payments_over_items(i.current_items, i.order_payments)


def order_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, what its current items cost, what was paid and the difference."""
    i = Inputs(spark, source_dir)
    return balances.order_balances(i.raw("order_items"), i.raw("order_payments"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with how much more often than by chance."""
    return baskets.products_bought_together(Inputs(spark, source_dir).current_items)


def deliveries_with_local_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivery with the latest reading of the weather station nearest to the buyer."""
    i = Inputs(spark, source_dir)
    readings = [weather.weather_typed_readings(i.raw(name)) for name in ("weather", "regional_weather")]
    return places.deliveries_with_local_weather(
        i.orders, i.raw("customers"), i.raw("zip_areas"), i.raw("weather_stations"), readings[0].unionByName(readings[1])
    )


def buyer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address a person bought from, with the span in which it was current."""
    i = Inputs(spark, source_dir)
    return buyers.buyer_address_history(i.customers, i.orders)


def buyer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend of every person, scored from 1 to 5."""
    i = Inputs(spark, source_dir)
    return buyers.buyer_rfm_scores(i.orders, i.customers, i.current_items)


def complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of reviews, weighted by how much more often low scores use them."""
    return complaints.complaint_terms(Inputs(spark, source_dir).order_reviews)


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders waiting for approval, for hand-over or on their way at the end of every day."""
    return history.daily_order_backlog(Inputs(spark, source_dir).orders)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchase month's items and revenue as known at every month end since."""
    i = Inputs(spark, source_dir)
    return history.revenue_restatements(i.orders, i.raw("order_items"))


def explain_payment_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments and items do not add up, with the likely cause."""
    i = Inputs(spark, source_dir)
    return mismatches.explain_payment_mismatches(i.raw("order_items"), i.raw("order_payments"))


def predict_late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each new order is to arrive late, from what is known at its approval."""
    i = Inputs(spark, source_dir)
    return lateness.predict_late_deliveries(i.orders, i.customers, i.current_items, i.sellers, i.products)
