"""Commerce report definition, from warehouse tables to written results.

Orders are joined to their totals and customers once. The audits, the order facts and ``sales``
reuse those joins, and most other analyses read ``sales``. The item-review join and the customer
cohort assignment are also computed only once.
"""

from pyspark.sql import DataFrame

from tallyworks.commerce import audit, buyers, catalogue, facts, fulfillment, revenue
from tallyworks.commerce.ingest import EXTRA_EXPORTS, SHOP_EXPORTS
from tallyworks.commerce.orders import (
    hot_customers,
    build_order_facts,
    sales,
    with_order_totals,
)
from tallyworks.commerce.tables import SHOP_TABLES
from tallyworks.plans.report import HEADLINE, Report, Step, materialized

_PRODUCT_SALES_INPUTS = (
    "order_items",
    "shop_products",
    "category_translation",
    "order_reviews",
    "hot_items",
)
_ORDER_DETAIL_TABLES = ("order_items", "order_payments", "order_reviews")


def headline(kpis: DataFrame, repeats: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Combine the revenue, repeat-purchase and delivery summaries into a single row."""
    metric_sources = {
        "repeat_purchase_rate_pct": repeats,
        **dict.fromkeys(deliveries.columns, deliveries),
    }
    return kpis.drop("total_customers").withColumns(
        {
            name: summary_df.select(name).scalar()
            for name, summary_df in metric_sources.items()
        }
    )


COMMERCE_REPORT = Report(
    exports=SHOP_EXPORTS + EXTRA_EXPORTS,
    shared={
        "deliveries": Step(sales, "shop_orders"),
        "hot_items": Step(catalogue.hot_items, "order_items"),
        "reviewed": Step(
            materialized(catalogue.join_item_reviews),
            "order_items",
            "order_reviews",
            "hot_items",
        ),
        "hot_customers": Step(hot_customers, "shop_orders"),
        "totalled": Step(
            materialized(with_order_totals), "shop_orders", *_ORDER_DETAIL_TABLES
        ),
        "book": Step(
            materialized(build_order_facts),
            "totalled",
            "shop_customers",
            "hot_customers",
        ),
        "buyer_months": Step(materialized(buyers.buyer_months), "sales"),
    },
    analyses={
        HEADLINE: Step(
            headline, "kpi_summary", "repeat_purchase_rate", "order_fulfillment_summary"
        ),
        "sales": Step(
            sales, "shop_orders", "shop_customers", "order_payments", reuses=["book"]
        ),
        "kpi_summary": Step(revenue.kpi_summary, "sales"),
        "monthly_revenue_growth": Step(revenue.monthly_revenue_growth, "sales"),
        "revenue_trend": Step(revenue.revenue_trend, "monthly_revenue_growth"),
        "payment_type_breakdown": Step(
            revenue.payment_type_breakdown, "order_payments"
        ),
        "order_fulfillment_summary": Step(
            fulfillment.order_fulfillment_summary, "deliveries"
        ),
        "regional_fulfillment": Step(fulfillment.regional_fulfillment, "sales"),
        "repeat_purchase_rate": Step(buyers.repeat_purchase_rate, "sales"),
        "monthly_cohort_retention": Step(
            buyers.monthly_cohort_retention, "sales", reuses=["buyer_months"]
        ),
        "cohort_retention_matrix": Step(
            buyers.cohort_retention_matrix, "monthly_cohort_retention"
        ),
        "new_vs_returning_revenue": Step(
            buyers.new_vs_returning_revenue, "sales", reuses=["buyer_months"]
        ),
        "top_customers_by_ltv": Step(buyers.top_customers_by_ltv, "sales"),
        "customer_value": Step(buyers.customer_value, "sales"),
        "top_categories": Step(
            catalogue.top_categories, *_PRODUCT_SALES_INPUTS, reuses=["reviewed"]
        ),
        "category_options": Step(
            catalogue.category_options, "shop_products", "category_translation"
        ),
        "filtered_products": Step(
            catalogue.filtered_products, *_PRODUCT_SALES_INPUTS, reuses=["reviewed"]
        ),
        "order_facts": Step(
            facts.order_facts,
            "shop_orders",
            "shop_customers",
            *_ORDER_DETAIL_TABLES,
            reuses=["book"]
        ),
        "revenue_reconciliation": Step(
            audit.revenue_reconciliation,
            "shop_orders",
            *_ORDER_DETAIL_TABLES,
            reuses=["totalled"]
        ),
        "join_coverage": Step(
            audit.join_coverage,
            *(table.name for table in SHOP_TABLES),
            reuses=["totalled"]
        ),
    },
)
