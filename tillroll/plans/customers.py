"""Customer-level reports: lifetime profiles, RFM scores, revenue ranking and households."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import last_value, sum_money, safe_divide, row_count
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_metrics, lookup
from tillroll.operators.modes import group_mode
from tillroll.operators.ordered import add_running_totals, assign_range_slices
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans.series import filter_customer_orders
from tillroll.plans.summary import last_address
from tillroll.schema import MONEY_SUM_TYPE
from tillroll.sources.scratch import leaves_only_result, materialise

# Assign the first tier whose threshold exceeds the total revenue share of higher-ranked customers.
TIER_PERCENTAGES = {"A": 80, "B": 95}
LOWEST_TIER = "C"


def build_lifetime_profiles(*order_tables: DataFrame) -> DataFrame:
    """Return each customer's totals, last address and top channel across one or more order tables.

    The tables may have different schemas; an amount column missing from one of them contributes 0.
    """
    orders = order_tables[0]
    for table in order_tables[1:]:
        orders = orders.unionByName(table, allowMissingColumns=True)
    customer_orders = filter_customer_orders(orders)

    amount_columns = {
        "revenue": "order_revenue",
        "profit": "order_profit",
        "discount": "discount_amount",
    }
    weekly_totals = customer_orders.groupBy("customer_id", "week_start").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        row_count().alias("orders"),
        *(sum_money(column).alias(name) for name, column in amount_columns.items()),
        last_address(customer_orders),
    )
    lifetime_totals = weekly_totals.groupBy("customer_id").agg(
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum("orders").alias("orders"),
        row_count().alias("active_weeks"),
        *(sum_money(name).alias(name) for name in amount_columns),
        last_value("last_address", "week_start").alias("last_address"),
    )
    top_channels = group_mode(
        customer_orders, ["customer_id"], "order_source", "top_source"
    )
    return join_metrics([lifetime_totals, top_channels], ["customer_id"])


@leaves_only_result
def rfm_scores(orders: DataFrame, grades: int = 5) -> DataFrame:
    """Score each customer on recency, frequency and monetary value (RFM) relative to all others.

    A score is 1 + floor(grades * w / n), where w of the n customers are strictly worse. This equals
    1 plus the number of exact quantile cut points exceeded, so no global ranking is needed.
    """
    customers = materialise(
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("dt").alias("last_dt"),
            row_count().alias("orders"),
            sum_money("order_revenue").alias("revenue"),
        )
    )
    metrics = {
        "r_score": F.unix_date("last_dt").cast(MONEY_SUM_TYPE),
        "f_score": F.col("orders").cast(MONEY_SUM_TYPE),
        "m_score": F.col("revenue"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    fractions = {f"cut_{grade}": Fraction(grade, grades) for grade in range(1, grades)}
    quantiles = exact_quantiles(unpivoted, ["score"], "merit", fractions)
    cut_points = {row.score: row for row in quantiles.collect()}

    def compute_score(name: str) -> Column:
        exceeded_flags = (
            [metrics[name] > cut_points[name][cut] for cut in fractions]
            if cut_points
            else []
        )
        return sum((flag.cast("int") for flag in exceeded_flags), F.lit(1)).alias(name)

    return customers.select(
        "customer_id",
        F.datediff(customers.agg(F.max("last_dt")).scalar(), "last_dt").alias(
            "recency_days"
        ),
        "orders",
        "revenue",
        *map(compute_score, metrics),
    )


@leaves_only_result
def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, adding their cumulative revenue share and ABC tier."""
    customer_revenue = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(sum_money("order_revenue").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    sort_keys = [F.desc("revenue"), "customer_id"]
    sliced = assign_range_slices(customer_revenue, sort_keys)
    ranked = add_running_totals(
        sliced, sort_keys, {"place": F.lit(1), "running": F.col("revenue")}
    )

    total = sliced.agg(sum_money("revenue")).scalar()
    preceding_revenue = F.col("running").cast(MONEY_SUM_TYPE) - F.col("revenue")
    tiers = [
        F.when(100 * preceding_revenue < threshold * total, tier)
        for tier, threshold in TIER_PERCENTAGES.items()
    ]
    return ranked.select(
        "customer_id",
        "revenue",
        "place",
        safe_divide("running", total).alias("running_share"),
        F.coalesce(*tiers, F.lit(LOWEST_TIER)).alias("tier"),
    )


@leaves_only_result
def households(orders: DataFrame) -> DataFrame:
    """Group customers transitively linked by shared addresses, and sum revenue per household.

    A household is identified by its smallest customer id. Graph nodes are addresses, with an edge
    from each of a customer's addresses to their lowest address id. This avoids generating customer
    pairs for widely shared addresses such as pickup points.
    """
    customer_addresses = materialise(
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "address_id")
        .agg(sum_money("order_revenue").alias("revenue"))
    )
    customers = materialise(
        customer_addresses.groupBy("customer_id").agg(
            F.min("address_id").cast("bigint").alias("node"),
            sum_money("revenue").alias("revenue"),
        )
    )
    edges = lookup(
        customer_addresses,
        customers.select("customer_id", "node"),
        ["customer_id"],
        "inner",
    )
    components = connected_components(edges, "address_id", "node")

    # A customer with no address forms a single-member household.
    memberships = lookup(customers, components, ["node"]).select(
        "customer_id",
        "revenue",
        F.coalesce("component", "node").alias("component"),
        F.when(F.col("node").isNull(), F.col("customer_id")).alias("loner"),
    )
    household_totals = memberships.groupBy("component", "loner").agg(
        F.min("customer_id").alias("household_id"),
        row_count().alias("members"),
        sum_money("revenue").alias("household_revenue"),
    )
    return lookup(
        memberships, household_totals, ["component", "loner"], "inner"
    ).select("customer_id", "household_id", "members", "household_revenue")
