"""Taxi fleet jobs: fares, driver reports, class usage, integrity and changes.

Tables (all keyed by ``id``): taxi_car_class, taxi_car_type, taxi_tariff,
taxi_driver, taxi_car, taxi_assignment (a driver-car pairing),
taxi_order and taxi_payment.  Foreign keys are not enforced by storage,
so every job states how it treats dangling references.

Fares.  The priced cost of a payment is its actual distance times the
per-km price of its order's tariff, rounded half up to cents.  It is
undefined when the order, its tariff id or the tariff is missing; such
payments are set aside with a reason instead of failing the job.

Scale.  Orders and payments are the large tables; tariffs and car classes
and types are fixed lookups, broadcast after a size check.  Assignments
and drivers grow with the fleet and are joined by the planner (adaptive
execution broadcasts them when small and splits skewed partitions when
not).  Orders are heavily skewed by assignment, so aggregations per
driver first pre-aggregate per assignment: the partial aggregate runs
before the shuffle and a hot assignment becomes one row per map task.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import changes, quality
from samovar.operators.joins import bounded_broadcast
from samovar.session import checkpoint_root, cut_lineage, work_dir
from samovar.sources.tables import FLEET_TABLES, read_tables, table_path

COST_TYPE = "decimal(9,2)"
TOTAL_TYPE = "decimal(19,2)"

# Plate: a letter, three digits, two letters and a two- or three-digit
# region, the letters drawn from the twelve Cyrillic letters that have Latin
# look-alikes, in either case.  \z rejects a trailing newline.
PLATE_PATTERN = r"(?iu)^[АВЕКМНОРСТУХ][0-9]{3}[АВЕКМНОРСТУХ]{2}[0-9]{2,3}\z"
# Tax id: exactly twelve digits.
INN_PATTERN = r"^[0-9]{12}\z"
TIME_OF_DAY_VALUES = ("День", "Ночь")
TARIFF_AREA_VALUES = ("МКАД", "за МКАД", "Подмосковье")
# Drivers must be between 18 and 70 years old, both ends inclusive.
MIN_AGE_YEARS, MAX_AGE_YEARS = 18, 70
# Column width limits in characters; other text columns allow 255.
WIDTH_LIMITS = {"state_number": 9, "color": 20, "inn": 15, "series": 10, "passport_number": 10}
DEFAULT_WIDTH = 255
NUMBER_TYPES = {
    "taxi_tariff": {"price": COST_TYPE},
    "taxi_order": {"estimated_route_length": "decimal(5,2)"},
    "taxi_payment": {"actual_route_length": "decimal(5,1)", "cost": COST_TYPE},
}
DEFAULT_AS_OF = dt.date(2025, 1, 1)
PRICE_RAISE = Decimal("1.10")
DEFAULT_CLASSES = ("Economy", "Business")


# --------------------------------------------------------------------------
# Fares


def priced_payments(
    payment: DataFrame, order: DataFrame, tariff: DataFrame, order_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Every payment with its tariff, price, priced cost and reject reason.

    Columns: id, order_id, actual_route_length, tariff_id, price, cost,
    reason, plus ``order_cols`` taken from the order.  ``cost`` is null and
    ``reason`` is one of missing_order, null_tariff, unknown_tariff when the
    payment cannot be priced; otherwise ``reason`` is null.
    """
    orders = order.select(F.col("id").alias("_oid"), "tariff_id", *order_cols, F.lit(True).alias("_has_order"))
    prices = bounded_broadcast(tariff.select(F.col("id").alias("_tid"), "price"))
    joined = (
        payment.select("id", "order_id", "actual_route_length")
        .join(orders, F.col("order_id") == F.col("_oid"), "left")
        .join(prices, F.col("tariff_id") == F.col("_tid"), "left")
    )
    reason = (
        F.when(F.col("_has_order").isNull(), F.lit("missing_order"))
        .when(F.col("tariff_id").isNull(), F.lit("null_tariff"))
        .when(F.col("price").isNull(), F.lit("unknown_tariff"))
    )
    cost = F.round(F.col("actual_route_length") * F.col("price"), 2)
    # Totals count such a payment; only the payments table has no room for its cost.
    reason = F.coalesce(reason, F.when(cost.try_cast(COST_TYPE).isNull(), F.lit("cost_overflow")))
    return joined.select(
        "id", "order_id", "actual_route_length", "tariff_id", "price",
        cost.alias("cost"), reason.alias("reason"), *order_cols,
    )


def price_rides(payment: DataFrame, order: DataFrame, tariff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repriced payments, rejects).

    Repriced: id, order_id, actual_route_length, tariff_id, price, cost for
    every payment that can be priced; the stored cost is replaced.
    Rejects: id, reason for the others.
    """
    return split_priced(priced_payments(payment, order, tariff))


def split_priced(priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments with a priced cost, and (id, reason) of the others."""
    ok = priced.where(F.col("reason").isNull()).select(
        "id", "order_id", "actual_route_length", "tariff_id", "price", F.col("cost").cast(COST_TYPE).alias("cost")
    )
    rejects = priced.where(F.col("reason").isNotNull()).select("id", "reason")
    return ok, rejects


def _defined_costs(t: dict[str, DataFrame], order_cols: tuple[str, ...] = ()) -> DataFrame:
    return priced_payments(t["taxi_payment"], t["taxi_order"], t["taxi_tariff"], order_cols).where(
        F.col("cost").isNotNull()
    )


# --------------------------------------------------------------------------
# Reports


def fleet_catalog(t: dict[str, DataFrame]) -> DataFrame:
    """Each car type with its brand name and the name of its class."""
    classes = bounded_broadcast(t["taxi_car_class"].select(F.col("id").alias("_cid"), "class_type"))
    return (
        t["taxi_car_type"]
        .join(classes, F.col("class_id") == F.col("_cid"), "inner")
        .select("id", "brand_name", "class_type")
    )


def _driver_of_assignment(t: dict[str, DataFrame]) -> DataFrame:
    return t["taxi_assignment"].select(F.col("id").alias("driver_car_id"), "driver_id")


def driver_earnings(t: dict[str, DataFrame]) -> DataFrame:
    """Per driver id: priced rides and their total cost over all time.

    Payments are pre-aggregated per assignment before the join to the
    assignment table, then summed per driver.
    """
    per_assignment = (
        _defined_costs(t, ("driver_car_id",))
        .groupBy("driver_car_id")
        .agg(F.count(F.lit(1)).alias("_rides"), F.sum("cost").alias("_total"))
    )
    return (
        per_assignment.join(_driver_of_assignment(t), "driver_car_id", "inner")
        .groupBy("driver_id")
        .agg(F.sum("_rides").cast("bigint").alias("rides"), F.sum("_total").cast(TOTAL_TYPE).alias("total_cost"))
    )


def _driver_names(t: dict[str, DataFrame]) -> DataFrame:
    return t["taxi_driver"].select(F.col("id").alias("driver_id"), "name", "surname", "patronymic")


def top_earner_by_ride(t: dict[str, DataFrame]) -> DataFrame:
    """Driver(s) of the single most expensive priced ride.

    Ties return every driver reached; a top ride whose assignment or
    driver is missing contributes no row.
    """
    # The dearest ride of each assignment: one pass over the payments, then
    # the maximum and the filter read this small table only.
    per_assignment = cut_lineage(
        _defined_costs(t, ("driver_car_id",)).groupBy("driver_car_id").agg(F.max("cost").alias("cost"))
    )
    top_cost = per_assignment.select(F.max("cost")).scalar()
    top = per_assignment.where(F.col("cost") == top_cost)
    return (
        top.join(_driver_of_assignment(t), "driver_car_id", "inner")
        .join(_driver_names(t), "driver_id", "inner")
        .groupBy("driver_id", "name", "surname", "patronymic")
        .agg(F.max("cost").cast(COST_TYPE).alias("top_cost"))
    )


def top_earner_by_total(t: dict[str, DataFrame]) -> DataFrame:
    """Driver(s) with the largest total of priced ride costs; ties all returned."""
    totals = cut_lineage(
        driver_earnings(t)
        .join(_driver_names(t), "driver_id", "inner")
        .select("driver_id", "name", "surname", "patronymic", "total_cost")
    )
    best = totals.select(F.max("total_cost")).scalar()
    return totals.where(F.col("total_cost") == best)


def latest_month_report(t: dict[str, DataFrame], by: str = "month_number") -> DataFrame:
    """Paid orders of the latest month with driver names and driver totals.

    ``by="month_number"`` takes the highest month number (1-12) over all
    dated orders, whatever the year, so every year's month counts;
    ``by="calendar"`` takes the latest (year, month).  One row per
    (order, payment); the cost is the priced cost (null when undefined);
    ``driver_total`` sums cost over the report rows of the same assignment
    driver and is null without a driver id.
    """
    order = t["taxi_order"].where(F.col("date_order").isNotNull())
    if by == "month_number":
        month = order.select(F.max(F.month("date_order"))).scalar()
        chosen = order.where(F.month("date_order") == month)
    elif by == "calendar":
        first_day = order.select(F.max(F.trunc("date_order", "month"))).scalar()
        chosen = order.where((F.col("date_order") >= first_day) & (F.col("date_order") < F.add_months(first_day, 1)))
    else:
        raise ValueError(f"unknown month rule {by!r}")
    chosen = chosen.select("id", "driver_car_id", "date_order", "address_innings", "tariff_id")
    payments = t["taxi_payment"].join(
        chosen.select(F.col("id").alias("_chosen")), F.col("order_id") == F.col("_chosen"), "left_semi"
    )
    priced = priced_payments(
        payments, chosen, t["taxi_tariff"], order_cols=("driver_car_id", "date_order", "address_innings")
    )
    rows = (
        priced.join(_driver_of_assignment(t), "driver_car_id", "left")
        .join(_driver_names(t), "driver_id", "left")
        .select(
            F.col("order_id"), F.col("id").alias("payment_id"), "date_order", "address_innings", "cost",
            "name", "surname", "patronymic", "driver_id",
        )
    )
    # One month of rows, read twice below (rows and driver totals).
    rows = cut_lineage(rows)
    totals = rows.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.sum("cost").cast(TOTAL_TYPE).alias("driver_total")
    )
    return rows.join(totals, "driver_id", "left").select(
        "order_id", "payment_id", "date_order", "address_innings", F.col("cost").cast(COST_TYPE).alias("cost"),
        "name", "surname", "patronymic", "driver_total",
    )


def _orders_in_year(order: DataFrame, year: int) -> DataFrame:
    # A date range rather than year(): the bounds reach the Parquet reader.
    return order.where(
        (F.col("date_order") >= F.lit(dt.date(year, 1, 1))) & (F.col("date_order") < F.lit(dt.date(year + 1, 1, 1)))
    )


def _class_of_assignment(t: dict[str, DataFrame], classes) -> DataFrame:
    """assignment id → class_type through car, car type and class (inner joins)."""
    types = bounded_broadcast(t["taxi_car_type"].select(F.col("id").alias("_type_id"), F.col("class_id")))
    cls = bounded_broadcast(
        t["taxi_car_class"].where(F.col("class_type").isin(*classes) if classes else F.lit(True)).select(
            F.col("id").alias("_class_id"), "class_type"
        )
    )
    return (
        t["taxi_assignment"].select(F.col("id").alias("driver_car_id"), "auto_id")
        .join(t["taxi_car"].select(F.col("id").alias("auto_id"), "brand_class"), "auto_id", "inner")
        .join(types, F.col("brand_class") == F.col("_type_id"), "inner")
        .join(cls, F.col("class_id") == F.col("_class_id"), "inner")
        .select("driver_car_id", "class_type")
    )


def class_counts(t: dict[str, DataFrame], year: int, classes=DEFAULT_CLASSES, unit: str = "assignment") -> DataFrame:
    """Usage of the listed car classes in one year: (class_type, n).

    ``unit="assignment"`` counts assignments used by at least one order of
    the year; ``unit="order"`` counts those orders.  A class without use
    has no row.
    """
    orders = _orders_in_year(t["taxi_order"], year)
    per_assignment = orders.groupBy("driver_car_id").agg(F.count(F.lit(1)).alias("_orders"))
    joined = per_assignment.join(_class_of_assignment(t, classes), "driver_car_id", "inner")
    if unit == "assignment":
        n = F.count(F.lit(1))
    elif unit == "order":
        n = F.sum("_orders")
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return joined.groupBy("class_type").agg(n.cast("bigint").alias("n"))


def revenue_by_tariff(t: dict[str, DataFrame]) -> DataFrame:
    """Per tariff: orders, paid rides and priced revenue (0.00 when none)."""
    orders = t["taxi_order"].groupBy("tariff_id").agg(F.count(F.lit(1)).alias("orders"))
    paid = _defined_costs(t).groupBy("tariff_id").agg(F.count(F.lit(1)).alias("paid"), F.sum("cost").alias("_rev"))
    return (
        t["taxi_tariff"].select(F.col("id").alias("tariff_id"))
        .join(orders, "tariff_id", "left")
        .join(paid, "tariff_id", "left")
        .select(
            "tariff_id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"),
            F.coalesce(F.col("_rev"), F.lit(Decimal("0.00"))).cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def monthly_class_revenue(t: dict[str, DataFrame]) -> DataFrame:
    """Paid rides and priced revenue per (calendar month, car class)."""
    per_assignment = (
        _defined_costs(t, ("driver_car_id", "date_order"))
        .where(F.col("date_order").isNotNull())
        .groupBy(F.trunc("date_order", "month").alias("month"), "driver_car_id")
        .agg(F.count(F.lit(1)).alias("_rides"), F.sum("cost").alias("_rev"))
    )
    return (
        per_assignment.join(_class_of_assignment(t, None), "driver_car_id", "inner")
        .groupBy("month", "class_type")
        .agg(F.sum("_rides").cast("bigint").alias("rides"), F.sum("_rev").cast(TOTAL_TYPE).alias("revenue"))
    )


# --------------------------------------------------------------------------
# Integrity


def _width_limits(columns) -> dict[str, int]:
    return {c: WIDTH_LIMITS.get(c, DEFAULT_WIDTH) for c in columns}


def _order_row_rules() -> list[tuple[str, Column]]:
    return [
        ("not_null", quality.not_null([
            "driver_car_id", "date_order", "address_innings", "address_delivery",
            "count_passenger", "estimated_route_length",
        ])),
        ("positive", quality.positive("count_passenger") | quality.positive("estimated_route_length")),
        ("width", quality.width(_width_limits(["address_innings", "address_delivery"]))),
    ]


def load_validate(t: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF, keys_and_digits: bool = False) -> DataFrame:
    """Every violated (table_name, rule, row_id) over the eight fleet tables.

    Rules: not_null, unique, foreign_key, pattern, positive, domain, age and
    width.  Each table's row-level rules run in one projection.

    Tables of unknown origin may also repeat ids, or hold numbers with more
    digits than their column has room for; ``keys_and_digits`` checks that
    too, as rules primary_key and digits.
    """
    youngest = F.add_months(F.lit(as_of), -12 * MIN_AGE_YEARS)
    oldest = F.add_months(F.lit(as_of), -12 * MAX_AGE_YEARS)
    checks = {
        "taxi_car_class": [("width", quality.width(_width_limits(["class_type"])))],
        "taxi_car_type": [("width", quality.width(_width_limits(["brand_name"])))],
        "taxi_tariff": [
            ("not_null", quality.not_null(["price"])),
            ("positive", quality.positive("price")),
            ("domain", quality.domain("time_of_day", TIME_OF_DAY_VALUES) | quality.domain("area", TARIFF_AREA_VALUES)),
            ("width", quality.width(_width_limits(["name_tariff", "time_of_day", "area"]))),
        ],
        "taxi_driver": [
            ("not_null", quality.not_null(["inn", "name", "surname", "date_of_birth"])),
            ("pattern", quality.pattern("inn", INN_PATTERN)),
            ("age", ~F.col("date_of_birth").between(oldest, youngest)),
            ("width", quality.width(_width_limits(["inn", "name", "surname", "patronymic", "series", "passport_number"]))),
        ],
        "taxi_car": [
            ("not_null", quality.not_null(["state_number", "color", "date_of_prediction", "brand_class"])),
            ("pattern", quality.pattern("state_number", PLATE_PATTERN)),
            ("width", quality.width(_width_limits(["state_number", "color"]))),
        ],
        "taxi_assignment": [("not_null", quality.not_null(["auto_id", "driver_id"]))],
        "taxi_order": _order_row_rules(),
        "taxi_payment": [
            ("not_null", quality.not_null(["order_id", "actual_route_length", "cost"])),
            ("positive", quality.positive("actual_route_length") | quality.positive("cost")),
        ],
    }
    uniques = {
        "taxi_car": [["state_number"]],
        "taxi_driver": [["inn"], ["series", "passport_number"]],
        "taxi_assignment": [["auto_id", "driver_id"]],
        "taxi_payment": [["order_id"]],
        "taxi_tariff": [["time_of_day", "area", "name_tariff"]],
        "taxi_car_type": [["brand_id", "class_id"]],
        "taxi_car_class": [["class_type"]],
    }
    foreign = [
        ("taxi_car", "brand_class", "taxi_car_type"),
        ("taxi_car_type", "class_id", "taxi_car_class"),
        ("taxi_assignment", "driver_id", "taxi_driver"),
        ("taxi_order", "driver_car_id", "taxi_assignment"),
        ("taxi_order", "tariff_id", "taxi_tariff"),
        ("taxi_payment", "order_id", "taxi_order"),
    ]
    frames = [quality.row_rule_violations(t[name], name, rules) for name, rules in checks.items()]
    frames += [quality.unique_violations(t[name], name, cols) for name, keys in uniques.items() for cols in keys]
    frames += [quality.foreign_key_violations(t[child], child, col, t[parent]) for child, col, parent in foreign]
    if keys_and_digits:
        frames += [quality.primary_key_violations(t[name], name) for name in FLEET_TABLES]
        frames += [quality.row_rule_violations(t[name], name, [("digits", quality.overflow(types))]) for name, types in NUMBER_TYPES.items()]
    # Several rules in one group (e.g. two unique keys) may flag a row twice.
    return quality.union_all(frames).distinct()


def orphan_references(t: dict[str, DataFrame]) -> DataFrame:
    """Every non-null reference without a parent row, the undeclared
    assignment → car link included: (table_name, column_name, row_id, value)."""
    links = [
        ("taxi_car", "brand_class", "taxi_car_type"),
        ("taxi_car_type", "class_id", "taxi_car_class"),
        ("taxi_assignment", "auto_id", "taxi_car"),
        ("taxi_assignment", "driver_id", "taxi_driver"),
        ("taxi_order", "driver_car_id", "taxi_assignment"),
        ("taxi_order", "tariff_id", "taxi_tariff"),
        ("taxi_payment", "order_id", "taxi_order"),
    ]
    frames = []
    for child, col, parent in links:
        frames.append(
            quality.dangling(t[child], col, t[parent]).select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                F.col("id").alias("row_id"), F.col(col).alias("value"),
            )
        )
    return quality.union_all(frames)


MIN_DISTANCE_KM = Decimal("2.00")
RULE_SCHEMA = "name string, table_name string, predicate string"


def min_distance_violations(order: DataFrame, min_km: Decimal = MIN_DISTANCE_KM) -> tuple[bool, DataFrame]:
    """Check the rule "estimated route > min_km" against existing orders.

    Returns (accepted, violating rows as (id, estimated_route_length)).
    Exactly ``min_km`` breaks the rule; a null estimate passes.
    """
    accepted, bad = quality.accept_rule(order, ~(F.col("estimated_route_length") > F.lit(min_km)))
    return accepted, bad.select("id", "estimated_route_length")


def record_rule(spark: SparkSession, rules_dir: str, order: DataFrame, name: str = "order_min_distance") -> DataFrame:
    """Add the minimum-distance rule to the rule registry if no order breaks it.

    The registry is a folder of JSON rule records.  Returns the violating
    orders: empty when the rule was recorded; otherwise the rule was
    refused (as adding the constraint fails in a database) and nothing was
    recorded.
    """
    accepted, bad = min_distance_violations(order)
    if accepted:
        spark.createDataFrame(
            [(name, "taxi_order", f"estimated_route_length > {MIN_DISTANCE_KM}")],
            RULE_SCHEMA,
        ).write.mode("overwrite").json(f"{rules_dir}/{name}")
    return bad


# --------------------------------------------------------------------------
# Changes

# Declared foreign keys and what a parent delete does to their children.
# The assignment → car link is not declared, so deleting a car neither
# cascades to nor is refused by its assignments.
FLEET_KEYS = (
    changes.ForeignKey("taxi_car", "brand_class", "taxi_car_type", "cascade"),
    changes.ForeignKey("taxi_assignment", "driver_id", "taxi_driver"),
    changes.ForeignKey("taxi_order", "driver_car_id", "taxi_assignment"),
    changes.ForeignKey("taxi_order", "tariff_id", "taxi_tariff"),
    changes.ForeignKey("taxi_payment", "order_id", "taxi_order"),
    changes.ForeignKey("taxi_car_type", "class_id", "taxi_car_class"),
)


def _used_assignments(order: DataFrame) -> DataFrame:
    return order.where(F.col("driver_car_id").isNotNull()).select(F.col("driver_car_id").alias("_aid")).distinct()


def _used_cars(t: dict[str, DataFrame]) -> DataFrame:
    return (
        t["taxi_assignment"]
        .join(_used_assignments(t["taxi_order"]), F.col("id") == F.col("_aid"), "left_semi")
        .where(F.col("auto_id").isNotNull())
        .select(F.col("auto_id").alias("_car"))
        .distinct()
    )


def prune_unused_types(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Delete car types that no ordered car has, cascading to their cars.

    Returns {"deleted": (id), "taxi_car_type": survivors, "taxi_car":
    survivors}.  Assignments are left as they are, even when their car is
    gone, because that link is not a declared key.
    """
    used_types = (
        t["taxi_car"].join(_used_cars(t), F.col("id") == F.col("_car"), "left_semi")
        .where(F.col("brand_class").isNotNull())
        .select(F.col("brand_class").alias("_type")).distinct()
    )
    types = t["taxi_car_type"]
    # Found once: every changed table is cut by these ids, and finding them reads all orders.
    deleted_ids = cut_lineage(types.join(used_types, F.col("id") == F.col("_type"), "left_anti").select("id"))
    changed = changes.cascade_delete(t, "taxi_car_type", deleted_ids, FLEET_KEYS)
    return {"deleted": deleted_ids, "taxi_car_type": changed["taxi_car_type"], "taxi_car": changed["taxi_car"]}


def prune_unused_cars(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Delete cars never used by an order, with their assignments.

    Returns {"deleted": (id), "taxi_car": survivors, "taxi_assignment":
    survivors}; car types are untouched.
    """
    cars = t["taxi_car"]
    deleted_ids = cut_lineage(cars.join(_used_cars(t), F.col("id") == F.col("_car"), "left_anti").select("id"))
    kept_cars, _ = changes.delete_returning(cars, deleted_ids, "id")
    assignments, _ = changes.delete_returning(t["taxi_assignment"], deleted_ids, "auto_id", "id")
    return {"deleted": deleted_ids, "taxi_car": kept_cars, "taxi_assignment": assignments}


def raise_top_tariff(t: dict[str, DataFrame], factor: Decimal = PRICE_RAISE, by: str = "price_sum") -> DataFrame:
    """The whole tariff table with the top tariff's price raised by ``factor``.

    ``by="price_sum"`` scores a tariff by its per-km price summed over its
    orders (distance ignored); ``by="revenue"`` by the priced revenue of its
    payments, priced at the old prices.  Tariffs without orders (or
    payments) are not candidates; ties go to the lowest id.  The new price
    is rounded half up to cents.
    """
    tariff = t["taxi_tariff"]
    if by == "price_sum":
        per_tariff = t["taxi_order"].where(F.col("tariff_id").isNotNull()).groupBy("tariff_id").agg(
            F.count(F.lit(1)).alias("_orders")
        )
        scores = per_tariff.join(tariff.select(F.col("id").alias("tariff_id"), "price"), "tariff_id", "inner").select(
            "tariff_id", (F.col("price") * F.col("_orders")).alias("_score")
        )
    elif by == "revenue":
        scores = _defined_costs(t).groupBy("tariff_id").agg(F.sum("cost").alias("_score"))
    else:
        raise ValueError(f"unknown score {by!r}")
    winner = scores.orderBy(F.col("_score").desc(), F.col("tariff_id").asc()).limit(1).select("tariff_id")
    raised = F.round(F.col("price") * F.lit(factor), 2).cast(COST_TYPE)
    return changes.update_where(tariff, winner.withColumnRenamed("tariff_id", "id"), "id", {"price": raised})


ORDER_COLUMNS = (
    "id", "driver_car_id", "date_order", "address_innings", "address_delivery",
    "count_passenger", "tariff_id", "estimated_route_length", "time_order",
)


def add_prediction_cost(order: DataFrame, tariff: DataFrame | None = None) -> DataFrame:
    """Orders with a new nullable ``prediction_cost decimal(9,2)`` column.

    Left empty by default.  Given the tariff table, it is filled with the
    estimated distance times the tariff's price per km, rounded half up to
    cents; orders without a known tariff or a positive distance stay null,
    and so does a cost the column has no room for.
    """
    if tariff is None:
        return changes.add_column(order, "prediction_cost", COST_TYPE)
    prices = bounded_broadcast(tariff.select(F.col("id").alias("_tid"), F.col("price").alias("_price")))
    distance = F.when(F.col("estimated_route_length") > 0, F.col("estimated_route_length"))
    predicted = F.round(distance * F.col("_price"), 2).try_cast(COST_TYPE)
    return order.join(prices, F.col("tariff_id") == F.col("_tid"), "left").select(
        *order.columns, predicted.alias("prediction_cost")
    )


def prepare_new_orders(existing: DataFrame, batch: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """New orders given without ids, ready to append.

    Ids run from max(existing id) + 1 without gaps; an omitted date column
    takes ``as_of`` while an explicit null stays null (and is then a
    not_null violation).  Columns that orders lack follow the order's own.
    """
    filled = changes.apply_defaults(batch, {"date_order": F.lit(as_of)})
    start = existing.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    return changes.assign_ids(filled, start).select(*ORDER_COLUMNS, *[c for c in batch.columns if c not in ORDER_COLUMNS])


def recorded_rules(spark: SparkSession, rules_dir: str, table: str) -> dict[str, str]:
    """Name and predicate of every rule recorded for ``table``; there are a handful."""
    rules = changes.read_if_present(spark, "json", f"{rules_dir}/*", RULE_SCHEMA)
    return {} if rules is None else {r.name: r.predicate for r in rules.where(F.col("table_name") == table).collect()}


def append_orders(
    spark: SparkSession, order_path: str, batches: list[DataFrame], as_of: dt.date = DEFAULT_AS_OF, rules_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append batches of new orders to the order table at ``order_path``.

    Batches are appended one after another, each numbered after the
    current maximum.  Rows that break a rule recorded in ``rules_dir`` are
    refused: they get no id and don't reach the table (as with any
    constraint, a null passes).  Returns (appended rows, refused rows with the
    ``broken`` rules' names); columns that orders lack are returned, not stored.
    """
    rules = recorded_rules(spark, rules_dir, "taxi_order") if rules_dir else {}
    broken = F.array_compact(F.array(*[F.when(~F.expr(predicate), F.lit(name)) for name, predicate in sorted(rules.items())]))
    appended, refused = [], []
    for batch in batches:
        checked = batch.withColumn("broken", broken.cast("array<string>"))
        accepted = checked.where(F.size("broken") == 0).drop("broken")
        new_rows = cut_lineage(prepare_new_orders(spark.read.parquet(order_path), accepted, as_of))
        new_rows.select(*ORDER_COLUMNS).write.mode("append").parquet(order_path)
        appended.append(new_rows)
        refused.append(changes.apply_defaults(checked.where(F.size("broken") > 0), {"date_order": F.lit(as_of)}))
    return quality.union_all(appended), quality.union_all(refused)


def order_violations(rows: DataFrame, assignment: DataFrame, tariff: DataFrame) -> DataFrame:
    """``rows`` of orders with ``violations``: names of the integrity rules each breaks, in alphabetical order."""
    known = lambda parent, key, flag: parent.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))
    linked = (
        rows.join(known(assignment, "_aid", "_assigned"), F.col("driver_car_id") == F.col("_aid"), "left")
        .join(bounded_broadcast(known(tariff, "_tid", "_priced")), F.col("tariff_id") == F.col("_tid"), "left")
    )
    dangling = (F.col("driver_car_id").isNotNull() & F.col("_assigned").isNull()) | (F.col("tariff_id").isNotNull() & F.col("_priced").isNull())
    flags = [F.when(F.coalesce(breaks, F.lit(False)), F.lit(rule)) for rule, breaks in [("foreign_key", dangling), *_order_row_rules()]]
    return linked.select(*rows.columns, F.sort_array(F.array_distinct(F.array_compact(F.array(*flags)))).alias("violations"))


def enforce_min_distance(spark: SparkSession, order: DataFrame, out: str) -> DataFrame:
    """Put the minimum distance into force for the orders stored under ``out``.

    Orders that break it are set aside in ``out/set_aside``, the others
    become the order table ``out/taxi_order``, and the rule is recorded in
    ``out/rules``, which later appends obey.  Returns the rows set aside.
    """
    short = F.coalesce(~(F.col("estimated_route_length") > F.lit(MIN_DISTANCE_KM)), F.lit(False))
    changes.write_tables({"set_aside": order.where(short), "taxi_order": order.where(~short)}, out)
    record_rule(spark, f"{out}/rules", spark.read.parquet(f"{out}/taxi_order"))
    return spark.read.parquet(f"{out}/set_aside")


# --------------------------------------------------------------------------
# Maintenance


def publish_changes(spark: SparkSession, t: dict[str, DataFrame], root: str, snapshot_id: str) -> DataFrame:
    """One maintenance run: prune, raise the top tariff, add the predicted cost, publish all of it.

    Cars no order used go with their assignments, then the types that no
    remaining car has; the top tariff's price rises; orders get an empty
    predicted cost.  The five tables are written under
    ``root/snapshots/<snapshot_id>`` and published by one manifest;
    ``published_tables`` finds the latest.  Returns per table its rows before
    and after, the rows updated, and its location.
    """
    manifest = changes.published_manifest(spark, root, snapshot_id)
    if manifest is None:
        pruned = prune_unused_cars(t)
        used_types = pruned["taxi_car"].where(F.col("brand_class").isNotNull()).select(F.col("brand_class").alias("_type")).distinct()
        manifest = changes.publish_snapshot(spark, root, snapshot_id, {
            "taxi_car": pruned["taxi_car"],
            "taxi_car_type": t["taxi_car_type"].join(used_types, F.col("id") == F.col("_type"), "left_semi"),
            "taxi_assignment": pruned["taxi_assignment"],
            "taxi_tariff": raise_top_tariff(t),
            "taxi_order": add_prediction_cost(t["taxi_order"]),
        })
    changes.mark_current(spark, root, snapshot_id)
    before = quality.union_all([
        t[name].agg(F.count(F.lit(1)).alias("rows_before")).withColumn("table_name", F.lit(name))
        for name in ("taxi_car", "taxi_car_type", "taxi_assignment", "taxi_tariff", "taxi_order")
    ])
    ordered = t["taxi_order"].join(bounded_broadcast(t["taxi_tariff"].select(F.col("id").alias("_tid"))), F.col("tariff_id") == F.col("_tid"), "left_semi")
    updated = F.lit(0 if ordered.isEmpty() else 1)
    return before.join(manifest, "table_name").select(
        "table_name", "rows_before", F.col("rows").alias("rows_after"),
        F.when(F.col("table_name") == "taxi_tariff", updated).otherwise(0).cast("bigint").alias("rows_updated"), F.col("path").alias("location"),
    )


def changes_root(spark: SparkSession) -> str:
    """Where maintenance runs are published unless a job says otherwise."""
    return f"{checkpoint_root(spark)}/samovar/fleet_changes"


def published_tables(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    """The tables of the latest maintenance run, by name; none before the first.

    The latest run counts even if it had the same input as an earlier one
    and so published that one's tables again.
    """
    manifest = changes.current_manifest(spark, root or changes_root(spark))
    return {} if manifest is None else {r.table_name: spark.read.parquet(r.path) for r in manifest.collect()}  # one row per table


# --------------------------------------------------------------------------
# Whole load


def build_snapshot(
    spark: SparkSession, t: dict[str, DataFrame], root: str, snapshot_id: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Validate, quarantine, reprice and publish a complete fleet snapshot.

    A row with any violation goes to the quarantine table with its rule
    names; kept payments carry the priced cost, and payments that cannot be
    priced are quarantined with the reason.  All kept tables and the
    quarantine are written under ``root/snapshots/<snapshot_id>`` and
    published by one manifest written last, so a stopped run publishes
    nothing and a rerun publishes the same snapshot.

    Returns (table_name, rows_in, rows_kept, rows_quarantined).
    """
    rows_in = quality.union_all(
        [t[name].agg(F.count(F.lit(1)).alias("rows_in")).select(F.lit(name).alias("table_name"), "rows_in") for name in FLEET_TABLES]
    )
    manifest = changes.published_manifest(spark, root, snapshot_id)
    if manifest is None:
        manifest = _write_snapshot(spark, t, root, snapshot_id, as_of)
    return (
        rows_in.join(manifest.select("table_name", F.col("rows").alias("rows_kept")), "table_name", "left")
        .select(
            "table_name",
            F.col("rows_in").cast("bigint").alias("rows_in"),
            F.col("rows_kept").cast("bigint").alias("rows_kept"),
            (F.col("rows_in") - F.col("rows_kept")).cast("bigint").alias("rows_quarantined"),
        )
    )


def _write_snapshot(spark: SparkSession, t: dict[str, DataFrame], root: str, snapshot_id: str, as_of: dt.date) -> DataFrame:
    # Payments meet orders once; quarantine and kept payments are both cut from the result.
    base = f"{root}/snapshots/{snapshot_id}"
    changes.write_table(priced_payments(t["taxi_payment"], t["taxi_order"], t["taxi_tariff"]), f"{base}/_priced")
    priced = spark.read.parquet(f"{base}/_priced")
    unpriced = priced.where(F.col("reason").isNotNull()).select(
        F.lit("taxi_payment").alias("table_name"), F.col("reason").alias("rule"), F.col("id").alias("row_id")
    )
    quarantine = load_validate(t, as_of).unionByName(unpriced).groupBy("table_name", "row_id").agg(
        F.array_sort(F.collect_set("rule")).alias("rules")
    )
    # Materialize the quarantine once: every kept table is filtered by it.
    changes.write_table(quarantine, f"{base}/_quarantine")
    quarantine = spark.read.parquet(f"{base}/_quarantine")
    rows = t | {"taxi_payment": priced.select("id", "order_id", "actual_route_length", F.col("cost").try_cast(COST_TYPE).alias("cost"))}
    kept = {}
    for name in FLEET_TABLES:
        bad = quarantine.where(F.col("table_name") == name).select(F.col("row_id").alias("_bad"))
        kept[name] = rows[name].join(bad, F.col("id") == F.col("_bad"), "left_anti")
    return changes.publish_snapshot(spark, root, snapshot_id, kept)


def read_fleet(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The eight fleet tables of a folder, read with explicit schemas."""
    return read_tables(spark, base_dir, FLEET_TABLES)


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables.  Jobs that change tables write new
# snapshots under the shared work folder (``spark.checkpoint.dir``) and
# return what they wrote, read back from storage.


def _snapshot_id(spark: SparkSession, base_dir: str, *parts: object) -> str:
    """Deterministic id of a derived snapshot: the same input files give the same id, changed ones another."""
    paths = [table_path(base_dir, name) for name in FLEET_TABLES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(F.sort_array(F.collect_list("file"))).first()[0]
    return hashlib.sha1("|".join(map(str, [*state, *parts])).encode()).hexdigest()[:16]


def price_rides_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reprice every payment; write the repriced snapshot and the rejects."""
    t = read_fleet(spark, base_dir)
    out = work_dir(spark, "fleet_price_rides")
    changes.write_table(priced_payments(t["taxi_payment"], t["taxi_order"], t["taxi_tariff"]), f"{out}/priced")
    ok, rejects = split_priced(spark.read.parquet(f"{out}/priced"))
    changes.write_tables({"payment_rejects": rejects, "taxi_payment": ok}, out)
    return spark.read.parquet(f"{out}/taxi_payment")


def load_validate_job(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Validate the fleet tables; write the violations and a clean snapshot."""
    t = read_fleet(spark, base_dir)
    out = work_dir(spark, "fleet_load_validate")
    changes.write_table(load_validate(t, as_of), f"{out}/violations")
    violations = spark.read.parquet(f"{out}/violations")
    clean = {}
    for name in FLEET_TABLES:
        bad = violations.where(F.col("table_name") == name).select(F.col("row_id").alias("_bad"))
        clean[name] = t[name].join(bad, F.col("id") == F.col("_bad"), "left_anti")
    changes.write_tables(clean, f"{out}/clean")
    return violations


def catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Car types with brand and class names."""
    return fleet_catalog(read_fleet(spark, base_dir))


def top_earner_by_ride_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver(s) of the dearest priced ride."""
    return top_earner_by_ride(read_fleet(spark, base_dir))


def top_earner_by_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver(s) with the largest priced total."""
    return top_earner_by_total(read_fleet(spark, base_dir))


def latest_month_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of the highest month number over all years."""
    return latest_month_report(read_fleet(spark, base_dir), by="month_number")


def latest_calendar_month_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of the latest calendar month."""
    return latest_month_report(read_fleet(spark, base_dir), by="calendar")


def class_counts_by_assignment_job(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    """Economy and Business assignments used in ``year``."""
    return class_counts(read_fleet(spark, base_dir), year, DEFAULT_CLASSES, unit="assignment")


def class_counts_by_order_job(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    """Economy and Business orders in ``year``."""
    return class_counts(read_fleet(spark, base_dir), year, DEFAULT_CLASSES, unit="order")


def _write_change(spark: SparkSession, job: str, result: dict[str, DataFrame]) -> DataFrame:
    out = work_dir(spark, job)
    changes.write_tables(result, out)
    return spark.read.parquet(f"{out}/deleted")


def prune_unused_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete unused car types and their cars; return the deleted type ids."""
    return _write_change(spark, "fleet_prune_unused_types", prune_unused_types(read_fleet(spark, base_dir)))


def prune_unused_cars_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete unused cars and their assignments; return the deleted car ids."""
    return _write_change(spark, "fleet_prune_unused_cars", prune_unused_cars(read_fleet(spark, base_dir)))


def _raise_job(spark: SparkSession, base_dir: str, by: str) -> DataFrame:
    out = work_dir(spark, f"fleet_raise_top_tariff_{by}")
    changes.write_table(raise_top_tariff(read_fleet(spark, base_dir), by=by), f"{out}/taxi_tariff")
    return spark.read.parquet(f"{out}/taxi_tariff")


def raise_top_tariff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise the tariff with the largest price sum over its orders by 10%."""
    return _raise_job(spark, base_dir, "price_sum")


def raise_top_tariff_by_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise the tariff with the largest priced revenue by 10%."""
    return _raise_job(spark, base_dir, "revenue")


def min_distance_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders breaking "estimated route > 2 km"; the rule is recorded only if none do."""
    order = read_fleet(spark, base_dir)["taxi_order"]
    out = work_dir(spark, "fleet_min_distance_rule")
    bad = record_rule(spark, f"{out}/rules", order)
    changes.write_table(bad, f"{out}/violations")
    return spark.read.parquet(f"{out}/violations")


def add_prediction_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New order snapshot with an empty predicted-cost column."""
    out = work_dir(spark, "fleet_add_prediction_cost")
    changes.write_table(add_prediction_cost(read_fleet(spark, base_dir)["taxi_order"]), f"{out}/taxi_order")
    return spark.read.parquet(f"{out}/taxi_order")


def unpredicted_orders(filled: DataFrame) -> DataFrame:
    """(id, reason) of orders left without a predicted cost."""
    reason = (
        F.when(F.col("tariff_id").isNull(), F.lit("null_tariff"))
        .when(F.coalesce(F.col("estimated_route_length") <= 0, F.lit(True)), F.lit("no_distance"))
        .otherwise(F.lit("unknown_tariff_or_overflow"))
    )
    return filled.where(F.col("prediction_cost").isNull()).select("id", reason.alias("reason"))


def fill_prediction_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted cost of every order; writes the new order table, and the orders without a prediction beside it."""
    out = work_dir(spark, "fleet_fill_prediction_cost")
    t = read_fleet(spark, base_dir)
    changes.write_table(add_prediction_cost(t["taxi_order"], t["taxi_tariff"]), f"{out}/taxi_order")
    filled = spark.read.parquet(f"{out}/taxi_order")
    changes.write_table(unpredicted_orders(filled), f"{out}/unpredicted")
    return filled.select("id", "prediction_cost")


def driver_earnings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced rides and total per driver id."""
    return driver_earnings(read_fleet(spark, base_dir))


def revenue_by_tariff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, paid rides and revenue per tariff."""
    return revenue_by_tariff(read_fleet(spark, base_dir))


def monthly_class_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid rides and revenue per month and car class."""
    return monthly_class_revenue(read_fleet(spark, base_dir))


def orphan_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dangling references across the fleet tables."""
    return orphan_references(read_fleet(spark, base_dir))


def build_snapshot_job(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whole load: validate, quarantine, reprice and publish a snapshot."""
    root = f"{checkpoint_root(spark)}/samovar/fleet_snapshots"
    return build_snapshot(spark, read_fleet(spark, base_dir), root, _snapshot_id(spark, base_dir, as_of), as_of)


def publish_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prune cars and types, raise the top tariff, add the predicted cost; publish the five tables together."""
    return publish_changes(spark, read_fleet(spark, base_dir), changes_root(spark), _snapshot_id(spark, base_dir))
