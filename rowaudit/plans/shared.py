"""The generic checks applied to other tables: order lines, parts, customers, orders, events.

These show that every check is a table-agnostic operator: the same functions that
audit timesheets audit a composite key, a quantity cap, a balance floor, a price
reconciled across a join, a date order across a join, a reverse reference and an
event vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowaudit.operators import checks
from rowaudit.sources.tables import read_table

# Allowed event types, exact and case-sensitive.
EVENT_TYPES = ("click", "purchase", "signup", "view")


def lineitem_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(order, line number) pairs carried by more than one line, with their count."""
    return checks.duplicate_keys(read_table(spark, tables_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


def lineitem_quantity_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose quantity is above 40."""
    return checks.above_cap(read_table(spark, tables_dir, "lineitem"), "l_quantity", 40.0,
                            ["l_orderkey", "l_linenumber"])


def customer_negative_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose account balance is below zero."""
    return checks.below_minimum(read_table(spark, tables_dir, "customer"), "c_acctbal", 0.0, ["c_custkey"])


def lineitem_price_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose price differs from quantity x the part's retail price by more than 0.02."""
    li = read_table(spark, tables_dir, "lineitem")
    part = read_table(spark, tables_dir, "part").select("p_partkey", "p_retailprice")
    joined = li.join(part, li["l_partkey"] == part["p_partkey"])
    return checks.reconcile(joined, "l_extendedprice", "l_quantity", "p_retailprice",
                            ["l_orderkey", "l_linenumber", "l_partkey"],
                            expected_name="expected_price", variance_name="variance")


def shipped_before_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines shipped before their order was placed, with the calendar days between."""
    li = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_shipdate")
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderdate")
    joined = li.join(orders, li["l_orderkey"] == orders["o_orderkey"])
    return checks.out_of_time_order(joined, "o_orderdate", "l_shipdate",
                                    ["l_orderkey", "l_linenumber", "o_orderdate", "l_shipdate"])


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that no line item references."""
    orders = read_table(spark, tables_dir, "orders")
    lines = read_table(spark, tables_dir, "lineitem")
    return checks.orphan_keys(orders, lines, "o_orderkey", "l_orderkey", keep=["o_orderkey"],
                              max_broadcast_rows=None)


def event_type_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose type is not one of the allowed types."""
    return checks.invalid_values(read_table(spark, tables_dir, "events"), "event_type", EVENT_TYPES,
                                 ["event_id"])
