"""Customer accounts that belong to one person.

A person who signs up twice with one email has two customer ids. Emails must be
unique, so a load would reject the accounts and, with them, their orders. Here they
are merged instead: all ids that share an email, directly or through other ids,
become the smallest of them, and orders and reviews follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import folded
from souk.operators.components import connected
from souk.operators.skew import skew_safe_lookup, weighted_lookup_join
from souk.session import stored
from souk.sources.store import Store, table_path


def shared_email_links(store: Store) -> DataFrame:
    """Pairs of customer ids that hold one email: each holder with the smallest one.

    Emails are compared trimmed and ignoring case; null and blank ones link nothing.
    An email that very many accounts hold, such as a placeholder, is spread over tasks.
    """
    held = stored(store.raw("customers").select("customer_id", folded("email").alias("email")).where(
        "email <> ''").distinct(), "customer-emails")
    shared = held.groupBy("email").agg(F.count("*").alias("accounts"), F.min("customer_id").alias("first")).where(
        "accounts > 1").withColumn("total", F.lit(held.count()))
    return weighted_lookup_join(held, shared, "email", "accounts", "total", ["first"], ["customer_id"]).where(
        "first < customer_id").select("customer_id", "first")


def merged_accounts(store: Store) -> DataFrame:
    """``customer_id`` and ``person_id`` of every account that goes into another one."""
    people = connected(shared_email_links(store), "customer_id", "first")
    return stored(people.where("component < id").select(
        F.col("id").alias("customer_id"), F.col("component").alias("person_id")), "merged-accounts")


def merge_duplicate_customers(store: Store, out_dir: str) -> DataFrame:
    """Merge accounts that share an email and write customers, orders and reviews without the others.

    The tables are written under ``out_dir`` as ``<table>.parquet``, ready to be opened as a
    store. Orders and reviews keep every distinct row, with ``customer_id`` replaced by the
    person's; ids that no customer has stay. Customers keep the rows of the persons' own ids.

    Returns one row per customer id: ``person_id``, ``accounts`` (the person's ids), and the
    ``orders`` and ``reviews`` that name this id.
    """
    merged = merged_accounts(store)
    customers = store.rows("customers")
    customers.join(merged, "customer_id", "left_anti").select(customers.columns).write.parquet(
        table_path(out_dir, "customers"))

    ids = store.raw("customers").select("customer_id").distinct()
    people = merged.groupBy("person_id").agg(F.count("*").alias("others"))
    total = merged.count()
    placed = ids.join(merged, "customer_id", "left").withColumn("person_id", F.coalesce("person_id", "customer_id"))
    report = weighted_lookup_join(placed, people.withColumn("total", F.lit(total)), "person_id", "others", "total",
                                  ["others"], ["customer_id"]).select(
        "customer_id", "person_id", (F.coalesce("others", F.lit(0)) + 1).cast("long").alias("accounts"))
    for table, key, name in (("shop_orders", "order_id", "orders"), ("reviews", "review_id", "reviews")):
        rows = store.rows(table)
        moved = skew_safe_lookup(rows, merged, "customer_id", ["person_id"], [key], "left", weights_from=store.raw(table))
        moved.withColumn("customer_id", F.coalesce("person_id", "customer_id")).select(rows.columns).write.parquet(
            table_path(out_dir, table))
        counts = rows.groupBy("customer_id").agg(F.count("*").alias(name))
        report = report.join(counts, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return report
