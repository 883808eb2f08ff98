"""Permanently erase soft-deleted users, either by copying to a new store or in place while jobs and streams run."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.operators.joins import skew_join, union_all
from shelftide.session import run_concurrently
from shelftide.sources.schemas import ALERTS_TOPIC, LOG_SCHEMAS, QUEUE_SCHEMAS
from shelftide.sources.scratch import materialize, new_scratch_path
from shelftide.sources.store import ERASED_USERS_TABLE, Store
from shelftide.sources.topics import MESSAGE_KEY_COLUMNS, decode_messages

RECEIPTS_TABLE = "erasure_receipts"
# One row per sweep, user and table, with the number of rows removed.
SWEPT_ROWS_TABLE = "erasure_sweeps"

# Maps each table with user data to its count column in the erasure receipt.
_RECEIPT_COUNT_COLUMNS = {
    "user_favorites": "favorites",
    "notifications": "notifications",
    "api_requests": "requests",
    "topic_messages": "messages",
}
_ENVELOPE_COLUMNS = (*MESSAGE_KEY_COLUMNS, "msg_key", "payload")


def user_erasure_job(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy users, favorites, notifications, requests and messages to a new store, excluding soft-deleted users.

    Jobs never delete files, so immediate erasure requires a store that never contained the rows. The
    target must be new and does not reference the source, which the operator must decommission. Returns
    the receipts, with excluded row counts per user. A rerun returns the same receipts and writes nothing.
    For a store that is in use, see :func:`erasure_sweep_job`.
    """
    source_store = Store(spark, source)
    target_store = Store(spark, target or new_scratch_path(spark, "store"))
    deleted_users = materialize(
        source_store.read("users")
        .where("deleted_at IS NOT NULL")
        .selectExpr("id AS owner", "deleted_at")
    )
    if target_store.owned() or target_store.has("users"):
        if (
            target_store.has(RECEIPTS_TABLE)
            and target_store.unseen(
                deleted_users.toDF("user_id", "deleted_at"), RECEIPTS_TABLE, ["user_id"]
            ).isEmpty()
        ):
            return target_store.read(RECEIPTS_TABLE)
        raise FileExistsError(
            f"{target} may hold closed accounts. Erase into a new store, or run erasure_sweep_job."
        )

    accounts = _Accounts.of(source_store, deleted_users.select("owner"))
    tables_with_owner = {
        name: accounts.with_owner(name, source_store.read(name))
        for name in _RECEIPT_COUNT_COLUMNS
    }
    counts = (
        F.count_if(F.col("table_name") == name).alias(count_column)
        for name, count_column in _RECEIPT_COUNT_COLUMNS.items()
    )
    receipts = union_all(
        [deleted_users, accounts.belongings(tables_with_owner)]
    ).groupBy(F.col("owner").alias("user_id"))
    receipts = receipts.agg(F.max("deleted_at").alias("deleted_at"), *counts)
    filtered_tables = {
        name: accounts.others(df) for name, df in tables_with_owner.items()
    } | {"users": source_store.live("users")}
    target_store.stage(
        replace=filtered_tables
        | {
            RECEIPTS_TABLE: receipts,
            ERASED_USERS_TABLE: accounts.owners.toDF("user_id"),
        }
    )
    target_store.continue_ids(source_store)
    target_store.commit()
    return target_store.read(RECEIPTS_TABLE)


def erasure_sweep_job(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Remove soft-deleted users from every table of a store in one commit, without stopping its jobs and streams.

    This includes derived data: alerts, cooldowns, outcomes, read marks, queued records and
    rejected messages. Only tables with matching rows are rewritten. Erased user ids are recorded,
    so later exports cannot restore their rows and the next sweep removes rows created by
    late-arriving messages. Old files remain until the operator deletes the folders listed by
    ``retired_folders``. The source and records already published to a topic are not modified.

    Returns the cumulative number of rows removed by all sweeps, per user and table.
    """
    store = Store.for_job(spark, source, target)
    deleted_users = (
        store.read("users").where("deleted_at IS NOT NULL").selectExpr("id AS user_id")
    )
    newly_deleted = materialize(store.without_erased(deleted_users))
    already_erased = (
        [store.read(ERASED_USERS_TABLE)] if store.has(ERASED_USERS_TABLE) else []
    )
    accounts = _Accounts.of(
        store, union_all([newly_deleted, *already_erased]).toDF("owner")
    )

    if not (table_names := _list_user_data_tables(store)):
        raise ValueError(
            f"Every table about users is another store's. Sweep {store.lender('users')} instead."
        )
    tables_with_owner = run_concurrently(
        spark,
        *(partial(accounts.with_owner, name, store.read(name)) for name in table_names),
    )
    removal_counts = accounts.belongings(
        dict(zip(table_names, tables_with_owner))
    ).groupBy(F.col("owner").alias("user_id"), "table_name")
    removal_counts = materialize(removal_counts.agg(F.count("*").alias("rows_removed")))
    affected_tables = [
        name for (name,) in removal_counts.select("table_name").distinct().collect()
    ]
    if affected_tables or not store.has(SWEPT_ROWS_TABLE):
        run_concurrently(
            spark,
            *(
                partial(store.compact, name, partial(accounts.removed_from, name))
                for name in affected_tables
            ),
        )
        for name in affected_tables:
            store.note_import(name)
        store.commit(
            append={SWEPT_ROWS_TABLE: removal_counts, ERASED_USERS_TABLE: newly_deleted}
        )
    return (
        store.read(SWEPT_ROWS_TABLE)
        .groupBy("user_id", "table_name")
        .agg(F.sum("rows_removed").alias("rows_removed"))
    )


@dataclass(frozen=True)
class _Accounts:
    """The ids of the users to erase (``owner``) and of their notifications (``notification_id``)."""

    owners: DataFrame
    notifications: DataFrame

    @classmethod
    def of(cls, store: Store, owners: DataFrame) -> "_Accounts":
        notifications = store.read("notifications").selectExpr(
            "id AS notification_id", "user_id AS owner"
        )
        # Materialize so Spark knows the result is small and can avoid shuffling the tables joined to it.
        return cls(
            owners, materialize(skew_join(notifications, owners, "owner", "left_semi"))
        )

    def with_owner(self, name: str, df: DataFrame) -> DataFrame:
        """Add an ``owner`` column to a table. It is only guaranteed to be resolved for these users.

        The owner is the alert recipient, falling back to the row's user, then to the referenced notification's user.
        """
        columns, owner_columns = df.columns, []
        if _contains_alert_messages(name, columns):
            alerts = materialize(
                skew_join(
                    _extract_recipients(df), self.owners, "owner", "left_semi"
                ).distinct()
            )
            df = skew_join(
                df, alerts.withColumnRenamed("owner", "recipient"), MESSAGE_KEY_COLUMNS
            )
            owner_columns.append("recipient")
        if user_column := _user_column(name, columns):
            owner_columns.append(user_column)
        if notification_column := _notification_column(name, columns):
            notification_owners = self.notifications.selectExpr(
                f"notification_id AS {notification_column}", "owner AS notified"
            )
            df = skew_join(df, notification_owners, notification_column)
            owner_columns.append("notified")
        return df.select(*columns, F.coalesce(*owner_columns).alias("owner"))

    def belongings(self, tables_with_owner: dict[str, DataFrame]) -> DataFrame:
        """Return ``owner`` and ``table_name`` for each row of these users. Expects tables from :meth:`with_owner`."""
        return union_all(
            skew_join(df, self.owners, "owner", "left_semi").select(
                "owner", F.lit(name).alias("table_name")
            )
            for name, df in tables_with_owner.items()
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to these users. Expects a table from :meth:`with_owner`."""
        return skew_join(df, self.owners, "owner", "left_anti")

    def removed_from(self, name: str, df: DataFrame) -> DataFrame:
        """Return a table with these users' rows filtered out."""
        return self.others(self.with_owner(name, df))


def _list_user_data_tables(store: Store) -> list[str]:
    """List the tables that can reference a user, excluding source logs and tables that only another store writes."""
    inherited = (
        name
        for name in ("users", *_RECEIPT_COUNT_COLUMNS)
        if name not in LOG_SCHEMAS and not store.lender(name)
    )
    table_names = sorted(
        {*store.owned(), *inherited}
        - {RECEIPTS_TABLE, SWEPT_ROWS_TABLE, ERASED_USERS_TABLE}
    )
    columns = {name: store.read(name).columns for name in table_names}
    checks = _contains_alert_messages, _user_column, _notification_column
    return [
        name
        for name in table_names
        if any(check(name, columns[name]) for check in checks)
    ]


def _contains_alert_messages(name: str, columns: list[str]) -> bool:
    return (
        name == ALERTS_TOPIC
        if name in QUEUE_SCHEMAS
        else set(_ENVELOPE_COLUMNS) <= set(columns)
    )


def _user_column(name: str, columns: list[str]) -> str | None:
    column = "id" if name == "users" else "user_id"
    return column if column in columns else None


def _notification_column(name: str, columns: list[str]) -> str | None:
    """Return the notification id column, if any. The ``notified_*`` lineage tables use it as their own ``id``."""
    column = "id" if name.startswith("notified_") else "notification_id"
    return column if column in columns else None


def _extract_recipients(messages: DataFrame) -> DataFrame:
    """Extract each alert's recipient as ``owner`` from the payload, falling back to the message key."""
    user_id_from_key = F.regexp_extract(
        "msg_key", r"^price-drop-(0|-?[1-9][0-9]*)-", 1
    ).try_cast("bigint")
    recipient = F.when(
        F.expr("reason IS NULL AND user_id != 0"), F.col("user_id")
    ).otherwise(user_id_from_key)
    return decode_messages(messages.select(*_ENVELOPE_COLUMNS), ALERTS_TOPIC).select(
        *MESSAGE_KEY_COLUMNS, recipient.alias("owner")
    )
