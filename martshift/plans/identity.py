"""Identity resolution: derive account state and map all accounts and guests that share an email to one customer.

Functions that take ``accounts`` expect one row per account with ``customer_id``, ``email``, ``segment``, ``region``,
``deleted_at`` and ``last_login_ip``. They work on both the event feed and the legacy extract.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from martshift.functions.clock import local_time
from martshift.functions.labels import GUEST_EMAIL, GUEST_ID, address
from martshift.operators.joins import scoped_lookup, union_by_name, aggregate_by_key

PROFILE_COLUMNS = ("email", "segment", "region")

# The minimum of this struct is the latest version. Timestamp ties resolve to the profile that sorts first.
LATEST_VERSION_FIRST = (
    f"struct(-unix_micros(valid_from) AS rank, {', '.join(PROFILE_COLUMNS)})"
)

# Aggregate functions for the columns of ``account_events``. The result is unaffected by arrival order or duplicates.
ACCOUNT_MEASURES = {"profile": F.min, "last_deleted_at": F.max, "last_status_at": F.max}

# A deletion takes precedence over a restore with the same timestamp.
IS_DELETED = "(last_deleted_at = last_status_at) IS TRUE"

Scope = Sequence[str]
AccountMap = Callable[[DataFrame, Scope], DataFrame]


def account_events(
    versions: DataFrame,
    status_events: DataFrame,
    scope: Scope = (),
    version_rank: str = LATEST_VERSION_FIRST,
) -> DataFrame:
    """Union profile versions and status events into one log, with ``changed_at`` as the event time."""
    return union_by_name(
        versions.selectExpr(
            "customer_id",
            *scope,
            "valid_from AS changed_at",
            f"{version_rank} AS profile",
        ),
        status_events.selectExpr(
            "customer_id",
            *scope,
            "committed_at AS changed_at",
            "IF(event_type = 'deleted', committed_at, NULL) AS last_deleted_at",
            "committed_at AS last_status_at",
        ),
    )


def account_state(events: DataFrame, scope: Scope = ()) -> DataFrame:
    """Aggregate batch or streaming ``account_events`` into one row per account that has a profile."""
    aggregated = aggregate_by_key(
        events,
        ["customer_id", *scope],
        {name: agg_func(name) for name, agg_func in ACCOUNT_MEASURES.items()},
    )
    return aggregated.where("profile IS NOT NULL").select(
        "customer_id",
        *scope,
        *[f"profile.{name}" for name in PROFILE_COLUMNS],
        when(expr(IS_DELETED), local_time("last_deleted_at")).alias("deleted_at"),
        expr("CAST(NULL AS STRING) AS last_login_ip"),
    )


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Filter out deleted accounts."""
    return accounts.where("deleted_at IS NULL")


def deduplicate_accounts_by_email(accounts: DataFrame, scope: Scope = ()) -> DataFrame:
    """Keep the account with the lowest ID for each normalized email."""
    value_columns = [
        name for name in accounts.columns if name not in ("customer_id", *scope)
    ]
    aggs = {"account": F.min(struct("customer_id", *value_columns))}
    return aggregate_by_key(accounts, [address("email"), *scope], aggs).select(
        "account.*", *scope
    )


def build_customer_dimension(accounts: DataFrame, views: DataFrame) -> DataFrame:
    """Return one active account per email, plus the guest placeholder. ``views`` has one row per scope value."""
    guest = views.selectExpr(
        "*", f"{GUEST_ID}L AS customer_id", f"'{GUEST_EMAIL}' AS email"
    )
    return union_by_name(
        deduplicate_accounts_by_email(
            active_accounts(accounts).drop("deleted_at"), views.columns
        ),
        guest,
    )


def canonical_accounts(
    accounts: DataFrame, scope: Scope = (), key: Callable[[str], Column] = address
) -> DataFrame:
    """Map each ``email_key`` that has an active account to ``canonical_id``, its lowest active account ID."""
    group_keys = [key("email").alias("email_key"), *scope]
    return aggregate_by_key(
        active_accounts(accounts), group_keys, {"canonical_id": F.min("customer_id")}
    )


def dedupe_map(
    accounts: DataFrame, scope: Scope = (), canonical: AccountMap = canonical_accounts
) -> DataFrame:
    """Map each account's ``member_id`` to its ``email_key`` and ``canonical_id``.

    Deleted accounts are included. Accounts with no canonical account are dropped.
    """
    members = accounts.select(
        col("customer_id").alias("member_id"),
        address("email").alias("email_key"),
        *scope,
    )
    mapped = scoped_lookup(
        members, canonical(accounts, scope), "email_key", scope, "inner"
    )
    return mapped.select(*scope, "member_id", "email_key", "canonical_id")


def _build_identity_maps(accounts: DataFrame, scope: Scope) -> DataFrame:
    """Build the ``dedupe_map`` and ``canonical_accounts`` mappings with a single join.

    Each canonical account emits an extra row keyed by its email.
    """
    keyed = accounts.withColumn("email_key", address("email"))
    mapped = scoped_lookup(
        keyed, canonical_accounts(accounts, scope), "email_key", scope, "inner"
    )
    canonical_email_expr = (
        "IF(deleted_at IS NULL AND customer_id = canonical_id, email_key, NULL)"
    )
    stack_expr = f"stack(2, customer_id, NULL, NULL, {canonical_email_expr}) AS (account_id, email_key)"
    return mapped.selectExpr(stack_expr, "canonical_id", *scope).where(
        "account_id IS NOT NULL OR email_key IS NOT NULL"
    )


@dataclass(frozen=True)
class Attribution:
    """Rules for attributing orders to a reporting customer.

    ``members`` maps the accounts that place orders and ``guests`` maps the ``guest_key`` of checkout emails. An
    unmapped account keeps its own ID, and an unmapped guest defaults to ``unmatched_guest``.
    """

    members: AccountMap = dedupe_map
    guests: AccountMap = canonical_accounts
    guest_key: Callable[[str], Column] = address
    unmatched_guest: int | None = GUEST_ID

    def links(self, accounts: DataFrame, scope: Scope = ()) -> DataFrame:
        """Build the buyer-to-customer lookup. The key holds an account ID or an email, so one join resolves both."""
        if (self.members, self.guests) == (dedupe_map, canonical_accounts):
            buyers = _build_identity_maps(accounts, scope)
        else:
            members = self.members(accounts, scope).selectExpr(
                "member_id AS account_id", "canonical_id", *scope
            )
            buyers = union_by_name(
                members, self.guests(accounts, scope).where("email_key IS NOT NULL")
            )
        return buyers.selectExpr(
            "struct(account_id, email_key) AS _buyer",
            *scope,
            "canonical_id AS _linked_id",
        )

    def apply(self, orders: DataFrame, links: DataFrame) -> DataFrame:
        """Add the reporting ``customer_id`` to rows that have ``account_id`` and ``guest_email``."""
        guest_email_key = when(isnull("account_id"), self.guest_key("guest_email"))
        keyed_orders = orders.withColumn(
            "_buyer", struct("account_id", guest_email_key.alias("email_key"))
        )
        scope = [name for name in links.columns if name not in ("_buyer", "_linked_id")]
        joined = scoped_lookup(keyed_orders, links, "_buyer", scope)
        customer_id = coalesce("_linked_id", "account_id", lit(self.unmatched_guest))
        return joined.withColumn("customer_id", customer_id).drop(
            "_buyer", "_linked_id"
        )
