"""Row-by-row reference implementation of the marts using exact fractions, with any combination of injected mistakes.

It shares no code with the library and defines each mistake independently of how the library enables it.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from types import SimpleNamespace
from zoneinfo import ZoneInfo

from tests.support.feeds import DAY, Feed

ZERO = Decimal("0.00")

NAIVE_MISTAKES = {
    "minor_units",
    "no_cascade",
    "dedupe_before_delete",
    "exact_guest",
    "inclusive_versions",
    "inclusive_status",
    "line_own_time",
    "no_fixing_hour",
    "no_threshold",
    "promo_time_ignored",
    "future_promo_removal",
    "future_shipment_cancel",
}


def to_wall_clock(instant: datetime) -> datetime:
    return instant.astimezone(ZoneInfo("Europe/Berlin")).replace(tzinfo=None, fold=0)


def round_decimal(
    value: Fraction, scale: int, round_fn: Callable[[Fraction], int] = round
) -> Decimal:
    return Decimal(round_fn(value * 10**scale)).scaleb(-scale)


def half_up(value: Fraction) -> int:
    return math.floor(value + Fraction(1, 2))


def half_away(value: Fraction) -> int:
    return half_up(value) if value >= 0 else -half_up(-value)


def group_by(rows: Iterable, key: Callable) -> defaultdict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def total(values: Iterable):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def label_or_unknown(value: str | None) -> str:
    return "UNKNOWN" if value is None else value


def count_unmatched_rows(left: Counter, right: Counter) -> tuple[int, int]:
    return (left - right).total(), (right - left).total()


def decimal_total(mart: Counter) -> Decimal:
    return sum(
        value for row in mart.elements() for value in row if isinstance(value, Decimal)
    )


class ReferenceWarehouse:
    """Warehouse state at a cutoff. ``mistake`` is a variant name, or ``wall_clock_lifecycle`` for the legacy source."""

    def __init__(
        self, feed: Feed, cutoff: datetime | None = None, mistake: str | None = None
    ):
        self.feed = SimpleNamespace(
            **{table: set(rows) for table, rows in feed.items()}
        )
        self.cutoff = cutoff or feed["extract_meta"][0].as_of_utc
        self.wrong = NAIVE_MISTAKES if mistake == "naive_rebuild" else {mistake}
        self.exponents = dict(self.feed.currencies)
        self.categories = {
            product.sku: product.category for product in self.feed.products
        }
        self._fixings = group_by(
            sorted(self.feed.fx_daily, reverse=True), lambda fixing: fixing.currency
        )
        self._status_events = group_by(
            self.feed.customer_status_events, lambda event: event.customer_id
        )
        self.lines = self._lines()
        self.payments = self._payments()
        self.applications = [
            row
            for row in self.feed.order_promo_applications
            if row.applied_at < self.cutoff
        ]
        self.customers = self._customers()
        self.orders = self._orders()

    def _eur(
        self, amount_minor: int, currency: str, instant: datetime
    ) -> Decimal | None:
        rate_date, rate = to_wall_clock(instant).date(), 1
        if "weekend_only" in self.wrong:
            rate_date -= {5: DAY, 6: 2 * DAY}.get(rate_date.weekday(), 0 * DAY)
        elif "no_fixing_hour" not in self.wrong and to_wall_clock(instant).hour < 16:
            rate_date -= DAY
        if currency != "EUR":
            fixing = next(
                (
                    fixing
                    for fixing in self._fixings[currency]
                    if fixing.date <= rate_date
                ),
                None,
            )
            if not fixing or (
                "weekend_only" in self.wrong and fixing.date != rate_date
            ):
                return None
            rate = Fraction(fixing.rate_to_eur)
        amount_eur = Fraction(amount_minor, 10 ** self.exponents[currency]) * rate
        return round_decimal(
            amount_eur, 2, half_up if "half_up" in self.wrong else round
        )

    def _lines(self) -> list:
        order_times = {
            order.order_id: order.committed_at for order in self.feed.platform_orders
        }
        lines = []
        for line in self.feed.order_lines:
            if (
                line.committed_at < self.cutoff
                and line.order_id in order_times
                and line.currency in self.exponents
            ):
                fx_time = (
                    line.committed_at
                    if "line_own_time" in self.wrong
                    else order_times[line.order_id]
                )
                eur = self._eur(
                    line.unit_price_minor * line.quantity - line.discount_minor,
                    line.currency,
                    fx_time,
                )
                lines.append(SimpleNamespace(**line._asdict(), eur=eur))
        return lines

    def _payments(self) -> list:
        time_field = (
            "occurred_at" if "payment_occurred" in self.wrong else "committed_at"
        )
        return [
            SimpleNamespace(
                **row._asdict(),
                eur=self._eur(row.amount_minor, row.currency, getattr(row, time_field)),
            )
            for row in self.feed.payment_events
            if row.committed_at < self.cutoff and row.currency in self.exponents
        ]

    def _accounts(self, mistakes: set) -> list:
        """Return all accounts as of the cutoff, sorted by id."""

        def is_visible(timestamp: datetime, inclusive_mistake: str) -> bool:
            return timestamp < self.cutoff or (
                inclusive_mistake in mistakes and timestamp == self.cutoff
            )

        accounts = []
        versions = [
            row
            for row in self.feed.customer_versions
            if is_visible(row.valid_from, "inclusive_versions")
        ]
        for key, history in sorted(
            group_by(versions, lambda version: version.customer_id).items()
        ):
            valid_from = (min if "earliest_version" in mistakes else max)(
                version.valid_from for version in history
            )
            email, segment, region = min(
                version[1:4] for version in history if version.valid_from == valid_from
            )
            events = [
                event
                for event in self._status_events[key]
                if is_visible(event.committed_at, "inclusive_status")
            ]
            deleted = (
                bool(events)
                and max(
                    (event.committed_at, event.event_type == "deleted")
                    for event in events
                )[1]
            )
            deleted = (
                bool(self._status_events[key])
                if "drop_restored" in mistakes
                else deleted
            )
            active = not deleted or "keep_deleted" in mistakes
            accounts.append(
                SimpleNamespace(
                    id=key, email=email, segment=segment, region=region, active=active
                )
            )
        return accounts

    def _canonical(self, accounts: list) -> dict:
        canonical_by_email = {}
        for email, members in group_by(
            accounts, lambda account: account.email.lower()
        ).items():
            candidates = (
                members[:1] if "dedupe_before_delete" in self.wrong else members
            )
            canonical_by_email[email] = next(
                (account for account in candidates if account.active), None
            )
        return {
            email: account for email, account in canonical_by_email.items() if account
        }

    def _customers(self) -> dict:
        return {
            account.id: account
            for account in self._canonical(self._accounts(self.wrong)).values()
        }

    def _attribution(self) -> Callable:
        accounts = self._accounts(set())
        canonical_id_by_email = {
            email: account.id for email, account in self._canonical(accounts).items()
        }
        id_mapping = {
            account.id: canonical_id_by_email.get(account.email.lower(), account.id)
            for account in accounts
        }
        id_by_exact_email = {
            account.email: account.id
            for account in reversed(accounts)
            if account.active
        }
        min_id_by_email = {
            account.email.lower(): account.id for account in reversed(accounts)
        }

        def resolve_customer_id(order: tuple) -> int | None:
            if order.customer_id is not None:
                return ({} if "no_remap" in self.wrong else id_mapping).get(
                    order.customer_id, order.customer_id
                )
            unmatched_id = None if "null_guest" in self.wrong else 0
            if order.guest_email is None or "no_guest_link" in self.wrong:
                return unmatched_id
            if "exact_guest" in self.wrong:
                return id_by_exact_email.get(order.guest_email, unmatched_id)
            guest_lookup = (
                min_id_by_email
                if "guest_links_deleted" in self.wrong
                else canonical_id_by_email
            )
            return guest_lookup.get(order.guest_email.lower(), unmatched_id)

        return resolve_customer_id

    def _orders(self) -> list:
        tables = (
            self.lines,
            self.payments,
            self.feed.payment_events,
            self.feed.order_lifecycle_events,
        )
        lines, payments, raw_payments, lifecycle, applications, shipments = (
            group_by(table, lambda row: row.order_id)
            for table in (*tables, self.applications, self.feed.shipments)
        )
        resolve_customer_id = self._attribution()
        orders = []
        for raw_order in self.feed.platform_orders:
            key, ts = raw_order.order_id, raw_order.committed_at
            included_at_cutoff = "inclusive_orders" in self.wrong and ts == self.cutoff
            if (
                ts < self.cutoff
                or included_at_cutoff
                or "no_order_cutoff" in self.wrong
            ):
                amounts = [line.eur or ZERO for line in lines[key]]
                order = SimpleNamespace(
                    id=key,
                    instant=ts,
                    customer=resolve_customer_id(raw_order),
                    lines=lines[key],
                )
                order.account, order.payments = raw_order.customer_id, payments[key]
                order.placed_at = (
                    ts.replace(tzinfo=None)
                    if "utc_placement" in self.wrong
                    else to_wall_clock(ts)
                )
                order.total = sum(
                    (
                        eur
                        for eur in amounts
                        if eur > 0 or "clip_negative_lines" not in self.wrong
                    ),
                    ZERO,
                )
                order.status = self._status(order, raw_payments[key], lifecycle[key])
                order.promo = self._promo(order, applications[key])
                ship_times = [
                    to_wall_clock(row.shipped_at)
                    for row in shipments[key]
                    if self._stands(row)
                ]
                order.shipped_at = min(ship_times, default=None)
                orders.append(order)
        return orders

    def _status(
        self, order: SimpleNamespace, raw_payments: list, lifecycle: list
    ) -> str:
        def sum_payments(kind: str, field: str):
            return total(
                getattr(payment, field)
                for payment in order.payments
                if payment.kind == kind
            )

        amount_field = "amount_minor" if "minor_units" in self.wrong else "eur"
        captured = sum_payments("capture", amount_field) or 0
        refunded = sum_payments("refund", amount_field) or 0
        events = sorted(
            (event.committed_at, event.event_id, event.state) for event in lifecycle
        )
        events = [
            event
            for event in events
            if event[0] < self.cutoff or "uncut_lifecycle" in self.wrong
        ]
        if "wall_clock_lifecycle" in self.wrong:
            events.sort(key=lambda event: (to_wall_clock(event[0]), event[1]))
        states = [state for _, _, state in events]

        closed_at = min(
            [self.cutoff]
            + [
                payment.committed_at
                for payment in raw_payments
                if payment.kind == "capture"
            ]
            + [ts for ts, _, state in events if state == "fulfilled"]
        )
        owner_id = (
            order.customer
            if "canonical_cascade" in self.wrong and order.account is not None
            else order.account
        )
        deletions = [
            event.committed_at
            for event in self._status_events[owner_id]
            if event.event_type == "deleted"
        ]
        cascade_cancel = any(order.instant < ts < closed_at for ts in deletions)
        if "no_cascade" in self.wrong or (
            "capture_reopens" in self.wrong and captured != 0
        ):
            cascade_cancel = False

        conditions = {
            "refunded": 0 < captured <= refunded,
            "partially_refunded": refunded > 0,
            "cancelled": cascade_cancel
            or "cancelled"
            in (states[-1:] if "uncut_lifecycle" in self.wrong else states),
            "shipped": states[-1:] == ["fulfilled"],
            "paid": captured > 0,
        }
        if "minor_full_refund" in self.wrong:
            minor_totals = sum_payments("capture", "amount_minor"), sum_payments(
                "refund", "amount_minor"
            )
            conditions["refunded"] = (
                None not in minor_totals and minor_totals[1] >= minor_totals[0]
            )
        overrides = {
            "refunds_ignored": ["shipped", "cancelled", "paid"],
            "shipped_first": [
                "refunded",
                "partially_refunded",
                "shipped",
                "cancelled",
                "paid",
            ],
            "cancelled_first": [
                "refunded",
                "cancelled",
                "partially_refunded",
                "shipped",
                "paid",
            ],
        }
        precedence = next(
            (overrides[mistake] for mistake in self.wrong if mistake in overrides),
            conditions,
        )
        return next((status for status in precedence if conditions[status]), "pending")

    def _is_removed(self, application: tuple, *lookahead_mistakes: str) -> bool:
        removed_at = application.removed_at
        return removed_at is not None and (
            removed_at < self.cutoff or not self.wrong.isdisjoint(lookahead_mistakes)
        )

    def _promo(self, order: SimpleNamespace, applications: list) -> str | None:
        sort_direction = (
            -1
            if "latest_promo_wins" in self.wrong
            else 0 if "promo_time_ignored" in self.wrong else 1
        )
        sort_keys = [
            (
                row.seq,
                sort_direction * (to_wall_clock(row.applied_at) - datetime.min),
                row.promo_code,
            )
            for row in applications
            if "removed_promos_compete" in self.wrong
            or not self._is_removed(row, "future_promo_removal", "shadowed_promo_wins")
            if "no_threshold" in self.wrong
            or order.total >= 40
            or not row.promo_code.startswith("PROMO-SAVE")
        ]
        return min(sort_keys)[2] if sort_keys else None

    def _stands(self, shipment: tuple) -> bool:
        if shipment.committed_at >= self.cutoff:
            return False
        if shipment.cancelled_at is None or "cancelled_shipments_count" in self.wrong:
            return True
        return (
            shipment.cancelled_at >= self.cutoff
            and "future_shipment_cancel" not in self.wrong
        )

    def profile(self, order: SimpleNamespace, attribute: str) -> str | None:
        return getattr(self.customers.get(order.customer), attribute, None)

    def marts(self) -> dict[str, Counter]:
        return {
            name: Counter(getattr(self, name)())
            for name in dir(self)
            if name.startswith("mart_")
        }

    def _orders_by(self, key: Callable):
        for group_key, orders in group_by(self.orders, key).items():
            yield *group_key, len(orders), sum(order.total for order in orders)

    def _buyers(self):
        time_field = (
            "instant" if "first_order_by_instant" in self.wrong else "placed_at"
        )
        for customer_id, orders in group_by(
            self.orders, lambda order: order.customer
        ).items():
            if customer_id:
                yield min(
                    orders, key=lambda order: (getattr(order, time_field), order.id)
                ), orders

    def mart_order_status_distribution(self):
        return self._orders_by(lambda order: (order.status,))

    def mart_revenue_by_region(self):
        return self._orders_by(
            lambda order: (label_or_unknown(self.profile(order, "region")),)
        )

    def mart_guest_conversion(self):
        return self._orders_by(
            lambda order: (
                order.customer == 0,
                (order.customer or 0) > 0 and order.customer not in self.customers,
            )
        )

    def mart_daily_revenue(self):
        for day, orders in group_by(
            self.orders, lambda order: order.placed_at.date()
        ).items():
            if amounts := [line.eur for order in orders for line in order.lines]:
                yield day, sum(order.total for order in orders), total(amounts), len(
                    orders
                )

    def mart_revenue_by_day_currency(self):
        for day, orders in group_by(
            self.orders, lambda order: order.placed_at.date()
        ).items():
            daily_lines = [line for order in orders for line in order.lines]
            for currency, lines in group_by(
                daily_lines, lambda line: line.currency
            ).items():
                yield day, currency, total(line.eur for line in lines), len(
                    {line.order_id for line in lines}
                )

    def mart_refund_rate(self):
        for day, orders in group_by(
            self.orders, lambda order: order.placed_at.date()
        ).items():
            if payments := [payment for order in orders for payment in order.payments]:
                captured, refunded = (
                    total(row.eur if row.kind == kind else ZERO for row in payments)
                    for kind in ("capture", "refund")
                )
                has_rate = captured and refunded is not None
                yield day, captured, refunded, (
                    round_decimal(Fraction(refunded) / Fraction(captured), 4)
                    if has_rate
                    else None
                )

    def mart_fx_exposure(self):
        for key, payments in group_by(
            self.payments, lambda payment: (payment.currency, payment.kind)
        ).items():
            yield *key, len(payments), total(payment.eur for payment in payments)

    def mart_product_performance(self):
        for sku, lines in group_by(self.lines, lambda line: line.sku).items():
            yield sku, self.categories.get(sku), sum(
                line.quantity for line in lines
            ), total(line.eur for line in lines)

    def mart_promo_performance(self):
        by_promo = group_by(self.orders, lambda order: order.promo)
        for code, rows in group_by(
            self.applications, lambda row: row.promo_code
        ).items():
            active = sum(
                not self._is_removed(row, "future_promo_removal") for row in rows
            )
            yield code, len({row.order_id for row in rows}), active, sum(
                (order.total for order in by_promo[code]), ZERO
            )

    def mart_shipping_lead_times(self):
        for segment, orders in group_by(
            self.orders, lambda order: label_or_unknown(self.profile(order, "segment"))
        ).items():
            hours = [lead_time(order) for order in orders if order.shipped_at]
            yield segment, len(orders), len(hours), round_decimal(
                Fraction(sum(hours)) / max(len(hours), 1), 2, half_away
            )

    def mart_customer_segment_revenue(self):
        orders_with_lines = [order for order in self.orders if order.lines]
        for segment, orders in group_by(
            orders_with_lines, lambda order: self.profile(order, "segment")
        ).items():
            yield label_or_unknown(segment), total(
                line.eur for order in orders for line in order.lines
            ), len(orders)

    def mart_customer_lifetime_value(self):
        orders = group_by(self.orders, lambda order: order.customer)
        for key, customer in self.customers.items():
            spend = sum((order.total for order in orders[key]), ZERO)
            yield key, customer.segment, len(orders[key]), spend, round_decimal(
                Fraction(spend) / max(len(orders[key]), 1), 2
            )

    def mart_first_order_analysis(self):
        for first, _ in self._buyers():
            yield first.customer, first.id, first.placed_at, label_or_unknown(
                self.profile(first, "segment")
            ), first.total

    def mart_customer_cohorts(self):
        for month, buyers in group_by(
            self._buyers(), lambda buyer: buyer[0].placed_at.date().replace(day=1)
        ).items():
            totals = [order.total for _, orders in buyers for order in orders]
            yield month, len(buyers), len(totals), sum(totals)

    def mart_duplicate_customers(self):
        orders = group_by(self.orders, lambda order: order.customer)
        groups = group_by(
            self.customers, lambda key: self.customers[key].email.lower().strip(" ")
        ).values()
        groups = [
            members for members in groups if len(members) > 1 and orders[min(members)]
        ]
        totals = [order.total for members in groups for order in orders[min(members)]]
        yield len(groups), total(map(len, groups)), len(totals) or None, total(totals)


def lead_time(order: SimpleNamespace) -> Decimal:
    start, end = (
        ts.replace(second=0, microsecond=0)
        for ts in (order.placed_at, order.shipped_at)
    )
    return round_decimal(Fraction((end - start) // timedelta(minutes=1), 60), 2)
