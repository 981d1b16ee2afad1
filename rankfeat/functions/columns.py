"""Row-level column builders: competitor counts, search context, price tiers, user history
and outcome labels.  Each returns ``dict[str, Column]`` of built-in expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankfeat.sources.vocabulary import Roles

# Price tiers: below the first threshold, below the second, otherwise.
PRICE_TIER_THRESHOLDS: tuple[float, float] = (100.0, 300.0)
PRICE_TIER_LABELS: tuple[str, str, str] = ("budget", "mid", "luxury")

# Relevance grades and their display labels.
TARGET_LABELS: dict[int, str] = {0: "Not Clicked", 1: "Clicked", 5: "Booked"}


def _count(conds: Sequence[Column]) -> Column:
    """Number of true conditions; null conditions count 0."""
    return reduce(add, [F.coalesce(c.cast("int"), F.lit(0)) for c in conds]).cast("int")


def competitor_rate_columns(rate_cols: Sequence[str]) -> dict[str, Column]:
    cols = [F.col(c) for c in rate_cols]
    return {
        "num_comp_cheaper": _count([c == 1 for c in cols]),
        "num_comp_same_price": _count([c == 0 for c in cols]),
        "num_comp_more_expensive": _count([c == -1 for c in cols]),
        "num_valid_comp_rate": _count([c.isNotNull() for c in cols]),
    }


def competitor_availability_columns(inv_cols: Sequence[str]) -> dict[str, Column]:
    cols = [F.col(c) for c in inv_cols]
    return {
        "num_competitor_unavailable": _count([c == 1 for c in cols]),
        "num_valid_comp_inv": _count([c.isNotNull() for c in cols]),
    }


def competitor_price_diff_columns(diff_cols: Sequence[str]) -> dict[str, Column]:
    cols = [F.col(c).cast("double") for c in diff_cols]
    total = reduce(add, [F.coalesce(c, F.lit(0.0)) for c in cols])
    valid = _count([c.isNotNull() for c in cols])
    return {
        "mean_comp_price_diff_pct": F.try_divide(total, valid),
        "max_comp_price_diff_pct": F.greatest(*cols),
    }


def competitor_columns(roles: Roles) -> dict[str, Column]:
    return {
        **competitor_rate_columns(roles.comp_rates),
        **competitor_availability_columns(roles.comp_invs),
        **competitor_price_diff_columns(roles.comp_diffs),
    }


def search_context_columns(roles: Roles) -> dict[str, Column]:
    guests = F.col(roles.adults).cast("int") + F.col(roles.children).cast("int")
    stay = F.col(roles.stay)
    window = F.col(roles.booking_window)
    return {
        "total_guests": guests,
        "stay_duration_bucket": F.when(stay < 2, "short").when(stay < 5, "medium").otherwise("long"),
        "days_until_checkin_bucket": F.when(window < 3, "last_minute")
        .when(window < 14, "short_term")
        .otherwise("long_term"),
        # Guests are raised to 1 so a room booked for nobody still gives a ratio.
        "room_to_guest_ratio": F.col(roles.rooms).cast("double")
        / F.when(guests < 1, F.lit(1)).otherwise(guests).cast("double"),
    }


def price_tier(price_col: str, thresholds: Sequence[float] = PRICE_TIER_THRESHOLDS,
               labels: Sequence[str] = PRICE_TIER_LABELS) -> Column:
    """Tier of a price; a null price falls to the last tier."""
    p = F.col(price_col)
    expr = F.when(p < thresholds[0], labels[0])
    for limit, label in zip(thresholds[1:], labels[1:-1]):
        expr = expr.when(p < limit, label)
    return expr.otherwise(labels[-1])


def user_history_flag_columns(roles: Roles) -> dict[str, Column]:
    return {
        "has_user_price_history": F.col(roles.user_price).isNotNull().cast("tinyint"),
        "has_user_rating_history": F.col(roles.user_stars).isNotNull().cast("tinyint"),
    }


def user_history_gap_columns(roles: Roles) -> dict[str, Column]:
    return {
        "price_diff_vs_user_history": F.col(roles.price).cast("double") - F.col(roles.user_price).cast("double"),
        "star_diff_vs_user_history": F.col(roles.stars).cast("double") - F.col(roles.user_stars).cast("double"),
    }


def relevance(click_col: str, booking_col: str) -> Column:
    """Graded relevance: 5 booked, 1 clicked, 0 otherwise; a null flag counts as not set."""
    return (
        F.when(F.col(booking_col) == 1, F.lit(5))
        .when(F.col(click_col) == 1, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def target_label(target: Column) -> Column:
    expr = None
    for grade, label in TARGET_LABELS.items():
        expr = F.when(target == grade, label) if expr is None else expr.when(target == grade, label)
    return expr.otherwise("Unknown")


def outcome_label_columns(click_col: str, booking_col: str) -> dict[str, Column]:
    target = relevance(click_col, booking_col)
    return {
        "target": target,
        "target_label": target_label(target),
        "click_label": F.when(F.col(click_col) == 1, "Clicked").otherwise("Not Clicked"),
        "book_label": F.when(F.col(booking_col) == 1, "Booked").otherwise("Not Booked"),
    }
