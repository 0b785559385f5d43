"""Keyword classes for model advice texts.

The first class whose keyword occurs anywhere in the text, ignoring case,
wins; text matching no class gets the default class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retention-strategy classes and their keyword patterns, in priority order.
RETENTION_CLASSES = [
    ("Offer/Discount", ["offer", "discount", "voucher", "promo"]),
    ("Win-back", ["re-engage", "re-activation", "lapsed", "win.back", "winback"]),
    ("Loyalty Reward", ["loyal", "reward", "tier", "vip", "exclusive"]),
    ("Product Rec", ["product", "recommend", "suggest", "upsell", "cross"]),
]
RETENTION_DEFAULT = "Personalised Outreach"

# Upsell-advice classes and their keyword patterns, in priority order.
UPSELL_CLASSES = [
    ("Bundle", ["bundle", "pair", "combin"]),
    ("Premium Upgrade", ["premium", "pro", "deluxe", "upgrade"]),
    ("Accessory Add-on", ["accessory", "add.on", "complement"]),
    ("Subscription", ["subscription", "plan", "renew"]),
]
UPSELL_DEFAULT = "Cross-Category"


def keyword_class(text: Column | str, classes: list[tuple[str, list[str]]], default: str) -> Column:
    """Label of the first class with a keyword inside ``text`` (case-blind); ``.`` is any one character."""
    col = F.col(text) if isinstance(text, str) else text
    out = None
    for label, words in classes:
        cond = F.coalesce(col.rlike("(?is)(" + "|".join(words) + ")"), F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))
