"""Item counts read from the POS ``description`` text.

A description lists items as ``<n> x <label>`` joined by ``, ``, for example
``1 x TITAN Wash, 1 x TITAN Dry, 2 x Ariel Liquid Detergent``. The POS labels
and the count column each one feeds are below; ``TITAN`` is the larger machine.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Count column -> POS item labels that feed it.
ITEM_LABELS: dict[str, tuple[str, ...]] = {
    "n_wash": ("Wash", "TITAN Wash"),
    "n_dry": ("Dry", "TITAN Dry"),
    "n_fold": ("Fold",),
    "n_detergent": ("Ariel Liquid Detergent",),
    "n_fabcon": ("Downy Fabcon",),
    "n_bleach": ("Zonrox Colorsafe Bleach",),
}


def _label_pattern(labels: tuple[str, ...], all_digits: bool) -> str:
    digits = r"(\d+)" if all_digits else r"(\d)"
    alternatives = "|".join(re.escape(label) for label in sorted(labels, key=len, reverse=True))
    return rf"{digits} x (?:{alternatives})"


def first_item_count(description: Column, labels: tuple[str, ...]) -> Column:
    """The one digit just before the first ``<digit> x <label>``, else 0.

    Only one digit is taken, as the shop's own reports do: ``12 x Fold`` gives 2.
    ``Hand Wash`` and ``Extra Dry`` never match ``Wash`` or ``Dry`` because the
    count must sit right before the label. Notes can be long, so the label is looked up as plain text;
    the pattern is only tried where no digit stands before the first one found. The expression stays
    short, as the code that Spark makes of six such counts is only compiled by the JVM up to a certain length.
    """
    before = description  # the text before the first label
    for label in sorted(labels, key=len, reverse=True):
        before = F.substring_index(before, f" x {label}", 1)
    digit = F.substring(before, -1, 1).try_cast("int")
    found = F.regexp_extract(description, _label_pattern(labels, all_digits=False), 1).try_cast("int")
    return F.when(before == description, 0).otherwise(F.coalesce(digit, found, F.lit(0)))


def exact_item_count(description: Column, labels: tuple[str, ...]) -> Column:
    """Sum of every ``<n> x <label>`` with the whole number ``n``; 0 when none."""
    found = F.regexp_extract_all(description, F.lit(_label_pattern(labels, all_digits=True)), 1)
    total = F.aggregate(found, F.lit(0), lambda acc, n: acc + n.cast("int"))
    return F.coalesce(total, F.lit(0))


def item_count_columns(description: Column, exact_counts: bool = False,
                       labels: dict[str, tuple[str, ...]] | None = None) -> dict[str, Column]:
    """One count column per entry of ``labels`` (default ``ITEM_LABELS``)."""
    count = exact_item_count if exact_counts else first_item_count
    return {name: count(description, lbls) for name, lbls in (labels or ITEM_LABELS).items()}
