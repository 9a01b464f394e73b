"""Column expressions over the viewing taxonomy."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tvpulse.config import DEFAULT_TAXONOMY, Taxonomy


def category_of(app_name: Column, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Category label of an app code by exact, case-sensitive match; ``Other`` otherwise."""
    pairs = taxonomy.app_to_label()
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs.items())])
    return F.coalesce(F.try_element_at(lookup, app_name), F.lit(taxonomy.other_label))


def most_watched(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Label of the largest category sum; the earliest category in taxonomy order wins ties."""
    sums = F.array(*[F.col(c) for c in taxonomy.columns])
    labels = F.array(*[F.lit(x) for x in taxonomy.labels])
    return F.element_at(labels, F.array_position(sums, F.array_max(sums)).cast("int"))


def taste(taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> Column:
    """Labels of categories with a positive sum, in taxonomy order, joined by ', '."""
    picked = F.array_compact(
        F.array(*[F.when(F.col(c.column) > 0, F.lit(c.label)) for c in taxonomy.categories])
    )
    return F.when(F.size(picked) > 0, F.array_join(picked, ", ")).otherwise(F.lit(taxonomy.no_watch_label))


def tier(days: Column, high: int, medium: int, labels: tuple[str, str, str]) -> Column:
    """Three-way tier by thresholds; NULL falls to the lowest tier."""
    return F.when(days >= high, labels[0]).when(days >= medium, labels[1]).otherwise(labels[2])
