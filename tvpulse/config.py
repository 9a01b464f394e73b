"""Business vocabulary shared by the jobs: viewing taxonomy, search genres, periods."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Category:
    """A viewing category: output column, display label and the app codes it covers."""

    column: str
    label: str
    apps: tuple[str, ...]


@dataclass(frozen=True)
class Taxonomy:
    """Ordered viewing categories. The order decides ties in the favourite category."""

    categories: tuple[Category, ...]
    other_label: str = "Other"
    no_watch_label: str = "No watch"

    @property
    def columns(self) -> list[str]:
        return [c.column for c in self.categories]

    @property
    def labels(self) -> list[str]:
        return [c.label for c in self.categories]

    def app_to_label(self) -> dict[str, str]:
        return {app: c.label for c in self.categories for app in c.apps}


# The service's five content categories in their fixed order, with the exact
# (case-sensitive) app codes that belong to each; any other app name is "Other".
DEFAULT_TAXONOMY = Taxonomy(
    categories=(
        Category("entertainment", "Giải Trí", ("RELAX",)),
        Category("movies", "Phim Truyện", ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET")),
        Category("children", "Thiếu Nhi", ("CHILD",)),
        Category("sports", "Thể Thao", ("SPORT",)),
        Category("tv", "Truyền Hình", ("CHANNEL", "DSHD", "KPLUS", "KPlus")),
    )
)

# The four genres the keyword classifier may assign.
ALLOWED_GENRES: tuple[str, ...] = ("C-DRAMA", "K-DRAMA", "Action", "Horror")


@dataclass(frozen=True)
class Period:
    """A named half-open date range [start, end)."""

    name: str
    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"period {self.name!r} is empty or reversed: {self.start} .. {self.end}")


@dataclass(frozen=True)
class PeriodPair:
    """The two periods a search trend compares."""

    before: Period = field(default_factory=lambda: Period("before", dt.date(2022, 6, 1), dt.date(2022, 7, 1)))
    after: Period = field(default_factory=lambda: Period("after", dt.date(2022, 7, 1), dt.date(2022, 8, 1)))

    def __post_init__(self) -> None:
        if self.before.end > self.after.start and self.after.end > self.before.start:
            raise ValueError("the two periods overlap")
        if self.before.name == self.after.name:
            raise ValueError("the two periods need distinct names")

    @property
    def label(self) -> str:
        """Both periods' days, for the names of folders."""
        return "_".join(f"{day:%Y%m%d}" for p in (self.before, self.after) for day in (p.start, p.end))


DEFAULT_PERIODS = PeriodPair()


def months_pair(before: str, after: str) -> PeriodPair:
    """The pair of two whole months, each given as ``YYYYMM``."""

    def month(name: str, text: str) -> Period:
        first = dt.datetime.strptime(text, "%Y%m").date()
        return Period(name, first, (first + dt.timedelta(days=32)).replace(day=1))

    return PeriodPair(month("before", before), month("after", after))


# The viewing range of the monthly content job, first and last day inclusive.
VIEWING_START = dt.date(2022, 4, 1)
VIEWING_END = dt.date(2022, 4, 20)

# Engagement tiers by active days (mart) and by share of observed days (documented rule).
ENGAGEMENT_HIGH_DAYS = 20
ENGAGEMENT_MEDIUM_DAYS = 10
ENGAGEMENT_HIGH_PCT = 60
ENGAGEMENT_MEDIUM_PCT = 30

MAX_KEYWORDS = 1000
BATCH_SIZE = 20


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO / YYYYMMDD string."""
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text)


def check_range(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    """Validate an inclusive day range; a reversed range is an error."""
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"reversed date range: {s} > {e}")
    return s, e
