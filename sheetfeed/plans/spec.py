"""Feed specs: file matching, read options and column mappings. Adding a feed only needs a new spec."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import collection_literal
from sheetfeed.plans.rules import COERCIONS, RULES

ITEM_KEY_COLUMN = "mdm_sort"
LANDING_FOLDER = "Shared Documents"
LABEL_ROW = 2

READERS = ("by_ending", "xlsb", "xlsm")
DEDUP_STAGES = ("after_rules", "before_rules", "none")
LOAD_MODES = ("reload", "append")
# Metadata columns that the jobs store alongside the item columns.
RESERVED_NAMES = (
    "feed",
    "file_id",
    "folder",
    "file_name",
    "modified_at",
    "is_current",
    "sheet_row",
    "n_rows",
    "record_id",
    "loaded_at",
    "origin",
    "origin_id",
    "outcome",
    "key_value",
    "poll_no",
)


class SpecError(ValueError):
    """Raised when a feed's configuration is inconsistent or references an unknown name."""


@dataclass(frozen=True)
class ColumnSpec:
    """One sheet column of a positional feed. A ``field_no`` of 0 means it is not loaded."""

    position: int
    label: str
    name: str
    field_no: int
    coercion: str = "none"
    rule: str = "text"

    def __post_init__(self) -> None:
        _require_known(f"coercion of {self.name}", self.coercion, COERCIONS)
        _require_known(f"format rule of {self.name}", self.rule, RULES)
        if not self.name.isidentifier():
            raise SpecError(
                f"column name {self.name!r} may hold only letters, digits and _"
            )
        if self.name.lower() in RESERVED_NAMES:
            raise SpecError(f"column name {self.name!r} is reserved")
        if self.position < 0 or self.field_no < 0:
            raise SpecError(
                f"column {self.name} has a negative position or field number"
            )


@dataclass(frozen=True)
class FeedSpec:
    """Configuration for one feed: positional if ``columns`` is set, header-driven otherwise."""

    name: str
    name_token: str
    n_columns: int
    min_width: int
    name_endings: tuple[str, ...] = ()
    reader: str = "by_ending"
    first_data_row: int = 3
    dedup_stage: str = "after_rules"
    load_mode: str = "reload"
    columns: tuple[ColumnSpec, ...] = ()

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w -]*", self.name):
            raise SpecError(f"feed name {self.name!r} cannot be the name of a folder")
        _require_known(f"reader of {self.name}", self.reader, READERS)
        _require_known(f"dedup stage of {self.name}", self.dedup_stage, DEDUP_STAGES)
        _require_known(f"load mode of {self.name}", self.load_mode, LOAD_MODES)
        _require_unique(f"positions in {self.name}", (c.position for c in self.columns))
        _require_unique(
            f"column names in {self.name}", (c.name.lower() for c in self.columns)
        )
        _require_unique(
            f"field numbers in {self.name}", (c.field_no for c in self.loaded)
        )
        if self.is_positional and not self.column(ITEM_KEY_COLUMN).field_no:
            raise SpecError(
                f"feed {self.name} does not load its key column {ITEM_KEY_COLUMN}"
            )

    @property
    def is_positional(self) -> bool:
        return bool(self.columns)

    @property
    def loaded(self) -> tuple[ColumnSpec, ...]:
        """The columns mapped to a target field."""
        return tuple(column for column in self.columns if column.field_no > 0)

    @property
    def reach(self) -> int:
        """The number of leading sheet columns that the feed may read."""
        return max([self.n_columns, *(column.position + 1 for column in self.columns)])

    def column(self, name: str) -> ColumnSpec:
        """Return the named column, or raise :class:`SpecError` if it does not exist."""
        for column in self.columns:
            if column.name == name:
                return column
        raise SpecError(f"feed {self.name} has no column {name!r}")


@dataclass(frozen=True, init=False)
class FeedSet:
    """Feeds processed in a single query plan. Each row's ``feed`` column selects its spec."""

    specs: tuple[FeedSpec, ...]

    def __init__(self, specs: Iterable[FeedSpec]) -> None:
        object.__setattr__(self, "specs", tuple(specs))
        _require_unique("feed names", self.names)

    def __iter__(self) -> Iterator[FeedSpec]:
        return iter(self.specs)

    def __len__(self) -> int:
        return len(self.specs)

    def __getitem__(self, name: str) -> FeedSpec:
        _require_known("feed", name, self.names)
        return self.specs[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        return [spec.name for spec in self]

    @property
    def positional(self) -> "FeedSet":
        return FeedSet(spec for spec in self if spec.is_positional)

    @property
    def header_driven(self) -> "FeedSet":
        return FeedSet(spec for spec in self if not spec.is_positional)

    @property
    def reloaded(self) -> "FeedSet":
        """The positional feeds whose tables are purged before each load."""
        return FeedSet(spec for spec in self.positional if spec.load_mode == "reload")

    @property
    def packed(self) -> "FeedSet":
        """The same feeds with contiguous positions, for rows that hold only their columns in order."""
        return FeedSet(
            replace(
                spec,
                columns=tuple(
                    replace(c, position=i) for i, c in enumerate(spec.columns)
                ),
            )
            for spec in self
        )

    def only(self, *names: str) -> "FeedSet":
        return FeedSet(self[name] for name in names)

    def setting(
        self, getter: Callable[[FeedSpec], object], data_type: str = "int"
    ) -> Column:
        """Return ``getter(spec)`` for the row's feed, using a map literal to avoid a join."""
        values_by_feed = collection_literal(
            {spec.name: getter(spec) for spec in self}, f"map<string,{data_type}>"
        )
        return values_by_feed[F.col("feed")]


def _require_known(description: str, value: str, allowed: Iterable[str]) -> None:
    if value not in allowed:
        raise SpecError(
            f"unknown {description}: {value!r}; expected one of {', '.join(allowed)}"
        )


def _require_unique(description: str, values: Iterable[object]) -> None:
    duplicates = [value for value, count in Counter(values).items() if count > 1]
    if duplicates:
        raise SpecError(f"repeated {description}: {duplicates}")
