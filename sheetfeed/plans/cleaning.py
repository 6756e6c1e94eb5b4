"""Build cleaning expressions over a row's cell array from feed specs.

Each distinct transformation appears once in an expression, and a literal array maps cells to
transformations. The query plan therefore stays equally small for ten columns or several hundred,
and one scan serves every feed. All expressions here expect the columns ``feed`` and ``cells``.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import select_cells, reusable, case_when
from sheetfeed.functions.missing import is_missing, missing_to_null
from sheetfeed.plans.rules import cell_problem, clean_cell, coerce_cell
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, ColumnSpec, FeedSet, FeedSpec

ColumnSelector = Callable[[FeedSpec], Sequence[ColumnSpec]]


def all_columns(spec: FeedSpec) -> Sequence[ColumnSpec]:
    return spec.columns


def loaded_columns(spec: FeedSpec) -> Sequence[ColumnSpec]:
    return spec.loaded


def make_column_selector(*names: str) -> ColumnSelector:
    """Return a selector for the named columns, which must exist in every feed."""
    return lambda spec: [spec.column(name) for name in names]


@reusable
def column_attribute(feeds: FeedSet, choose: ColumnSelector, attribute: str) -> Column:
    """Return an array of one :class:`ColumnSpec` attribute for the selected columns of the row's feed."""
    element_type = "int" if attribute in ("position", "field_no") else "string"
    return feeds.setting(
        lambda spec: [getattr(column, attribute) for column in choose(spec)],
        f"array<{element_type}>",
    )


def select_mapped_columns(
    feeds: FeedSet, choose: ColumnSelector = all_columns
) -> Column:
    """Return the raw cells of the selected columns by position, ignoring the header."""
    return select_cells(F.col("cells"), column_attribute(feeds, choose, "position"))


def coerce_columns(feeds: FeedSet, choose: ColumnSelector = all_columns) -> Column:
    """Coerce the selected cells. Missing and rejected cells become null."""
    return _transform_cells(feeds, choose, _get_coercion, coerce_cell, None)


def apply_column_rules(
    feeds: FeedSet, choose: ColumnSelector = loaded_columns
) -> Column:
    """Coerce and format the selected cells. Missing and rejected cells become ``''``."""
    return _transform_cells(feeds, choose, _get_coercion_and_rule, clean_cell, "")


def detect_column_problems(
    feeds: FeedSet, choose: ColumnSelector = all_columns
) -> Column:
    """Label each selected cell ``wiped`` or ``unparsed``, or null if it has no cleaning error."""
    return _transform_cells(feeds, choose, _get_coercion_and_rule, cell_problem, None)


@reusable
def key_cell(feeds: FeedSet, cells_column: str) -> Column:
    """Return the raw cell of the key column, or null if it is missing."""
    position = feeds.setting(lambda spec: spec.column(ITEM_KEY_COLUMN).position)
    return missing_to_null(F.get(cells_column, position))


@reusable
def item_key(feeds: FeedSet, key_cell_column: str) -> Column:
    """Return the deduplication key: the :func:`key_cell` cleaned up to the feed's dedup stage.

    Missing and rejected keys all map to the same key, ``''``.
    """
    cell = F.col(key_cell_column)

    def get_key_transform(spec: FeedSpec) -> tuple[str, str]:
        key_spec = spec.column(ITEM_KEY_COLUMN)
        return key_spec.coercion, (
            "none" if spec.dedup_stage == "before_rules" else key_spec.rule
        )

    transforms = list(dict.fromkeys(map(get_key_transform, feeds)))
    transform_index = feeds.setting(
        lambda spec: transforms.index(get_key_transform(spec))
    )
    cases = {i: clean_cell(cell, *transform) for i, transform in enumerate(transforms)}
    return F.coalesce(case_when(transform_index, cases, cell), F.lit(""))


def _get_coercion(column: ColumnSpec) -> tuple[str]:
    return (column.coercion,)


def _get_coercion_and_rule(column: ColumnSpec) -> tuple[str, str]:
    return column.coercion, column.rule


@reusable
def _transform_cells(
    feeds: FeedSet,
    choose: ColumnSelector,
    treatment_of: Callable[[ColumnSpec], tuple[str, ...]],
    apply: Callable[..., Column],
    missing: str | None,
) -> Column:
    """Map each selected cell to ``apply(cell, *treatment_of(column))``, or ``missing`` if it is missing."""
    transform_counts = Counter(
        treatment_of(column) for spec in feeds for column in choose(spec)
    )
    transforms = [transform for transform, _ in transform_counts.most_common()]
    transform_indices = feeds.setting(
        lambda spec: [
            transforms.index(treatment_of(column)) for column in choose(spec)
        ],
        "array<int>",
    )
    fill_value = F.lit(missing).cast("string")

    def transform_cell(cell: Column, transform_index: Column) -> Column:
        cases = {i: apply(cell, *transform) for i, transform in enumerate(transforms)}
        return F.when(is_missing(cell), fill_value).otherwise(
            case_when(transform_index, cases, fill_value)
        )

    return F.zip_with(
        select_mapped_columns(feeds, choose), transform_indices, transform_cell
    )
