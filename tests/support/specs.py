"""Four small feed specs that together cover every coercion and format rule."""

from dataclasses import astuple

from sheetfeed import ColumnSpec, FeedSet, FeedSpec

NORTH = FeedSpec(
    "north",
    "NORTH ITEMS",
    n_columns=8,
    min_width=8,
    name_endings=(".xlsb", ".xlsm"),
    columns=(
        ColumnSpec(0, "MDM Sort", "mdm_sort", 6, "numeric", "number"),
        ColumnSpec(1, "Long Description", "long_description", 7),
        ColumnSpec(2, "Sugg. Sell Price", "sugg_sell_price", 8, rule="currency"),
        ColumnSpec(3, "Low Cost", "low_cost", 9, rule="percent"),
        ColumnSpec(4, "Date Added", "date_added", 10, rule="date"),
        ColumnSpec(5, "In Scope", "in_scope", 31, rule="checkbox"),
        ColumnSpec(6, 'Phone, "direct"', "quote_contact_phone", 12, rule="phone"),
        ColumnSpec(7, "E-mail", "quote_contact_email", 13, rule="email"),
    ),
)
EAST = FeedSpec(
    "east",
    "EAST MASTER",
    n_columns=6,
    min_width=6,
    reader="xlsb",
    dedup_stage="before_rules",
    columns=(
        ColumnSpec(0, "MDM Sort", "mdm_sort", 6, "numeric", "text"),
        ColumnSpec(1, "Added By", "added_by", 0, rule="none"),
        ColumnSpec(2, "Long Description", "long_description", 7),
        ColumnSpec(3, "Sugg. Sell Price", "sugg_sell_price", 8, rule="number"),
        ColumnSpec(4, "Low Cost", "low_cost", 9),
        ColumnSpec(5, "E-mail", "quote_contact_email", 10, rule="email_trim"),
    ),
)
SOUTH = FeedSpec(
    "south",
    "SOUTH ITEMS",
    n_columns=8,
    min_width=8,
    name_endings=(".xlsb", ".xlsm"),
    columns=(
        ColumnSpec(0, "MDM Sort", "mdm_sort", 6, "numeric", "number"),
        ColumnSpec(1, "Long Description", "long_description", 7),
        ColumnSpec(2, "Sugg. Sell Price", "sugg_sell_price", 8, "numeric", "currency"),
        ColumnSpec(3, "Low Cost", "low_cost", 9, "numeric", "text"),
        ColumnSpec(4, "Date Added", "date_added", 10, "timestamp", "date"),
        ColumnSpec(5, "In Scope", "in_scope", 11, "strict", "checkbox"),
        ColumnSpec(6, "List Price", "list_price", 12, "numeric", "currency"),
        ColumnSpec(7, "List Price", "list_price_2", 137, rule="number"),
    ),
)
WEST = FeedSpec(
    "west",
    "EAST MASTER",
    n_columns=6,
    min_width=1,
    reader="xlsb",
    first_data_row=4,
    dedup_stage="none",
    load_mode="append",
)
FEEDS = FeedSet([NORTH, EAST, SOUTH, WEST])

ITEM_COLUMNS = [
    *dict.fromkeys(column.name for spec in FEEDS for column in spec.columns),
    *(
        "sim",
        "manufacturer",
        "manufacturer_part_no",
        "quoted_mfr_part_number",
        "direct_equal",
    ),
    *("vendor_code", "vendor_name", "product_category", "uop"),
]

CONFIG_TABLES = {
    "feed_specs": [vars(spec) | {"feed": spec.name} for spec in FEEDS],
    "feed_columns": [
        (spec.name, *astuple(column)) for spec in FEEDS for column in spec.columns
    ],
}


def labels(spec: FeedSpec) -> list[str]:
    return [column.label for column in spec.columns]


def make_sheet(spec: FeedSpec, *data_rows: list) -> list[list]:
    """Build a sheet from a title row, the feed's header row and the given data rows."""
    return [["Item master"], labels(spec), *data_rows]
