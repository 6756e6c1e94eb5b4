"""Fact-to-lookup joins that choose a strategy from the lookup table's measured size.

Spark estimates size from compressed files, which can be 100 times too low for this data, and AQE
replans only after the large side has been shuffled. The lookup is therefore materialized and
measured first. It is broadcast if it is within the threshold; otherwise a sort-merge join is used,
with hot keys salted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from sheetfeed.workspace import materialize, materialize_with_aggregates

BROADCAST_SETTING = "spark.sheetfeed.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SETTING = "spark.sheetfeed.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
# Caps the broadcast list of salted keys. Any remaining key is joined unsalted and accounts for
# less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with the estimated in-memory size of each column in bytes."""

    rows: DataFrame
    column_bytes: Mapping[str, int]
    default_limit: int = DEFAULT_BROADCAST_BYTES

    @classmethod
    def of(
        cls, df: DataFrame, default_limit: int = DEFAULT_BROADCAST_BYTES
    ) -> "Lookup":
        """Materialize the DataFrame and measure its size in a single pass.

        ``default_limit`` is the broadcast threshold in bytes, unless the session overrides it.
        """
        size_exprs = {
            f.name: F.expr(f"coalesce(sum({_value_size_sql(f)}), 0)") for f in df.schema
        }
        return cls(*materialize_with_aggregates(df, size_exprs), default_limit)

    @property
    def is_empty(self) -> bool:
        return not any(self.column_bytes.values())

    @property
    def is_small(self) -> bool:
        threshold = setting(self.rows, BROADCAST_SETTING, self.default_limit)
        return sum(self.column_bytes.values()) <= threshold

    @property
    def hinted(self) -> DataFrame:
        """The table with a broadcast or merge hint, for joins that cannot have skewed keys."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def select(self, *names: str, **aliases: str) -> "Lookup":
        """Select the given columns. Pass ``new="old"`` to select a column under an alias."""
        source_columns = {name: name for name in names} | aliases
        rows = self.rows.select(*source_columns.values()).toDF(*source_columns)
        column_bytes = {
            name: self.column_bytes[source] for name, source in source_columns.items()
        }
        return Lookup(rows, column_bytes, self.default_limit)

    def join(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        salt_by: str | Column,
    ) -> DataFrame:
        """Compute ``facts.join(self.rows, keys, how)`` for an inner, left, semi or anti join.

        If the lookup is too large to broadcast, fact rows with a hot key are salted by the hash
        of ``salt_by``, and only the lookup rows for that key are replicated to each salt bucket.
        """
        if self.is_small:
            return facts.join(self.hinted, list(keys), how)
        join_key = F.struct(*keys).alias("_key")
        n_salts = F.ceil(
            F.count("*") / setting(facts, HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS)
        )
        skewed_keys = (
            facts.groupBy(join_key)
            .agg(n_salts.alias("_n_salts"))
            .filter("_n_salts > 1")
        )
        hot_keys = F.broadcast(
            materialize(skewed_keys.orderBy(F.desc("_n_salts")).limit(MAX_HOT_KEYS))
        )

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.select("*", join_key).join(hot_keys, "_key", "left")
            return joined.select(*df.columns, salt.alias("_salt"))

        n_buckets = F.coalesce("_n_salts", F.lit(1))
        salted_facts = with_salt(facts, F.pmod(F.xxhash64(salt_by), n_buckets))
        replicated_lookup = with_salt(
            self.rows, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted_facts.join(
            replicated_lookup.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")


def _value_size_sql(field: StructField) -> str:
    """Build SQL that estimates a value's size: 8 bytes, plus its text length if variable-width."""
    if isinstance(field.dataType, NumericType | BooleanType | TimestampType):
        return "8"
    is_string = isinstance(field.dataType, StringType)
    text_sql = f"`{field.name}`" if is_string else f"to_json(array(`{field.name}`))"
    return f"8 + coalesce(octet_length({text_sql}), 0)"


def setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
