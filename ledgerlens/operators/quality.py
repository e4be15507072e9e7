"""Data-quality checks.

``check_*`` return the offending rows (no rows means the check passes).
``audit_constraints`` and ``quality_report`` run many rules and return one row per
rule: ``table_name, column_name, rule, failures, passed``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import ENUMS, EXTRA_COLUMNS, MAX_LENGTHS, NULLABLE, SCHEMAS, UNIQUE_KEYS

RULE_COLUMNS = ("table_name", "column_name", "rule", "failures", "passed")


def check_unique(df: DataFrame, cols: Sequence[str] | str, count_col: str = "cnt") -> DataFrame:
    """Non-null key values held by more than one row, with their row counts."""
    keys = [cols] if isinstance(cols, str) else list(cols)
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def out_of_range(col: str, min_value=None, max_value=None, min_inclusive: bool = True,
                 max_inclusive: bool = True) -> Column:
    """True for a non-NULL value outside the bounds; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if min_inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if max_inclusive else (c >= max_value))
    return c.isNotNull() & bad


def check_range(df: DataFrame, col: str, min_value=None, max_value=None,
                min_inclusive: bool = True, max_inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside the bounds (NULL passes)."""
    return df.where(out_of_range(col, min_value, max_value, min_inclusive, max_inclusive))


def check_accepted_values(df: DataFrame, col: str, values: Iterable, count_col: str = "cnt") -> DataFrame:
    """Each non-NULL value outside ``values`` (compared exactly), with its row count."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_col)))


def _rule_row(table: str, column: str, rule: str, failures: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(rule).alias("rule"), failures.cast("bigint").alias("failures"))


def _rules_frame(agg_row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate of rule structs into one row per rule."""
    return (agg_row.select(F.inline(F.array(*[F.col(c) for c in agg_row.columns])))
            .withColumn("passed", F.col("failures") == 0))


def _key_failures(df: DataFrame, table: str, keys: Sequence[str], rule: str, count_null: bool) -> DataFrame:
    """Rows whose key occurs in another row (and, for a primary key, NULL keys)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    failing = (F.col("_n") > 1) | any_null if count_null else (F.col("_n") > 1) & ~any_null
    return _rules_frame(per_key.agg(_rule_row(
        table, ",".join(keys), rule,
        F.coalesce(F.sum(F.when(failing, F.col("_n"))), F.lit(0))).alias("r")))


def audit_constraints(df: DataFrame, table: str) -> DataFrame:
    """Audit one raw table against what the source database enforces on insert:
    primary and unique keys, NOT NULL, enumerated domains and string lengths.

    The row rules are counted inside the grouping on the primary key, so the
    primary key and every row rule come from one pass over the table; each extra
    unique key takes one more grouping.
    """
    fields = [f.name for f in SCHEMAS[table].fields if f.name not in EXTRA_COLUMNS.get(table, set())]
    pk = fields[0]
    row_rules: list[tuple[str, str, Column]] = []
    for name in fields[1:]:
        if name not in NULLABLE.get(table, set()):
            row_rules.append((name, "not_null", F.col(name).isNull()))
    for (t, name), values in ENUMS.items():
        if t == table:
            c = F.col(name)
            row_rules.append((name, "accepted_values", c.isNotNull() & ~c.isin(list(values))))
    for (t, name), limit in MAX_LENGTHS.items():
        if t == table:
            row_rules.append((name, "max_length", F.char_length(name) > limit))
    per_key = df.groupBy(pk).agg(F.count(F.lit(1)).alias("_n"),
                                 *[F.count_if(bad).alias(f"_r{i}") for i, (_, _, bad) in enumerate(row_rules)])
    key_fail = (F.col("_n") > 1) | F.col(pk).isNull()
    rules = [_rule_row(table, pk, "primary_key", F.coalesce(F.sum(F.when(key_fail, F.col("_n"))), F.lit(0)))]
    rules += [_rule_row(table, name, rule, F.coalesce(F.sum(f"_r{i}"), F.lit(0)))
              for i, (name, rule, _) in enumerate(row_rules)]
    frames = [_rules_frame(per_key.agg(*[r.alias(f"r{i}") for i, r in enumerate(rules)]))]
    for keys in UNIQUE_KEYS.get(table, []):
        frames.append(_key_failures(df, table, list(keys), "unique", False))
    return reduce(DataFrame.unionByName, frames)


def source_constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``audit_constraints`` over several raw tables, keyed by table name."""
    return reduce(DataFrame.unionByName, [audit_constraints(df, t) for t, df in tables.items()])


def keyed_checks(df: DataFrame, table: str, key: str, not_null: Sequence[str] = (),
                 ranges: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """The key's unique and not_null rules plus not_null and range rules on other
    columns, all from one grouping on the key (one pass over ``df``).

    unique counts distinct non-NULL keys held by more than one row; the others
    count offending rows. ``ranges`` pairs a column with its out-of-range test.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null],
        *[F.count_if(bad).alias(f"_range_{c}") for c, bad in ranges])
    k = F.col(key)
    rules = [_rule_row(table, key, "unique", F.count_if(k.isNotNull() & (F.col("_n") > 1))),
             _rule_row(table, key, "not_null", F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)))]
    rules += [_rule_row(table, c, "not_null", F.coalesce(F.sum(f"_null_{c}"), F.lit(0))) for c in not_null]
    rules += [_rule_row(table, c, "range", F.coalesce(F.sum(f"_range_{c}"), F.lit(0))) for c, _ in ranges]
    return _rules_frame(per_key.agg(*[r.alias(f"r{i}") for i, r in enumerate(rules)]))


def quality_report(dwd: DataFrame, rfm: DataFrame, revenue: DataFrame,
                   segments: Sequence[str] = ("core_whale", "new_potential", "high_value_at_risk",
                                              "lapsed", "regular")) -> DataFrame:
    """The nine declared warehouse assertions, one row each.

    Each table is read once for its key rules (plus one small grouping for the
    accepted segments), so the detail layer, the largest table, is scanned once.
    """
    return reduce(DataFrame.unionByName, [
        keyed_checks(dwd, "dwd_trade_detail", "trade_id", ["user_id"],
                     [("amount", out_of_range("amount", 0, min_inclusive=False))]),
        keyed_checks(rfm, "ads_user_rfm", "user_id"),
        _rules_frame(check_accepted_values(rfm, "segment", segments).agg(_rule_row(
            "ads_user_rfm", "segment", "accepted_values", F.count(F.lit(1))).alias("r"))),
        keyed_checks(revenue, "ads_revenue_daily", "trade_date"),
    ])
