"""Row count, key uniqueness and referential integrity checks for declared tables.

Each check takes a mapping of table definitions to DataFrames, so it works before or after loading.
All tables share the same few shuffles, after map-side partial aggregation.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import integer_array
from starcast.model import Table
from starcast.operators.reshape import literal_rows, union_all


def row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    unioned_df = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "1L AS row_count")
        for table, df in tables.items()
    )
    padded_df = _with_zero_rows(
        unioned_df, "table_name", (table.name for table in tables)
    )
    return padded_df.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))


def checked_keys(table: Table) -> list[str]:
    """Return the natural key and unique columns. Surrogate keys are unique by construction."""
    return [column for column in (table.natural_key, *table.unique) if column]


def duplicate_keys(
    tables: Mapping[Table, DataFrame], keys: Callable[[Table], list[str]] = checked_keys
) -> DataFrame:
    """Return key violations as `table_name`, `key_column`, `key_value` and `row_count`.

    Even a single null violates a primary key, but nulls never violate a unique constraint.
    """

    def select_key_values(table: Table, column: str) -> DataFrame:
        df = (
            tables[table]
            if column == table.primary_key
            else tables[table].dropna(subset=column)
        )
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS key_column",
            f"string({column}) AS key_value",
        )

    return (
        union_all(
            select_key_values(table, column)
            for table in tables
            for column in keys(table)
        )
        .groupBy("table_name", "key_column", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1 OR key_value IS NULL")
    )


def orphan_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows with no matching parent for each foreign key present in the DataFrames.

    The result has `reference` as `table.column`, `row_count`, `null_count`, `orphan_count` and
    the number of distinct missing keys as `orphan_key_count`. Null foreign keys are not orphans.
    Keys are aggregated before the join to avoid skew from frequently referenced parents.
    """
    foreign_keys = [
        (table, column, parent)
        for table, df in tables.items()
        for column, parent in table.foreign_keys.items()
        if column in df.columns
    ]
    references = [f"{table.name}.{column}" for table, column, _ in foreign_keys]
    parents = list(dict.fromkeys(parent for _, _, parent in foreign_keys))

    # Encode foreign keys and parents as list indexes, which are cheaper to shuffle than names.
    def select_foreign_key_values(child: Table) -> DataFrame:
        key_structs = ", ".join(
            f"struct({fk_index} AS link, string({column}) AS key)"
            for fk_index, (table, column, _) in enumerate(foreign_keys)
            if table is child
        )
        return tables[child].selectExpr(f"inline(array({key_structs}))")

    parent_keys_df = union_all(
        tables[parent].selectExpr(
            f"{index} AS parent", f"string({parent.primary_key}) AS key"
        )
        for index, parent in enumerate(parents)
    )
    parent_indexes = integer_array(
        [parents.index(parent) for _, _, parent in foreign_keys]
    )
    joined_df = (
        union_all(
            map(
                select_foreign_key_values,
                dict.fromkeys(table for table, _, _ in foreign_keys),
            )
        )
        .groupBy("link", "key")
        .agg(F.count("*").alias("row_count"))
        .withColumn("parent", parent_indexes[F.col("link")])
        .join(
            parent_keys_df.distinct().withColumn("is_found", F.lit(True)),
            ["key", "parent"],
            "left",
        )
        .withColumn("reference", F.lit(references)[F.col("link")])
    )
    is_orphan = "key IS NOT NULL AND is_found IS NULL"
    return (
        _with_zero_rows(joined_df, "reference", references)
        .groupBy("reference")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(if(key IS NULL, row_count, 0)) AS null_count"),
            F.expr(f"sum(if({is_orphan}, row_count, 0)) AS orphan_count"),
            F.expr(f"count_if({is_orphan}) AS orphan_key_count"),
        )
    )


def _with_zero_rows(
    counts_df: DataFrame, label_column: str, labels: Iterable[str]
) -> DataFrame:
    """Append a row with `row_count` 0 for each label so that empty tables appear in the report."""
    zero_rows = [{label_column: label, "row_count": 0} for label in labels]
    schema = f"{label_column} string, row_count bigint"
    return union_all(
        [counts_df, literal_rows(counts_df.sparkSession, zero_rows, schema)]
    )
