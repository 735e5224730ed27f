"""Validation of stored tables. Failed checks are recorded; they do not stop a refresh."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.model import Table
from starcast.operators.concurrency import spark_jobs
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import literal_rows, aggregate_to_rows, union_all
from starcast.plans.facts import stored_facts
from starcast.plans.loads import ALL_TABLES, OPERATIONAL_TABLES
from starcast.plans.operational import StoredLayer
from starcast.quality import constraints
from starcast.quality.conformance import require_declared_schemas
from starcast.sources.store import TableStore

ROW_COUNT = Table(
    model.QUALITY_NAMESPACE, "row_count", "table_name string, row_count bigint"
)
DUPLICATE_KEY = Table(
    model.QUALITY_NAMESPACE,
    "duplicate_key",
    "table_name string, key_column string, key_value string, row_count bigint",
)
ORPHAN_COUNT = Table(
    model.QUALITY_NAMESPACE,
    "orphan_count",
    """reference string, row_count bigint, null_count bigint, orphan_count bigint,
       orphan_key_count bigint""",
)
STAR_CHECK = Table(
    model.QUALITY_NAMESPACE,
    "star_check",
    "check_name string, violations bigint, passed boolean",
)
OPERATIONAL_CHECK = Table(
    model.QUALITY_NAMESPACE,
    "operational_check",
    "table_name string, column_name string, check_name string, violations bigint, passed boolean",
)


def validate_tables(store: TableStore, tables: Sequence[Table]) -> None:
    """Store row counts, duplicate keys and orphan counts, and raise on a schema mismatch.

    `tables` must include every parent table referenced by their foreign keys.
    """
    table_dfs = store.read_all(tables)
    checks = {
        ROW_COUNT: constraints.row_counts,
        DUPLICATE_KEY: constraints.duplicate_keys,
        ORPHAN_COUNT: constraints.orphan_counts,
    }
    with spark_jobs(store.spark, len(checks) + 1) as submit:
        submit(require_declared_schemas, store, tables)
        for result_table, check in checks.items():
            submit(store.replace, result_table, check(table_dfs))


def validate_operational(store: TableStore) -> DataFrame:
    """Count primary, unique and foreign key violations; store and return the results.

    The `weather_day` check counts rows whose climate ID matches no climate row with the same date.
    """
    table_dfs = store.read_all(OPERATIONAL_TABLES)
    key_specs = [
        {"table_name": table.name, "column_name": column, "check_name": check_name}
        for table in table_dfs
        for check_name, columns in (
            ("primary_key", [table.primary_key]),
            ("unique", table.unique),
        )
        for column in columns
    ]
    duplicate_counts = (
        constraints.duplicate_keys(
            table_dfs, lambda table: [table.primary_key, *table.unique]
        )
        .groupBy("table_name", F.col("key_column").alias("column_name"))
        .agg(F.sum("row_count").alias("violations"))
    )
    declared_keys = literal_rows(
        store.spark, key_specs, ", ".join(f"{name} string" for name in key_specs[0])
    )
    key_checks = declared_keys.join(
        duplicate_counts, ["table_name", "column_name"], "left"
    )
    fk_checks = constraints.orphan_counts(table_dfs).selectExpr(
        "substring_index(reference, '.', 1) AS table_name",
        "substring_index(reference, '.', -1) AS column_name",
        "'foreign_key' AS check_name",
        "orphan_count AS violations",
    )
    weather_day_checks = (
        _count_weather_day_mismatches(
            table, table_dfs[table], column, table_dfs[parent]
        )
        for table in table_dfs
        for column, parent in table.foreign_keys.items()
        if parent in (model.TEMPERATURE, model.PRECIPITATION)
    )
    checks = union_all([key_checks, fk_checks, *weather_day_checks]).fillna(
        {"violations": 0}
    )
    store.replace(OPERATIONAL_CHECK, checks.selectExpr("*", "violations = 0 AS passed"))
    return store.read(OPERATIONAL_CHECK)


def validate_star(store: TableStore) -> DataFrame:
    """Validate the star schema's keys, grain and rating range; store and return the results."""
    facts = store.read(model.FACT_RATING)
    violations = union_all(
        [
            _count_key_violations(
                store.read(model.DIM_BUSINESS), "business_id", "business_key"
            ),
            _count_key_violations(
                store.read(model.DIM_REVIEW), "review_id", "review_key"
            ),
            _count_key_violations(
                store.read(model.DIM_ATMOSPHERIC_CONDITION), "date", "weather_day"
            ),
            _count_key_violations(facts, "review_id", "fact_grain"),
            _count_fact_violations(store, facts),
        ]
    )
    store.replace(STAR_CHECK, violations.selectExpr("*", "violations = 0 AS passed"))
    return store.read(STAR_CHECK)


def compute_daily_control_totals(store: TableStore) -> DataFrame:
    """Return daily fact counts, distinct fact ID counts and rating sums for comparing builds."""
    return (
        stored_facts(store)
        .groupBy("date")
        .agg(
            F.count("*").alias("fact_count"),
            F.count_distinct("fact_id").alias("fact_id_count"),
            F.sum("star").alias("star_sum"),
        )
    )


def build_refresh_report(
    store: TableStore, counts_before: Mapping[str, int], rebuilt: Sequence[Table]
) -> DataFrame:
    """Report each table's row count before and after a refresh, and whether it was rebuilt.

    For tables with weather foreign keys, `precipitation_sum` sums the referenced precipitation
    values. It serves as a control total for detecting stale references.
    """

    def sum_precipitation(table: Table, df: DataFrame) -> DataFrame:
        table_name_expr = f"'{table.name}' AS table_name"
        return df.selectExpr(table_name_expr, "sum(precipitation) AS precipitation_sum")

    layer = StoredLayer(store)
    with_weather = {
        table: layer.with_readings(table) for table in (model.REVIEW, model.CHECKIN)
    }
    with_weather[model.FACT_RATING] = stored_facts(store)
    metadata = [
        {
            "table_name": table.name,
            "rows_before": counts_before.get(table.name),
            "rebuilt": table in rebuilt,
        }
        for table in ALL_TABLES
    ]
    return (
        literal_rows(
            store.spark,
            metadata,
            "table_name string, rows_before bigint, rebuilt boolean",
        )
        .join(constraints.row_counts(store.read_all(ALL_TABLES)), "table_name")
        .join(
            union_all(starmap(sum_precipitation, with_weather.items())),
            "table_name",
            "left",
        )
        .selectExpr(
            "table_name",
            "rows_before",
            "row_count AS rows_after",
            "rebuilt",
            "precipitation_sum",
        )
    )


def _count_weather_day_mismatches(
    table: Table, df: DataFrame, column: str, climate_df: DataFrame
) -> DataFrame:
    reference_counts = df.groupBy(
        F.col(column).alias("id"), F.expr("date(date) AS date")
    ).count()
    return reference_counts.join(climate_df, ["id", "date"], "left_anti").selectExpr(
        f"'{table.name}' AS table_name",
        f"'{column}' AS column_name",
        "'weather_day' AS check_name",
        "sum(count) AS violations",
    )


def _count_key_violations(df: DataFrame, key: str, check_name: str) -> DataFrame:
    invalid_keys = df.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL")
    return invalid_keys.selectExpr(
        f"'{check_name}' AS check_name", "coalesce(sum(count), 0) AS violations"
    )


def _count_fact_violations(store: TableStore, facts: DataFrame) -> DataFrame:
    def build_lookup(column: str, dimension: Table) -> Lookup:
        keys = (
            store.read(dimension)
            .selectExpr(f"{dimension.primary_key} AS {column}")
            .distinct()
        )
        return Lookup(keys.withColumn(f"has_{column}", F.lit(True)), column, "left")

    foreign_keys = model.FACT_RATING.foreign_keys
    joined = lookup_join(
        facts, *(build_lookup(*fk) for fk in foreign_keys.items()), stored=True
    )
    rules = {
        "fact_references": " OR ".join(
            f"has_{column} IS NULL" for column in foreign_keys
        ),
        "star_range": "(star BETWEEN 1 AND 5) IS NOT TRUE",
    }
    aggs = {
        name: {"violations": F.count_if(F.expr(condition))}
        for name, condition in rules.items()
    }
    return aggregate_to_rows(joined, "check_name", aggs)
