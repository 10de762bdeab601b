"""Cross-table integrity checks on the stored output of a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxintake.functions.lists import join_or_null
from rxintake.functions.patients import PATIENT_KEY, attribute_columns
from rxintake.message import DISPENSATION_KEY, GUID
from rxintake.names import quoted
from rxintake.operators.align import TypedColumn, union_aligned
from rxintake.operators.profile import profile_leaves
from rxintake.plans.outputs import BATCH, read_output
from rxintake.plans.tables import (
    LEADING_COLUMNS,
    MESSAGES,
    PATIENTS,
    PRODUCTS,
    STAMP,
    row_key,
)


def check_tables(
    tables: Mapping[str, DataFrame], batch_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the keys that violate each uniqueness or referential integrity rule, without joins.

    * ``repeated``: the key is duplicated within a table.
    * ``orphaned``: the key is in a child table but not in the messages table.
    * ``missing``: the key is in the messages table but not in a child table or, for a patient
      key, the patient table. Products are expected only when the message ID and GUID are set.
    * ``differing``: a child table's operation or dates do not match the messages table.

    Each distinct value of ``batch_columns`` is checked as a separate batch.
    """
    keyed_tables = {name: df for name, df in tables.items() if name != PATIENTS}
    has_message = _n_rows(MESSAGES) > 0
    has_ids = F.col("messageID").isNotNull() & F.col(GUID).isNotNull()
    rules = {(name, "repeated"): _n_rows(name) > 1 for name in keyed_tables}
    for name in keyed_tables:
        if name != MESSAGES:
            is_expected = has_message & has_ids if name == PRODUCTS else has_message
            is_present = _n_rows(name) > 0
            differs = _values(name) != _values(MESSAGES)
            rules[name, "orphaned"] = ~is_expected & is_present
            rules[name, "missing"] = is_expected & ~is_present
            rules[name, "differing"] = has_message & is_present & differs
    common_columns = [
        c
        for c in LEADING_COLUMNS
        if all(TypedColumn.of(df, c).exists for df in keyed_tables.values())
    ]
    row_hash = F.xxhash64(F.to_json(F.array(*common_columns)))
    results = [
        _count_violations(
            keyed_tables, batch_columns, DISPENSATION_KEY, row_hash, rules
        )
    ]
    if PATIENTS in tables:
        patients = {PATIENTS: tables[PATIENTS]}
        related_tables = {MESSAGES: tables[MESSAGES], **patients}
        attributes = [
            quoted(name) for name in attribute_columns(tables[PATIENTS].columns)
        ]
        missing_rule = {(PATIENTS, "missing"): _n_rows(PATIENTS) == 0}
        duplicate_rule = {(PATIENTS, "repeated"): _n_rows(PATIENTS) > 1}
        results.append(
            _count_violations(
                related_tables, batch_columns, [PATIENT_KEY], F.lit(0), missing_rule
            )
        )
        if attributes:
            results.append(
                _count_violations(
                    patients, batch_columns, attributes, F.lit(0), duplicate_rule
                )
            )
    return reduce(DataFrame.union, results)


def check_stamps(
    tables: Mapping[str, DataFrame], batch_columns: Sequence[str]
) -> DataFrame:
    """Count ``stale`` rows left by an earlier run, in the same format as :func:`check_tables`.

    Intended for batches loaded by a single run. Streams and replays add rows with later timestamps.
    """
    timestamps = [
        tables[name].select(*batch_columns, F.lit(name).alias("output"), STAMP)
        for name in tables
    ]
    runs = (
        reduce(DataFrame.union, timestamps)
        .groupBy(*batch_columns, "output", STAMP)
        .count()
    )
    is_latest = F.col(STAMP).eqNullSafe(
        F.max(STAMP).over(Window.partitionBy(*batch_columns))
    )
    stale_counts = runs.withColumn(
        "n_stale", F.when(is_latest, 0).otherwise(F.col("count"))
    )
    return stale_counts.groupBy(
        *batch_columns, "output", F.lit("stale").alias("rule")
    ).agg(F.sum("count").alias("n_keys"), F.sum("n_stale").alias("n_breaches"))


def describe_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the type, value count and total length of each output's populated leaf fields.

    ``path`` is the field's path in the message. The row with an empty path holds the row count.
    """

    def profile_output(name: str, df: DataFrame) -> DataFrame:
        stats = df.agg(F.lit("").alias("path"), F.count("*").alias("n_values"))
        if df.columns:
            leaf_stats = (
                profile_leaves(df.drop(STAMP)).where("n_values > 0").drop("n_rows")
            )
            stats = leaf_stats.unionByName(stats, allowMissingColumns=True)
        return stats.select(F.lit(name).alias("output"), "*")

    profiles = [profile_output(name, df) for name, df in outputs.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), profiles)


def build_legacy_listing(products: DataFrame, prescribers: DataFrame) -> DataFrame:
    """List published products in the legacy layout, with wrapper structs as ``field=value``."""

    def format_struct_array(df: DataFrame, column: str) -> Column:
        (field,) = df.schema[column].dataType.elementType.names
        items = F.transform(
            column, lambda item: F.concat(F.lit(f"{field}="), item[field])
        )
        return join_or_null(items).alias(f"{column}s")

    join_keys = ["batch_day", *DISPENSATION_KEY]
    product_columns = [
        format_struct_array(products, "site"),
        format_struct_array(products, "dayperiod"),
    ]
    prescriber_details = prescribers.select(
        *join_keys,
        format_struct_array(prescribers, "type"),
        format_struct_array(prescribers, "name"),
    )
    return products.select(*join_keys, "compoundsID", STAMP, *product_columns).join(
        prescriber_details, join_keys, "left"
    )


def compare_loads(
    old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two loads of the same envelopes, e.g. before changing the job or its options.

    Returns one row per column of each table in both loads, excluding the load timestamp.
    ``n_matched`` counts the keys in both loads, and ``n_different`` those where the column
    differs. Values are compared in a common type. A column missing from one side has a null
    type and null values on that side.
    """
    common_tables = [name for name in old if name in new]
    return reduce(
        DataFrame.union,
        [_compare_table(name, old[name], new[name]) for name in common_tables],
    )


def count_published(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Count the rows, distinct GUIDs and distinct patient keys in each catalog table.

    A distinct count is null if the table lacks that column.
    """

    def count_table(name: str) -> DataFrame:
        table = spark.table(name)

        def count_distinct_or_null(column: str) -> Column:
            return F.count_distinct(column) if column in table.columns else F.lit(None)

        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            count_distinct_or_null("dispensationGUID").cast("bigint").alias("n_guids"),
            count_distinct_or_null(PATIENT_KEY).cast("bigint").alias("n_patient_keys"),
        )

    return reduce(DataFrame.union, map(count_table, table_names))


def count_products_per_message(
    spark: SparkSession, folders: Sequence[str]
) -> DataFrame:
    """Count the matching product rows for each row in the batches' messages tables."""
    join_keys = [BATCH, *DISPENSATION_KEY]
    detail_columns = ["operation", PATIENT_KEY]
    messages = read_output(
        spark,
        folders,
        MESSAGES,
        _string_columns_ddl(*DISPENSATION_KEY, *detail_columns),
    )
    products = read_output(
        spark, folders, PRODUCTS, _string_columns_ddl(*DISPENSATION_KEY)
    )
    counts = products.groupBy(*join_keys).agg(F.count("*").alias("n_product_rows"))
    return (
        messages.select(*join_keys, *detail_columns)
        .join(counts, join_keys, "left")
        .fillna(0, "n_product_rows")
    )


def _n_rows(table: str) -> Column:
    return F.col(quoted(table, "n_rows"))


def _values(table: str) -> Column:
    return F.col(quoted(table, "values"))


def _count_violations(
    tables: Mapping[str, DataFrame],
    batch_columns: Sequence[str],
    key_columns: Sequence[str],
    value: Column,
    rules: Mapping[tuple[str, str], Column],
) -> DataFrame:
    """Count the keys that violate each rule, per batch.

    A rule is a predicate on each table's row count and min/max of ``value`` for a key.
    """

    def summarize_table(table: str) -> Column:
        table_value = F.when(F.col("table") == table, F.col("value"))
        value_range = F.array(F.min(table_value), F.max(table_value)).alias("values")
        return F.struct(F.count(table_value).alias("n_rows"), value_range).alias(table)

    tagged = [
        df.select(
            *batch_columns,
            *key_columns,
            F.lit(name).alias("table"),
            value.alias("value"),
        )
        for name, df in tables.items()
    ]
    rule_counts = [
        F.struct(
            F.lit(table).alias("output"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("n_keys"),
            F.count_if(is_violated).alias("n_breaches"),
        )
        for (table, rule), is_violated in rules.items()
    ]
    key_stats = (
        reduce(DataFrame.union, tagged)
        .groupBy(*batch_columns, *key_columns)
        .agg(*map(summarize_table, tables))
    )
    batch_stats = key_stats.groupBy(*batch_columns).agg(
        F.array(*rule_counts).alias("findings")
    )
    return batch_stats.select(*batch_columns, F.inline("findings"))


def _compare_table(table: str, old: DataFrame, new: DataFrame) -> DataFrame:
    combined = union_aligned(
        old.withColumn("side", F.lit("old")), new.withColumn("side", F.lit("new"))
    )
    column_names = [name for name in combined.columns if name not in ("side", STAMP)]
    row = F.struct(*map(quoted, column_names))
    pairs = combined.groupBy(*map(quoted, row_key(table, column_names))).agg(
        *[
            F.min(F.when(F.col("side") == side, row)).alias(side)
            for side in ("old", "new")
        ]
    )
    old_row, new_row = F.col("old"), F.col("new")
    is_matched = old_row.isNotNull() & new_row.isNotNull()
    old_types = dict(old.dtypes)
    new_types = dict(new.dtypes)
    column_diffs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(old_types.get(name)).cast("string").alias("old_type"),
            F.lit(new_types.get(name)).cast("string").alias("new_type"),
            F.count_if(is_matched & ~old_row[name].eqNullSafe(new_row[name])).alias(
                "n_different"
            ),
        )
        for name in column_names
    ]
    totals = pairs.agg(
        F.array(*column_diffs).alias("columns"),
        F.count_if(is_matched).alias("n_matched"),
        F.count_if(new_row.isNull()).alias("n_only_old"),
        F.count_if(old_row.isNull()).alias("n_only_new"),
    )
    return totals.select(
        F.lit(table).alias("output"), F.inline("columns"), *totals.columns[1:]
    )


def _string_columns_ddl(*columns: str) -> str:
    return ", ".join(f"{column} string" for column in columns)
