"""Model dependency and lineage analysis across the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.catalog.listings import RELATION_NAME_COLUMNS
from martwright.operators.lineage import ModelGraph
from martwright.warehouse.sources import INFO_TABLES, MODEL_REFS


def model_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort models into build levels and find those blocked by dependency cycles.

    Models at the same level can be built in parallel. Blocked models have no level.
    """
    return ModelGraph(MODEL_REFS.read(spark, data_dir)).build_levels()


def model_circular_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dependencies within and between cycles, including those that block builds."""
    return ModelGraph(MODEL_REFS.read(spark, data_dir)).circular_refs()


def model_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each model to all of its direct and transitive upstream sources."""
    return ModelGraph(MODEL_REFS.read(spark, data_dir)).sources_by_model()


def missing_parent_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every model that depends, directly or transitively, on a dropped relation."""
    refs = MODEL_REFS.read(spark, data_dir)
    tables = INFO_TABLES.read(spark, data_dir).select(
        "table_id", *RELATION_NAME_COLUMNS
    )
    parent_ids = refs.select(col("parent_id").alias("table_id")).distinct()
    impacted_models = ModelGraph(refs).downstream_of(
        parent_ids.join(tables, "table_id", "left_anti")
    )
    return tables.join(impacted_models, col("table_id") == col("model_id")).select(
        *tables.columns, "hops", col("origin_id").alias("missing_id")
    )
