"""Data quality checks that validate the feed against the quality rules and the declared record schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules
from fleetlake.functions.clock import ingestion_date, utc_date
from fleetlake.functions.json_values import json_type
from fleetlake.functions.rules import has_coordinates, outside, too_fast
from fleetlake.operators.cleaning import apply_position_schema
from fleetlake.schemas import API_RECORD, POSITION_KEY
from fleetlake.sources.pages import MAP_RECORD_TYPE, explode_records, parse_pages


def count_rule_failures(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count failing rows per ingestion date and rule. Unlike routing, this checks each row against every rule."""
    positions = apply_position_schema(bronze).select("*", ingestion_date())
    has_key = F.col("id_veiculo").isNotNull() & F.col("timestamp_posicao").isNotNull()
    failure_conditions = {
        "vehicle_present": F.col("id_veiculo").isNull(),
        "time_parses": F.col("timestamp_posicao").isNull(),
        "coordinates_present": ~has_coordinates(),
        "on_grid": has_coordinates() & outside(rules.box),
        "speed_present": F.col("velocidade").isNull(),
        "speed_limit": too_fast(rules.max_speed),
        # Count every row with a key as a failure, then subtract the unique keys below. This needs only one
        # aggregation by key, whereas flagging the duplicate rows would also need a join.
        "key_unique": has_key,
    }
    failure_counts = positions.groupBy("data_particao").agg(
        F.count("*").alias("rows_checked"),
        *(F.count_if(cond).alias(name) for name, cond in failure_conditions.items())
    )
    unique_key_adjustments = (
        positions.filter(has_key)
        .groupBy(*POSITION_KEY)
        .agg(F.count("*").alias("rows"), F.min("data_particao").alias("data_particao"))
        .filter(F.col("rows") == 1)
        .select("data_particao", F.lit(-1).alias("key_unique"))
    )
    return (
        failure_counts.unionByName(unique_key_adjustments, allowMissingColumns=True)
        .groupBy("data_particao")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows_checked", *failure_conditions))
        )
        .unpivot(
            ["data_particao", "rows_checked"],
            list(failure_conditions),
            "rule_name",
            "rows_failed",
        )
        .select("data_particao", "rule_name", "rows_checked", "rows_failed")
        .withColumn("passed", F.col("rows_failed") == 0)
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count API records and pages per fetch date, field and JSON type. Absent declared fields get type ``missing``."""
    declared_fields = F.lit(API_RECORD.names)
    record = F.col("record")
    # A page has few distinct record schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        parse_pages(pages, MAP_RECORD_TYPE)
        .select(
            "page_id", utc_date("fetched_at").alias("fetch_date"), explode_records()
        )
        .groupBy(
            "page_id",
            "fetch_date",
            F.map_keys(record).alias("field_name"),
            F.transform(F.map_values(record), json_type).alias("json_type"),
        )
        .agg(F.count("*").alias("records"))
    )
    present_fields = F.array_distinct(F.arrays_zip("field_name", "json_type"))
    missing_fields = F.transform(
        F.array_except(declared_fields, "field_name"),
        lambda name: F.struct(
            name.alias("field_name"), F.lit("missing").alias("json_type")
        ),
    )
    return (
        schema_counts.select(
            "page_id",
            "fetch_date",
            "records",
            F.inline(F.concat(present_fields, missing_fields)),
        )
        .withColumn("is_declared", F.col("field_name").isin(API_RECORD.names))
        .groupBy("fetch_date", "field_name", "json_type", "is_declared")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("page_id").alias("page_count"),
        )
    )
