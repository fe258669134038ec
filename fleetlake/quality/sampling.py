"""Reproducible stratified sampling of Bronze for manual inspection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT_RULES, QualityRules
from fleetlake.functions.clock import ingestion_date
from fleetlake.operators.cleaning import label_raw_positions
from fleetlake.operators.joins import broadcast_if_small, null_safe_join
from fleetlake.schemas import POSITION_COLUMNS
from fleetlake.sources.workspace import materialize

_STRATUM_COLUMNS = ["route", "data_particao"]


def draw_stratified_sample(
    bronze_files: DataFrame,
    rows_per_stratum: int = 20,
    seed: int = 0,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Sample ``rows_per_stratum`` rows per route and ingestion date from a file-backed table, without replacement.

    Rows are ranked by a hash of their file name and row index (``lot``), so exact duplicates are sampled
    independently and the same files give the same sample. The first scan counts hashes per log-scale bucket to
    find the few buckets that hold each stratum's lowest hashes. The second scan sorts only the rows in those buckets.
    """
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), 1
    )
    positions = label_raw_positions(
        bronze_files.select(*POSITION_COLUMNS, row_hash.alias("lot")), rules
    ).select("*", ingestion_date(), F.floor(F.log1p("lot")).alias("magnitude"))
    stratum_window = Window.partitionBy(_STRATUM_COLUMNS)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("magnitude")) - F.col(
        "count"
    )
    candidate_buckets = materialize(
        positions.groupBy(*_STRATUM_COLUMNS, "magnitude")
        .count()
        .withColumns(
            {
                "stratum_rows": F.sum("count").over(stratum_window),
                "lower_lots": preceding_rows,
            }
        )
        .filter(F.col("lower_lots") < rows_per_stratum)
    )
    return (
        null_safe_join(
            positions,
            broadcast_if_small(candidate_buckets),
            [*_STRATUM_COLUMNS, "magnitude"],
        )
        .withColumn("draw_no", F.row_number().over(stratum_window.orderBy("lot")))
        .filter(F.col("draw_no") <= rows_per_stratum)
        .select(*_STRATUM_COLUMNS, "draw_no", "stratum_rows", *POSITION_COLUMNS)
    )
