"""Test that operators return the same rows when lost shuffle files force recomputation."""

import pytest

from fleetlake.llm import queries
from tests.kills import losing_shuffle_files
from tests.llm.corpus import assert_same_tuples, collect_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.perplexity_verdicts,
        queries.packed_token_files,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, sample_dir, setting, query
):
    expected = collect_tuples(query(spark, sample_dir))
    # Use more tasks than cores so that some tasks in a stage read their input before the file loss and others after it.
    setting(
        "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism + 3)
    )
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_files(spark):
        assert_same_tuples(collect_tuples(query(spark, sample_dir)), expected)
