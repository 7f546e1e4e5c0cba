import pytest

from martshift.llm import queries
from tests.support.faults import losing_shuffle_output


def up_to_rounding(row: tuple) -> list:
    return [
        pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
        for value in row
    ]


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_join, queries.language_model_scores, queries.substring_dedup],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_folder, configure, query
):
    expected = sorted(query(spark, small_folder).collect())
    # Use more tasks than cores so that some tasks start only after the shuffle output is lost.
    num_tasks = spark.sparkContext.defaultParallelism + 2
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": num_tasks,
        }
    )
    with losing_shuffle_output(spark):
        result = sorted(query(spark, small_folder).collect())
    assert list(map(list, result)) == list(map(up_to_rounding, expected))
