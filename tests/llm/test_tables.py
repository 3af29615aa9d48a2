"""Tests for broadcast join selection and the cleanup of materialized DataFrames."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from swellframe.llm.tables import broadcast_if_small, stored, stored_meanwhile


@pytest.mark.parametrize(("count", "is_broadcast"), [(100, True), (101, False)])
def test_broadcast_depends_on_row_count_not_file_size(
    spark, capsys, count, is_broadcast
):
    excluded_df = broadcast_if_small(
        stored(spark.range(count), "dropped"), max_rows=100
    )
    remaining_df = spark.range(200).join(excluded_df, "id", "left_anti")
    remaining_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    assert remaining_df.count() == 200 - count


def test_temporary_materialization_deletes_only_its_own_directory(spark):
    with stored_meanwhile(spark.range(5), "numbers") as temp_df:
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parents[1]
        materialized_df = stored(temp_df, "numbers")
        assert temp_dir.exists()
    assert not temp_dir.exists()
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3, 4]
