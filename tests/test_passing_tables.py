"""Jobs of several steps leave only what their result reads."""

from __future__ import annotations

import pytest

from tripline.operators.graph import connected_components
from tripline.operators.storage import passing_tables, path_exists, stored


def folder(df) -> str:
    return df.inputFiles()[0].rsplit("/", 1)[0]


def test_only_the_newest_table_stays(spark):
    before = stored(spark.range(3), "test-passing")
    with passing_tables(spark) as drop_earlier:
        first = stored(before, "test-passing")
        drop_earlier()
        assert first.count() == 3
        edges = stored(first.selectExpr("id + 1 AS src", "id AS dst"), "test-passing")
        gone = [folder(first), folder(edges)]
        result = stored(connected_components(edges), "test-passing")
        drop_earlier()
    assert not any(path_exists(spark, path) for path in gone)
    assert {tuple(r) for r in result.collect()} == {(n, 0) for n in range(4)}
    assert before.count() == 3  # made outside of the job


def test_a_failed_step_leaves_its_input(spark):
    with pytest.raises(ZeroDivisionError), passing_tables(spark) as drop_earlier:
        first = stored(spark.range(3), "test-passing")
        drop_earlier()
        stored(first, "test-passing")
        raise ZeroDivisionError
    assert first.count() == 3
    assert path_exists(spark, folder(stored(spark.range(1), "test-passing")))
