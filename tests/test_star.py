"""Facts and dimensions: joined back they are the clean lines, and every combination has one key."""

from __future__ import annotations

import os

from depotline.plans import star
from tests.conftest import assert_same_rows, data_dir, duck, rows_of


def test_joined_tables_are_the_clean_lines(spark, work_root):
    got = star.star_schema_build(spark, data_dir("odd"), work_root)
    expected = duck("odd").sql(star.STAR_LINES_SQL)
    assert_same_rows(rows_of(got.select(*expected.columns).collect()), rows_of(expected.fetchall()))
    facts = spark.read.parquet(os.path.join(work_root, "facts"))
    for name, columns in star.DIMENSIONS.items():
        assert not set(columns) & set(facts.columns)
        dimension = spark.read.parquet(os.path.join(work_root, f"{name}_dimension"))
        rows = dimension.count()
        assert rows == dimension.select(*columns).distinct().count() == dimension.select(f"{name}_key").distinct().count()


def test_equal_combinations_share_a_key_and_nulls_are_values(spark, work_root):
    lines = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, "a", "b"), (4, None, None), (5, "A", None), (6, "a ", None)], "id int, x string, y string")
    star.write_dimension(lines, ["x", "y"], "key", os.path.join(work_root, "d"))
    keyed = star.with_key(lines, spark.read.parquet(os.path.join(work_root, "d")), ["x", "y"])
    keys = dict(keyed.select("id", "key").collect())
    assert keyed.columns == ["id", "key"] and len(keys) == 6
    assert keys[1] == keys[2] and len(set(keys.values())) == 5
