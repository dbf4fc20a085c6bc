import pytest
from pyspark.sql import functions as F

from urbanpulse.sources.fs import list_files
from urbanpulse.sources.releases import (NothingReleased, Publisher, current_table, replace_table,
                                         released_tables)


def ids(spark, folder):
    return sorted(r[0] for r in current_table(spark, folder).collect())


def test_a_table_can_be_replaced_by_rows_of_its_own(spark, tmp_path):
    folder = str(tmp_path / "numbers")
    with pytest.raises(NothingReleased):
        current_table(spark, folder)
    replace_table(spark.range(6), folder)
    replace_table(current_table(spark, folder).where("id % 2 = 0"), folder)
    assert ids(spark, folder) == [0, 2, 4]
    replace_table(current_table(spark, folder).where("id < 0"), folder)
    assert ids(spark, folder) == [] and set(released_tables(spark, folder)) == {"table"}


def test_a_failed_replacement_keeps_the_table(spark, tmp_path):
    folder = str(tmp_path / "numbers")
    replace_table(spark.range(3), folder)
    with pytest.raises(Exception, match="no such row"):
        replace_table(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(
            F.raise_error(F.lit("no such row")).cast("long"))), folder)
    assert ids(spark, folder) == [0, 1, 2]


def test_a_publisher_removes_only_its_own_old_releases(spark, tmp_path):
    folder = str(tmp_path / "numbers")
    first = replace_table(spark.range(1), folder)
    publish = Publisher(folder, keep=2)
    for n in range(2, 7):
        publish(spark.range(n))
        assert ids(spark, folder) == list(range(n))
    left = [x.rsplit("/", 1)[-1] for x in list_files(spark, folder, include_folders=True)]
    assert len(left) == 3 and left[0] == first.rsplit("/", 1)[-1]
