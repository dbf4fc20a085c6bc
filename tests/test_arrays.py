from pyspark.sql import functions as F

from urbanpulse.operators import arrays as A
from urbanpulse.plans import arrays as P


def test_summarize_arrays(spark):
    df = spark.createDataFrame([(1, [1, 4, 4, 5, 1, 2, 5, 7]), (2, [])],
                               "k int, a array<int>")
    got = {r.k: (r.mean, r.min_value, r.max_value)
           for r in A.summarize_arrays(df, "a", ["k"]).collect()}
    assert got == {1: (3.625, 1, 7), 2: (0.0, None, None)}


def test_tidy_arrays(spark):
    df = spark.createDataFrame([(1, [1, 4, 4, 5, 1, 2, 5, 7]), (2, [0, -1, 2, 3, -6, 4, -2, -2]),
                                (3, [])], "k int, gaps array<int>")
    got = {r.k: (r.distinct_gaps, r.split_gaps)
           for r in A.tidy_arrays(df, "gaps", ["k"]).collect()}
    assert got[1][0] == [1, 4, 5, 2, 7]
    assert got[2][1] == [0, 2, 3, 4, -1, -6, -2, -2]
    assert got[3] == ([], [])


def test_consecutive_differences(spark):
    df = spark.createDataFrame([(1, [10, 15, 5]), (2, [3]), (3, [])], "k int, m array<int>")
    got = {r.k: r.d for r in df.select("k", A.consecutive_differences("m").alias("d")).collect()}
    assert got == {1: [5, -10], 2: [], 3: []}


def test_shift_map_values(spark):
    df = spark.createDataFrame([(1, {"A": 2, "B": 1})], "k int, m map<string,int>")
    got = A.shift_map_values(df, "m", 100, ["k"]).collect()[0].shifted
    assert got == {"A": 102, "B": 101}


def test_position_index(spark):
    df = spark.createDataFrame([(1, "albacete"), (2, ""), (3, None), (4, "a😀a")],
                               "id int, name string")
    got = {(r.id, r.character): r.positions for r in A.position_index(df, "id", "name").collect()}
    assert got == {(1, "a"): [0, 3], (1, "l"): [1], (1, "b"): [2], (1, "c"): [4],
                   (1, "e"): [5, 7], (1, "t"): [6], (4, "a"): [0, 2], (4, "😀"): [1]}


def test_listing_name_index_matches_brute_force(spark, tables_dir):
    got = {(r.id, r.character): list(r.positions)
           for r in P.listing_name_index(spark, tables_dir).collect()}
    expected = {}
    for r in spark.read.parquet(f"{tables_dir}/listings.parquet").where(
            F.col("name").isNotNull()).collect():
        for i, ch in enumerate(r.name):
            expected.setdefault((r.id, ch), []).append(i)
    assert got == expected
