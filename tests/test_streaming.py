import pytest
from pyspark.sql import functions as F

from urbanpulse.streaming import bronze as B

def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a b", "c;(d)", "e\tf="])
    assert B.sanitize_columns(df).columns == ["a_b", "cd", "ef"]
    with pytest.raises(B.ColumnNameCollision):
        B.sanitize_columns(spark.createDataFrame([(1, 2)], ["a b", "a_b"]))


def test_kafka_options_accept_both_spellings():
    got = B.kafka_options({"kafka.bootstrap.servers": "h:1", "sasl_mechanism": "PLAIN"})
    assert got == {"startingOffsets": "latest", "kafka.bootstrap.servers": "h:1",
                   "kafka.sasl.mechanism": "PLAIN"}


def test_only_bronze_layer_is_written(spark):
    df = spark.readStream.format("rate").load()
    with pytest.raises(ValueError):
        B.write_bronze(df, {"datasource": "a", "dataset": "b", "layer": "silver"}, "/unused")


def test_subscribe_matches_whole_topic_name(spark):
    df = spark.createDataFrame([("bikes.x",), ("xbikes.x",), ("buses.y",)], "topic string")
    got = [r.topic for r in B.subscribe(df, r"(bikes|buses)\..*").orderBy("topic").collect()]
    assert got == ["bikes.x", "buses.y"]
    assert B.strip_frame(F.lit(b"\x00\x00\x00\x00\x07ab")) is not None
