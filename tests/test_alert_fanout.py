"""What a micro-batch leaves in the folder sinks; the scored rows are made up for the test."""

from pyspark.sql import functions as F

from vigil.streaming.job import AlertFanout, read_batches
from vigil.streaming.keyed import SCORED_SCHEMA


def test_few_alerts_of_many_groups_take_few_files(spark, tmp_path):
    values = {
        "seq": F.col("n"), "id": F.col("n"), "user_id": F.col("n") % 7, "card_type": F.lit("gold"), "window_type": F.lit("SUM"),
        "agg_value": F.lit(9.5), "rule_amount": F.lit(5.0), "rule_seq": F.lit(0), "alert": F.col("n") % 2 == 0, "was_alert": F.lit(False),
        "topic_partition": F.lit(0), "topic_offset": F.col("n"),
    }
    rows = spark.range(400).withColumnRenamed("id", "n").select(*[values[c].alias(c) for c in SCORED_SCHEMA.names])
    groups = 5 * spark.sparkContext.defaultParallelism
    sinks = {name: tmp_path / name for name in ("alerts_path", "sink_path", "daily_path")}
    AlertFanout(**{name: str(path) for name, path in sinks.items()}, console=False)(rows.repartition(groups), 0)
    for path in sinks.values():
        assert 0 < len(list(path.glob("batch=0/part-*"))) <= spark.sparkContext.defaultParallelism
    assert sorted(r.seq for r in read_batches(spark, str(sinks["alerts_path"])).collect()) == list(range(0, 400, 2))
    assert read_batches(spark, str(sinks["daily_path"])).agg(F.sum("alerts")).first()[0] == 200
