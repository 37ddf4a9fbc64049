from pyspark.sql import functions as F

from spamlane.operators import emails as E
from spamlane.operators.positions import number_rows


def test_positions_match_row_number_across_partitions(spark):
    rows = [(i * 7 % 1013, "f%d" % (i % 3)) for i in range(1013)]
    df = spark.createDataFrame(rows, "k long, g string").repartition(7)
    got = number_rows(df, ["k"], ["g"], pos_col="pos", global_pos_col="gpos", num_partitions=5).collect()
    by_group = {}
    for k, g in sorted(rows, key=lambda r: (r[1], r[0])):
        by_group.setdefault(g, []).append(k)
    flat = [(g, k) for g in sorted(by_group) for k in by_group[g]]
    for r in got:
        assert by_group[r["g"]].index(r["k"]) == r["pos"]
        assert flat.index((r["g"], r["k"])) == r["gpos"]


def test_frequency_labels(spark):
    def index(labels):
        df = spark.createDataFrame([(i, l) for i, l in enumerate(labels)], "msg_id long, label string")
        out = E.frequency_label_index(df.withColumn("batch_no", F.lit(0)), ["batch_no"]).collect()
        return {r["label"]: r["label_index"] for r in out}

    assert index(["spam", "spam", "ham"]) == {"spam": 0, "ham": 1}
    assert index(["ham", "ham", "spam"]) == {"ham": 0, "spam": 1}
    assert index(["spam", "ham"]) == {"ham": 0, "spam": 1}


def test_split_is_repeatable_and_near_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "msg_id")
    a = E.split(df.repartition(3), 7).filter("is_train")
    b = E.split(df.repartition(11), 7).filter("is_train")
    assert a.count() == b.count() == a.join(b, "msg_id").count()
    assert abs(a.count() / 20000 - 0.8) < 0.01
