from spamlane.__main__ import main


def test_job_writes_its_result(spark, sf0001, tmp_path):
    main(["class_set", sf0001, str(tmp_path / "out")])
    assert sorted(r["label"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1]
