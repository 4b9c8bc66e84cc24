import pytest


def test_an_unreadable_snapshot_table_is_not_started_anew(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from sparkrecipes.sources.snapshots import read_latest, upsert

    rows = spark.createDataFrame([("a", 1)], "user string, n int")
    (tmp_path / "empty").mkdir()
    with pytest.raises(AnalysisException):
        upsert(rows, str(tmp_path / "empty"), ["user"])
    path = str(tmp_path / "new")
    assert upsert(rows, path, ["user"]) == 0
    assert upsert(spark.createDataFrame([("b", 2)], rows.schema), path, ["user"]) == 1
    assert {tuple(r) for r in read_latest(spark, path).collect()} == {("a", 1), ("b", 2)}
