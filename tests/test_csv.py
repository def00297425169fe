from tablewright.sources.tables import read_csv, write_csv


def test_texts_that_look_like_null_are_kept(spark, tmp_path):
    rows = [(0, None), (1, "\\N"), (2, "\\\\N"), (3, ""), (4, " \\N"), (5, 'a;"b"\n\\N'), (6, "N"), (7, "\\")]
    table = spark.createDataFrame(rows, "i int, t string")
    write_csv(table, str(tmp_path / "t"), sep=";")
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), table.schema, sep=";").collect())) == rows
