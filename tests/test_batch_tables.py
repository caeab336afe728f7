"""Batches show up in all created tables or in none, whatever is cut off or repeated."""

from pyspark.sql import types as T

from shredkit.sinks.batch_tables import BatchTables

SCHEMA = T.StructType([T.StructField("NAME", T.StringType(), True, {"maxLength": 5}), T.StructField("N", T.IntegerType())])


def test_batches_show_in_all_tables_or_none(spark, tmp_path):
    tables = BatchTables(spark, "batch_tables_test", {"A": SCHEMA, "B": SCHEMA}, str(tmp_path))
    tables.create()
    rows = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], SCHEMA)

    def seen():
        return [tables.read(t).count() for t in "AB"]

    assert seen() == [0, 0] and tables.read("A").columns == ["NAME", "N"]
    assert tables.read("A").schema["NAME"].metadata == {"maxLength": 5}
    first = tables.new_load(0)
    tables.write(rows, "A", first)  # cut off before the other table
    assert seen() == [0, 0] and not tables.is_finished(0)
    again = tables.new_load(0)
    for t in "AB":
        tables.write(rows.select("N", "NAME"), t, again)
    assert seen() == [0, 0]
    tables.finish(0, again)
    assert seen() == [3, 3] and tables.is_finished(0)
    tables.write(rows, "B", first)
    tables.finish(0, first)  # a second attempt that finishes late
    assert seen() == [3, 3]
    tables.create()  # leaves tables and rows alone
    tables.write(rows.limit(1), "A", "1-a")
    tables.finish(1, "1-a")
    assert seen() == [4, 3]
