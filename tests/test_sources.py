from pyspark.sql import functions as F

from rarescore.sources.exports import PREP_FEATURES, export_schema, read_export, read_table


def test_csv_export_round_trip_with_declared_schema(spark, sf0001, scratch):
    train = read_table(spark, sf0001, "prep_train")
    path = f"{scratch}/prep_train.csv"
    train.write.option("header", "true").csv(path)
    back = read_export(spark, path, export_schema(PREP_FEATURES, labelled=True), fmt="csv")
    assert back.schema == train.schema
    assert sorted(back.collect()) == sorted(train.collect())


def test_declared_schema_keeps_export_order(spark, sf0001):
    train = read_table(spark, sf0001, "bank_train")
    assert train.columns[0] == "id" and train.columns[-1] == "target"
    assert train.columns[1:3] == ["var3", "var15"] and train.columns[-2] == "var38"
    assert dict(train.dtypes)["amt_1"] == "double" and dict(train.dtypes)["flag_1"] == "int"
    assert train.where(F.col("id").isNull()).count() == 0
