"""CSV scan: trimming, blank and NA as null, inference after normalisation."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from funnelchurn.sources.csv import csv_scan


def test_blank_and_na_are_null_and_types_follow(spark, scratch_dir):
    path = os.path.join(scratch_dir, "telco.csv")
    with open(path, "w") as f:
        f.write("customerID,tenure,TotalCharges,Churn,Flag\n")
        f.write("A-1, 12 ,1.5, Yes ,TRUE\n")
        f.write("A-2,0, ,No,false\n")
        f.write("A-3,3,NA,No,\n")
        f.write("A-4,4,,NA,True\n")
    df = csv_scan(spark, path)
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types == {"customerID": T.StringType(), "tenure": T.LongType(),
                     "TotalCharges": T.DoubleType(), "Churn": T.StringType(),
                     "Flag": T.BooleanType()}
    rows = sorted(df.collect())
    assert [r.TotalCharges for r in rows] == [1.5, None, None, None]
    assert [r.Churn for r in rows] == ["Yes", "No", "No", None]
    assert rows[0].tenure == 12


def test_explicit_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "s.csv")
    with open(path, "w") as f:
        f.write("a,b\n1d,x\n2.5, y\n")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.StringType())])
    assert {tuple(r) for r in csv_scan(spark, path, schema).collect()} == {(None, "x"), (2.5, "y")}


def test_quoted_text_numbers_and_times_survive(spark, scratch_dir):
    path = os.path.join(scratch_dir, "deals")
    os.mkdir(path)
    schema = T.StructType([T.StructField(n, t) for n, t in (
        ("id", T.StringType()), ("note", T.StringType()), ("amount", T.DoubleType()),
        ("at", T.TimestampType()), ("day", T.TimestampNTZType()), ("absent", T.IntegerType()))])
    with open(os.path.join(path, "1.csv"), "w", newline="") as f:
        f.write('id,note,amount,at,day,more\n'
                '007,"said ""yes"", twice",1.5E7,2024-03-10T02:30:00.123456+01:00,2024-03-10T02:30:00.000001,x\n'
                '"0,8"," two\nlines\r\n",-2,2024-03-10 01:30:00.123456,,\n')
    with open(os.path.join(path, "2.csv"), "w", newline="") as f:
        f.write('id,note,amount,at,day,more\r\n12345678901234567890,back\\slash,,2024-03-10,NA,\r\n')
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            found = csv_scan(spark, path, schema).selectExpr(
                "id", "note", "amount", "unix_micros(at) % 86400000000", "cast(day AS string)", "absent")
            assert {tuple(r) for r in found.collect()} == {
                ("007", 'said "yes", twice', 1.5e7, 5_400_123_456, "2024-03-10 02:30:00.000001", None),
                ("0,8", "two\nlines", -2.0, 5_400_123_456, None, None),
                ("12345678901234567890", "back\\slash", None, 0, None, None)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
