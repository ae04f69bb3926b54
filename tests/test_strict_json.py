"""Only strict JSON counts, and members of another type are null."""

from pyspark.sql.types import ArrayType, StructType

from fareflow.functions import jsontext as J
from fareflow.sources import landing

# Made-up request bodies and offer files, broken on purpose.
BODIES = {
    '{"a": 1}': True,
    ' {"a": null} ': True,
    "{'a': 1}": False,
    '{"a": NaN}': False,
    '{"a": Infinity}': False,
    '{"a": True}': False,
    '{"a": 1} x': False,
    '{"a": 1, "a": 2}': False,
    "": False,
}


def test_only_strict_json_counts(spark):
    rows = spark.createDataFrame([(t,) for t in BODIES], "t string")
    got = {r.t: r.ok for r in rows.select("t", J.is_object(J.parse("t")).alias("ok")).collect()}
    assert got == BODIES
    files = spark.createDataFrame([("k", None, "[{'a': 1}]"), ("l", None, '[{"a": NaN}]'), ("m", None, "[{}]")],
                                  "file_name string, landed_at timestamp, content string")
    assert {r.file_name: r.n_offers for r in landing.file_check(files).collect()} == {"k": None, "l": None, "m": 1}


def test_members_of_another_type_are_null(spark):
    kind = ArrayType(StructType.fromDDL("id string, n bigint, price struct<total: string, currency: string>, codes array<string>"))
    text = (
        '[{"id": 7, "n": "7", "price": {"total": 12.5, "currency": {"x": 1}}, "codes": ["A", 1, null]},'
        ' {"id": "b", "n": 2, "price": {"total": "12.5", "currency": "EUR"}, "codes": []}, {"price": 3, "codes": "A"}]'
    )
    found = spark.createDataFrame([(text,)], "t string").select(J.typed("t", kind).alias("v")).head().v
    assert [r.asDict(recursive=True) for r in found] == [
        {"id": None, "n": None, "price": {"total": None, "currency": None}, "codes": ["A", None, None]},
        {"id": "b", "n": 2, "price": {"total": "12.5", "currency": "EUR"}, "codes": []},
        {"id": None, "n": None, "price": None, "codes": None},
    ]
