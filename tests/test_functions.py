"""Column helpers: cipher, exact percent, integer codes, months, delimited text."""

import datetime as dt

from pyspark.sql import functions as F

from vitrina.functions.cipher import caesar_shift
from vitrina.functions.months import month_first_day, months_between_keys, shift_months
from vitrina.functions.numbers import code_as_int, percent_achieved
from vitrina.sources.delimited import format_records, parse_records
from vitrina.specs import PRICE, PRODUCT, TableSpec, Column


def cipher_rows(spark, rows):
    df = spark.createDataFrame(rows, "id int, msg string, lang string, mode string, step int")
    out = df.select("id", caesar_shift(F.col("msg"), F.col("lang"), F.col("mode"), F.col("step")).alias("r"))
    return {r.id: r.r for r in out.collect()}


def test_cipher_documented_example(spark):
    got = cipher_rows(spark, [(1, "Умом Россию не понять", "ru", "encrypt", 1)])
    assert got[1] == "Фнпн Спттйя ож рпоауэ"


def test_cipher_keeps_other_characters_and_wraps(spark):
    rows = [
        (1, "Zebra, ёЁ 42! 🙂", "en", "encrypt", 1),
        (2, "abc", " EN ", "encrypt", 27),
        (3, "abc", "en", "decrypt", 1),
        (4, "яЯ", "ru", "encrypt", -33),
        (5, "x", "de", "encrypt", 1),
        (6, None, "en", "encrypt", 1),
        (7, "x", "en", "shift", 1),
        (8, "x", "en", "encrypt", None),
    ]
    got = cipher_rows(spark, rows)
    assert got[1] == "Afcsb, ёЁ 42! 🙂"
    assert got[2] == "bcd"
    assert got[3] == "zab"
    assert got[4] == "юЮ"
    assert got[5] is None and got[6] is None and got[7] is None and got[8] is None


def test_cipher_round_trip(spark):
    text = "Съешь же ещё этих мягких французских булок, Quick brown fox! 12"
    enc = cipher_rows(spark, [(1, text, "ru", "encrypt", 45)])[1]
    dec = cipher_rows(spark, [(1, enc, "ru", "decrypt", 45)])[1]
    assert dec == text


def test_percent_is_exact_and_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(5, 0), (23, 80), (1, 16), (-23, 80), (1, 8), (0, 7), (None, 3), (2, None)], "f bigint, p bigint"
    )
    got = [r[0] for r in df.select(percent_achieved("f", "p")).collect()]
    assert got == [None, 28.8, 6.3, -28.8, 12.5, 0.0, None, None]


def test_code_as_int_is_strict(spark):
    df = spark.createDataFrame(
        [(" 0123 ",), ("12a",), ("1.5",), ("N/A",), ("",), (None,), ("99999999999",), ("-4",), ("12\n",), ("\t7",)], "c string"
    )
    got = [r[0] for r in df.select(code_as_int("c")).collect()]
    assert got == [123, None, None, None, None, None, None, -4, None, None]


def test_month_helpers():
    assert month_first_day("202105") == dt.date(2021, 5, 1)
    assert shift_months(dt.date(2021, 1, 31), -3) == dt.date(2020, 10, 1)
    assert months_between_keys(dt.date(2021, 3, 15), dt.date(2021, 6, 1)) == ["202103", "202104", "202105"]
    assert months_between_keys(dt.date(2021, 3, 1), dt.date(2021, 3, 31)) == []


TWO = TableSpec("two", (Column("code", "string", max_len=4), Column("n", "int")))


def parse(spark, lines, spec=TWO):
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no int, line string")
    return [tuple(r) for r in parse_records(df, spec).orderBy("line_no").select(*spec.names, "reasons").collect()]


def test_delimited_fields(spark):
    got = parse(
        spark,
        ['a;1', '"a;b";2\r', '"x""y";3', ';4', '"";5', 'a;', 'abcde;1', 'a;b', 'a;1;2', '"open;1', 'a"b;1', '"a"b;1', 'a;99999999999'],
    )
    assert got[0] == ("a", 1, None)
    assert got[1] == ("a;b", 2, None)
    assert got[2] == ('x"y', 3, None)
    assert got[3] == (None, 4, None)
    assert got[4] == ("", 5, None)
    assert got[5] == ("a", None, None)
    assert got[6][2] == "code:length"
    assert got[7][2] == "n:type"
    for bad in got[8:12]:
        assert bad[2] == "fields"
    assert got[12][2] == "n:type"


def test_delimited_round_trip(spark):
    spec = TableSpec("t", (Column("a", "int"), Column("b", "string"), Column("c", "string")))
    rows = [(1, "plain", ""), (None, 'q"uote', None), (-3, "semi;colon", "  spaced  "), (4, "", "x")]
    df = spark.createDataFrame(rows, "a int, b string, c string")
    lines = format_records(df, spec).withColumn("line_no", F.monotonically_increasing_id() + 1)
    back = parse_records(lines, spec).select("a", "b", "c", "reasons").collect()
    assert sorted(rows, key=str) == sorted([(r.a, r.b, r.c) for r in back], key=str)
    assert all(r.reasons is None for r in back)


def test_not_null_fields_of_price(spark):
    got = parse(spark, ["1;R001;1;10", ";R001;1;10", "1;;1;10", '1;"";1;10', "1;R001;12;10"], PRICE)
    assert got[0][-1] is None
    assert got[1][-1] == "material:null"
    assert got[2][-1] == "region:null"
    assert got[3][-1] is None
    assert got[4][-1] == "distr_chan:length"


def test_product_line_with_quotes(spark):
    got = parse(spark, ['2006597;245;35;F016;4;"Шампунь ""Зугу 1 л""; senlan"', "1000003;104"], PRODUCT)
    assert got[0] == (2006597, 245, 35, "F016", 4, 'Шампунь "Зугу 1 л"; senlan', None)
    assert got[1][-1] == "fields"


def test_monthly_slice_predicates_cover_each_row_once(spark, data_dir):
    from vitrina.sources.remote import OTHER_SLICE, monthly_slices

    lines = spark.read.parquet(str(data_dir / "odd" / "receipt_lines.parquet"))
    slices = monthly_slices("date", dt.date(2021, 1, 1), dt.date(2022, 1, 1))
    assert len(slices) == 13 and slices[-1][0] == OTHER_SLICE
    hits = F.lit(0)
    for _, predicate in slices:
        hits = hits + F.when(F.expr(predicate), 1).otherwise(0)
    counted = lines.select(hits.alias("hits")).groupBy("hits").count().collect()
    assert [(r.hits, r["count"]) for r in counted] == [(1, lines.count())]
