"""Odd cells and line ends: results worked out by hand."""

from pyspark.sql import functions as F

from tessera.functions.text import space_word_tokens
from tessera.operators.splits import poisson_copies
from tessera.plans import pages, wholesale


def column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("x"), "i").orderBy("i").select("x").collect()]


def test_words_keep_other_white_space(spark):
    assert column(spark, ["a b \r", "a  b ", "a \n", " "], space_word_tokens) == [["a", "b", "\r"], ["a", "", "b"], ["a", "\n"], []]


def test_a_cell_that_is_no_number_stays_in_its_place(spark):
    assert column(spark, ["1, 2,x,,4"], wholesale.point_values) == [[1.0, 2.0, None, 4.0]]


def test_features_are_plain_numbers(spark):
    # Made-up page rows: one feature differs.
    cells = ["NaN", "1d", "0x1p3", " 1", "Infinity", "1,5", "", "?", "-1.5e2", ".5"]
    lines = ["\t".join(f'"{x}"' for x in ["u", "1", "{}", "c", cell, *["0"] * 21, "1"]) for cell in cells]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    rows = pages.parse_page_rows(df).orderBy("line_no").collect()
    assert [r.ok for r in rows] == [False] * 7 + [True] * 3 and [r.features[0] for r in rows[7:]] == [0.0, -150.0, 0.5]


def test_boilerplate_must_be_one_json_object(spark, tmp_path):
    # Made-up page rows.
    docs = ['{""title"":""a"",""body"":""b""}', '{""title"":""a""} junk', "{'title':'a'}", '{""title"":""a""},{""title"":""b""}', "none"]
    lines = ["\t".join(['"u"', '"1"', f'"{d}"', *['"0"'] * 24]) for d in docs]
    spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string").write.parquet(
        f"{tmp_path}/page_rows.parquet")
    rows = pages.boilerplate_expand(spark, str(tmp_path), f"{tmp_path}/out").orderBy("line_no").collect()
    assert [(r.title, r.body) for r in rows] == [("a", "b")] + [(None, None)] * 4


def test_copies_have_no_upper_limit(spark):
    mean = spark.range(2000).select(F.avg(poisson_copies("id", 90.0, 3))).first()[0]
    assert abs(mean - 90) < 1
