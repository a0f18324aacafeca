"""How measurement lines are converted: odd cells read by the full rules, and code that Java compiles."""

from pyspark.sql import functions as F

from wafermill.functions.cells import _DIGITS_FROM, _DIGITS_TO, _DOUBLE_PATTERN, _INT_PATTERN, TRIM_CHARS
from wafermill.functions.cells import parse_double, parse_int, split_cells, trim_cell
from wafermill.operators.parse import parse_measurement_lines, touched_wafer_cells, with_positions

JAVA_COMPILES_UP_TO = 8000  # bytes of one method

CORES = ["", "5", "-5", "+5", "007", "-0", "0", "1.0", "1.", ".5", "-.5", "-.", ".", "-", "--", "+", "2147483647", "2147483648",
         "-2147483648", "1e3", "9.9E+37", "1e999", "-1e999", "1.5d", "1f", "1L", "0x1p-3", "-0x1p-3", "0x1", "nan", "NaN",
         "-NaN", "inf", "-inf", "+inf", "-Infinity", "Infinity", "infinity", "-infinity", "n/a", "１", "٣", "1_0", "1 2", "1/2", "µA"]
PADS = [("", ""), (" ", ""), ("", " "), ("\t", "\t"), ("", "\x00"), ("\x1f", ""), (" ", ""), ("", "　"), ("", "\x7f")]


def test_short_ways_agree_with_the_rules(spark):
    cells = [(a + c + b,) for c in CORES for a, b in PADS] + [(None,)]
    trimmed = F.btrim("cell", F.lit(TRIM_CHARS))
    digits = F.translate(trimmed, _DIGITS_FROM, _DIGITS_TO)
    df = spark.createDataFrame(cells, "cell string").select(
        "cell", trim_cell("cell").alias("t"), trimmed.alias("t_rule"),
        parse_int("cell").alias("i"), F.when(digits.rlike(_INT_PATTERN), digits.try_cast("int")).alias("i_rule"),
        parse_double("cell").alias("d"), F.when(trimmed.rlike(_DOUBLE_PATTERN), trimmed.try_cast("double")).alias("d_rule"),
    )
    wrong = df.where("not (t <=> t_rule and i <=> i_rule and d <=> d_rule)").collect()
    assert wrong == []


def test_split_drops_empty_cells_at_the_end_only(spark):
    lines = {"": [""], ",": [], ",,,": [], "a": ["a"], "a,": ["a"], ",a": ["", "a"], ",,a,b,,": ["", "", "a", "b"], "a, ": ["a", " "]}
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_cells("line").alias("c")).collect()
    assert {r.line: r.c for r in rows} == lines


def test_conversion_stays_small_enough_to_be_compiled(spark):
    names = F.split(F.lit("lot,wafer,x,y,measurement,value,yield"), ",")
    lines = spark.range(10).select(
        F.col("id").alias("load_id"), F.concat(F.lit("A,1,0,0,m,"), F.col("id").cast("string")).alias("line"), names.alias("names"))
    rows = parse_measurement_lines(with_positions(lines, "test_data"))
    stages = rows._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < JAVA_COMPILES_UP_TO


def test_touched_wafers_need_only_two_cells(spark):
    texts = ["A,1,0,0,m,1", " A ,\t1,x,y,,", "A, ", "A,,0,0,m,1", "A,,", "A", "", ",,", ",1,0,0,m,1"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "load_id long, line string").withColumn(
        "names", F.split(F.lit("lot,wafer,x,y,measurement,value"), ","))
    lines = with_positions(lines, "test_data")
    whole = parse_measurement_lines(lines).where("touched").select("load_id", "lot", "wafer").collect()
    assert len(whole) == 5 and sorted(touched_wafer_cells(lines).select("load_id", "lot", "wafer").collect()) == sorted(whole)
