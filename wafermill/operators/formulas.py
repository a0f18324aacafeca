"""Converting readings by the formulas of their test items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafermill.functions.cells import is_finite
from wafermill.functions.formulas import formula_column, parse_formula
from wafermill.session import join_small


def apply_item_formulas(test_data: DataFrame, test_items: DataFrame, item_rows: int | None = None) -> DataFrame:
    """Each catalogued reading with its item's formula, whether it is supported, and its result.

    The catalog's distinct formulas are read on the driver. Formulas that
    differ in their numbers only share one expression, so the plan grows with
    the number of different forms, not with items or readings.
    """
    spark = test_data.sparkSession
    forms: dict[tuple, int] = {}
    rows = []
    for (text,) in test_items.select("formula").distinct().collect():
        formula = parse_formula(text)
        if formula is not None:
            rows.append((text, forms.setdefault(formula.form, len(forms)), formula.numbers))
    known = spark.createDataFrame(rows, "formula string, _form int, _numbers array<double>")

    items = test_items.select("project_id", F.col("item").alias("measurement"), "formula")
    items = join_small(items, known, "formula", "left", rows=len(rows))
    readings = join_small(test_data, items, ["project_id", "measurement"], rows=item_rows)
    result = F.lit(None).cast("double")
    if forms:
        cases = F
        for form, number in forms.items():
            cases = cases.when(F.col("_form") == number, formula_column(form, F.col("value"), F.col("_numbers")))
        result = F.when(is_finite("value"), cases)
    return readings.select(
        "project_id", "lot", "wafer", "x", "y", "measurement", "value", "formula",
        F.col("_form").isNotNull().alias("supported"), result.alias("result"),
    )
