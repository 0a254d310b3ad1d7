"""Inputs that must make a run fail, and fail early with a clear message."""

import random

import pytest
from pyspark.sql import functions as F

from fixtures import edge_inputs
from salesmetrics.functions.sheets import SheetNamesExhausted, name_stem, number_repeats, shaped_name
from salesmetrics.operators import projection
from salesmetrics.operators.base import ColumnClashError, prepare_sales
from salesmetrics.plans.report import EmptyBaseError, write_report
from salesmetrics.session import work_dir
from salesmetrics.sources.tables import MissingColumnsError, SalesInputs, read_table


def test_missing_path_names_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="operations.parquet"):
        read_table(spark, str(tmp_path), "operations")


def test_missing_column_lists_missing_and_available(spark):
    i = edge_inputs(spark)
    bad = SalesInputs(i.operations.drop("guide"), i.sites.drop("region", "city"), i.budgets)
    with pytest.raises(MissingColumnsError, match="operations has no guide .it has .*seller.*seller_sites has no city, region"):
        prepare_sales(bad)


def test_clashing_transaction_column(spark):
    i = edge_inputs(spark)
    with pytest.raises(ColumnClashError):
        prepare_sales(SalesInputs(i.operations.withColumn("region", F.lit("x")), i.sites, i.budgets))


def test_empty_base_fails_projection_and_writes_nothing(spark):
    i = edge_inputs(spark)
    p = prepare_sales(SalesInputs(i.operations.where(F.lit(False)), i.sites, i.budgets))
    with pytest.raises(Exception, match="no rows"):
        projection.projection_total(p).collect()
    out = work_dir(spark, "empty_report")
    with pytest.raises(EmptyBaseError):
        write_report(spark, p, out)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def test_repeated_sheet_names_are_numbered():
    long = "Comercializadora del Bajio Norte SA"[:31]
    assert number_repeats(["ANA", "LUIS", "ANA", "ANA_1", "ANA"]) == ["ANA", "LUIS", "ANA_1", "ANA_1_1", "ANA_2"]
    assert number_repeats([long] * 12)[-1] == long[:28] + "_11"
    assert number_repeats([]) == []
    with pytest.raises(SheetNamesExhausted, match="ANA"):
        number_repeats(["ANA"] * 1001)


def test_names_can_be_numbered_by_stem(spark):
    """Numbering each stem alone gives what numbering all keys together gives."""
    rng = random.Random(11)
    keys = sorted({"".join(rng.choices(["A", "_1", "_", "/", "B" * 13, "_12"], k=rng.randrange(1, 6))) for _ in range(600)})
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", shaped_name(F.col("k")).alias("s"))
    rows = rows.select("k", "s", name_stem(F.col("s")).alias("stem")).orderBy("k").collect()
    apart = {}
    for r in rows:
        apart.setdefault(r.stem, []).append(r)
    alone = {r.k: name for group in apart.values() for r, name in zip(group, number_repeats(r.s for r in group))}
    assert [alone[r.k] for r in rows] == number_repeats(r.s for r in rows)
