"""Small inputs built by the tests, with hand-derived expected results.

The names, amounts and dates are made up for the tests.  Dates, amounts and
budgets are strings so that cleaning is tested too.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from salesmetrics.sources.tables import SalesInputs

SALES = [
    ("2025-01-10 00:00:00", "  Juan  Perez ", "400", 1, "G1"),
    ("2025-01-20 00:00:00", "JUAN PEREZ", "200", 2, "G2"),
    ("2025-02-05 00:00:00", "juan perez", "100", 3, "G3"),
    ("2025-07-01 00:00:00", "Juan Perez", "100", 4, "G4"),
    ("2025-07-02 00:00:00", "Juan Perez", "50", 5, "G5"),
    ("2025-07-03 00:00:00", "Juan Perez", "50", 6, "G6"),
    ("2025-07-31 08:00:00", "Juan Perez", "100", None, "G7"),
    ("2025-01-15 00:00:00", "Ana Ruiz", "abc", 7, "G8"),
    ("2025-07-01 09:00:00", "Ana Ruiz", "70", 7, None),
    ("2025-07-02 00:00:00", "Ana Ruiz", "30", None, "G10"),
    ("2025-07-01 08:00:00", "Luis Gomez", "500", 8, None),
    ("2025-04-10 00:00:00", "Eva Diaz", "80", 9, "G12"),
    ("2025-01-05 00:00:00", "Raul Soto Lara", "60", 10, "G13"),
    ("2025-04-05 00:00:00", "Raul Soto Lara", "-60", 11, "G14"),
    ("2025-02-01 00:00:00", "Sol Vega", "40", None, "G15"),
    ("2025-02-02 00:00:00", None, "10", 12, "G16"),
]

GEO = [
    (1, "001 Juan Perez", "Monterrey", "Norte"),
    (2, "002 Ana Ruiz", "Merida", "Sur"),
    (3, "003 Luis Gómez", "Toluca", "Centro"),
    (4, "004 Eva Diaz", None, "Sur"),
    (5, "005 Raul Soto Lara", "Puebla", "Centro"),
    (6, "006Sol Vega", "Leon", "Centro"),
    (7, "007 JUAN PEREZ", "Cancun", "Sur"),
    (8, "008 Eva Diaz", "Oaxaca", "Sur"),
]

BUDGET = [
    (1, "PEREZ JUAN", "2000"),
    (2, "Ruiz Ana", "0"),
    (3, "SOTO LARA RAUL", "500"),
    (4, "VEGA SOL", "pending"),
    (5, "VEGA SOL", "900"),
]


def edge_inputs(spark: SparkSession, partitions: int = 3) -> SalesInputs:
    ops = spark.createDataFrame(
        [(f"file_{i % 2}.xlsx", i + 2, *row) for i, row in enumerate(SALES)],
        "file_name string, row_num bigint, op_ts_text string, seller string, revenue string, "
        "customer_no bigint, guide string",
    )
    ops = ops.selectExpr(
        "file_name", "row_num", "CAST(op_ts_text AS TIMESTAMP_NTZ) AS op_ts", "seller", "revenue",
        "customer_no", "guide", "TIMESTAMP_NTZ'2025-08-01 00:00:00' AS loaded_at",
        "CAST(NULL AS STRING) AS notes",
    ).repartition(partitions)
    geo = spark.createDataFrame(GEO, "row_ord bigint, seller_label string, city string, region string")
    budget = spark.createDataFrame(BUDGET, "row_ord bigint, seller_label string, budget string")
    return SalesInputs(ops, geo, budget)
