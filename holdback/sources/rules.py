"""A built-in ``tax_rules`` table for ledgers that do not provide their own."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Colombian withholding rules: account description, rate, sign and tax return line.
# Descriptions must match the chart of accounts exactly, so two of them keep a space before "%".
STANDARD_RULES = """
SERVICIOS TRANSPORTE DE CARGA 1% | 0.01 | 1 | RF SERVICIOS
ARRENDAMIENTO BIENES MUEBLES 4% | 0.04 | 1 | RF ARRENDAMIENTOS
ARRENDAMIENTO BIENES RAICES 3.5% | 0.035 | 1 | RF ARRENDAMIENTOS
COMISIONES 11% | 0.11 | 1 | RF COMISIONES
COMPRAS 0.1% | 0.001 | 1 | RF COMPRAS
COMPRAS 2.5% | 0.025 | 1 | RF COMPRAS
COMPRAS 3.5% | 0.035 | 1 | RF COMPRAS
HONORARIOS 10% | 0.1 | 1 | RF HONORARIOS
HONORARIOS 11% | 0.11 | 1 | RF HONORARIOS
HONORARIOS 3.5% | 0.035 | 1 | RF HONORARIOS
OTROS INGRESOS TRIBUTARIOS 2.5% DECLARANTE | 0.025 | 1 | OTROS INGRESOS TRIBUTARIOS 2.5% DECLARANTE
OTROS INGRESOS TRIBUTARIOS DECLARANTES FIDEICOMISOS 2.5% | 0.025 | 1 | OTROS INGRESOS TRIBUTARIOS 2.5% DECLARANTE
PAGOS AL EXTERIOR 15% | 0.15 | 1 | PAGOS AL EXTERIOR 15%
PAGOS AL EXTERIOR 20% | 0.2 | 1 | PAGOS AL EXTERIOR 20%
RENDIMIENTOS FINANCIEROS 2.5% | 0.025 | 1 | RF RENDIMIENTOS FINANCIEROS
RENDIMIENTOS FINANCIEROS 4% | 0.04 | 1 | RF RENDIMIENTOS FINANCIEROS
RENDIMIENTOS FINANCIEROS 7% | 0.07 | 1 | RF RENDIMIENTOS FINANCIEROS
RETEFUENTE IVA PAGOS AL EXTERIOR 19% | 0.19 | 1 | RETEFUENTE IVA PAGOS AL EXTERIOR 19%
RETENCIONES PRACTICADAS EN EXCESO O INDEBIDAS | 0 | -1 | RETENCIONES PRACTICADAS EN EXCESO O INDEBIDAS
SERVICIOS 1% | 0.01 | 1 | RF SERVICIOS
SERVICIOS 2% | 0.02 | 1 | RF SERVICIOS
SERVICIOS 3.5% | 0.035 | 1 | RF SERVICIOS
SERVICIOS 4 % | 0.04 | 1 | RF SERVICIOS
SERVICIOS 6 % | 0.06 | 1 | RF SERVICIOS
"""


def standard_rules(spark: SparkSession) -> DataFrame:
    """Return the standard rules, for use as ``Ledger(spark, location, tax_rules=...)``."""
    rules = []
    for rule_no, line in enumerate(STANDARD_RULES.strip().splitlines(), start=1):
        description, rate, sign, concept = line.split(" | ")
        rules.append(
            struct(
                lit(rule_no).cast("long").alias("rule_no"),
                lit(description).alias("description"),
                lit(Decimal(rate)).cast("decimal(5,4)").alias("rate"),
                lit(int(sign)).alias("sign"),
                lit(concept).alias("concept"),
            )
        )
    # Literals have a known size, so joins broadcast them; rows parallelized from Python do not.
    return spark.range(1).select(inline(array(*rules)))
