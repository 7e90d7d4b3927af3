"""Employee lists: territories covered and management chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.hierarchy import management_chains
from ledgerview.operators.joins import join_lookup


def employee_territories_list(
    employees: DataFrame, employee_territories: DataFrame, territories: DataFrame
) -> DataFrame:
    """Distinct (employee, territory) pairs with names, padding removed.

    Territory ids are text compared exactly, so leading zeros matter; pairs
    whose employee or territory is not on file are dropped.
    """
    pairs = employee_territories.select("employeeid", "territoryid").distinct()
    staff = employees.select("employeeid", "lastname", "firstname")
    places = territories.select(
        "territoryid",
        F.rtrim("territorydescription").alias("territorydescription"),
        "regionid",
    )
    return join_lookup(join_lookup(pairs, staff, "employeeid"), places, "territoryid").select(
        "employeeid", "lastname", "firstname", "territoryid", "territorydescription", "regionid"
    )


def employee_reporting_chain(employees: DataFrame) -> DataFrame:
    """Each employee's managers (nearest first), chain depth and top manager."""
    return management_chains(employees)
