"""Typed view over staff records delivered as all-string columns.

Casts follow the conventions of a Hive-style typed view: char and varchar
columns are cut to their length, numbers that do not parse become null, and no
row is ever dropped or raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.numbers import text_to_number, text_to_smallint


def typed_staff(raw: DataFrame) -> DataFrame:
    """``char(1)``, ``varchar(10)``, ``smallint``, ``double`` and ``float`` columns
    from the raw strings; ``emp_id`` becomes a bigint."""
    return raw.select(
        F.col("emp_id").try_cast("bigint").alias("emp_id"),
        "name",
        "job_title",
        "department",
        F.substring("full_or_part_time", 1, 1).alias("full_or_part_time"),
        F.substring("salary_or_hour", 1, 10).alias("salary_or_hour"),
        text_to_smallint(F.col("typical_hours")).alias("typical_hours"),
        text_to_number(F.col("annual_salary"), "double").alias("annual_salary"),
        text_to_number(F.col("hourly_rate"), "float").alias("hourly_rate"),
    )


def pay_number(text: Column) -> Column:
    """A pay text such as ``$90,024.00`` as double; null if it is no plain number without
    ``$``, ``,`` and the spaces around it."""
    plain = F.trim(F.regexp_replace(text, "[$,]", ""))
    return F.when(plain.rlike(r"^[0-9]+(\.[0-9]+)?\z"), plain.try_cast("double"))


def department_payroll(staff: DataFrame, weeks: int = 52) -> DataFrame:
    """Yearly pay per ``department`` and ``salary_or_hour``, from the pay texts as delivered.

    Salaried staff get their annual salary, hourly staff their rate times typical hours
    times ``weeks``. Pay is unknown where a text it needs is no number or the kind of pay
    is another; ``n_unknown`` counts these, and sums and means are over the rest.
    """
    kind = F.col("salary_or_hour")
    pay = F.when(kind == "Salary", pay_number(F.col("annual_salary"))).when(
        kind == "Hourly", pay_number(F.col("hourly_rate")) * pay_number(F.col("typical_hours")) * weeks
    )
    return staff.withColumn("_pay", pay).groupBy("department", "salary_or_hour").agg(
        F.count("*").alias("n_staff"), F.count_if(F.col("_pay").isNull()).alias("n_unknown"),
        F.sum("_pay").alias("total_pay"), F.avg("_pay").alias("avg_pay"),
    )
