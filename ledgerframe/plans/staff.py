"""Staff, department and project reports and table changes.

Reports aggregate each child table on its own before joining it to its parent,
so a department with many staff and many projects never multiplies the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import mean_money, full_name, trim_lower
from ledgerframe.operators.graph import chain_roots
from ledgerframe.operators.ranking import rank_desc

HIGH_SALARY = 60000
MEDIUM_SALARY = 50000


def _dec0(precision: int, scale: int):
    return F.lit(0).cast(f"decimal({precision},{scale})")


def employee_extract(staff: DataFrame, departments: DataFrame, inactive: str = "Inactive") -> DataFrame:
    """The staff extract in the employee table's layout; NULL where it supplies nothing.

    Inactive employees leave their department, so theirs is not supplied either.
    """
    named = staff.join(departments.select("dept_id", "dept_name"), "dept_id", "left")
    left_it = F.coalesce(F.col("status") == inactive, F.lit(False))
    return named.select(
        "employee_id", "first_name", "last_name", F.when(~left_it, F.col("dept_name")).alias("department"),
        "salary", "hire_date", "status",
    )


def employee_details(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Each employee with department name, location and a salary grade."""
    grade = (
        F.when(F.col("salary") > HIGH_SALARY, "High")
        .when(F.col("salary") > MEDIUM_SALARY, "Medium")
        .otherwise("Standard")
    )
    return staff.join(departments.select("dept_id", "dept_name", "location"), "dept_id", "left").select(
        "employee_id",
        full_name("first_name", "last_name").alias("employee_name"),
        "salary", "dept_id", "dept_name", "location",
        grade.alias("salary_grade"),
    )


def staff_per_dept(staff: DataFrame) -> DataFrame:
    """Headcount and salary aggregates per non-NULL dept_id."""
    return staff.where(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("employee_count"),
        mean_money("salary").cast("decimal(14,2)").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").alias("total_salaries"),
    )


def projects_per_dept(projects: DataFrame) -> DataFrame:
    return projects.where(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("project_count"),
        F.sum("budget").alias("project_budget"),
    )


def dept_statistics(departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Headcount and salary statistics for every department, empty ones included."""
    return departments.join(staff_per_dept(staff), "dept_id", "left").select(
        "dept_id", "dept_name",
        F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("employee_count"),
        "avg_salary",
        F.col("max_salary").cast("decimal(10,2)"),
        F.col("min_salary").cast("decimal(10,2)"),
    )


def project_overview(projects: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Each project with its department and the department's team size."""
    depts = departments.select("dept_id", "dept_name", "location").join(
        staff_per_dept(staff).select("dept_id", "employee_count"), "dept_id", "left"
    )
    joined = projects.join(depts.withColumnRenamed("dept_id", "_d"), F.col("dept_id") == F.col("_d"), "left")
    return joined.select(
        "project_id", "project_name", "budget",
        F.col("_d").cast("int").alias("dept_id"),
        "dept_name", "location",
        F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("team_size"),
    )


def dept_summary(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    """Per department: headcount, payroll, project count and project budget."""
    return (
        departments.join(staff_per_dept(staff), "dept_id", "left")
        .join(projects_per_dept(projects), "dept_id", "left")
        .select(
            "dept_id", "dept_name",
            F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("total_employees"),
            F.coalesce("total_salaries", _dec0(20, 2)).cast("decimal(20,2)").alias("total_salaries"),
            F.coalesce("project_count", F.lit(0)).cast("bigint").alias("total_projects"),
            F.coalesce("project_budget", _dec0(22, 2)).cast("decimal(22,2)").alias("total_project_budget"),
        )
    )


def dept_dashboard(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> DataFrame:
    """Per department: location, headcount, average salary, projects, without fan-out."""
    return (
        departments.join(staff_per_dept(staff), "dept_id", "left")
        .join(projects_per_dept(projects), "dept_id", "left")
        .select(
            "dept_id", "dept_name", "location",
            F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("employee_count"),
            F.coalesce("avg_salary", _dec0(14, 2)).cast("decimal(14,2)").alias("avg_salary"),
            F.coalesce("project_count", F.lit(0)).cast("bigint").alias("active_projects"),
        )
    )


def high_budget_projects(projects: DataFrame, departments: DataFrame,
                         threshold: int = 75000, critical: int = 150000) -> DataFrame:
    """Projects above ``threshold``, marked critical above ``critical``."""
    return (
        projects.where(F.col("budget") > threshold)
        .join(departments.select("dept_id", "dept_name"), "dept_id", "left")
        .select(
            "project_id", "project_name", "budget", "dept_name",
            F.when(F.col("budget") > critical, "critical").otherwise("standard").alias("budget_status"),
        )
    )


def employee_workload(staff: DataFrame, assignments: DataFrame) -> DataFrame:
    """Average hours per assignment and salary rank within the department."""
    hours = assignments.groupBy("employee_id").agg(
        F.round(F.avg("hours_worked"), 2).cast("decimal(9,2)").alias("avg_hours_worked")
    )
    rankable = staff.where(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
    ranked = rank_desc(rankable.select("employee_id", "dept_id", "salary"), "salary", "salary_rank", by=["dept_id"])
    return (
        staff.join(hours, "employee_id", "left")
        .join(ranked.select("employee_id", "salary_rank"), "employee_id", "left")
        .select(
            "employee_id",
            full_name("first_name", "last_name").alias("employee_name"),
            "dept_id", "salary", "avg_hours_worked",
            F.coalesce("salary_rank", F.lit(1)).cast("bigint").alias("salary_rank"),
        )
    )


def project_effort(projects: DataFrame, assignments: DataFrame, min_hours: int = 150) -> DataFrame:
    """Projects with more than ``min_hours`` logged hours, with distinct staff."""
    per_project = assignments.groupBy("project_id").agg(
        F.sum("hours_worked").alias("total_hours"),
        F.count_distinct("employee_id").alias("employee_count"),
    )
    return (
        per_project.where(F.col("total_hours") > min_hours)
        .join(projects.select("project_id", "project_name"), "project_id")
        .select(
            "project_id", "project_name",
            F.col("total_hours").cast("decimal(15,1)"),
            F.col("employee_count").cast("bigint"),
        )
    )


def dept_pay_profile(staff: DataFrame, max_floor: int = 100000, min_cap: int = 50000) -> DataFrame:
    """Per department (NULL its own group): headcount, average, top earner, clamped extremes."""
    # Top earner order: NULL salaries first, then highest salary, then lowest id.
    top = F.max(F.struct(
        F.col("salary").isNull().alias("no_salary"),
        F.col("salary"),
        (-F.col("employee_id")).alias("neg_id"),
        full_name("first_name", "last_name").alias("name"),
    ))
    grouped = staff.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("total_employees"),
        mean_money("salary").cast("decimal(14,2)").alias("average_salary"),
        top.alias("top"),
        F.max("salary").alias("_max"),
        F.min("salary").alias("_min"),
    )
    return grouped.select(
        "dept_id",
        F.col("total_employees").cast("bigint"),
        "average_salary",
        F.when(F.col("dept_id").isNotNull(), F.col("top.name")).alias("highest_paid_employee"),
        F.greatest(F.col("_max"), F.lit(max_floor).cast("decimal(10,2)")).cast("decimal(10,2)").alias("adjusted_max_salary"),
        F.least(F.col("_min"), F.lit(min_cap).cast("decimal(10,2)")).cast("decimal(10,2)").alias("adjusted_min_salary"),
    )


def employee_manager(staff: DataFrame) -> DataFrame:
    """Each employee beside the name of their direct manager."""
    managers = staff.select(
        F.col("employee_id").alias("manager_id"),
        full_name("first_name", "last_name").alias("manager_name"),
    )
    return staff.join(managers, "manager_id", "left").select(
        "employee_id",
        full_name("first_name", "last_name").alias("employee_name"),
        "manager_id", "manager_name",
    )


def reporting_chain(staff: DataFrame) -> DataFrame:
    """Top of each employee's management chain and the number of levels above them."""
    roots = chain_roots(staff.select(F.col("employee_id").alias("node"), F.col("manager_id").alias("parent")))
    return staff.select("employee_id").join(
        roots.select(F.col("node").alias("employee_id"), "root_id", "depth"), "employee_id", "left"
    ).select("employee_id", "root_id", F.col("depth").cast("int"))


def reconcile_staff_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Only the unmatched rows between staff and departments, labelled by side."""
    staff_only = staff.join(departments.select("dept_id"), "dept_id", "left_anti").select(
        F.lit("staff_only").alias("side"), "employee_id", "dept_id"
    )
    dept_only = departments.join(
        staff.select("dept_id").where(F.col("dept_id").isNotNull()), "dept_id", "left_anti"
    ).select(F.lit("department_only").alias("side"), F.lit(None).cast("bigint").alias("employee_id"), "dept_id")
    return staff_only.unionByName(dept_only)


def staff_tenure(staff: DataFrame, as_of: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Completed years of service at ``as_of``; negative for future hires.

    An anniversary of 29 February falls on 1 March in common years.
    """
    at = F.lit(as_of)
    years = F.when(
        F.col("hire_date") <= at, F.timestamp_diff("YEAR", F.col("hire_date"), at)
    ).otherwise(-F.timestamp_diff("YEAR", at, F.col("hire_date")))
    return staff.select("employee_id", "hire_date", years.cast("int").alias("tenure_years"))


def apply_salary_raise(staff: DataFrame, pct: str = "1.10", below: int = 50000) -> DataFrame:
    """Next staff table with the raise applied, plus ``salary_before`` and ``changed``.

    Qualifying rows: status (trimmed, lower-cased) ``active`` and salary below
    ``below``; NULL status or salary never qualifies.
    """
    qualifies = F.coalesce(
        (trim_lower("status") == "active") & (F.col("salary") < below), F.lit(False)
    )
    raised = F.round(F.col("salary") * F.lit(pct).cast("decimal(4,2)"), 2).cast("decimal(10,2)")
    return staff.select(
        *[F.when(qualifies, raised).otherwise(F.col("salary")).alias("salary") if c == "salary" else F.col(c)
          for c in staff.columns],
        F.col("salary").alias("salary_before"),
        qualifies.alias("changed"),
    )


def archive_split(staff: DataFrame, status: str = "Inactive") -> tuple[DataFrame, DataFrame]:
    """(moved, remaining): rows whose status equals ``status`` exactly, and the rest."""
    moves = F.coalesce(F.col("status") == status, F.lit(False))
    return staff.where(moves), staff.where(~moves)


def delete_cascade(parent_name: str, parent: DataFrame, parent_key: str, pred,
                   children: list[tuple[str, DataFrame, str, str]]):
    """Delete parent rows matching ``pred`` and every child row referring to them.

    ``children`` holds (name, table, foreign key column, child id column).
    Returns (next parent, {name: next child}, deleted) where ``deleted`` has
    (table_name, row_id). Every target is chosen before anything is removed.
    """
    targets = parent.where(F.coalesce(pred, F.lit(False))).select(F.col(parent_key).alias("_key"))
    next_parent = parent.join(targets, F.col(parent_key) == F.col("_key"), "left_anti")
    deleted = targets.select(F.lit(parent_name).alias("table_name"), F.col("_key").cast("bigint").alias("row_id"))
    next_children = {}
    for name, child, fk, child_id in children:
        doomed = child.join(targets, F.col(fk) == F.col("_key"), "left_semi")
        next_children[name] = child.join(targets, F.col(fk) == F.col("_key"), "left_anti")
        deleted = deleted.unionByName(
            doomed.select(F.lit(name).alias("table_name"), F.col(child_id).cast("bigint").alias("row_id"))
        )
    return next_parent, next_children, deleted
