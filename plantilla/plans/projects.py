"""Project staffing and cost. Bookings are pre-aggregated by employee and project to limit skew from shared accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from plantilla.operators.clean import distinct_rows
from plantilla.operators.ranking import rank_descending
from plantilla.operators.similarity import find_overlapping_sets
from plantilla.operators.skew import lookup_join
from plantilla.plans.cleansed import bookings, project_bookings, staff
from plantilla.schemas import KEY
from plantilla.sources.tables import Tables
from plantilla.workspace import materialize


def hours_by_person_and_project(bookings_df: DataFrame) -> DataFrame:
    return bookings_df.groupBy(KEY, "proyecto").agg(
        F.sum("horas_trabajadas").alias("horas"), count("*").alias("n_bookings")
    )


def summarize_projects(bookings_df: DataFrame) -> DataFrame:
    """Return each project's booking count, headcount and hours, plus its top contributor and their share of hours."""
    top_contributor = F.min(struct(-col("horas"), KEY))[KEY]
    return (
        hours_by_person_and_project(bookings_df)
        .groupBy("proyecto")
        .agg(
            F.sum("n_bookings").alias("n_bookings"),
            count("*").alias("n_people"),
            F.sum("horas").alias("total_horas"),
            top_contributor.alias("top_email"),
            try_divide(F.max("horas"), F.sum("horas")).alias("top_share"),
        )
    )


def allocate_salaries(employees: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Allocate salaries in proportion to booked hours and sum the cost by project and department."""
    hours = materialize(
        hours_by_person_and_project(bookings_df.where("horas_trabajadas > 0")).drop(
            "n_bookings"
        ),
        "hours",
    )
    totals = hours.groupBy(KEY).agg(F.sum("horas").alias("own_horas"))
    rates = employees.join(totals, KEY).select(
        KEY, "departamento", (col("sueldo") / col("own_horas")).alias("rate")
    )
    return (
        lookup_join(hours, rates, [KEY], spread_by=["proyecto"])
        .groupBy("proyecto", "departamento")
        .agg(
            count("*").alias("n_people"),
            F.sum("horas").alias("total_horas"),
            F.sum(col("horas") * col("rate")).alias("labor_cost"),
        )
    )


def rank_workloads(employees: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Rank employees by total hours within their department, with their project count and main project.

    Employees with no bookings are included.
    """
    project_sort_key = when(
        col("proyecto").isNotNull(), struct(-col("horas"), "proyecto")
    )
    totals = (
        hours_by_person_and_project(bookings_df)
        .groupBy(KEY)
        .agg(
            F.sum("horas").alias("total_horas"),
            count("proyecto").alias("n_proyectos"),
            F.min(project_sort_key)["proyecto"].alias("main_proyecto"),
        )
    )
    workloads = (
        employees.select(KEY, "departamento")
        .join(totals, KEY, "left")
        .fillna(0, ["total_horas", "n_proyectos"])
    )
    return rank_descending(
        materialize(workloads, "workloads"),
        ["departamento"],
        "total_horas",
        "workload_rank",
        [KEY],
    )


def find_overlapping_projects(bookings_df: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return project pairs that share at least ``min_shared`` employees, with the Jaccard index of their teams."""
    members = materialize(
        distinct_rows(bookings_df, ["proyecto", KEY]).toDF("set", "member"), "teams"
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    return find_overlapping_sets(members, min_shared).select(
        col("set_a").alias("proyecto_a"),
        col("set_b").alias("proyecto_b"),
        "n_shared",
        (col("n_shared") / union_size).alias("jaccard"),
    )


def project_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's headcount, hours and reliance on its top contributor."""
    return summarize_projects(bookings(Tables(spark, data_dir).assignments))


def project_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate salaries to projects in proportion to booked hours."""
    tables = Tables(spark, data_dir)
    return allocate_salaries(staff(tables.employees), bookings(tables.assignments))


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees within their department by total hours across all projects."""
    tables = Tables(spark, data_dir)
    return rank_workloads(staff(tables.employees), bookings(tables.assignments))


def project_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of projects with overlapping teams."""
    return find_overlapping_projects(
        project_bookings(Tables(spark, data_dir).assignments), min_shared
    )
