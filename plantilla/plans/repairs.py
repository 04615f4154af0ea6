"""Suggested corrections for typos and formatting errors in source values. Sources are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, lower, struct, trim, when

from plantilla.functions.parsing import parse_date_lenient, parse_iso_date
from plantilla.functions.text import is_not_blank, normalize_email
from plantilla.operators.joins import union_all
from plantilla.operators.similarity import nearest_within_one_edit
from plantilla.operators.skew import lookup_join
from plantilla.plans.quality import COUNT_NAMES, Sources, count_emails
from plantilla.schemas import KEY, LOAD_ORDER
from plantilla.sources.tables import ASSIGNMENTS, EMPLOYEES, REVIEWS, Tables
from plantilla.workspace import materialize

LABEL_COLUMNS = {
    EMPLOYEES: ["departamento", "puesto"],
    ASSIGNMENTS: ["proyecto", "rol"],
    REVIEWS: ["rendimiento"],
}

_EMAIL_PADDING = " \t\N{NO-BREAK SPACE}"


def suggest_email_repairs(sources: Sources) -> DataFrame:
    """Suggest the closest employee email within an edit distance of 1 for each unmatched email.

    Matching ignores case and surrounding whitespace, so a ``distance`` of 0 means that only those differ. Ties are
    broken by choosing the lexicographically smallest email.
    """
    emails = count_emails(sources).where(col(KEY).contains("@"))
    is_known = col(COUNT_NAMES[EMPLOYEES]) > 0
    n_rows = col(COUNT_NAMES[ASSIGNMENTS]) + col(COUNT_NAMES[REVIEWS])
    normalized_key = normalize_email(KEY, _EMAIL_PADDING).alias("text")
    emails = materialize(
        emails.select(
            KEY, normalized_key, is_known.alias("known"), n_rows.alias("n_rows")
        ),
        "emails",
    )

    # For each normalized email, keep the smallest employee email and flag whether any unmatched email maps to it.
    groups = emails.groupBy("text").agg(
        F.min(when(col("known"), col(KEY))).alias("label"),
        bool_or(~col("known")).alias("wanted"),
    )
    groups = materialize(groups, "forms")
    candidates = groups.where(col("label").isNotNull())
    exact = candidates.where("wanted").select("text", "label", lit(0).alias("distance"))
    fuzzy = nearest_within_one_edit(
        groups.where(col("label").isNull()), candidates
    ).withColumn("distance", lit(1))
    repairs = lookup_join(
        emails.where(~col("known")), exact.unionByName(fuzzy), ["text"], [KEY]
    )
    return repairs.select(
        KEY, col("label").alias("suggested_email"), "distance", "n_rows"
    )


def find_label_variants(sources: Sources) -> DataFrame:
    """Find labels that differ from their most frequent spelling (``usual``) only in case or surrounding spaces.

    Reports count each variant separately, and a department variant gets its own partition in the mart.
    """
    labels = union_all(
        source.unpivot([], LABEL_COLUMNS[name], "column_name", "variant").withColumn(
            "source_table", lit(name)
        )
        for name, source in sources.items()
    )
    counts = labels.groupBy("source_table", "column_name", "variant").agg(
        count("*").alias("n_rows")
    )
    counts = materialize(
        counts.where(is_not_blank("variant")).withColumn(
            "form", lower(trim("variant"))
        ),
        "labels",
    )
    label_keys = ["source_table", "column_name", "form"]
    canonical_labels = counts.groupBy(*label_keys).agg(
        F.min(struct(-col("n_rows"), "variant"))["variant"].alias("usual"),
        F.max("n_rows").alias("n_usual"),
    )
    return (
        lookup_join(counts, canonical_labels, label_keys, ["variant"])
        .where("variant <> usual")
        .drop("form")
    )


def suggest_review_dates(reviews: DataFrame) -> DataFrame:
    """Return reviews whose non-blank date fails ISO parsing, suggesting a leniently parsed date where possible."""
    date_column = "fecha_ultima_evaluacion"
    malformed = reviews.where(
        is_not_blank(date_column) & parse_iso_date(date_column).isNull()
    )
    return malformed.select(
        LOAD_ORDER,
        KEY,
        date_column,
        parse_date_lenient(date_column).alias("suggested_date"),
    )


def unmatched_email_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended employee for emails that fail to join because of case, whitespace or a single typo."""
    return suggest_email_repairs(Tables(spark, data_dir).sources)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inconsistent spellings of departments, titles, projects, roles and ratings."""
    return find_label_variants(Tables(spark, data_dir).sources)


def review_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for review dates that are not in ISO format."""
    return suggest_review_dates(Tables(spark, data_dir).reviews)
