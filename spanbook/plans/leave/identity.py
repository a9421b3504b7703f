"""Identity resolution by email: exact matching, fuzzy matching and employee email audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.text import blank_to_null, normalize_email
from spanbook.operators.components import connected_components
from spanbook.operators.edit_distance import find_fuzzy_matches
from spanbook.operators.single_edits import build_single_edit_edges
from spanbook.operators.skew import HotKeys, find_hot_keys, salted_join
from spanbook.sources.landed import read_tables
from spanbook.sources.scratch import materialise


def owners(employees: DataFrame) -> DataFrame:
    """Return each employee ID with its trimmed email as the ``person_email`` join key.

    A rehired person has multiple IDs with the same email, and each ID receives its periods.
    """
    return employees.select(
        "employee_id", F.trim("email").alias("person_email")
    ).dropna()


def join_email_owners(
    rows: DataFrame, employees: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join ``rows`` to all employees matching ``person_email``, salting the rows' ``hot_keys``."""
    employee_emails = owners(employees)
    join_keys = ["person_email"]
    return salted_join(
        employee_emails,
        rows,
        join_keys,
        "inner",
        find_hot_keys(employee_emails, join_keys),
        hot_keys,
    )


def hot_emails(template: DataFrame) -> HotKeys:
    """Find the template emails with too many rows for a single task."""
    return find_hot_keys(_select_template_emails(template), ["person_email"])


def _select_template_emails(template: DataFrame) -> DataFrame:
    return template.select(F.col("email_empleado").alias("person_email"))


def resolve_emails(template: DataFrame, employees: DataFrame) -> DataFrame:
    """Classify each template email as UNIQUE, SHARED, NEAR or UNKNOWN.

    NEAR emails match an employee only after trimming and lowercasing.
    """
    email_counts = (
        _select_template_emails(template)
        .dropna()
        .groupBy("person_email")
        .agg(F.count("*").alias("n_rows"))
    )
    employees_by_email = (
        owners(employees)
        .groupBy("person_email")
        .agg(
            F.count("*").alias("n_employees"), F.min("employee_id").alias("employee_id")
        )
    )
    normalized_emails = employees.select(
        normalize_email("email").alias("folded")
    ).distinct()
    status = (
        F.when(F.col("n_employees") == 1, "UNIQUE")
        .when(F.col("n_employees") > 1, "SHARED")
        .when(F.col("folded").isNotNull(), "NEAR")
        .otherwise("UNKNOWN")
    )
    return (
        email_counts.join(employees_by_email, "person_email", "left")
        .join(
            normalized_emails,
            normalize_email("person_email") == F.col("folded"),
            "left",
        )
        .fillna({"n_employees": 0})
        .select(
            "person_email",
            "n_rows",
            "n_employees",
            "employee_id",
            status.alias("status"),
        )
    )


def suggest_employees(template: DataFrame, employees: DataFrame) -> DataFrame:
    """Find the closest employee within edit distance 2, if any, for each unmatched email."""
    employee = F.struct("employee_id", F.col("email").alias("employee_email"))
    employee_lookup = materialise(
        employees.filter(blank_to_null("email").isNotNull())
        .groupBy(normalize_email("email").alias("text"))
        .agg(F.min(employee).alias("employee"))
    )
    unmatched_emails = materialise(
        _select_template_emails(template)
        .dropna()
        .distinct()
        .join(owners(employees).groupBy("person_email").count(), "person_email", "left")
        .filter(F.col("count").isNull())
        .select("person_email", normalize_email("person_email").alias("text"))
        .join(employee_lookup, "text", "left")
    )
    # Skip fuzzy matching for emails that already match after trimming and lowercasing.
    emails_to_match = materialise(
        unmatched_emails.filter(F.col("employee").isNull()).select("text").distinct()
    )
    closest_matches = (
        find_fuzzy_matches(emails_to_match, employee_lookup)
        .groupBy(F.col("probe").alias("text"))
        .agg(F.min(F.struct("distance", "employee")).alias("nearest"))
    )
    normalized_match = F.when(
        F.col("employee").isNotNull(), F.struct(F.lit(0).alias("distance"), "employee")
    )
    return (
        unmatched_emails.join(closest_matches, "text", "left")
        .withColumn("best", F.coalesce(normalized_match, "nearest"))
        .select("person_email", "best.employee.*", "best.distance")
    )


def cluster_email_variants(template: DataFrame, employees: DataFrame) -> DataFrame:
    """Cluster normalized emails connected by chains of single edits, excluding singletons."""
    template_emails = template.select(normalize_email("email_empleado").alias("text"))
    employee_emails = employees.select(
        normalize_email("email").alias("text"), "employee_id"
    )
    addresses = materialise(
        employee_emails.unionByName(template_emails, allowMissingColumns=True)
        .filter(F.col("text").contains("@"))
        .groupBy("text")
        .agg(F.count("employee_id").alias("n_employees"))
    )
    members = materialise(
        connected_components(build_single_edit_edges(addresses.select("text")))
        .join(addresses, F.col("node") == F.col("text"))
        .select(F.col("text").alias("address"), "leader", "n_employees")
    )
    clusters = members.groupBy("leader").agg(
        F.min("address").alias("group_address"),
        F.count("*").alias("group_size"),
        F.sum("n_employees").alias("n_employees"),
    )
    hot_keys = find_hot_keys(members, ["leader"])
    return salted_join(
        members.drop("n_employees"), clusters, ["leader"], "inner", hot_keys
    ).drop("leader")


def audit_employee_emails(employees: DataFrame, balances: DataFrame) -> DataFrame:
    """Return employees whose email is missing, padded or shared, with their stored row counts."""
    clean_email = blank_to_null("email")
    employee_emails = employees.select(
        "employee_id",
        clean_email.alias("clean_email"),
        clean_email.isNull().alias("is_missing"),
        (clean_email.isNotNull() & (clean_email != F.col("email"))).alias("is_padded"),
    )
    shared_emails = (
        employee_emails.groupBy("clean_email")
        .agg((F.count("*") - 1).alias("n_sharing"))
        .filter(F.col("n_sharing") > 0)
    )
    stored_counts = balances.groupBy("employee_id").agg(F.count("*").alias("n_stored"))
    return (
        salted_join(
            employee_emails,
            shared_emails,
            ["clean_email"],
            "left",
            find_hot_keys(employee_emails, ["clean_email"]),
        )
        .filter(
            F.col("is_missing") | F.col("is_padded") | F.col("n_sharing").isNotNull()
        )
        .join(stored_counts, "employee_id", "left")
        .fillna({"n_sharing": 0, "n_stored": 0})
        .select(*employee_emails.columns, "n_sharing", "n_stored")
    )


def identity_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match template emails to employees, flagging unknown, shared and near-match addresses."""
    return resolve_emails(
        *read_tables(spark, data_dir, "leave_template_rows", "employees")
    )


def unknown_email_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely employee for each unmatched template email."""
    return suggest_employees(
        *read_tables(spark, data_dir, "leave_template_rows", "employees")
    )


def email_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group email variants that likely refer to the same mailbox."""
    return cluster_email_variants(
        *read_tables(spark, data_dir, "leave_template_rows", "employees")
    )


def employee_email_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employee emails that cause incorrect loads.

    Padded emails bypass conflict checks, and shared emails cause duplicate inserts.
    """
    return audit_employee_emails(
        *read_tables(spark, data_dir, "employees", "leave_balances")
    )
