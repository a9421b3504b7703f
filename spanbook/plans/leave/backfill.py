"""Backfill the stored table in bulk, with the same result as loading each upload in order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanbook.functions.periods import is_valid_period
from spanbook.operators.intervals import find_contained_periods
from spanbook.operators.replay import replay_offers
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.plans.leave.identity import join_email_owners, hot_emails
from spanbook.plans.leave.reconcile import to_balance_rows
from spanbook.plans.leave.template import validate_in_bulk
from spanbook.plans.leave.uploads import with_upload_time
from spanbook.runtime import run_concurrently
from spanbook.schemas import BALANCE_COLUMNS, DATE_COLUMNS, TEMPLATE_PERIOD_KEY, Verdict
from spanbook.sources.scratch import materialise

_UPLOAD_ORDER = ["uploaded_at", "upload_id"]


def replay_uploads(
    template: DataFrame, employees: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return the final table under the standard rules, with each added row's source ``upload_id``.

    Upload order only affects whether a candidate is accepted. A candidate deletes the periods it
    contains even if rejected, so an existing row is removed if any candidate contains it.
    """
    # Conflict checks only apply to employees whose stored email has no leading or trailing spaces.
    employee_emails = employees.dropna(subset="employee_id").select(
        "employee_id",
        F.trim("email").alias("person_email"),
        (F.trim("email") == F.col("email")).alias("checks"),
    )
    candidates, stored = run_concurrently(
        template.sparkSession,
        lambda: _build_candidates(template, employee_emails),
        lambda: _join_stored_balances(balances, employee_emails),
    )
    flagged = materialise(_flag_conflicts(candidates, stored))
    is_candidate = F.col("is_offer")
    needs_replay = F.col("disputed")
    flagged_candidates = flagged.filter(is_candidate)
    flagged_stored = flagged.filter(~is_candidate)
    inserts, retained = _replay_conflicts(
        flagged_candidates.filter(needs_replay).select(candidates.columns),
        flagged_stored.filter(needs_replay).select(stored.columns),
    )
    inserts = inserts.unionByName(
        flagged_candidates.filter(~needs_replay).select(candidates.columns)
    )
    retained = retained.unionByName(
        flagged_stored.filter(~needs_replay).select(stored.columns)
    )

    employee_inserts = join_email_owners(
        inserts, employees, find_hot_keys(flagged_candidates, ["person_email"])
    )
    new_balances = to_balance_rows(employee_inserts, F.col("uploaded_at"), "upload_id")
    return retained.select(BALANCE_COLUMNS).unionByName(
        new_balances, allowMissingColumns=True
    )


def _flag_conflicts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Union candidates and stored rows, drop superseded ones and flag conflicts as ``disputed``.

    Each person's periods are grouped into disjoint islands, which cannot affect each other. An
    island without candidates is unchanged. If all its periods have the same dates, the latest
    candidate replaces the rest. Other islands are flagged for replay, as are all periods of a
    person with too many rows for one window partition.
    """
    rows = candidates.withColumn("is_offer", F.lit(True)).unionByName(
        stored.withColumn("is_offer", F.lit(False)), allowMissingColumns=True
    )
    hot_keys = find_hot_keys(rows.select("person_email"), ["person_email"])
    is_hot = hot_keys.holds_row() if hot_keys else F.lit(False)
    has_null_key = F.greatest(*map(F.isnull, TEMPLATE_PERIOD_KEY))

    person_window = Window.partitionBy("person_email").orderBy("_first_day")
    previous_max_end = F.max(F.greatest(*DATE_COLUMNS)).over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_window = Window.partitionBy("person_email", "_run")
    upload_order = F.when(F.col("is_offer"), F.struct(_UPLOAD_ORDER))
    latest_upload = F.col("_last_turn")
    dates_differ = F.greatest(
        *[
            F.min(name).over(island_window) < F.max(name).over(island_window)
            for name in DATE_COLUMNS
        ]
    )
    flagged = (
        rows.filter(~is_hot & ~has_null_key)
        .withColumn("_first_day", F.least(*DATE_COLUMNS))
        .withColumn("_after_gap", F.col("_first_day") > previous_max_end)
        .withColumn("_run", F.count_if("_after_gap").over(person_window))
        .withColumns(
            {
                "_last_turn": F.max(upload_order).over(island_window),
                "_dates_differ": dates_differ,
            }
        )
        .withColumn("disputed", latest_upload.isNotNull() & F.col("_dates_differ"))
        .filter(F.col("disputed") | upload_order.eqNullSafe(latest_upload))
        .select(*rows.columns, "disputed")
    )
    return flagged.union(
        rows.filter(is_hot | has_null_key).withColumn("disputed", ~has_null_key)
    )


def _replay_conflicts(
    candidates: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates to insert and the stored rows to retain after replaying all uploads."""
    stored_to_check = stored.filter("checks")
    accepted = materialise(_find_accepted_periods(candidates, stored_to_check))

    deleted_keys = find_contained_periods(
        stored_to_check, candidates, "person_email"
    ).unionByName(accepted.select(TEMPLATE_PERIOD_KEY))
    retained = salted_join(
        stored,
        deleted_keys,
        TEMPLATE_PERIOD_KEY,
        "left_anti",
        find_hot_keys(stored, TEMPLATE_PERIOD_KEY),
    )

    inserts = candidates.join(
        accepted.filter("stands"), [*TEMPLATE_PERIOD_KEY, "upload_id"], "left_semi"
    )
    return inserts, retained


def _build_candidates(template: DataFrame, employee_emails: DataFrame) -> DataFrame:
    """Return each upload's valid periods that match an employee.

    ``checks`` is true if conflict checks apply to any employee with that email.
    """
    checks_by_email = employee_emails.groupBy("person_email").agg(
        F.bool_or("checks").alias("checks")
    )
    verdicts = validate_in_bulk(template, batch=["upload_id"])
    valid_periods = verdicts.filter(F.col("verdict") == Verdict.OK).drop("verdict")
    candidates = with_upload_time(
        valid_periods.withColumn("active", F.col("active").cast("int")), template
    )
    return materialise(
        salted_join(
            candidates, checks_by_email, ["person_email"], "inner", hot_emails(template)
        )
    )


def _join_stored_balances(balances: DataFrame, employee_emails: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(balances, ["employee_id"])
    return materialise(
        salted_join(balances, employee_emails, ["employee_id"], "left", hot_keys)
    )


def _find_accepted_periods(
    candidates: DataFrame, stored_to_check: DataFrame
) -> DataFrame:
    """Return each accepted period with the latest upload that saved it.

    ``stands`` is true if the period remains in the final table.
    """
    replayed = replay_offers(
        stored_to_check.filter(is_valid_period()),
        candidates.filter("checks"),
        "person_email",
        _UPLOAD_ORDER,
    )
    # Without conflict checks, nothing is rejected and only the same key replaces a period.
    latest_unchecked = (
        candidates.filter(~F.col("checks"))
        .groupBy(TEMPLATE_PERIOD_KEY)
        .agg(F.max(F.struct(_UPLOAD_ORDER)).alias("turn"))
        .select(*TEMPLATE_PERIOD_KEY, "turn.*", F.lit(True).alias("stands"))
    )
    return replayed.unionByName(latest_unchecked)
