"""Reconcile a load with the stored table to determine the periods to insert, reject and delete.

A *candidate* is a period that passes validation. It supersedes the stored periods it fully covers
and is rejected as a CLASH if it overlaps or touches one it does not cover. An accepted candidate is
inserted for every owner of its email. This module modifies no tables; the jobs apply the result.
"""

from copy import copy
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanbook.functions.periods import covers, overlaps_or_touches
from spanbook.operators.skew import HotKeys, find_hot_keys, salted_join
from spanbook.runtime import run_concurrently
from spanbook.schemas import (
    DATE_COLUMNS,
    DAY_COUNT_COLUMNS,
    VALUE_COLUMNS,
    TEMPLATE_PERIOD_KEY,
    STORED_PERIOD_KEY,
    Verdict,
)
from spanbook.sources.scratch import materialise

STORED_DATES = ["stored_start", "stored_end"]


@dataclass(frozen=True)
class LoadRules:
    """Options that can make a load safer than the default.

    ``trim_stored_emails``: also check candidates against employees whose stored email has leading
    or trailing spaces. By default those employees receive new periods without a conflict check.

    ``refused_periods_delete``: whether a rejected candidate still deletes the stored periods it
    covers. By default it does, so those periods are deleted without replacement.
    """

    trim_stored_emails: bool = False
    refused_periods_delete: bool = True


STANDARD = LoadRules()
LOSSLESS = LoadRules(trim_stored_emails=True, refused_periods_delete=False)


def to_balance_rows(
    periods: DataFrame, saved_at: Column, *extra_cols: str
) -> DataFrame:
    """Project periods that have an ``employee_id`` onto the stored table's schema."""
    return periods.select(
        *STORED_PERIOD_KEY,
        *DAY_COUNT_COLUMNS,
        F.col("active").cast("int"),
        saved_at.alias("created_at"),
        saved_at.alias("updated_at"),
        *extra_cols,
    )


def exclude_periods(
    balances: DataFrame, keys: DataFrame, hot_employees: HotKeys
) -> DataFrame:
    """Return the stored rows whose employee and dates are not in ``keys``. Nulls never match."""
    hot = hot_employees.narrowed(balances, STORED_PERIOD_KEY)
    return _split_by_keys(balances, keys.select(STORED_PERIOD_KEY), hot)[1]


def _split_by_keys(
    rows: DataFrame, keys: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match ``keys`` and those that do not."""
    matched = salted_join(rows, keys, keys.columns, "left_semi", hot)
    unmatched = salted_join(rows, keys, keys.columns, "left_anti", hot)
    return matched.select(rows.columns), unmatched.select(rows.columns)


def _split_by_keys_single_join(
    rows: DataFrame, keys: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Single-join variant of :func:`_split_by_keys`, for when both outputs are read."""
    flagged_keys = keys.distinct().withColumn("_listed", F.lit(True))
    joined = materialise(salted_join(rows, flagged_keys, keys.columns, "left", hot))
    matched = joined.filter("_listed")
    unmatched = joined.filter(F.isnull("_listed"))
    return matched.select(rows.columns), unmatched.select(rows.columns)


@dataclass(frozen=True)
class BalanceChange:
    """A load's delete ``keys`` and its ``deleted``, ``kept`` and ``saved`` (inserted) rows.

    Falsy if the load leaves the table unchanged.
    """

    keys: DataFrame
    deleted: DataFrame
    kept: DataFrame
    saved: DataFrame
    n_deleted: int
    n_saved: int

    def __bool__(self) -> bool:
        return bool(self.n_deleted or self.n_saved)


class Directory:
    """Lookup from template emails to employees and their stored rows.

    Each email-to-employee link has two flags: ``checks`` if the employee's stored periods are
    checked for conflicts with the email's candidates, and ``owns`` if the employee receives those
    candidates. The flags differ only when the stored email has leading or trailing spaces.

    ``balances`` is only sampled for hot employee keys, so a directory can be reused with later
    versions of that table.
    """

    def __init__(
        self, employees: DataFrame, balances: DataFrame, rules: LoadRules = STANDARD
    ) -> None:
        self.rules = rules
        owner_email = F.trim("email")
        checked_email = owner_email if rules.trim_stored_emails else F.col("email")
        self._links = (
            employees.dropna(subset=["employee_id", "email"])
            .withColumn(
                "person_email",
                F.explode(F.array_distinct(F.array(checked_email, owner_email))),
            )
            .select(
                "employee_id",
                "person_email",
                (F.col("person_email") == checked_email).alias("checks"),
                (F.col("person_email") == owner_email).alias("owns"),
            )
        )
        self.hot_emails, self.hot_employees = run_concurrently(
            employees.sparkSession,
            lambda: find_hot_keys(self._links, ["person_email"]),
            lambda: find_hot_keys(balances, ["employee_id"]),
        )

    def owned(self) -> DataFrame:
        """Return the owner count for each ``person_email`` that has at least one owner."""
        owner_links = self._links.filter("owns")
        return owner_links.groupBy("person_email").agg(F.count("*").alias("n_owners"))

    def with_employees(self, rows: DataFrame) -> DataFrame:
        """Join ``rows`` to every employee linked to their email. Assumes few rows per email."""
        return salted_join(
            self._links, rows, ["person_email"], "inner", self.hot_emails
        )

    def with_stored_rows(self, rows: DataFrame, balances: DataFrame) -> DataFrame:
        """Join ``rows`` to the linked employees' stored dates. Assumes few rows per email."""
        stored = balances.select(STORED_PERIOD_KEY).toDF("employee_id", *STORED_DATES)
        linked = self.with_employees(rows)
        return salted_join(stored, linked, ["employee_id"], "inner", self.hot_employees)

    def scheduled(
        self, balances: DataFrame, verdicts: DataFrame
    ) -> tuple["Directory", DataFrame]:
        """Prepare to load multiple batches, identified by the ``turn`` column of ``verdicts``.

        Returns a directory to filter per batch with :meth:`in_turn`, and the materialised stored
        rows. In both, ``turns`` lists the batches whose valid periods can affect the employee. A
        stored row's ``next_turn`` is the earliest of those batches, or null if there are none.
        """
        batch_emails = verdicts.filter(F.col("verdict") == Verdict.OK).select(
            "person_email", "turn"
        )
        batch_indices = F.collect_set("turn").over(Window.partitionBy("employee_id"))
        links = materialise(
            self.with_employees(batch_emails.distinct()).withColumn(
                "turns", batch_indices
            )
        )
        employee_batches = links.groupBy("employee_id").agg(
            F.collect_set("turn").alias("turns")
        )
        rows = salted_join(
            balances, employee_batches, ["employee_id"], "left", self.hot_employees
        )
        rows = rows.withColumn("next_turn", F.array_min("turns"))
        return self._with_links(links), materialise(rows)

    def in_turn(self, batch_index: int) -> "Directory":
        """Filter a :meth:`scheduled` directory to a single batch."""
        return self._with_links(
            self._links.filter(F.col("turn") == batch_index).drop("turn")
        )

    def _with_links(self, links: DataFrame) -> "Directory":
        clone = copy(self)
        clone._links = links
        return clone

    def meetings(self, candidates: DataFrame, balances: DataFrame) -> DataFrame:
        """Join candidates to the stored rows they overlap or touch.

        A person has at most one candidate per year, which bounds the comparisons per stored row.
        """
        pairs = self.with_stored_rows(candidates.select(TEMPLATE_PERIOD_KEY), balances)
        return pairs.filter(overlaps_or_touches(*STORED_DATES))


class LoadPlan:
    """The planned changes for one validated batch, evaluated against the given ``balances``.

    ``verdicts`` holds the batch's periods from :func:`spanbook.plans.leave.template.validate`.
    Only :meth:`rejects` needs the rejected periods, and only :meth:`new_rows` needs the value
    columns. It is read several times, so use :func:`plan_load` unless it is already materialised.

    Creating a plan joins the candidates to the stored table. The matches are materialised in the
    shared scratch directory, and every output is derived from them.
    """

    def __init__(
        self, verdicts: DataFrame, directory: Directory, balances: DataFrame
    ) -> None:
        self.verdicts = verdicts
        self._directory = directory
        self.balances = balances
        self._candidates = verdicts.filter(F.col("verdict") == Verdict.OK)
        self._meetings = materialise(
            directory.meetings(self._candidates, balances)
            .groupBy(
                *TEMPLATE_PERIOD_KEY, "employee_id", *STORED_DATES, "checks", "owns"
            )
            .agg(F.count("*").alias("n_rows"))
        )
        partial_overlaps = self._meetings.filter(
            F.col("checks") & ~covers(*STORED_DATES)
        )
        self._clashing = partial_overlaps.select(TEMPLATE_PERIOD_KEY).distinct()

    def rejects(self) -> DataFrame:
        """Return each period that is not saved for any employee, with a single ``reason``."""
        invalid = self.verdicts.filter(F.col("verdict") != Verdict.OK)
        unmatched = self._unrefused().join(
            self._directory.owned(), "person_email", "left_anti"
        )
        return (
            invalid.select(*TEMPLATE_PERIOD_KEY, F.col("verdict").alias("reason"))
            .union(self._clashing.select(*TEMPLATE_PERIOD_KEY, F.lit(Verdict.CLASH)))
            .union(unmatched.select(*TEMPLATE_PERIOD_KEY, F.lit(Verdict.NO_EMPLOYEE)))
        )

    def outcomes(self) -> DataFrame:
        """Classify each candidate as NEW, SUPERSEDES, CLASH or NO_EMPLOYEE, with supporting counts.

        ``n_covered`` and ``n_crossed`` count the checked stored rows that it fully covers and
        partially overlaps, respectively. ``n_owners`` counts the employees who would receive it.
        """
        is_covered = covers(*STORED_DATES)
        overlap_counts = (
            self._meetings.filter("checks")
            .groupBy(TEMPLATE_PERIOD_KEY)
            .agg(
                F.sum(F.when(is_covered, F.col("n_rows"))).alias("n_covered"),
                F.sum(F.when(~is_covered, F.col("n_rows"))).alias("n_crossed"),
            )
        )
        count_cols = ["n_covered", "n_crossed", "n_owners"]
        outcome = (
            F.when(F.col("n_crossed") > 0, Verdict.CLASH)
            .when(F.col("n_owners") == 0, Verdict.NO_EMPLOYEE)
            .when(F.col("n_covered") > 0, "SUPERSEDES")
            .otherwise("NEW")
        )
        return (
            self._candidates.join(overlap_counts, TEMPLATE_PERIOD_KEY, "left")
            .join(self._directory.owned(), "person_email", "left")
            .fillna(0, count_cols)
            .select(*TEMPLATE_PERIOD_KEY, outcome.alias("outcome"), *count_cols)
        )

    def inserts(self) -> DataFrame:
        """Return one row per accepted period and email owner."""
        return self._directory.with_employees(self._unrefused()).filter("owns")

    def deletes(self) -> DataFrame:
        """Return the stored periods to delete, with their ``person_email`` and ``rows_deleted``."""
        to_delete = self._going().select(
            "employee_id", *STORED_DATES, "person_email", "n_rows"
        )
        return to_delete.toDF(*STORED_PERIOD_KEY, "person_email", "rows_deleted")

    def change(
        self, run_time: datetime, *extra_cols: str, with_deleted: bool = False
    ) -> BalanceChange:
        """Compute the keys to delete and the rows to insert, before any table is written.

        Inserted rows retain ``extra_cols`` from the directory. Set ``with_deleted`` if both the
        deleted and the kept rows will be read, so that a single join can produce both.
        """

        def materialise_and_count(
            rows: DataFrame, count_expr: Column
        ) -> tuple[DataFrame, int]:
            rows = materialise(rows)
            return rows, rows.agg(count_expr).first()[0] or 0

        (deletes, n_deleted), (inserts, n_inserted) = run_concurrently(
            self.balances.sparkSession,
            lambda: materialise_and_count(
                self.deletes().drop("person_email"), F.sum("rows_deleted")
            ),
            lambda: materialise_and_count(
                self.new_rows(run_time, *extra_cols), F.count("*")
            ),
        )
        keys = deletes.select(STORED_PERIOD_KEY)
        hot = self._directory.hot_employees.narrowed(self.balances, STORED_PERIOD_KEY)
        split_fn = (
            _split_by_keys_single_join if with_deleted and n_deleted else _split_by_keys
        )
        return BalanceChange(
            keys, *split_fn(self.balances, keys, hot), inserts, n_deleted, n_inserted
        )

    def new_rows(self, run_time: datetime, *extra_cols: str) -> DataFrame:
        """Return the rows to append to the stored table, timestamped with ``run_time``."""
        saved_at = F.lit(run_time.isoformat()).cast("timestamp_ntz")
        return to_balance_rows(self.inserts(), saved_at, *extra_cols)

    def lost_rows(self, *extra_cols: str) -> DataFrame:
        """Return the stored rows deleted by a rejected candidate, with that candidate's dates."""
        lost_periods = (
            salted_join(
                self._going(),
                self._clashing,
                TEMPLATE_PERIOD_KEY,
                "inner",
                self._hot_candidates(),
            )
            .select("employee_id", *STORED_DATES, *TEMPLATE_PERIOD_KEY)
            .toDF(*STORED_PERIOD_KEY, "person_email", "refused_start", "refused_end")
        )
        rows = self.balances.select(*STORED_PERIOD_KEY, *extra_cols)
        hot = self._directory.hot_employees.narrowed(rows, STORED_PERIOD_KEY)
        return salted_join(rows, lost_periods, STORED_PERIOD_KEY, "inner", hot)

    def _unrefused(self) -> DataFrame:
        """Return the accepted candidates.

        Joins on email alone so that the subsequent owner lookup needs no shuffle. A person has at
        most one candidate per year, which bounds the array of rejected start dates.
        """
        start_dates = F.collect_list("period_start").alias("_refused")
        rejected_by_email = self._clashing.groupBy("person_email").agg(start_dates)
        is_rejected = F.array_contains("_refused", F.col("period_start")).eqNullSafe(
            True
        )
        joined = self._candidates.join(rejected_by_email, "person_email", "left")
        return joined.filter(~is_rejected).drop("_refused")

    def _accepted(self, rows: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        return salted_join(rows, self._clashing, TEMPLATE_PERIOD_KEY, "left_anti", hot)

    def _hot_candidates(self) -> HotKeys:
        """Find hot candidate keys, which can only result from a hot employee or a hot email."""
        hot = self._directory.hot_employees or self._directory.hot_emails
        return hot.narrowed(self._meetings, TEMPLATE_PERIOD_KEY)

    def _going(self) -> DataFrame:
        """Return the overlapping pairs whose stored period will be deleted."""
        covered = self._meetings.filter(covers(*STORED_DATES) & F.col("owns"))
        to_delete = covered.filter("checks")
        if not self._directory.rules.refused_periods_delete:
            to_delete = self._accepted(to_delete, self._hot_candidates())
        if not self._directory.rules.trim_stored_emails:
            to_delete = to_delete.unionByName(
                self._going_along(covered.filter(~F.col("checks")), to_delete)
            )
        return to_delete

    def _going_along(self, unchecked: DataFrame, superseded: DataFrame) -> DataFrame:
        """Return the covered rows to delete for owners who skip the conflict check.

        A row is deleted if its dates match a period deleted for a checked owner of the same email,
        or match an accepted candidate, so that reloading a period replaces it without duplicating.
        """
        join_keys = ["person_email", *STORED_DATES]
        reloaded = unchecked.filter(F.array(*DATE_COLUMNS) == F.array(*STORED_DATES))
        reloaded = self._accepted(
            reloaded.select(*TEMPLATE_PERIOD_KEY, *STORED_DATES).distinct()
        )
        delete_keys = (
            superseded.select(join_keys).union(reloaded.select(join_keys)).distinct()
        )
        hot = self._directory.hot_emails.narrowed(unchecked, join_keys)
        return salted_join(unchecked, delete_keys, join_keys, "inner", hot)


def plan_load(
    verdicts: DataFrame,
    employees: DataFrame,
    balances: DataFrame,
    rules: LoadRules = STANDARD,
) -> LoadPlan:
    """Materialise a batch's ``verdicts`` and build its load plan."""
    materialised_verdicts, directory = run_concurrently(
        verdicts.sparkSession,
        lambda: materialise(verdicts),
        lambda: Directory(employees, balances, rules),
    )
    return LoadPlan(materialised_verdicts, directory, balances)


def plan_dry_run(
    verdicts: DataFrame, employees: DataFrame, balances: DataFrame
) -> LoadPlan:
    """Build a plan for inspection only. Value columns are dropped, so they are never read."""
    return plan_load(verdicts.drop(*VALUE_COLUMNS), employees, balances)
