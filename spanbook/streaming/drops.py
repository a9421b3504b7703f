"""Run the leave load continuously on file drops in a watched directory."""

import posixpath
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanbook.jobs.load import BALANCES
from spanbook.plans.leave.reconcile import STANDARD, Directory, LoadPlan, LoadRules
from spanbook.plans.leave.template import validate_in_bulk
from spanbook.runtime import run_concurrently
from spanbook.schemas import LANDED_TABLES, TEMPLATE_HEADERS, require_headers
from spanbook.sources.files import FileSystem, escape_glob
from spanbook.sources.landed import stream_files
from spanbook.sources.scratch import materialise
from spanbook.sources.store import Append, Change, Replace, TableStore
from spanbook.sources.templates import read_template
from spanbook.streaming.runner import start

DROP_REJECTS = "drop_rejects"
_LAST_DROP = "last_drop"
_ARRIVED = "arrived_drops"
_COLUMNS = ["uploaded_at", *TEMPLATE_HEADERS]
# Each drop grows the query plan of the pending rows, so truncate its lineage after this many drops.
_DROPS_PER_PLAN = 12


def load_drops(
    watch_dir: str,
    archive: str,
    employees: DataFrame,
    store: TableStore,
    rules: LoadRules = STANDARD,
    every: str | None = None,
) -> StreamingQuery:
    """Load each drop in ``watch_dir`` as one batch, exactly once, then move it to ``archive``.

    A drop is a Parquet file of template rows, or a directory of such files. Stage it elsewhere and
    move it in once complete, under a name not used before. Its run time is its latest
    ``uploaded_at``, and pending drops are loaded in that order. The balances, rejects and completion
    marker are committed atomically, so a restart resumes from the first uncommitted drop.
    If that drop is missing a file or a column, the stream fails until the drop is fixed.
    """
    loader = _DropLoader(watch_dir, archive, employees, store, rules)
    return start(
        stream_files(store.spark, loader.watched), store, loader.load_arrivals, every
    )


class _DropLoader:
    def __init__(
        self,
        watch_dir: str,
        archive: str,
        employees: DataFrame,
        store: TableStore,
        rules: LoadRules,
    ) -> None:
        self._files = FileSystem(store.spark, watch_dir)
        self._files.require_outside(archive, watch_dir)
        self.watched = self._files.qualified(watch_dir)
        self._archive = archive
        self._employees = employees
        self._store = store
        self._rules = rules

    def load_arrivals(self, files: DataFrame, batch_id: int) -> None:
        """Load the drops containing ``files``, skipping any that an interrupted run committed."""
        file_counts = dict(
            files.groupBy(self._drop_name(F.col("path"))).count().collect()
        )
        drop_ids = {}
        for name, n_expected in self._first_seen(file_counts, batch_id).items():
            drop_id = f"{batch_id:08d}-{name}"
            if (
                self._files.exists(posixpath.join(self._archive, drop_id))
                and name not in file_counts
            ):
                continue
            if self._store.notes.get(_LAST_DROP) == drop_id:
                self._put_away(name, drop_id)
            elif file_counts.get(name, 0) < n_expected:
                raise FileNotFoundError(
                    f"the drop {name} no longer has all its {n_expected} files"
                )
            else:
                path = posixpath.join(self.watched, name)
                require_headers(
                    read_template(self._store.spark, path).columns, _COLUMNS, path
                )
                drop_ids[name] = drop_id
        if drop_ids:
            self._load(drop_ids)

    def _first_seen(self, file_counts: dict[str, int], batch_id: int) -> dict[str, int]:
        """Record and return each drop's original file count, since replays omit removed files."""
        if self._store.notes.get(_ARRIVED, {}).get("batch") != batch_id:
            self._store.commit(
                {}, {_ARRIVED: {"batch": batch_id, "files": file_counts}}
            )
        return self._store.notes[_ARRIVED]["files"]

    def _load(self, drop_ids: dict[str, str]) -> None:
        store = self._store
        rows = self._rows(list(drop_ids))
        balances = store.read(BALANCES)
        # Validation does not depend on the stored table, so one pass covers all pending drops.
        run_times, validated, directory = run_concurrently(
            store.spark,
            lambda: dict(rows.groupBy("name").agg(F.max("uploaded_at")).collect()),
            lambda: materialise(validate_in_bulk(rows, batch=["name"]), "name"),
            lambda: Directory(self._employees, balances, self._rules),
        )
        if undated := sorted(
            name for name, run_time in run_times.items() if run_time is None
        ):
            raise ValueError(f"no row of the drop {undated[0]} has an upload time")

        load_order = sorted(
            drop_ids, key=lambda name: (run_times.get(name, datetime.min), name)
        )
        seq_col = F.array_position(F.lit(load_order), F.col("name")).cast("int")
        directory, pending = directory.scheduled(
            balances, validated.withColumn("turn", seq_col)
        )
        next_seq = F.col("next_turn")
        finalised = [pending.filter(next_seq.isNull())]
        n_finalised_parts = 0
        for seq, name in enumerate(load_order, 1):
            table_changes: dict[str, Change] = {}
            if name in run_times:
                batch = validated.filter(F.col("name") == name)
                candidates = pending.filter(next_seq == seq).drop("next_turn")
                plan = LoadPlan(batch, directory.in_turn(seq), candidates)
                rejects = plan.rejects().withColumn("drop", F.lit(drop_ids[name]))
                table_changes[DROP_REJECTS] = Append(rejects)
                change = plan.change(run_times[name], "turns")
                carryover = _materialise_carryover(
                    change.kept.unionByName(change.saved) if change else candidates, seq
                )
                pending = pending.unionByName(carryover)
                finalised.append(carryover.filter(next_seq.isNull()))
                if change:
                    # Rows no later drop can affect are written once and kept as leading parts.
                    parts = reduce(DataFrame.unionByName, finalised), pending.filter(
                        next_seq > seq
                    )
                    parts = [part.select(balances.columns) for part in parts]
                    table_changes[BALANCES] = Replace(*parts, keep=n_finalised_parts)
                    finalised = []
                    n_finalised_parts = n_finalised_parts + 1
            store.commit(table_changes, {_LAST_DROP: drop_ids[name]})
            self._put_away(name, drop_ids[name])
            if seq % _DROPS_PER_PLAN == 0:
                pending = materialise(pending.filter(next_seq > seq))

    def _rows(self, drop_names: Sequence[str]) -> DataFrame:
        paths = [escape_glob(posixpath.join(self.watched, name)) for name in drop_names]
        reader = self._store.spark.read.schema(LANDED_TABLES["leave_template_rows"])
        # The path is URI-encoded; escape literal plus signs, which url_decode turns into spaces.
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        rows = reader.parquet(*paths, recursiveFileLookup=True)
        return rows.select(self._drop_name(path).alias("name"), *_COLUMNS)

    def _drop_name(self, path: Column) -> Column:
        relative_path = F.substr(
            F.regexp_replace(path, ":///", ":/"), F.lit(len(self.watched) + 2)
        )
        return F.substring_index(relative_path, "/", 1)

    def _put_away(self, name: str, drop_id: str) -> None:
        self._files.move(
            posixpath.join(self.watched, name), posixpath.join(self._archive, drop_id)
        )


def _materialise_carryover(rows: DataFrame, current_seq: int) -> DataFrame:
    """Materialise a drop's output rows with ``next_turn``, the next drop that can affect each."""
    later_seqs = F.filter("turns", lambda seq: seq > current_seq)
    return materialise(rows.withColumn("next_turn", F.array_min(later_seqs)))
