"""Jobs that load and maintain the staging and fact tables.

Each job writes to a ``Transaction``, so the caller decides which jobs commit together. The input is reduced
to patches once, and the four datasets are then merged in parallel.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from crewscore.folders import checkpoint, work_folder, materialize_parquet
from crewscore.functions.dates import time_literal
from crewscore.model.datasets import (
    DATA_COLUMNS,
    DATASETS,
    EXTRAS_COLUMN,
    FINDING,
    KEY,
    Dataset,
)
from crewscore.operators.enrichment import (
    FINDING_COLUMNS,
    TBC_COLUMN,
    WEEK_COLUMN,
    backfill_week,
    classify_findings,
    enrich_findings,
    find_validation_errors,
)
from crewscore.operators.exports import (
    LINEAGE_COLUMNS,
    filter_valid_rows,
    collect_run_times,
)
from crewscore.operators.joins import KeyFilter
from crewscore.operators.patches import (
    DATE_VERSIONS_COLUMN,
    DELIVERED_MASK_COLUMN,
    select_dataset_patches,
    build_patches,
)
from crewscore.operators.timelines import upsert_in_turn
from crewscore.operators.upserts import (
    promote_extra_columns,
    add_missing_columns,
    upsert,
)
from crewscore.plans.strictness import raise_on_problems
from crewscore.session import run_in_parallel
from crewscore.sources.archives import parse_records, read_blocks, unreadable_archives
from crewscore.sources.tables import Tables, union_datasets
from crewscore.sources.warehouse import AGES_AS_OF, Transaction, RefreshSpec, Warehouse

T = TypeVar("T")

UNREADABLE_TABLE = "unreadable_archives"
LOADED_THROUGH = "loaded_through"

_DERIVED = {**WEEK_COLUMN, **FINDING_COLUMNS}
_DECLARED = {
    KEY,
    *DATA_COLUMNS,
    *_DERIVED,
    *LINEAGE_COLUMNS,
    DELIVERED_MASK_COLUMN,
    EXTRAS_COLUMN,
}
_WEEKS = RefreshSpec(WEEK_COLUMN, backfill_week, only_undated=True)


def staging_table_name(dataset: Dataset) -> str:
    return f"staging_{dataset.table}"


def read_staging(tables: Tables) -> DataFrame:
    """Return the union of all staging tables."""
    return union_datasets(
        {dataset: tables.read(staging_table_name(dataset)) for dataset in DATASETS}
    )


def load_activities(
    draft: Transaction, listing: DataFrame, as_of: datetime, strict: bool = False
) -> None:
    """Load a drop folder into the staging and fact tables as one batch, and enrich the facts.

    Unreadable archives are recorded in a table and the rest are loaded. A ``strict`` load fails on them
    instead, and also fails if any resulting fact has an invalid date.
    """
    rows, unreadable = _extract_archives(listing, as_of)
    if strict:
        raise_on_problems(unreadable, "unreadable archives")
    with _patches_by_dataset(rows) as patches:
        key_filters = _build_key_filters(draft, patches)

        def stage(dataset: Dataset) -> None:
            _upsert_staging(draft, dataset, patches[dataset], keys=key_filters[dataset])

        def promote(dataset: Dataset) -> None:
            enrichment = _build_enrichment(draft, dataset)
            _promote_to_facts(
                draft,
                dataset,
                patches[dataset],
                upsert,
                enrichment,
                key_filters[dataset],
                sparse=True,
            )

        write_unreadable = partial(draft.write, UNREADABLE_TABLE, unreadable)
        run_in_parallel(
            draft.spark,
            [*_jobs_per_dataset(promote), *_jobs_per_dataset(stage), write_unreadable],
        )
    draft.progress[AGES_AS_OF] = as_of.isoformat()
    if strict:
        _validate_fact_dates(draft.facts())


def load_archives_sequentially(
    draft: Transaction, listing: DataFrame, as_of: datetime
) -> None:
    """Load archives into staging and facts, as if week keys were backfilled before and after each archive.

    The batch ID is suffixed with the commit version because several batches may start in the same second.
    """
    rows, unreadable = _extract_archives(listing, as_of)
    batch_id = concat("batch_id", lit(f"_{draft.version:010d}"))
    with _patches_by_dataset(rows, load="archive_name") as patches:
        key_filters = _build_key_filters(draft, patches)

        def stage(dataset: Dataset) -> None:
            _upsert_staging(
                draft,
                dataset,
                patches[dataset]
                .drop(DATE_VERSIONS_COLUMN)
                .withColumn("batch_id", batch_id),
                keys=key_filters[dataset],
            )

        def promote(dataset: Dataset) -> None:
            enrichment = _build_enrichment(draft, dataset)
            _promote_to_facts(
                draft,
                dataset,
                patches[dataset],
                upsert_in_turn,
                enrichment,
                key_filters[dataset],
                sparse=True,
            )

        append_unreadable = partial(draft.append, UNREADABLE_TABLE, unreadable)
        run_in_parallel(
            draft.spark,
            [*_jobs_per_dataset(promote), *_jobs_per_dataset(stage), append_unreadable],
        )
    draft.progress[AGES_AS_OF] = as_of.isoformat()


def load_pending_runs(
    warehouse: Warehouse, export_rows: DataFrame, runs_per_commit: int = 31
) -> None:
    """Load the runs after the high-water mark, with the same result as loading each on its own day.

    Several runs are merged in one pass and committed with the new high-water mark, so an interrupted load
    resumes from its last commit. Flags and ages are deferred to ``refresh_findings`` or the next load.
    """
    run_at = col("run_at")
    loaded_through = warehouse.snapshot().progress.get(LOADED_THROUGH)
    if loaded_through:
        export_rows = export_rows.filter(
            run_at > time_literal(datetime.fromisoformat(loaded_through))
        )
    run_times = collect_run_times(export_rows)
    for start in range(0, len(run_times), runs_per_commit):
        first_run = run_times[start]
        last_run = run_times[: start + runs_per_commit][-1]
        with warehouse.update() as draft:
            _load_runs(
                draft,
                export_rows.filter(
                    run_at.between(time_literal(first_run), time_literal(last_run))
                ),
                first_run,
            )
            draft.progress[LOADED_THROUGH] = last_run.isoformat()


def stage_exports(
    draft: Transaction, export_rows: DataFrame, start_from_facts: bool = True
) -> None:
    """Upsert export rows into staging. New tables are seeded from the facts if ``start_from_facts``, else empty."""
    with _patches_by_dataset(filter_valid_rows(export_rows)) as patches:

        def stage(dataset: Dataset) -> None:
            initial = (
                draft.read_all_columns(dataset.table).drop(*_DERIVED)
                if start_from_facts
                else None
            )
            _upsert_staging(draft, dataset, patches[dataset], initial)

        run_in_parallel(draft.spark, _jobs_per_dataset(stage))


def promote_batch(draft: Transaction, batch_id: str | None) -> None:
    """Promote one staged batch to the fact tables, leaving derived columns and other batches unchanged."""

    def promote(dataset: Dataset) -> None:
        _promote_to_facts(
            draft,
            dataset,
            draft.read_where(staging_table_name(dataset), "batch_id", batch_id),
            upsert,
        )

    run_in_parallel(draft.spark, _jobs_per_dataset(promote))


def backfill_weeks(draft: Transaction) -> None:
    """Backfill missing week keys in all fact tables."""
    run_in_parallel(
        draft.spark,
        _jobs_per_dataset(
            lambda dataset: draft.refresh(dataset.table, _WEEKS, "week_key")
        ),
    )


def refresh_findings(draft: Transaction, as_of: datetime, strict: bool = False) -> None:
    """Store all derived columns of the findings, their ages too. ``strict`` fails on an impossible date."""
    if strict:
        _validate_fact_dates(draft.facts([FINDING]))
    enrich = partial(
        enrich_findings, tbc_list=draft.read("tbc_subcategories"), as_of=as_of
    )
    draft.refresh(FINDING.table, RefreshSpec(_DERIVED, enrich), "week_key")
    draft.progress[AGES_AS_OF] = as_of.isoformat()


def _extract_archives(
    listing: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the unreadable archives of a listing, reading each archive only once."""
    blocks = checkpoint(read_blocks(listing))
    return filter_valid_rows(
        parse_records(blocks).withColumn("run_at", time_literal(as_of))
    ), unreadable_archives(blocks)


@contextmanager
def _patches_by_dataset(
    rows: DataFrame, load: str | None = None
) -> Iterator[dict[Dataset, DataFrame]]:
    with work_folder(rows.sparkSession) as folder:
        patches = materialize_parquet(build_patches(rows, load=load), folder, "dataset")
        yield {
            dataset: select_dataset_patches(patches, dataset) for dataset in DATASETS
        }


def _build_key_filters(
    draft: Transaction, patches: dict[Dataset, DataFrame]
) -> dict[Dataset, KeyFilter]:
    """Build one filter of incoming keys per dataset, shared by its staging and fact table merges."""
    jobs = _jobs_per_dataset(
        lambda dataset: KeyFilter.of(patches[dataset].select(KEY)).computed()
    )
    return dict(zip(DATASETS, run_in_parallel(draft.spark, jobs)))


def _load_runs(draft: Transaction, export_rows: DataFrame, first_run: datetime) -> None:
    with _patches_by_dataset(filter_valid_rows(export_rows), load="run_at") as patches:

        def promote(dataset: Dataset) -> None:
            _promote_to_facts(
                draft,
                dataset,
                patches[dataset],
                partial(upsert_in_turn, first_run=first_run),
                _WEEKS,
            )

        run_in_parallel(draft.spark, _jobs_per_dataset(promote))


def _upsert_staging(
    draft: Transaction,
    dataset: Dataset,
    patches: DataFrame,
    initial: DataFrame | None = None,
    keys: KeyFilter | None = None,
) -> None:
    def apply_patches(staged: DataFrame) -> DataFrame:
        return upsert(staged, _align_to_stored_schema(patches, staged), [KEY])

    initial = draft.empty(patches.schema) if initial is None else initial
    draft.merge(
        staging_table_name(dataset),
        keys or patches.select(KEY),
        apply_patches,
        "loaded_at",
        initial,
    )


def _promote_to_facts(
    draft: Transaction,
    dataset: Dataset,
    staged: DataFrame,
    upsert_fn: Callable[..., DataFrame],
    refresh: RefreshSpec | None = None,
    keys: KeyFilter | None = None,
    sparse: bool = False,
) -> None:
    def apply_patches(facts: DataFrame) -> DataFrame:
        return upsert_fn(
            add_missing_columns(facts, WEEK_COLUMN),
            _align_to_stored_schema(staged.drop(*LINEAGE_COLUMNS), facts),
            [KEY],
        )

    draft.merge(
        dataset.table,
        keys or staged.select(KEY),
        apply_patches,
        "week_key",
        refresh=refresh,
        sparse=sparse,
    )


def _align_to_stored_schema(patches: DataFrame, target: DataFrame) -> DataFrame:
    """Promote extra values to columns so that patches can update the target table's undeclared columns."""
    return promote_extra_columns(
        patches, [field for field in target.schema if field.name not in _DECLARED]
    )


def _build_enrichment(tables: Tables, dataset: Dataset) -> RefreshSpec:
    if dataset is not FINDING:
        return _WEEKS
    return RefreshSpec(
        {**WEEK_COLUMN, **TBC_COLUMN},
        partial(classify_findings, tbc_list=tables.read("tbc_subcategories")),
    )


def _jobs_per_dataset(job: Callable[[Dataset], T]) -> list[Callable[[], T]]:
    return [partial(job, dataset) for dataset in DATASETS]


def _validate_fact_dates(facts: DataFrame) -> None:
    raise_on_problems(
        find_validation_errors(facts).filter("is_fatal").drop("is_fatal"),
        "facts with impossible dates",
    )
