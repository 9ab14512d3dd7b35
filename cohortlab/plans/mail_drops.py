"""Build mail drops: audience selection, sampling and holdout assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.money import fill_nulls_with_zero
from cohortlab.operators.mail import audiences
from cohortlab.operators.mail.windows import HOLDOUT, MAILED, when_in_arm
from cohortlab.relational.lookups import union_by_name
from cohortlab.settings import MAILED_SHARE, SAMPLE_SIZE, SEED
from cohortlab.sources import folders
from cohortlab.sources.scratch import materialize
from cohortlab.sources.warehouse import InputError, Warehouse


def _select_drops(schedule: DataFrame, drop_ids: Sequence[str]) -> DataFrame:
    selected_drops = schedule.where(F.col("drop_id").isin(*drop_ids))
    missing_ids = set(drop_ids) - {
        row.drop_id for row in selected_drops.take(len(drop_ids))
    }
    if missing_ids:
        raise InputError(
            f"The schedule lacks the drops {', '.join(sorted(missing_ids))}"
        )
    return selected_drops


def _check_no_history_overwrite(warehouse: Warehouse) -> None:
    if warehouse.has("mail_assignments"):
        assigned_drop = warehouse.drops.join(
            warehouse.assignments.select("drop_id").distinct(), "drop_id"
        ).first()
        if assigned_drop:
            raise InputError(
                f"Drops such as {assigned_drop.drop_id!r} already have assignments; name the drop_ids to build"
            )


def mail_drop_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    drop_ids: Sequence[str] = (),
    size: int = SAMPLE_SIZE,
    mailed_share: float = MAILED_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Sample each scheduled drop's audience, write the mailed and holdout assignments, and return counts per drop.

    If ``drop_ids`` is given, only those drops are built. Rebuilding a drop replaces its rows, even if its audience
    is now empty; other drops are unaffected. Rebuilding in the source warehouse requires explicit ``drop_ids``.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, out_dir, "drops")
    if not drop_ids and folders.is_same_path(spark, source.folder, target.folder):
        _check_no_history_overwrite(source)
    drops = _select_drops(source.drops, drop_ids) if drop_ids else source.drops
    candidates = materialize(
        audiences.get_mail_candidates(source.customers, source.contacts)
    )
    audience_sizes = materialize(audiences.compute_audience_sizes(candidates, drops))
    sampled = audiences.sample_audience(
        audiences.audience(candidates, drops), audience_sizes, size, seed
    )

    table = target.for_upserts("mail_assignments")
    # A drop with an empty audience needs a tombstone row so the upsert removes any previous assignments.
    tombstones = drops.join(audience_sizes, "drop_id", "left_anti")
    table.upsert(
        union_by_name(
            [audiences.assign_holdout(sampled, mailed_share, seed), tombstones]
        ),
        table.next_version(),
    )

    arm_counts = target.assignments.groupBy("drop_id").agg(
        F.count("*").alias("assigned"),
        F.count(when_in_arm(MAILED)).alias("mailed"),
        F.count(when_in_arm(HOLDOUT)).alias("holdout"),
    )
    summary = drops.join(audience_sizes, "drop_id", "left").join(
        arm_counts, "drop_id", "left"
    )
    return fill_nulls_with_zero(summary, "pool_size", "assigned", "mailed", "holdout")
