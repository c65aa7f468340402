"""Streaming tables that are recomputed per group from the group's full history, such as all picks in a draft."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from scrimmage.operators.joins import build_key_filter
from scrimmage.sources.batches import KeyedTable
from scrimmage.sources.output import Output
from scrimmage.streaming.runner import run_available_now
from scrimmage.workspace import materialize


def upsert_groups(
    output: Output,
    table_name: str,
    pages_df: DataFrame,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute and upsert each group changed by a micro-batch, applying ``transform`` to all its rows so far.

    ``pages_df`` is a streaming aggregation by ``group_keys`` and ``page``, with a bounded ``rows`` array, so
    each micro-batch contains exactly the pages that changed. A typical group fits on page 0 and needs no
    further reads. For the rare multi-page group, the remaining pages are read from an archive table.
    """
    spark = output.spark
    page_archive = KeyedTable(
        spark, output.path(f"_pages/{table_name}"), [*group_keys, "page"]
    )
    large_groups = KeyedTable(
        spark, output.path(f"_large_groups/{table_name}"), group_keys
    )
    table = KeyedTable(spark, output.path(table_name), group_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = page_archive.upsert(batch_df, batch_id=batch_id)
        changed_keys_df = batch_df.select(*group_keys).distinct()
        overflow_keys_df = batch_df.filter("page != 0").select(*group_keys)
        if not overflow_keys_df.isEmpty():
            large_groups.upsert(overflow_keys_df.distinct(), batch_id=batch_id)
        if large_groups.exists():
            large_keys_df = materialize(
                changed_keys_df.join(large_groups.read(), list(group_keys), "left_semi")
            )
            if not large_keys_df.isEmpty():
                single_page_df = batch_df.join(
                    large_keys_df, list(group_keys), "left_anti"
                )
                batch_df = single_page_df.unionByName(
                    page_archive.read(build_key_filter(large_keys_df, group_keys))
                )
        table.upsert(
            transform(batch_df.select(*group_keys, inline("rows"))),
            changed_keys_df,
            batch_id,
        )

    run_available_now(
        pages_df, output.path(f"_checkpoints/{table_name}"), process_batch, "update"
    )
    return table.read()
