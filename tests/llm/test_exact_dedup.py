from collections import defaultdict

import duckdb
from scrimmage.llm.exact_dedup import find_first_equal_indices
from scrimmage.llm.queries import EXACT_DUPLICATES_SQL, grace_hash_dedup
from tests.support import assert_same_table


def reference_duplicate_groups(texts: dict[int, str]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


def test_exact_dedup_matches_sql_reference(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            grace_hash_dedup(spark, medium_dir),
            connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table(),
        )


def test_hash_collisions_are_not_treated_as_duplicates():
    contents = [b"a", b"b", b"a", b"", b"b", b"c"]
    assert find_first_equal_indices([-1] * 6, contents).tolist() == [0, 1, 0, 3, 1, 5]
