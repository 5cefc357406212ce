"""Test that results do not depend on how checkpoint files are assigned to tasks."""

from staylake.llm.steps import checkpoint_and_free_shuffles
from staylake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import documents, prose
from tests.support import collect_sorted_tuples


def test_deduplicates_passages_when_small_files_share_a_partition(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(2 * cores + 1))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    passages = [prose(seed, 60) for seed in range(5)]
    rows = [
        (doc_id, f"top{doc_id} {passages[doc_id % 5]} end{doc_id}")
        for doc_id in range(40)
    ]
    docs = documents(session, rows)
    assert (
        checkpoint_and_free_shuffles(
            docs.groupBy("doc_id").count()
        ).rdd.getNumPartitions()
        == cores
    )

    deduplicated_rows = [
        (doc_id, f"top{doc_id} end{doc_id}") for doc_id in range(5, 40)
    ]
    assert (
        collect_sorted_tuples(remove_repeated_passages(docs), "doc_id", "text")
        == rows[:5] + deduplicated_rows
    )
