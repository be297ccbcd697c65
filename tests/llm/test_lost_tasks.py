"""Verify that every operator that runs Python code returns the same result after task retries."""

import pytest
from pyspark import TaskContext

from loadbay.llm import queries, tasks
from tests.llm.corpus import replace_words, generate_text, write_corpus
from tests.support import bag

pytestmark = pytest.mark.usefixtures("with_secret")

# The benchmark item and email addresses are synthetic test data.
LEAKED_TEXT = generate_text("test item", 20)
TEXTS = [
    *(replace_words(generate_text(n % 5, 150), n, changes=n % 3) for n in range(30)),
    *(
        f"{generate_text(n, 60)} {LEAKED_TEXT} user{n}@example.com"
        for n in range(30, 40)
    ),
]


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_classes,
        queries.stored_token_ids,
        queries.pseudonymized_texts,
        queries.unigram_token_counts,
        queries.packed_pieces,
        queries.repeats_removed,
        queries.benchmark_overlap,
    ],
)
def test_job_result_is_unchanged_after_task_retries(spark, tmp_path, monkeypatch, job):
    data_dir = write_corpus(tmp_path, list(enumerate(TEXTS)), [(1, LEAKED_TEXT)])
    expected = bag(job(spark, data_dir))
    failure_marker = tmp_path / "a task died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("the executor is gone")

    monkeypatch.setattr(tasks, "_with_little_memory", fail_first_attempt)
    assert bag(job(spark, data_dir)) == expected
    assert failure_marker.exists()
