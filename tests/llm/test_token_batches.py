"""Token totals when two batches are committed at once."""

import pytest

from meteoscope.llm import token_counts
from meteoscope.plans.store import PublishConflict, TableStore

COUNTS = "source string, lang string, tokenizer string, n_tokens long"


def test_overlapping_batches_both_count(spark, scratch_dir, monkeypatch):
    def batch(*tokens):
        return token_counts.inserted(spark.createDataFrame([("s", "en", "v1", n) for n in tokens], COUNTS))

    slow, fast = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir)
    token_counts.commit_batch(slow, "first", batch(5))
    publish = slow.publish

    def overtaken(*args, **kwargs):
        token_counts.commit_batch(fast, "second", batch(100))
        return publish(*args, **kwargs)

    monkeypatch.setattr(slow, "publish", overtaken)
    with pytest.raises(PublishConflict):
        token_counts.commit_batch(slow, "third", batch(3, 4))
    monkeypatch.undo()
    assert token_counts.commit_batch(slow, "third", batch(3, 4))
    assert not token_counts.commit_batch(slow, "second", batch(100))
    assert [tuple(r) for r in token_counts.token_totals(slow).collect()] == [("s", "en", "v1", 4, 112)]
