import pytest
from pyspark.errors import AnalysisException

from slatecraft.session import shuffle_cleanup, write_and_reread

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    first_context = shuffle_cleanup(spark)
    second_context = shuffle_cleanup(spark)
    # Simulate two interleaved threads: the context entered first also exits first.
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_write_and_reread_does_not_overwrite_existing_path(spark, output):
    saved_df = write_and_reread(spark.range(3), output)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_and_reread(spark.range(5), output)
    assert saved_df.count() == 3 and spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
