"""Tests for joins against whole-file contents, using synthetic pages."""

from slatecraft.sources.page_files import read_page_files


def test_join_does_not_broadcast_file_contents(spark, tmp_path):
    page = tmp_path / "data/solo/06-01-16/0.html"
    page.parent.mkdir(parents=True)
    page.write_text("<p>text")
    paths = spark.range(1_000_000).selectExpr(
        "concat('data/solo/06-01-16/', id, '.html') AS path"
    )
    joined = paths.join(read_page_files(spark, str(tmp_path)), "path")
    assert [row.html for row in joined.collect()] == ["<p>text"]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
