"""Tests for checkpointing and resuming a multi-stage pipeline."""

import pytest

from tests.llm.support import documents
from vulnsift.llm.staging import run_stages


class FakePipeline:
    """Two-stage pipeline. Each stage appends its name to the text, records that it ran, and optionally fails on write."""

    def __init__(self, spark, root):
        self._spark, self._root = spark, root
        self.land("documents", "text")
        self.land("extras", "extra")

    def land(self, name: str, text: str) -> None:
        documents(self._spark, [(1, text)]).write.mode("append").parquet(
            f"{self._root}/in/{name}.parquet"
        )

    def run(self, failing: str | None = None) -> tuple[list[str], list[str]]:
        executed_stages = []

        def make_stage(name: str):
            def transform(_spark, docs_df, _data_dir):
                executed_stages.append(name)
                suffix_expr = (
                    "string(raise_error('stopped halfway'))"
                    if name == failing
                    else f"' {name}'"
                )
                return docs_df.selectExpr(
                    "doc_id", f"concat(text, {suffix_expr}) AS text"
                )

            return name, transform

        stages = [make_stage("first"), make_stage("second")]
        tables = ("documents", "extras")
        result_df = run_stages(
            self._spark, stages, f"{self._root}/in", tables, f"{self._root}/out"
        )
        return executed_stages, sorted(row.text for row in result_df.collect())


def test_restart_runs_only_incomplete_stages(spark, tmp_path):
    pipeline = FakePipeline(spark, tmp_path)
    with pytest.raises(Exception, match="stopped halfway"):
        pipeline.run(failing="second")
    assert pipeline.run() == (["second"], ["text first second"])
    assert pipeline.run() == ([], ["text first second"])


def test_changing_any_input_table_reruns_all_stages(spark, tmp_path):
    pipeline = FakePipeline(spark, tmp_path)
    pipeline.run()
    pipeline.land("extras", "another")
    assert pipeline.run() == (["first", "second"], ["text first second"])
    pipeline.land("documents", "more")
    assert pipeline.run() == (
        ["first", "second"],
        ["more first second", "text first second"],
    )
