"""Every job over the document tables runs and returns one row per input row."""

from __future__ import annotations

import pytest

from mailmetrics.llm import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "table"), [
    (jobs.near_duplicate_groups, "documents"), (jobs.benchmark_contamination, "documents"), (jobs.token_corpus, "documents"),
    (jobs.source_mix, "documents"), (jobs.personal_data_spans, "documents"), (jobs.toxic_documents, "documents"),
    (jobs.page_archive, "pages"), (jobs.quality_selection, "documents"), (jobs.repeated_passages, "documents"),
    (jobs.token_alignment, "documents"), (jobs.byte_pair_round_trip, "documents")])
def test_one_row_for_each_input_row(spark, data_root, folder, job, table):
    assert job(spark, str(data_root / folder)).toPandas().shape[0] == spark.read.parquet(str(data_root / folder / f"{table}.parquet")).count()


def test_each_query_vector_gets_its_matches(spark, data_root):
    got = jobs.nearest_embeddings(spark, str(data_root / "sf0.001")).toPandas()
    assert len(got) and (got.groupby("query_id").size() == 20).all()
