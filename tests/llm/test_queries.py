import re
from functools import partial
from itertools import product

import pytest

from earshot.llm import queries
from earshot.session import run_concurrently
from tests.helpers import executed_plans, collect_sorted_rows
from tests.llm.corpora import run_sql, read_stored_rows

REFERENCE_SQL_BY_QUERY = {
    queries.near_duplicate_report: queries.NEAR_DUPLICATE_CLASSES_SQL,
    queries.url_verdict_report: queries.URL_VERDICTS_SQL,
    queries.exact_duplicate_report: queries.EXACT_DUPLICATES_SQL,
    queries.contamination_report: queries.CONTAMINATION_SQL,
    queries.repeated_line_report: queries.REPEATED_LINES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_report,
    queries.source_mix_report,
    queries.token_count_report,
    queries.language_report,
]
JVM_ONLY_QUERIES = [
    queries.source_mix_report,
    queries.exact_duplicate_report,
    queries.contamination_report,
]


@pytest.fixture(scope="module")
def results(spark, typical, awkward_corpus, empty_corpus):
    cases = [
        *product(REFERENCE_SQL_BY_QUERY, [typical, awkward_corpus, empty_corpus]),
        *product(QUERIES_WITHOUT_SQL, [awkward_corpus, empty_corpus]),
    ]
    tasks = [
        partial(lambda query, data_dir: query(spark, data_dir).toArrow(), *case)
        for case in cases
    ]
    return dict(zip(cases, run_concurrently(spark, tasks, at_once=5)))


@pytest.mark.parametrize("data", ["typical", "awkward_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_reports_match_reference_sql(results, request, query, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query])
    assert results[query, data_dir].column_names == expected.column_names
    assert results[query, data_dir].schema.types == expected.schema.types
    assert collect_sorted_rows(results[query, data_dir]) == collect_sorted_rows(
        expected
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_reports_without_sql_return_one_row_per_document_with_no_nulls(
    results, awkward_corpus, empty_corpus, query
):
    rows = collect_sorted_rows(results[query, awkward_corpus])
    assert [row[:1] for row in rows] == sorted(
        read_stored_rows(awkward_corpus, "documents", "doc_id")
    )
    assert not any(None in row for row in rows)
    assert len(results[query, empty_corpus]) == 0


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_jvm_only_queries_avoid_python_udfs_and_cross_joins(spark, tiny, query):
    with executed_plans(spark) as plans:
        query(spark, tiny).collect()
    assert len(plans) > 1
    assert not re.findall(
        r"Python|Pandas|Arrow|CartesianProduct|NestedLoop", "".join(plans)
    )
