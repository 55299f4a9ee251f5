"""Landing staging jobs agree with a brute-force Python reading of the same lines."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from hiring_mart.schemas import POSTING_COLUMNS
from hiring_mart.sources.landing import landing_objects, landing_values, quarantine_findings
from tests import landing_brute_force as ref
from tests.conftest import _norm, data_dir, spark_rows


def _lines(source):
    table = pq.read_table(f"{data_dir(source)}/posting_lines.parquet", columns=["source_file", "line_no", "value"])
    return list(zip(*[table.column(c).to_pylist() for c in ["source_file", "line_no", "value"]]))


def _row(t):
    """A brute-force posting in the normal form the Spark rows take in the comparisons."""
    id_, adverts, benefits, company, sector, title, city, applicants = t
    if adverts is not None:
        adverts = dict(zip(ref.DECLARED["adverts"], adverts))
    if applicants is not None:
        applicants = [None if a is None else dict(zip(ref.DECLARED["applicant"], a)) for a in applicants]
    return tuple(_norm(v) for v in (id_, adverts, benefits, company, sector, title, city, applicants))


# Made-up files: valid ones with elements that begin and end anywhere in their lines, and broken ones.
DOCUMENTS = {
    "one_line": ["[", '{"id":"a"}, {"id":"b"}]'],
    "split_anywhere": ["", "[", '{"id":', '"a"}, {"id":"b", "applicants":[{"age":', '3}]}, 7, {"City":', '"x"}', "]", ""],
    "leading_commas": ["[", '{"id":"a"}', ', {"id":"b"}', ",", '{"id":"c", "title":"], [{"}', "]"],
    "array_of_arrays": [" [ ", '[{"id":"a"}],', '"{\\"id\\":\\"q\\"}", null, {"id":"b"}', "]"],
    "empty": ["[", "]"],
    "empty_with_blanks": ["[", " ", " ] "],
    "trailing_comma": ["[", '{"id":"a"},', "]"],
    "double_comma": ["[", '{"id":"a"},', ",", '{"id":"b"}', "]"],
    "double_comma_around": ["[", '{"id":"a"},', ', {"id":"b"}', "]"],
    "text_after": ["[", '{"id":"a"}', "] x"],
    "second_array": ["[", '{"id":"a"}', "]", "[", '{"id":"b"}', "]"],
    "closed_twice": ["[", '{"id":"a"}', "]", "]"],
    "never_closed": ["[", '{"id":"a"}'],
    "only_opened": ["["],
    "string_over_lines": ["[", '{"id":"a', '"}', "]"],
    "missing_comma": ["[", '{"id":"a"}', '{"id":"b"}', "]"],
    "wrong_bracket": ["[", '{"id":"a"]', "}", "]"],
}
LINES = [
    '{"id":"a"}',
    '{"id":"a"} junk',
    '{"id":"a"}{"id":"b"}',
    '[{"id":"a"}, {"id":"b"}]',
    '[{"id":"a"}] ]',
    '["{\\"id\\":\\"q\\"}", {"id":"a"}]',
    '"{\\"id\\":\\"q\\"}"',
    "{'id':'a'}",
    "[]",
    "[1, [2], null]",
    "12",
    "1, 2",
    "1], [2",
    "null",
    " \t",
    ' {"id":"é\\n"} \r',
]


def _made_up_lines():
    rows = [(name, i, value) for name, values in DOCUMENTS.items() for i, value in enumerate(values, 1)]
    return rows + [("lines", i, value) for i, value in enumerate(LINES, 1)]


def _as_lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no int, value string").selectExpr(
        "source_file", "line_no", "timestamp '2015-01-01' as landed_at", "value"
    )


def test_values_anywhere_in_their_lines(spark):
    rows = _made_up_lines()
    values = landing_values(_as_lines(spark, rows)).persist()
    objects, findings = ref.all_layouts(rows)
    found = spark_rows(landing_objects(values).select("source_file", "line_no", *POSTING_COLUMNS))
    assert found == Counter((source, line_no) + _row(t) for source, line_no, t, _ in objects)
    assert spark_rows(quarantine_findings(values)[0]) == Counter(findings)
    values.unpersist()


def test_very_long_strings_in_a_document(spark):
    # Made up: far more characters, quotes and brackets than a pattern could match by recursion.
    title = 'x, \\"[{' * 40_000
    rows = [("long", i, value) for i, value in enumerate(["[", f'{{"id":"a", "title":"{title}"}},', '{"id":"b"}', "]"], 1)]
    found = landing_objects(landing_values(_as_lines(spark, rows))).select("id", "title").collect()
    assert {r["id"]: r["title"] for r in found} == {"a": title.replace("\\", ""), "b": None}
