"""Parsing the landing zone's raw JSON lines into posting objects.

Landing files arrive as rows of (source_file, line_no, landed_at, value). Two
readings are offered:

* **Line mode** (:func:`line_mode_postings`): each non-blank line alone; an
  object gives one row, an array one row per element, anything else one row
  with every field null.
* **All layouts** (:func:`landing_values`): a file whose first non-blank line
  is exactly ``[`` is one JSON array spread over its lines (a *document*
  file); other files are read line by line. Every value found is a row, as is
  every line or document that is not valid JSON.

Validity is strict: nothing may follow a value. Spark's JSON functions stop
reading after the first value, so each text is read as the first element of an
array that ends with the text's own checksum, which is only found there if the
whole text was one value.

Line files are handled row by row with no shuffle. A document file is cut
where a comma between two elements begins or ends a line. These places are
found from a running bracket depth over the file's lines, computed with
distributed running totals; a JSON string never runs over a line break, so
depth is all that one line needs to know of the lines before it. Spark's
parser then takes the elements out of each cut, wherever they begin and end in
its lines, and even a very large document file is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiring_mart.operators.keys import running_totals
from hiring_mart.schemas import APPLICANT_TYPE, DECLARED_FIELDS, POSTING_COLUMNS, POSTING_SCHEMA

# Possessive, so that a string of any length is matched without a stack frame for each of its characters.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_MAP = "map<string,string>"
_ARRAY = "array<string>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: What a landing value is: a JSON object, another JSON value, or text that is no JSON.
OBJECT, OTHER, UNPARSABLE = "object", "other", "unparsable"
#: Characters of a line that findings show.
SHOWN_CHARACTERS = 200


def _strip_cr(value: Column) -> Column:
    return F.regexp_replace(value, "\r$", "")


def _blank(text: Column) -> Column:
    return text.rlike(r"^\s*$")


def _listed_values(text: Column) -> Column:
    """The values of a comma-separated list, each as text, or null unless the whole text is such a list."""
    end = F.md5(text)
    values = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')), _ARRAY, _STRICT)
    count = F.size(values)
    return F.when((count > 1) & (F.element_at(values, -1) == end), F.slice(values, F.lit(1), count - 1))


def _are_objects(array_text: Column, elements: Column) -> Column:
    """Per element of a JSON array, whether it is an object.

    As text, a string that spells an object looks like one, so where a string
    begins with a brace the elements' own types decide.
    """
    types = F.transform(F.try_parse_json(array_text).try_cast("array<variant>"), lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    typed = F.when(array_text.rlike(r'"\s*\{'), types)
    return F.transform(elements, lambda e, i: F.coalesce(F.get(typed, i), e.startswith("{"), F.lit(False)))


def _line_values(text: Column) -> Column:
    """The values of a line: an array's elements or the line's one value, each with its kind; null unless valid."""
    first = F.substring(F.regexp_extract(text, r"^\s*(\S)", 1), 1, 1)
    elements = F.from_json(text, _ARRAY, _STRICT)
    objects = _are_objects(text, elements)
    several = F.transform(elements, lambda e, i: F.struct(e.alias("text"), objects[i].alias("is_object")))
    one = F.array(F.struct(text.alias("text"), (first == "{").alias("is_object")))
    return F.when(F.size(_listed_values(text)) == 1, F.when(first == "[", several).otherwise(one))


def typed_posting(text: Column) -> Column:
    """The posting struct of an object's JSON text under the declared schema."""
    return F.from_json(text, POSTING_SCHEMA)


def line_mode_postings(lines: DataFrame) -> DataFrame:
    """One row per posting of each line, with source_file, line_no, landed_at and pos (order within the line).

    A blank line gives no row; a JSON array gives one row per element; any
    line that is not an object (broken, a fragment, a bare value) gives one
    row whose fields are all null.
    """
    text = _strip_cr(F.col("value"))
    broken = F.array(F.struct(F.lit("").alias("text"), F.lit(False).alias("is_object")))
    parts = lines.where(~_blank(text)).select(
        "source_file", "line_no", "landed_at", F.posexplode(F.coalesce(_line_values(text), broken)).alias("pos", "found")
    )
    posting = F.when(F.col("found.is_object"), typed_posting(F.col("found.text")))
    return parts.select("source_file", "line_no", "landed_at", "pos", posting.alias("p")).select(
        "source_file", "line_no", "landed_at", "pos", *[F.col(f"p.{c}").alias(c) for c in POSTING_COLUMNS]
    )


def _with_layout(lines: DataFrame) -> DataFrame:
    """The lines with ``text`` (no trailing carriage return) and whether their file is a document file."""
    texts = lines.select("source_file", "line_no", "landed_at", _strip_cr(F.col("value")).alias("text"))
    first = texts.where(~_blank(F.col("text"))).groupBy("source_file").agg(F.min_by(F.trim("text"), "line_no").alias("first"))
    return texts.join(first.select("source_file", (F.col("first") == "[").alias("is_document")), "source_file")


_VALUE_COLUMNS = ["source_file", "landed_at", "line_no", "pos", "line_text", "kind", "text", "posting"]


def _found_rows(rows: DataFrame) -> DataFrame:
    """Landing values from rows with ``found``: an array of (line_no, line_text, text, is_object), or null if unparsable."""
    broken = F.array(
        F.struct(F.col("line_no"), F.col("line_text"), F.lit(None).cast("string").alias("text"), F.lit(None).cast("boolean").alias("is_object"))
    )
    kind = F.when(F.col("v.is_object").isNull(), UNPARSABLE).when(F.col("v.is_object"), OBJECT).otherwise(OTHER)
    return rows.select("source_file", "landed_at", F.posexplode(F.coalesce("found", broken)).alias("pos", "v")).select(
        "source_file", "landed_at", "v.line_no", "pos", "v.line_text", kind.alias("kind"), "v.text"
    )


def _values_of_lines(lines: DataFrame) -> DataFrame:
    """Landing values of line files; each non-blank line is read alone."""
    shown = F.substring("text", 1, SHOWN_CHARACTERS)
    rows = lines.where(~_blank(F.col("text"))).select("source_file", "landed_at", "line_no", shown.alias("line_text"), _line_values(F.col("text")).alias("values"))
    found = F.transform("values", lambda v: F.struct(F.col("line_no"), F.col("line_text"), v["text"].alias("text"), v["is_object"].alias("is_object")))
    return _found_rows(rows.withColumn("found", found))


def _cut_documents(lines: DataFrame) -> DataFrame:
    """The non-blank lines of document files behind the opening bracket, with the cut that each belongs to.

    ``text`` lacks the commas at which the document was cut and its closing
    bracket; ``separators`` counts the commas between elements left in it.
    """
    bare = F.trim(F.regexp_replace(F.regexp_replace("text", _STRING_LITERAL, '""'), r"\s+", " "))
    marks = lines.where(~_blank(F.col("text"))).withColumn("bare", bare)
    tokens = F.regexp_extract_all("bare", F.lit(r"([\[\]{},])"), 1)
    marks = marks.withColumn("tokens", tokens)
    change = F.size(F.filter("tokens", lambda t: t.isin("[", "{"))) - F.size(F.filter("tokens", lambda t: t.isin("]", "}")))
    marks = running_totals(
        marks.withColumn("change", change), ["source_file"], ["line_no"], {"depth_after": F.col("change"), "number": F.lit(1)}
    ).where("number > 1")

    depth = F.col("depth_after") - F.col("change")
    before = (depth == 1) & F.col("bare").startswith(",")
    after = (F.col("depth_after") == 1) & F.col("bare").endswith(",") & (F.col("bare") != ",")
    closing = (F.col("depth_after") == 0) & F.col("bare").endswith("]")

    def follow(state: Column, token: Column) -> Column:
        step = F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        separator = ((token == ",") & (state["depth"] == 1)).cast("int")
        return F.struct((state["depth"] + step).alias("depth"), (state["commas"] + separator).alias("commas"))

    start = F.struct(depth.cast("int").alias("depth"), F.lit(0).alias("commas"))
    commas = F.aggregate("tokens", start, follow)["commas"]
    text = F.when(before, F.regexp_replace("text", r"^\s*,", "")).otherwise(F.col("text"))
    text = F.when(after, F.regexp_replace(text, r",\s*$", "")).when(closing, F.regexp_replace(text, r"\]\s*$", "")).otherwise(text)
    cut = marks.select(
        "source_file",
        "landed_at",
        "line_no",
        F.substring("text", 1, SHOWN_CHARACTERS).alias("line_text"),
        text.alias("text"),
        closing.alias("closing"),
        (commas - before.cast("int") - after.cast("int")).alias("separators"),
        before.cast("int").alias("before"),
        after.cast("int").alias("after"),
    )
    cut = running_totals(cut, ["source_file"], ["line_no"], {"cuts": F.col("before") + F.col("after")})
    return cut.withColumn("cut", F.col("cuts") - F.col("after")).drop("cuts", "before", "after")


def _values_of_documents(lines: DataFrame) -> DataFrame:
    """Landing values of document files; one invalid cut makes the whole document unparsable."""
    part = F.struct("line_no", "line_text", "text", F.greatest("separators", F.lit(0)).alias("separators"), "closing")
    cuts = _cut_documents(lines).groupBy("source_file", "landed_at", "cut").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    text = F.array_join("parts.text", "\n")
    cuts = cuts.withColumn("text", text).withColumn("values", _listed_values(F.col("text")))
    # Where each value begins: the first on the first line with text left, others behind a comma on theirs.
    first = F.get(F.filter("parts", lambda p: ~_blank(p["text"])), F.lit(0))
    begins = F.concat(F.array(first), F.flatten(F.transform("parts", lambda p: F.array_repeat(p, p["separators"].cast("int")))))
    objects = _are_objects(F.concat(F.lit("["), F.col("text"), F.lit("]")), F.col("values"))
    cuts = cuts.withColumn("begins", begins).withColumn("objects", objects)
    found = F.transform(
        "values",
        lambda v, i: F.struct(
            F.get("begins", i)["line_no"].alias("line_no"), F.get("begins", i)["line_text"].alias("line_text"), v.alias("text"), F.col("objects")[i].alias("is_object")
        ),
    )
    closings = F.size(F.filter("parts", lambda p: p["closing"]))
    cuts = cuts.select("source_file", "landed_at", "cut", found.alias("found"), closings.alias("closings"), F.element_at("parts", -1)["closing"].alias("closed"), _blank(F.col("text")).alias("blank"))

    first_lines = lines.groupBy("source_file", "landed_at").agg(F.min_by(F.substring("text", 1, SHOWN_CHARACTERS), "line_no").alias("line_text"))
    empty = (F.col("cuts") == 1) & F.col("all_blank")
    complete = (F.col("cuts") == F.col("last") + 1) & (F.col("closings") == 1) & F.col("closed") & ((F.col("bad") == 0) | empty)
    files = cuts.groupBy("source_file").agg(
        F.count("*").alias("cuts"),
        F.max("cut").alias("last"),
        F.sum("closings").alias("closings"),
        F.max_by("closed", "cut").alias("closed"),
        F.count_if(F.col("found").isNull()).alias("bad"),
        F.bool_and("blank").alias("all_blank"),
    )
    files = files.select("source_file", complete.alias("valid"))
    good = cuts.join(files.where("valid"), "source_file", "left_semi").where(F.col("found").isNotNull())
    bad = first_lines.join(files.where("valid"), "source_file", "left_anti").select(
        "source_file", "landed_at", F.lit(1).alias("line_no"), F.lit(0).alias("pos"), "line_text", F.lit(UNPARSABLE).alias("kind"), F.lit(None).cast("string").alias("text")
    )
    # Their values are known, so these two columns are never shown.
    good = good.withColumns({"line_no": F.lit(1).cast(lines.schema["line_no"].dataType), "line_text": F.lit("")})
    return _found_rows(good).unionByName(bad)


def landing_values(lines: DataFrame) -> DataFrame:
    """Every value of the landing lines, in all layouts, and everything that is not valid JSON.

    Columns: source_file, landed_at, line_no (where the value begins; 1 for an
    unparsable document), pos (order among the values of a line), line_text
    (that line, cut to 200 characters), kind (object, other or unparsable),
    text (the value's JSON) and posting (an object's fields, typed as declared).
    """
    lines = _with_layout(lines)
    documents = _values_of_documents(lines.where("is_document"))
    values = _values_of_lines(lines.where("NOT is_document")).unionByName(documents)
    return values.withColumn("posting", F.when(F.col("kind") == OBJECT, typed_posting(F.col("text")))).select(_VALUE_COLUMNS)


def landing_objects(values: DataFrame) -> DataFrame:
    """The posting objects among landing values, typed as declared.

    Columns: source_file, landed_at, line_no, pos, the eight posting fields.
    An object's position is (landed_at, source_file, line_no, pos).
    """
    return values.where(F.col("kind") == OBJECT).select(
        "source_file", "landed_at", "line_no", "pos", *[F.col(f"posting.{c}").alias(c) for c in POSTING_COLUMNS]
    )


def _unknown_names(keys: Column, declared: list[str]) -> Column:
    allowed = F.array(*[F.lit(n) for n in declared])
    return F.array_except(F.coalesce(keys, F.array().cast("array<string>")), allowed)


def quarantine_findings(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(findings, clean objects) of landing values.

    findings: source_file, line_no, reason, value — 'unparsable' lines or
    documents, 'not_object' values, and per object 'unknown_field' once per
    undeclared field name at any level and 'type_mismatch' once per declared
    int field holding a non-integer or declared array holding a non-array.
    value is the line's text cut to 200 characters.
    """
    reason = F.when(F.col("kind") == OTHER, "not_object").otherwise(F.col("kind"))
    not_objects = values.where(F.col("kind") != OBJECT).select(
        "source_file", "line_no", reason.alias("reason"), F.col("line_text").alias("value")
    )
    objects = values.where(F.col("kind") == OBJECT)
    top = F.from_json(F.col("text"), _MAP)
    adverts_raw = top["adverts"]
    adverts_map = F.from_json(adverts_raw, _MAP)
    apps_raw = top["applicants"]
    app_texts = F.coalesce(F.from_json(apps_raw, _ARRAY), F.array().cast("array<string>"))
    app_maps = F.transform(app_texts, lambda t: F.from_json(t, _MAP))
    app_typed = F.transform(app_texts, lambda t: F.from_json(t, APPLICANT_TYPE))
    typed = F.col("posting")

    unknown = F.array_distinct(
        F.concat(
            _unknown_names(F.map_keys(top), DECLARED_FIELDS["posting"]),
            _unknown_names(F.map_keys(adverts_map), DECLARED_FIELDS["adverts"]),
            F.flatten(
                F.transform(app_maps, lambda m: _unknown_names(F.map_keys(m), DECLARED_FIELDS["applicant"]))
            ),
        )
    )
    pairs = F.arrays_zip(app_maps.alias("m"), app_typed.alias("t"))
    bad_age = F.exists(pairs, lambda p: p["m"]["age"].isNotNull() & p["t"]["age"].isNull())
    bad_skills = F.exists(pairs, lambda p: p["m"]["skills"].isNotNull() & p["t"]["skills"].isNull())
    mismatched = F.filter(
        F.array(
            F.when(adverts_map["activeDays"].isNotNull() & typed["adverts"]["activeDays"].isNull(), F.lit("activeDays")),
            F.when(bad_age, F.lit("age")),
            F.when(top["benefits"].isNotNull() & typed["benefits"].isNull(), F.lit("benefits")),
            F.when(apps_raw.isNotNull() & typed["applicants"].isNull(), F.lit("applicants")),
            F.when(bad_skills, F.lit("skills")),
        ),
        lambda x: x.isNotNull(),
    )
    checked = objects.select(
        "source_file",
        "landed_at",
        "line_no",
        "pos",
        "kind",
        "posting",
        F.col("line_text").alias("value"),
        unknown.alias("unknown"),
        mismatched.alias("mismatched"),
    )
    unknown_rows = checked.select(
        "source_file", "line_no", F.lit("unknown_field").alias("reason"), "value", F.explode("unknown")
    ).drop("col")
    mismatch_rows = checked.select(
        "source_file", "line_no", F.lit("type_mismatch").alias("reason"), "value", F.explode("mismatched")
    ).drop("col")
    findings = not_objects.unionByName(unknown_rows).unionByName(mismatch_rows)
    clean = landing_objects(checked.where((F.size("unknown") == 0) & (F.size("mismatched") == 0)))
    return findings, clean
