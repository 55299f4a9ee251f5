"""A brute-force, single-process reading of landing lines, used only to check the Spark jobs.

It follows the staging rules literally with Python's json module: line mode,
all layouts, and the quarantine findings.
"""

import json

INT_FIELDS = {("adverts", "activeDays"), ("applicant", "age")}
DECLARED = {
    "posting": ["id", "adverts", "benefits", "company", "sector", "title", "city", "applicants"],
    "adverts": ["id", "activeDays", "applyUrl", "publicationDateTime", "status"],
    "applicant": ["firstName", "lastName", "skills", "age", "applicationDate"],
}


class RawInt(str):
    pass


class RawFloat(str):
    pass


def loads(text):
    return json.loads(text, parse_int=RawInt, parse_float=RawFloat)


def _java_double(raw: str) -> str:
    x = float(raw)
    if x == int(x) and abs(x) < 1e7 and abs(x) >= 1e-3:
        return f"{x:.1f}"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    mant, exp = f"{x:.17e}".split("e")
    digits = repr(x / (10 ** int(exp)))
    return f"{digits}E{int(exp)}"


def _compact(v):
    if isinstance(v, RawInt):
        return str(v)
    if isinstance(v, RawFloat):
        return _java_double(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str) and not isinstance(v, (RawInt, RawFloat)):
        return v
    return _compact(v)


def _as_int(v):
    if isinstance(v, RawInt) and -(2**31) <= int(v) < 2**31:
        return int(v)
    return None


def _as_text_array(v):
    if not isinstance(v, list):
        return None
    return [_as_text(x) for x in v]


def _as_struct(v, fields, kinds):
    if not isinstance(v, dict):
        return None
    out = []
    for f in fields:
        kind = kinds.get(f, "text")
        x = v.get(f)
        if kind == "int":
            out.append(_as_int(x))
        elif kind == "array":
            out.append(_as_text_array(x))
        else:
            out.append(_as_text(x))
    return tuple(out)


def typed(obj):
    """The eight posting fields of a parsed object, or all None for a non-object."""
    if not isinstance(obj, dict):
        return (None,) * 8
    adverts = _as_struct(obj.get("adverts"), DECLARED["adverts"], {"activeDays": "int"})
    apps = obj.get("applicants")
    applicants = None
    if isinstance(apps, list):
        applicants = [
            _as_struct(a, DECLARED["applicant"], {"age": "int", "skills": "array"}) if a is not None else None
            for a in apps
        ]
    return (
        _as_text(obj.get("id")),
        adverts,
        _as_text_array(obj.get("benefits")),
        _as_text(obj.get("company")),
        _as_text(obj.get("sector")),
        _as_text(obj.get("title")),
        _as_text(obj.get("city")),
        applicants,
    )


def _clean(value):
    return value[:-1] if value.endswith("\r") else value


def line_mode(rows):
    """rows: (source_file, line_no, value) -> list of typed postings."""
    out = []
    for _, _, value in rows:
        text = _clean(value)
        if not text.strip():
            continue
        try:
            parsed = loads(text)
        except ValueError:
            out.append((None,) * 8)
            continue
        if isinstance(parsed, list):
            out.extend(typed(x) for x in parsed)
        else:
            out.append(typed(parsed))
    return out


def _files(rows):
    files = {}
    for source, line_no, value in rows:
        files.setdefault(source, []).append((line_no, _clean(value)))
    for lines in files.values():
        lines.sort()
    return files


def _is_document(lines):
    for _, text in lines:
        if text.strip():
            return text.strip() == "["
    return False


def _element_lines(lines):
    """Line number where each element of an array spread over lines begins."""
    starts, depth, expected = [], 0, False
    in_string = escaped = False
    for line_no, text in lines:
        for ch in text:
            if in_string:
                if escaped:
                    escaped = False
                elif ch == "\\":
                    escaped = True
                elif ch == '"':
                    in_string = False
                continue
            if expected and depth == 1 and not ch.isspace() and ch != "]":
                starts.append(line_no)
                expected = False
            if ch == '"':
                in_string = True
            elif ch in "[{":
                depth += 1
                expected = expected or depth == 1
            elif ch in "]}":
                depth -= 1
            elif ch == "," and depth == 1:
                expected = True
    return starts


def all_layouts(rows):
    """(objects, findings): objects as (source_file, begin line, typed); findings as tuples."""
    objects, findings = [], []
    for source, lines in _files(rows).items():
        text_of = dict(lines)
        if _is_document(lines):
            doc = "\n".join(t for _, t in lines)
            try:
                parsed = loads(doc)
            except ValueError:
                findings.append((source, 1, "unparsable", text_of.get(1, "")[:200]))
                continue
            starts = _element_lines(lines)
            for i, element in enumerate(parsed):
                line_no = starts[i] if i < len(starts) else 1
                _object(source, line_no, text_of.get(line_no, ""), element, objects, findings)
            continue
        for line_no, text in lines:
            if not text.strip():
                continue
            try:
                parsed = loads(text)
            except ValueError:
                findings.append((source, line_no, "unparsable", text[:200]))
                continue
            for element in parsed if isinstance(parsed, list) else [parsed]:
                _object(source, line_no, text, element, objects, findings)
    return objects, findings


def _object(source, line_no, line_text, element, objects, findings):
    value = line_text[:200]
    if not isinstance(element, dict):
        findings.append((source, line_no, "not_object", value))
        return
    unknown = set(k for k in element if k not in DECLARED["posting"])
    adverts = element.get("adverts")
    if isinstance(adverts, dict):
        unknown |= set(k for k in adverts if k not in DECLARED["adverts"])
    apps = element.get("applicants")
    app_list = apps if isinstance(apps, list) else []
    for a in app_list:
        if isinstance(a, dict):
            unknown |= set(k for k in a if k not in DECLARED["applicant"])
    mismatched = set()
    if isinstance(adverts, dict) and adverts.get("activeDays") is not None and _as_int(adverts["activeDays"]) is None:
        mismatched.add("activeDays")
    for a in app_list:
        if isinstance(a, dict):
            if a.get("age") is not None and _as_int(a["age"]) is None:
                mismatched.add("age")
            if a.get("skills") is not None and not isinstance(a["skills"], list):
                mismatched.add("skills")
    if element.get("benefits") is not None and not isinstance(element["benefits"], list):
        mismatched.add("benefits")
    if apps is not None and not isinstance(apps, list):
        mismatched.add("applicants")
    findings.extend((source, line_no, "unknown_field", value) for _ in unknown)
    findings.extend((source, line_no, "type_mismatch", value) for _ in mismatched)
    objects.append((source, line_no, typed(element), not unknown and not mismatched))
