"""Column expressions for monitor messages: validation codes and exact JSON text.

A message is parsed twice, both times inside the JVM:

* ``try_parse_json`` gives a VARIANT view. It is strict (no single quotes, no NaN,
  no byte-order mark), ignores text after the first value and keeps the last of
  duplicate keys. It decides validity and tells strings and nulls apart.
* ``from_json`` with STRING leaves gives each field's text as the producers' JSON
  library writes it: compact, object keys in document order, integers as written,
  decimals as Java doubles (``140.0``, ``1.0E-4``). A JSON string comes back
  without its quotes, so strings are rendered from the VARIANT view instead.

The JSON text of a value is therefore: SQL NULL when the key is absent, ``null``
for JSON null, the quoted and escaped string for strings, and the ``from_json``
text for everything else. Which of these a value is shows in the text of its VARIANT
(``to_json``), which is made once for each value of a message. Messages that only hold
strings, integers and short decimals, whose VARIANT text is the JSON text already
(:func:`_plain_sql`), skip ``from_json``.

Most messages only have numbers and lists of numbers as readings and an integer start time.
One pattern (:func:`is_usual`) tells them; they are valid, their ``from_json`` texts are exact,
and no VARIANT is made of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocoline.config import CHANNEL_CODES, SHARED_CODE

# Fields kept of each component besides its code.
ELEMENT_FIELDS = ("hr", "value")
MESSAGE_DDL = "struct<component:string,kafka_start_time:string,kafka_receive_time:string>"


# Tokens of compact JSON text: keys with their colon, strings, brackets, other values.
_TOKENS = r'"(?:[^"\\]|\\.)*+":?|[{}\[\]]|[^{}\[\],:"]+'
# Values of an array that holds no other array and no object.
_VALUES = r'"(?:[^"\\]|\\.)*+"|[^\[\],"]+'
# Decimals that Java may print with more digits than they need: long ones, and the very
# smallest, of which it prints two digits where one is enough (4.9E-324).
_LONG_DECIMAL = r"(?:[0-9]\.[0-9]{15,}E|[0-9]\.[0-9]+E-32[0-4])"
# Values whose text is the same in a VARIANT: null, strings, integers and decimals from 1 to
# 1e7 with so few digits that no shorter ones read back as the same double.
_PLAIN = r'^(?:"|null$|-?[0-9]{1,18}$|-?[1-9][0-9]{0,6}\.[0-9]{1,8}$)'
_PLAIN_CODE = r'^"[^"\\]*"$'


def _usual_message() -> str:
    """Pattern of a message that is accepted and whose readings and times are plain numbers.

    It is strict JSON. Every repeat is possessive, so a text is read once, and long lists
    need no deep stack. The empty groups are set by the two fields that a message must have;
    a reference to a group that isn't set never matches.
    """
    ws = r"[ \t\r\n]*+"

    def items(item: str, close: str) -> str:
        return f"{ws}(?:{item}{ws}(?:,{ws}(?!{close})|(?={close})))*+{close}"

    def field(name: str, value: str) -> str:
        return f"{name}{ws}:{ws}{value}"

    plain = r'[^"\\\x00-\x1f]*+'
    key = f'"{plain}"'
    # half of a surrogate pair may be no text
    escape = r'\\(?:["\\/bfnrt]|u(?:[0-9a-cA-CefEF][0-9a-fA-F]|[dD][0-7])[0-9a-fA-F]{2})'
    scalar = (
        rf'(?:"{plain}(?:{escape}{plain})*+"|-?(?:0|[1-9][0-9]{{0,17}}+)(?:\.[0-9]{{1,17}}+)?+|true|false|null)'
    )
    # numbers that Java writes with as many digits as they need, and without an exponent
    number = r"(?:-?[1-9][0-9]{0,6}+(?:\.[0-9]{1,8}+)?+|0(?:\.(?!000)[0-9]{1,8}+)?+)"
    reading = rf"(?:{number}|\[{items(number, chr(92) + ']')})"
    own, shared = (f'"{name}"' for name in ELEMENT_FIELDS)
    no_shared = f'"(?!{SHARED_CODE}"){plain}"'
    no_channel = f'"(?!(?:{"|".join(CHANNEL_CODES)})"){plain}"'
    comma = f"{ws},{ws}"
    code_first = field('"code"', f"(?:{no_shared}{comma}{own}|{no_channel}{comma}{shared})")
    code_last = "|".join(
        field(name, f"{reading}{comma}") + field('"code"', code)
        for name, code in ((own, no_shared), (shared, no_channel))
    )
    others = f'{comma}(?!"code"|{own}|{shared})' + field(key, scalar)
    element = rf"\{{{ws}(?:{field(code_first, reading)}|{code_last})(?:{others})*+{ws}\}}"
    member = "|".join(
        [
            field('"component"', rf"\[{items(element, chr(92) + ']')}()"),
            field('"kafka_start_time"', "-?[1-9][0-9]{0,17}+()"),
            field('"kafka_receive_time"', "-?[1-9][0-9]{0,17}+"),
            '(?!"component"|"kafka_(?:start|receive)_time")'
            + field(key, rf"(?:{scalar}|\{{{items(field(key, scalar), chr(92) + '}')})"),
        ]
    )
    return rf"^{ws}\{{{items(f'(?:{member})', chr(92) + '}')}\1\2{ws}\z"


_USUAL = _usual_message()


def key_json_sql(key: str) -> str:
    """SQL for a JSON-quoted object key."""
    return f"substr(to_json(array({key})), 2, length(to_json(array({key}))) - 2)"


def json_text_sql(raw: str, view: str) -> str:
    """SQL for the JSON text of one value, from its STRING read and its VARIANT's text.

    Values that hold objects or long decimals are written anew, a plain array value by
    value and others by :func:`settled_sql`; the rest keep the text ``from_json`` gives.
    """
    unsettled = (
        f"(substr({raw}, 1, 1) IN ('{{', '[') AND contains({raw}, '{{')) "
        f"OR (contains({raw}, 'E') AND {raw} RLIKE r'{_LONG_DECIMAL}')"
    )
    plain = f"left({raw}, 1) = '[' AND NOT contains({raw}, '{{') AND NOT contains(substr({raw}, 2), '[')"
    values = f"transform(regexp_extract_all({raw}, r'{_VALUES}', 0), pv -> {shortest_decimal_sql('pv')})"
    return (
        f"CASE WHEN {view} IS NULL OR {view} = 'null' OR left({view}, 1) = '\"' THEN {view} "
        f"WHEN ({unsettled}) AND {plain} THEN concat('[', array_join({values}, ','), ']') "
        f"WHEN {unsettled} THEN {settled_sql(raw)} ELSE {raw} END"
    )


def variant_text_sql(leaf: str) -> str:
    """SQL for the text of a VARIANT: quoted if it is a string, and only then."""
    # to_json also puts numbers beyond doubles in quotes
    return f"IF(schema_of_variant({leaf}) = 'DOUBLE', CAST({leaf} AS STRING), to_json({leaf}))"


def leaf_text_sql(raw: str, leaf: str) -> str:
    """SQL for the JSON text of one value, from its STRING read and its VARIANT."""
    return f"transform(array({variant_text_sql(leaf)}), vt -> {json_text_sql(raw, 'vt')})[0]"


def settled_sql(raw: str) -> str:
    """SQL for compact JSON text with each key once and decimals at their shortest.

    At any depth, a repeated key keeps its first position and last value. One pass over
    the tokens keeps a list of the containers that are open, the innermost last; a
    container's text becomes a value of the one around it when it closes.
    """
    entry = "struct<key:string,value:string>"
    none = f"CAST(array() AS array<{entry}>)"

    def opened(bracket: str) -> str:
        return f"named_struct('bracket', {bracket}, 'key', CAST(NULL AS STRING), 'entries', {none})"

    def with_value(levels: str, value: str) -> str:
        top = f"element_at({levels}, -1)"
        added = f"array_append({top}.entries, named_struct('key', {top}.key, 'value', {value}))"
        return (
            f"concat(slice({levels}, 1, size({levels}) - 1), array(named_struct("
            f"'bracket', {top}.bracket, 'key', CAST(NULL AS STRING), 'entries', {added})))"
        )

    top = "element_at(lv, -1)"
    keyed = (
        "concat(slice(lv, 1, size(lv) - 1), array(named_struct("
        f"'bracket', {top}.bracket, 'key', tk, 'entries', {top}.entries)))"
    )
    entries = f"IF({top}.bracket = '{{', {distinct_entries_sql(f'{top}.entries', 's')}, {top}.entries)"
    members = f"transform({entries}, en -> concat(coalesce(en.key, ''), en.value))"
    closed = f"concat({top}.bracket, array_join({members}, ','), tk)"
    step = (
        f"CASE WHEN tk IN ('{{', '[') THEN array_append(lv, {opened('tk')}) "
        f"WHEN tk IN ('}}', ']') THEN {with_value('slice(lv, 1, size(lv) - 1)', closed)} "
        f"WHEN right(tk, 1) = ':' THEN {keyed} "
        f"ELSE {with_value('lv', shortest_decimal_sql('tk'))} END"
    )
    return (
        f"aggregate(regexp_extract_all({raw}, r'{_TOKENS}', 0), array({opened("''")}), "
        f"(lv, tk) -> {step}, lv -> lv[0].entries[0].value)"
    )


def shortest_decimal_sql(number: str) -> str:
    """SQL for a JSON value; a decimal such as ``1.9999999999999998E23`` gets the fewest
    digits that read back as the same double (``2.0E23``)."""
    digits = f"regexp_replace(split_part({number}, 'E', 1), '[-.]', '')"
    exponent = f"CAST(split_part({number}, 'E', 2) AS INT)"
    # the number rounded to n digits, as an integer
    unit = f"CAST(rpad('1', length({digits}) - n + 1, '0') AS BIGINT)"
    rounded = f"CAST((CAST({digits} AS BIGINT) + {unit} div 2) div {unit} AS STRING)"
    forms = (
        f"transform(sequence(1, length({digits})), n -> "
        f"named_struct('d', {rounded}, 'e', {exponent} - n + 1))"
    )
    same = f"CAST(concat(f.d, 'E', f.e) AS DOUBLE) = abs(CAST({number} AS DOUBLE))"
    text = (
        f"concat(IF(left({number}, 1) = '-', '-', ''), left(f.d, 1), '.', "
        "coalesce(nullif(rtrim('0', substr(f.d, 2)), ''), '0'), 'E', f.e + length(f.d) - 1)"
    )
    return (
        f"IF({number} RLIKE r'^-?{_LONG_DECIMAL}', "
        f"transform(filter({forms}, f -> {same}), f -> {text})[0], {number})"
    )


def code_text_sql(raw: str, view: str) -> str:
    """SQL for a component code as text: characters of a string, JSON text of a
    number or boolean, ``null`` for JSON null and empty for arrays and objects."""
    return (
        f"CASE WHEN {view} IS NULL OR {view} = 'null' THEN {view} "
        f"WHEN left({view}, 1) IN ('[', '{{') THEN '' ELSE {raw} END"
    )


def distinct_entries(entries: Column) -> Column:
    """Collapse repeated keys of a map's entries: first position, last value.

    ``from_json`` into a MAP keeps every occurrence of a repeated key, while the
    producers' JSON library keeps one entry per key where it first appeared,
    holding the last value. The quadratic pass only runs when a key repeats.
    """
    keys = F.transform(entries, lambda e: e["key"])
    kept = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    collapsed = F.transform(
        kept,
        lambda e: F.struct(
            e["key"].alias("key"),
            F.element_at(F.filter(entries, lambda x: x["key"] == e["key"]), -1)["value"].alias("value"),
        ),
    )
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), entries).otherwise(collapsed)


def distinct_entries_sql(entries: str, suffix: str = "") -> str:
    """SQL form of :func:`distinct_entries`; ``suffix`` keeps lambda names unique when nested."""
    e, i, k, x = (f"{name}{suffix}" for name in ("de", "di", "dk", "dx"))
    return (
        f"IF(size(array_distinct(transform({entries}, {e} -> {e}.key))) = size({entries}), {entries}, "
        f"transform(filter({entries}, ({e}, {i}) -> array_position(transform({entries}, {k} -> {k}.key), {e}.key) = {i} + 1), "
        f"{e} -> named_struct('key', {e}.key, 'value', element_at(filter({entries}, {x} -> {x}.key = {e}.key), -1).value)))"
    )


def _variants_ddl(names: Sequence[str]) -> str:
    return f"struct<{','.join(f'{_quoted(n)}:variant' for n in ('code', *names))}>"


def _texts_sql(element: str, names: Sequence[str]) -> str:
    texts = (f"{_literal(n)}, {variant_text_sql(f'{element}.{_quoted(n)}')}" for n in ("code", *names))
    return f"named_struct({', '.join(texts)})"


def _listed_sql(variant: str, names: Sequence[str]) -> str:
    found = f"try_variant_get({variant}, '$.component', {_literal(f'array<{_variants_ddl(names)}>')})"
    return f"transform({found}, ev -> {_texts_sql('ev', names)})"


def _keyed_sql(variant: str, names: Sequence[str]) -> str:
    return f"try_variant_get({variant}, '$.component', {_literal(f'map<string,{_variants_ddl(names)}>')})"


def is_usual(text: Column) -> Column:
    """Whether a message is accepted and has only numbers, or lists of them, as readings and times."""
    return F.coalesce(text.rlike(_USUAL), F.lit(False))


def _plain_sql(text: str, variant: str, elements: str, start_time: str) -> str:
    """SQL for whether the VARIANT texts of a message's values are their JSON texts.

    A VARIANT drops the zeros of ``140.0``, so messages with ``.0`` anywhere are not plain.
    """
    received = f"to_json(variant_get({variant}, '$.kafka_receive_time'))"
    plain = [f"coalesce({v} RLIKE r'{_PLAIN}', true)" for v in (start_time, received, "e.hr", "e.value")]
    return (
        f"NOT contains({text}, '.0') AND {plain[0]} AND {plain[1]} AND coalesce(forall({elements}, "
        f"e -> coalesce(e.code RLIKE r'{_PLAIN_CODE}', false) AND {plain[2]} AND {plain[3]}), false)"
    )


def parsed_once(
    text: str, usual: str, names: tuple[str, str, str, str], fields: bool = True, skip_plain: bool = True
) -> Column:
    """A generator of what the other functions read of a message, as columns ``names``.

    They are, for messages that aren't ``usual``, the VARIANT (NULL when the text is no valid
    JSON), the VARIANT texts of each component's code and readings (NULL unless components
    are an array) and that of the start time. If ``fields`` are wanted, the last are the
    top-level fields as raw JSON text, with ``skip_plain`` only where :func:`_plain_sql` is
    false. One generator makes all, as each further one copies every message.
    """
    variant, elements, start, raw = names
    parts = f"'{variant}', mv, '{elements}', {_listed_sql('mv', ELEMENT_FIELDS)}, "
    parts += f"'{start}', to_json(variant_get(mv, '$.kafka_start_time'))"
    viewed = (
        f"transform(array(IF({usual}, NULL, try_parse_json({text}))), "
        f"mv -> IF(mv IS NULL, NULL, named_struct({parts})))"
    )
    if not fields:
        return F.expr(f"inline({viewed})")
    read = f"from_json({text}, '{MESSAGE_DDL}')"
    if skip_plain:
        plain = _plain_sql(text, f"ms.{variant}", f"ms.{elements}", f"ms.{start}")
        read = f"IF({usual} OR NOT ({plain}), {read}, NULL)"
    kept = ", ".join(f"'{n}', ms.{n}" for n in names[:3])
    return F.expr(f"inline(transform({viewed}, ms -> named_struct({kept}, '{raw}', {read})))")


def validation_error(text: str, usual: str, variant: str, elements: str, start_time: str) -> Column:
    """First validation error of a message, or NULL when the scoring job accepts it.

    ``text`` is the decoded message column, ``usual`` its :func:`is_usual`, ``variant`` the
    ``try_parse_json`` of other messages, ``elements`` and ``start_time`` the VARIANT texts of those (:func:`parsed_once`).
    """
    keyed = f"transform(map_values({_keyed_sql(variant, ELEMENT_FIELDS)}), kv -> {_texts_sql('kv', ELEMENT_FIELDS)})"
    elems = f"coalesce({elements}, {keyed})"
    channels = ", ".join(f"'\"{c}\"'" for c in CHANNEL_CODES)
    sql = f"""
    CASE
      WHEN {usual} THEN NULL
      WHEN {text} IS NULL OR {variant} IS NULL THEN 'malformed_json'
      WHEN NOT ({text} RLIKE '^[ \\t\\r\\n]*[{{]') THEN 'not_an_object'
      WHEN variant_get({variant}, '$.component') IS NULL THEN 'missing_component'
      WHEN exists({elems}, e -> e.code IS NULL) THEN 'missing_code'
      WHEN exists({elems}, e -> e.hr IS NULL AND e.code IN ({channels})) THEN 'missing_hr'
      WHEN exists({elems}, e -> e.value IS NULL AND e.code = '"{SHARED_CODE}"') THEN 'missing_value'
      WHEN {start_time} IS NULL THEN 'missing_start_time'
    END"""
    return F.expr(sql)


def _element_sql(raw: str, views: str, names: Sequence[str]) -> str:
    parts = ["'code'", code_text_sql(f"{raw}.code", f"{views}.code")]
    for name in names:
        parts += [_literal(name), json_text_sql(f"{raw}.{_quoted(name)}", f"{views}.{_quoted(name)}")]
    return f"named_struct({', '.join(parts)})"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def components(
    fields: str, usual: str, variant: str, elements: str, names: Sequence[str] = ELEMENT_FIELDS
) -> Column:
    """Ordered component list of an accepted message: each ``code`` and the fields ``names``.

    An array is taken in order; an object is walked by its values in document
    order (a repeated key keeps its first position and last value). Null or
    scalar components give NULL. Messages without ``fields`` are plain ones.
    """
    raw = f"{fields}.component"
    element = f"struct<code:string,{','.join(f'{_quoted(n)}:string' for n in names)}>"
    listed = elements if set(names) <= set(ELEMENT_FIELDS) else _listed_sql(variant, names)
    from_array = (
        f"transform(array(from_json({raw}, {_literal(f'array<{element}>')})), "
        f"ps -> IF({usual}, ps, zip_with(ps, {listed}, (p, e) -> {_element_sql('p', 'e', names)})))[0]"
    )
    keyed = _keyed_sql(variant, names)
    entries = f"map_entries(from_json({raw}, {_literal(f'map<string,{element}>')}))"
    views = _texts_sql(f"element_at({keyed}, kv.key)", names)
    from_object = (
        f"transform({distinct_entries_sql(entries)}, kv -> "
        f"transform(array({views}), e -> {_element_sql('kv.value', 'e', names)})[0])"
    )
    readings = "".join(f", {_literal(n)}, e.{n}" for n in names if n in ELEMENT_FIELDS)
    plain = f"transform({elements}, e -> named_struct('code', substr(e.code, 2, length(e.code) - 2){readings}))"
    skipped = f"WHEN {fields} IS NULL THEN {plain} " if set(names) <= set(ELEMENT_FIELDS) else ""
    return F.expr(
        f"CASE {skipped}WHEN {usual} OR {elements} IS NOT NULL THEN {from_array} "
        f"WHEN {keyed} IS NOT NULL THEN {from_object} END"
    )


def field_text(fields: str, usual: str, variant: str, name: str, view: str | None = None) -> Column:
    """JSON text of a top-level field of the message (NULL when absent).

    ``view`` is a column with the field's VARIANT text, if there is one.
    """
    view = view or f"to_json(variant_get({variant}, '$.{name}'))"
    return F.expr(
        f"CASE WHEN {usual} THEN {fields}.{name} WHEN {fields} IS NULL THEN {view} "
        f"ELSE {json_text_sql(f'{fields}.{name}', view)} END"
    )


def last_field(component: Column | str, code: str | Column, field: str) -> Column:
    """Field text of the last component whose code equals ``code`` exactly."""
    comp = F.col(component) if isinstance(component, str) else component
    code_col = F.lit(code) if isinstance(code, str) else code
    matches = F.filter(comp, lambda c: c["code"] == code_col)
    return F.try_element_at(matches, F.lit(-1))[field]


def json_kind(text: Column) -> Column:
    """Kind of a JSON text: integer, decimal, string, array, object, boolean or null."""
    first = F.substring(text, 1, 1)
    return (
        F.when(text.isNull(), None)
        .when(text == "null", "null")
        .when(text.isin("true", "false"), "boolean")
        .when(first == '"', "string")
        .when(first == "[", "array")
        .when(first == "{", "object")
        .when(text.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )
