"""Decode JSON message logs into typed records, with reasons for the rejects.

A message is **decodable** when its value is a JSON object whose fields all
convert to the record's types: integers given as ``7``, ``"7"``, ``7.0`` or
``1e2`` count, ``7.5`` or an overflowing number do not; times must be zoneless
ISO text; one-character fields must hold exactly one character; decimals must
fit their precision after rounding half up to their scale. Unknown or wrongly
cased names are ignored and a repeated name takes its last value.

A message is **accepted** when it is decodable and its text fields also fit the
sink's declared lengths (counted in characters).

The decode is one ``from_json`` per message followed by a few wide
projections, each conversion computed once; nothing leaves the JVM. The
projections are written as SQL text so that building the plan for a wide
record takes a handful of calls instead of thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.codec import CORRUPT_COLUMN, parse_schema
from ..functions.timestamps import ISO_LOCAL_PATTERN
from ..spec import ITEM_SPEC, RecordSpec

PARSED = "_msg"
DECIMAL_TEXTS = "_dec"
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\s*$"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _names_where(pairs: list[tuple[str, str]]) -> str:
    """SQL for the array of names whose condition holds, in the given order."""
    if not pairs:
        return "CAST(array() AS array<string>)"
    items = ", ".join(f"CASE WHEN {cond} THEN {_lit(name)} END" for cond, name in pairs)
    return f"array_compact(array({items}))"


def decode_messages(log: DataFrame, spec: RecordSpec = ITEM_SPEC, value_col: str = "value") -> DataFrame:
    """Decode every message of an envelope frame.

    Adds ``value_text`` (the value as UTF-8 text, bad bytes as U+FFFD), one typed
    column per record field, ``decodable``, ``accepted``, ``error`` (null for an
    accepted message) and ``violations`` (sorted names of the fields that break
    a declared limit: text length, one character, decimal precision; null when
    the message does not decode otherwise). Envelope columns are kept unchanged.
    """
    env = [_q(c) for c in log.columns]
    schema = parse_schema(spec).simpleString()
    options = (
        f"map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', {_lit(CORRUPT_COLUMN)}, 'allowSingleQuotes', 'true')"
    )
    # One parse per message: the generator keeps the optimizer from copying the
    # from_json call into every expression that reads the parsed struct.
    staged = log.selectExpr(*env, f"make_valid_utf8(CAST({_q(value_col)} AS STRING)) AS value_text").selectExpr(
        *env, "value_text", f"explode(array(from_json(value_text, {_lit(schema)}, {options}))) AS {PARSED}"
    )
    # A number with more digits than the widest decimal fails the parse of its
    # message. Of failed messages that are JSON objects all the same, the decimals are looked up as text.
    decimals = spec.of_kind("decimal")
    failed = f"{PARSED}.{_q(CORRUPT_COLUMN)} IS NOT NULL"
    texts = ", ".join(f"get_json_object(value_text, {_lit(f'$.{f.wire}')}) AS {_q(f.wire)}" for f in decimals)
    again = f"CASE WHEN {failed} AND json_object_keys(value_text) IS NOT NULL THEN struct({texts}) END"
    staged = staged.selectExpr(*env, "value_text", PARSED, f"explode(array({again})) AS {DECIMAL_TEXTS}")

    def raw(f) -> str:
        return f"{PARSED}.{_q(f.wire)}"

    # Stage 1: one conversion per field. Integer text takes the fast exact cast;
    # only other spellings (7.0, 1e2) go through the decimal check.
    first = []
    for f in spec.fields:
        r = raw(f)
        if f.kind in ("int", "bigint"):
            t = "INT" if f.kind == "int" else "BIGINT"
            d, x = f"try_cast({r} AS DECIMAL(38,10))", f"try_cast({r} AS DOUBLE)"
            # The decimal keeps all digits of a large number, the double the fraction of a small one.
            whole = f"{d} = floor({d}) AND {x} = floor({x})"
            first.append(f"coalesce(try_cast({r} AS {t}), CASE WHEN {whole} THEN try_cast({d} AS {t}) END) AS {_q(f.name)}")
        elif f.kind == "timestamp":
            first.append(f"CASE WHEN {r} RLIKE {_lit(ISO_LOCAL_PATTERN)} THEN try_cast({r} AS TIMESTAMP_NTZ) END AS {_q(f.name)}")
        elif f.kind == "decimal":
            first.append(f"try_cast({r} AS DECIMAL({f.precision},{f.scale})) AS {_q(f.name)}")
        else:
            first.append(f"{r} AS {_q(f.name)}")
    s1 = staged.selectExpr(*env, "value_text", PARSED, DECIMAL_TEXTS, *first)

    # Stage 2: which rules fail. Cheap yes/no checks run for every message; the
    # lists of field names are only built for the few that fail.
    def is_number(f) -> str:
        return f"coalesce({DECIMAL_TEXTS}.{_q(f.wire)} RLIKE {_lit(NUMBER_PATTERN)}, false)"

    type_errors, char_errors, decimal_errors, length_errors = [], [], [], []
    for f in spec.fields:
        r, v = raw(f), _q(f.name)
        if f.kind in ("int", "bigint", "timestamp"):
            type_errors.append((f"({r} IS NOT NULL AND {v} IS NULL)", f.name))
        elif f.kind == "char":
            char_errors.append((f"coalesce(char_length({r}) <> 1, false)", f.name))
        elif f.kind == "decimal":
            decimal_errors.append((f"(({r} IS NOT NULL OR {is_number(f)}) AND {v} IS NULL)", f.name))
        elif f.kind == "text" and f.max_length is not None:
            length_errors.append((f"coalesce(char_length({r}) > {f.max_length}, false)", f.name))

    def any_of(pairs):
        return "(" + " OR ".join(c for c, _ in pairs) + ")" if pairs else "false"

    # Such a number explains the failure if the message has one and its other decimals are numbers or null.
    unread = [f"({is_number(f)} AND {raw(f)} IS NULL)" for f in decimals]
    numbers = [f"({DECIMAL_TEXTS}.{_q(f.wire)} IS NULL OR {is_number(f)})" for f in decimals]
    explained = f"({' OR '.join(unread)}) AND {' AND '.join(numbers)}" if decimals else "false"
    structural = (
        f"CASE WHEN {_q(value_col)} IS NULL THEN 'null value' "
        f"WHEN {PARSED} IS NULL THEN 'empty or blank value' "
        f"WHEN {failed} AND NOT ({explained}) THEN 'not a well-formed JSON object' END"
    )
    names = [_q(f.name) for f in spec.fields]
    s2 = s1.selectExpr(
        *env,
        "value_text",
        PARSED,
        DECIMAL_TEXTS,
        *names,
        f"{structural} AS _structural",
        f"{any_of(type_errors)} AS _tbad",
        f"{any_of(char_errors)} AS _cbad",
        f"{any_of(decimal_errors)} AS _dbad",
        f"{any_of(length_errors)} AS _lbad",
    )

    ok = "(_structural IS NULL AND NOT _tbad)"
    decodable = f"({ok} AND NOT _cbad AND NOT _dbad)"
    accepted = f"({decodable} AND NOT _lbad)"

    def listed(prefix, pairs):
        return f"concat('{prefix}', array_join({_names_where(pairs)}, ', '))"

    error = (
        "CASE WHEN _structural IS NOT NULL THEN _structural "
        f"WHEN _tbad THEN {listed('wrong type: ', type_errors)} "
        f"WHEN _cbad THEN {listed('not one character: ', char_errors)} "
        f"WHEN _dbad THEN {listed('decimal out of range: ', decimal_errors)} "
        f"WHEN _lbad THEN {listed('text too long: ', length_errors)} END"
    )
    limits = char_errors + decimal_errors + length_errors
    violations = (
        f"CASE WHEN NOT {ok} THEN NULL "
        f"WHEN _cbad OR _dbad OR _lbad THEN array_sort({_names_where(limits)}) "
        "ELSE CAST(array() AS array<string>) END"
    )
    s3 = s2.selectExpr(
        *env,
        "value_text",
        *names,
        f"{decodable} AS _decodable",
        f"{accepted} AS _accepted",
        f"{error} AS _error",
        f"{violations} AS _violations",
    )
    # The flags come out of a generator, so they are plain attributes: filters
    # on ``accepted`` stay small instead of carrying (and deriving constraints
    # from) the whole decode expression. The generator reads only the flags.
    flags = "struct(_decodable AS decodable, _accepted AS accepted, _error AS error, _violations AS violations)"
    return s3.selectExpr(*env, "value_text", *names, f"inline(array({flags}))")


def observe_flow(decoded: DataFrame, name: "str | Observation" = "flow") -> DataFrame:
    """The same rows, with the numbers of received and accepted messages reported as
    Spark observed metrics (under ``name``) of whichever action or stream runs them,
    so counting needs no second read."""
    return decoded.observe(name, F.count(F.lit(1)).alias("received"), F.count_if(F.col("accepted")).alias("accepted"))
