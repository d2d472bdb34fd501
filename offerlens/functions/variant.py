"""Rules for loosely typed JSON values held in VARIANT columns.

Raw offers come from an API whose keys have aliases and whose values have
mixed types (numbers as strings, flags as words).  These builders decide a
value's JSON kind, its truthiness and its lenient conversion to integer,
double, flag or text.  They return Spark SQL expression text: a normalized
offer needs a few thousand expression nodes, and handing each column to the
JVM as one parsed expression keeps building the plan cheap.

Kinds: 'missing' (SQL NULL: the key is absent), 'null', 'boolean',
'number', 'string', 'array', 'object'.
"""

from __future__ import annotations

# Words read as a true / false flag (after trimming and lower-casing).
TRUE_WORDS = ["1", "true", "yes", "y", "on"]
FALSE_WORDS = ["0", "false", "no", "n", "off"]

# An integer literal: optional sign, digits with single inner underscores,
# surrounding white space allowed.
INT_TEXT = r"^\s*[+-]?\d(_?\d)*\s*$"
# A decimal or exponent float literal with the same underscore rule.
FLOAT_TEXT = (r"^\s*[+-]?((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)"
              r"([eE][+-]?\d(_?\d)*)?\s*$")
# Infinity and not-a-number spellings.
POS_INF = ["inf", "+inf", "infinity", "+infinity"]
NEG_INF = ["-inf", "-infinity"]
NAN = ["nan", "+nan", "-nan"]


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in(expr: str, words: list[str]) -> str:
    return f"{expr} IN ({', '.join(lit(w) for w in words)})"


def member(obj: str, key: str) -> str:
    """Member ``key`` of a variant object as a variant; NULL if absent."""
    return f"try_variant_get({obj}, {lit('$[' + lit(key) + ']')}, 'variant')"


def as_array(v: str) -> str:
    """The elements of a JSON array as ``array<variant>``; NULL otherwise."""
    return f"try_variant_get({v}, '$', 'array<variant>')"


def as_object(v: str) -> str:
    """A JSON object as ``map<string, variant>``; NULL otherwise."""
    return f"try_variant_get({v}, '$', 'map<string,variant>')"


def kind(v: str) -> str:
    """JSON kind of a possibly large value: containers are recognised by a
    cast first, so the type walk of ``schema_of_variant`` only sees scalars."""
    return (f"CASE WHEN {v} IS NULL THEN 'missing' WHEN is_variant_null({v}) THEN 'null' "
            f"WHEN {as_array(v)} IS NOT NULL THEN 'array' "
            f"WHEN {as_object(v)} IS NOT NULL THEN 'object' "
            f"WHEN schema_of_variant({v}) = 'BOOLEAN' THEN 'boolean' "
            f"WHEN schema_of_variant({v}) = 'STRING' THEN 'string' ELSE 'number' END")


def small_kind(v: str) -> str:
    """JSON kind of a small value (an offer field) from its type alone."""
    s = f"schema_of_variant({v})"
    return (f"CASE WHEN {v} IS NULL THEN 'missing' WHEN {s} = 'VOID' THEN 'null' "
            f"WHEN {s} = 'BOOLEAN' THEN 'boolean' WHEN {s} = 'STRING' THEN 'string' "
            f"WHEN startswith({s}, 'ARRAY') THEN 'array' "
            f"WHEN startswith({s}, 'OBJECT') THEN 'object' ELSE 'number' END")


def string_value(v: str) -> str:
    return f"try_variant_get({v}, '$', 'string')"


def double_value(v: str) -> str:
    return f"try_variant_get({v}, '$', 'double')"


def boolean_value(v: str) -> str:
    return f"try_variant_get({v}, '$', 'boolean')"


def truthy(v: str, k: str) -> str:
    """Truthiness: false for missing, null, false, 0, '', [] and {}; the
    string '0' is true."""
    return (f"coalesce(CASE {k} WHEN 'boolean' THEN {boolean_value(v)} "
            f"WHEN 'number' THEN {double_value(v)} != 0 "
            f"WHEN 'string' THEN {string_value(v)} != '' "
            f"WHEN 'array' THEN size({as_array(v)}) > 0 "
            f"WHEN 'object' THEN size({as_object(v)}) > 0 ELSE false END, false)")


def trimmed(text: str) -> str:
    """White space (as Python's strip sees ASCII) removed at both ends."""
    return f"regexp_replace({text}, '^\\\\s+|\\\\s+$', '')"


class Scalars:
    """Column names of one member's typed views, produced by
    :func:`scalar_views`: kind, string, double, bigint, boolean and the raw
    variant.  The rules below read only these small columns."""

    def __init__(self, key: str):
        self.v, self.k = f"`_v_{key}`", f"`_k_{key}`"
        self.s, self.d = f"`_s_{key}`", f"`_d_{key}`"
        self.i, self.b = f"`_i_{key}`", f"`_b_{key}`"


def scalar_views(key: str) -> list[str]:
    """Expressions for the typed views of member ``key`` (given ``_v_key``
    and ``_k_key``): each cast runs only for the matching kind."""
    x = Scalars(key)
    return [f"CASE WHEN {x.k} = 'string' THEN {string_value(x.v)} END AS {x.s}",
            f"CASE WHEN {x.k} = 'number' THEN {double_value(x.v)} END AS {x.d}",
            f"CASE WHEN {x.k} = 'number' THEN try_variant_get({x.v}, '$', 'bigint') END AS {x.i}",
            f"CASE WHEN {x.k} = 'boolean' THEN {boolean_value(x.v)} END AS {x.b}"]


def truthy_of(x: Scalars) -> str:
    """Truthiness from typed views (containers test their size)."""
    return (f"coalesce(CASE {x.k} WHEN 'boolean' THEN {x.b} WHEN 'number' THEN {x.d} != 0 "
            f"WHEN 'string' THEN {x.s} != '' WHEN 'array' THEN size({as_array(x.v)}) > 0 "
            f"WHEN 'object' THEN size({as_object(x.v)}) > 0 ELSE false END, false)")


def int_of(x: Scalars) -> str:
    """Lenient integer from typed views (integers are themselves, fractions truncate toward zero,
    true/false give 1/0, an integer string with sign, digits, inner
    underscores and outer white space gives its number; else NULL)."""
    return (f"CASE {x.k} WHEN 'boolean' THEN CAST({x.b} AS BIGINT) WHEN 'number' THEN {x.i} "
            f"WHEN 'string' THEN CASE WHEN {x.s} RLIKE {lit(INT_TEXT)} "
            f"THEN try_cast(regexp_replace({x.s}, '[\\\\s_]', '') AS BIGINT) END END")


def double_of(x: Scalars) -> str:
    """Lenient double from typed views (numbers are themselves, true/false give
    1.0/0.0, a numeric string including inf and nan spellings gives its
    value; else NULL)."""
    word = f"lower({trimmed(x.s)})"
    text_value = (f"CASE WHEN {_in(word, POS_INF)} THEN double('infinity') "
                  f"WHEN {_in(word, NEG_INF)} THEN double('-infinity') "
                  f"WHEN {_in(word, NAN)} THEN double('NaN') "
                  f"WHEN {x.s} RLIKE {lit(FLOAT_TEXT)} "
                  f"THEN try_cast(regexp_replace({x.s}, '[\\\\s_]', '') AS DOUBLE) END")
    return (f"CASE {x.k} WHEN 'boolean' THEN IF({x.b}, 1.0D, 0.0D) WHEN 'number' THEN {x.d} "
            f"WHEN 'string' THEN {text_value} END")


def flag_of(x: Scalars) -> str:
    """Flag rule from typed views (true/false give 1/0, a number 0 if its
    integer part is 0 else 1, a true or false word 1 or 0; else NULL)."""
    word = f"lower({trimmed(x.s)})"
    return (f"CASE {x.k} WHEN 'boolean' THEN CAST({x.b} AS INT) "
            f"WHEN 'number' THEN IF(abs({x.d}) < 1, 0, 1) "
            f"WHEN 'string' THEN CASE WHEN {_in(word, TRUE_WORDS)} THEN 1 "
            f"WHEN {_in(word, FALSE_WORDS)} THEN 0 END END")


def text_of(x: Scalars) -> str:
    """A string kept exactly; any other present value as its JSON text."""
    return (f"CASE {x.k} WHEN 'string' THEN {x.s} WHEN 'missing' THEN NULL WHEN 'null' THEN NULL "
            f"ELSE to_json({x.v}) END")
