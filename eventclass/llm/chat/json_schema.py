"""JSON Schema validation of variant values, compiled to column expressions."""

import functools
import json
import operator
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    forall,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    rint,
    size,
    to_json,
    transform,
)

# Keywords that impose no constraints on their own.
_ANNOTATIONS = frozenset(
    "$comment $defs $schema default definitions deprecated description discriminator examples format readOnly title"
    " writeOnly".split()
)
# Regexes that identify a value's type from the first character of its serialised JSON.
_TYPE_PATTERNS = {
    "array": r"^\[",
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
    "object": r"^\{",
    "string": '^"',
}
_LIMITS = {
    "exclusiveMaximum": ("number", operator.lt),
    "exclusiveMinimum": ("number", operator.gt),
    "maximum": ("number", operator.le),
    "minimum": ("number", operator.ge),
    "maxItems": ("array", operator.le),
    "minItems": ("array", operator.ge),
    "maxLength": ("string", operator.le),
    "minLength": ("string", operator.ge),
    "maxProperties": ("object", operator.le),
    "minProperties": ("object", operator.ge),
}


class _Scope(NamedTuple):
    """Context for ``$ref`` resolution: the root schema and the references followed to reach the current subschema."""

    root: Mapping | bool
    followed: tuple[str, ...] = ()

    def follow(self, reference: str) -> tuple[Mapping | bool, "_Scope"]:
        """Resolve a reference and return the target subschema with its scope."""
        base_uri, *tokens = unquote(reference).split("/")
        if base_uri != "#" or reference in self.followed:
            raise ValueError(
                f"The schema reference {reference!r} is external or recursive, which is not supported"
            )
        target = self.root
        try:
            for token in tokens:
                target = target[
                    (
                        int(token)
                        if isinstance(target, list)
                        else token.replace("~1", "/").replace("~0", "~")
                    )
                ]
        except (LookupError, TypeError, ValueError) as error:
            raise ValueError(
                f"The schema reference {reference!r} names nothing"
            ) from error
        return target, _Scope(self.root, (*self.followed, reference))


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return a boolean column that is true where a variant value matches a JSON Schema. SQL NULL never matches.

    Supports type, enum, const, properties, required, additionalProperties, items, prefixItems, uniqueItems, allOf,
    anyOf, oneOf, not, pattern, numeric and size limits, and non-recursive local references. Any other constraint
    raises ``ValueError`` rather than being silently ignored.
    """
    return _is_valid(value, schema, _Scope(schema))


def _is_valid(value: Column, schema: Mapping | bool, scope: _Scope) -> Column:
    checks = (
        [lit(schema)]
        if isinstance(schema, bool)
        else _build_keyword_checks(value, schema, scope)
    )
    return coalesce(
        functools.reduce(operator.and_, checks, value.isNotNull()), lit(False)
    )


def _build_keyword_checks(
    value: Column, schema: Mapping, scope: _Scope
) -> Iterator[Column]:
    value_json = to_json(value)
    text = value.try_cast("string")
    properties = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    number = value.try_cast("double")
    limit_operands = {
        "number": number,
        "array": size(items),
        "string": length(text),
        "object": size(properties),
    }

    def is_not_type(json_type: str) -> Column:
        return (
            is_not_type("number") | (number != rint(number))
            if json_type == "integer"
            else ~value_json.rlike(_TYPE_PATTERNS[json_type])
        )

    for keyword, constraint in schema.items():
        if keyword == "type":
            yield ~functools.reduce(
                operator.and_,
                map(
                    is_not_type,
                    [constraint] if isinstance(constraint, str) else constraint,
                ),
            )
        elif keyword in ("enum", "const"):
            options = constraint if keyword == "enum" else [constraint]
            yield value_json.isin(
                *(to_json(parse_json(lit(json.dumps(option)))) for option in options)
            )
        elif keyword == "$ref":
            yield _is_valid(value, *scope.follow(constraint))
        elif keyword == "allOf":
            yield from (_is_valid(value, subschema, scope) for subschema in constraint)
        elif keyword == "anyOf":
            yield functools.reduce(
                operator.or_,
                (_is_valid(value, subschema, scope) for subschema in constraint),
            )
        elif keyword == "oneOf":
            yield sum(
                _is_valid(value, subschema, scope).cast("int")
                for subschema in constraint
            ) == 1
        elif keyword == "not":
            yield ~_is_valid(value, constraint, scope)
        elif keyword in _LIMITS:
            json_type, compare = _LIMITS[keyword]
            yield is_not_type(json_type) | compare(
                limit_operands[json_type], lit(constraint)
            )
        elif keyword == "pattern":
            yield is_not_type("string") | text.rlike(constraint)
        elif keyword == "items":
            remaining_items = F.slice(
                items, len(schema.get("prefixItems", ())) + 1, array_size(items)
            )
            yield is_not_type("array") | _all_valid(remaining_items, constraint, scope)
        elif keyword == "prefixItems":
            yield from (
                _is_valid_if_present(get(items, index), subschema, scope)
                for index, subschema in enumerate(constraint)
            )
        elif keyword == "uniqueItems":
            distinct = array_distinct(transform(items, lambda item: to_json(item)))
            yield lit(not constraint) | is_not_type("array") | (
                size(distinct) == size(items)
            )
        elif keyword == "required":
            yield from (
                is_not_type("object") | map_contains_key(properties, name)
                for name in constraint
            )
        elif keyword == "properties":
            yield from (
                _is_valid_if_present(properties[name], subschema, scope)
                for name, subschema in constraint.items()
            )
        elif keyword == "additionalProperties":
            extra_properties = map_filter(
                properties, lambda name, _: ~name.isin(*schema.get("properties", {}))
            )
            yield is_not_type("object") | _all_valid(
                map_values(extra_properties), constraint, scope
            )
        elif keyword not in _ANNOTATIONS:
            raise ValueError(f"The schema keyword {keyword!r} is not supported")


def _is_valid_if_present(
    value: Column, schema: Mapping | bool, scope: _Scope
) -> Column:
    return value.isNull() | _is_valid(value, schema, scope)


def _all_valid(values: Column, schema: Mapping | bool, scope: _Scope) -> Column:
    return forall(values, lambda value: _is_valid(value, schema, scope))
