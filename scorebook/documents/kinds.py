"""JSON types used in match documents, each with the Spark SQL to validate and convert its values.

Methods take and return SQL expressions, so a whole document is processed by built-in functions
inside the JVM. `depth` keeps variable names unique across nested lambdas.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from scorebook.functions.strict_json import bind_once, is_string, decode_long_integer

MISSING = "missing"
NULL = "null"
WRONG_TYPE = "wrong_type"
# Valid in the document format, but overflows the 32-bit target column.
TOO_LARGE = "too_large"

# Strings accepted as booleans (case-insensitive).
FALSE_STRINGS = ("0", "f", "n", "no", "off", "false")
TRUE_STRINGS = ("1", "t", "y", "yes", "on", "true")


class JsonType(ABC):
    """Base class for JSON value types.

    `sql_type` is the target Spark SQL type. A valid value is converted in two steps: the variant is
    cast to `cast_type`, then `finish` applies any conversion that a cast cannot express.
    """

    sql_type: str
    cast_type: str

    def finish(self, value: str, depth: int) -> str:
        """Convert a value from `cast_type` to `sql_type`."""
        return value

    def is_plain(self, value: str, depth: int) -> str:
        """Check whether a non-null value parsed by `from_json` as `sql_type` is guaranteed valid and complete."""
        return "true"


class Scalar(JsonType):
    """Base class for primitive JSON types."""

    @abstractmethod
    def fits(self, variant: str) -> str:
        """Check whether the variant matches this type; null is treated as false."""

    def problem(self, variant: str) -> str:
        """Return the error code for a present, non-null variant, or null if it is valid."""
        return f"if({self.fits(variant)}, NULL, '{WRONG_TYPE}')"


class Container(JsonType):
    """Base class for JSON arrays and objects."""

    @abstractmethod
    def problems(self, variant: str, path: str, depth: int) -> str:
        """Return all nested errors as a (path, problem) array, or null if the variant is not this container type.

        `path` is a comma-separated list of SQL string expressions, one per segment of the variant's path.
        """


class Text(Scalar):
    """A JSON string. Other types are not coerced."""

    sql_type = cast_type = "string"

    def fits(self, variant: str) -> str:
        return is_string(variant)

    def is_plain(self, value: str, depth: int) -> str:
        # from_json coerces any value to a string, so text that looks like JSON may have had another type.
        # Most names start with an uppercase letter, which is much cheaper to check than the regex.
        return rf"""({value} >= 'A' AND {value} < '[' OR {value} NOT RLIKE r'^([-0-9"{{\[]|true|false)')"""


class Boolean(Scalar):
    """A JSON boolean, the number 0 or 1, or a string in `TRUE_STRINGS` or `FALSE_STRINGS`."""

    sql_type = "boolean"
    cast_type = "string"

    def fits(self, variant: str) -> str:
        is_boolean_string = rf"try_cast({variant} AS string) RLIKE r'(?i)^({'|'.join(FALSE_STRINGS + TRUE_STRINGS)})\z'"
        return f"if({is_string(variant)}, {is_boolean_string}, try_cast({variant} AS double) IN (0, 1))"

    def finish(self, value: str, depth: int) -> str:
        return f"{value} RLIKE '(?i)^({'|'.join(TRUE_STRINGS)})'"


class WholeNumber(Scalar):
    """An integer of any size, an optionally signed digit string or a boolean, stored as a decimal string.

    The digits of very large integers are recovered from the raw JSON in the `body` column.
    """

    sql_type = "string"
    cast_type = "variant"

    def fits(self, variant: str) -> str:
        is_integer_string = rf"try_cast({variant} AS string) RLIKE r'^[+-]?\d+\z'"
        return f"if({is_string(variant)}, {is_integer_string}, try_cast({variant} AS double) % 1 = 0)"

    def finish(self, value: str, depth: int) -> str:
        digits = f"string(try_cast({value} AS decimal(38)))"
        return rf"""if({is_string(value)},
            coalesce({digits}, regexp_replace(string({value}), r'^\+?(-?)0*', '$1')),
            coalesce({decode_long_integer(digits, "body")}, format_string('%.0f', try_cast({value} AS double))))"""

    def is_plain(self, value: str, depth: int) -> str:
        return "false"


class TextOrNumber(WholeNumber):
    """A string, stored unchanged, or an integer, stored as a decimal string."""

    def fits(self, variant: str) -> str:
        return f"({is_string(variant)} OR {super().fits(variant)})"

    def finish(self, value: str, depth: int) -> str:
        return (
            f"if({is_string(value)}, string({value}), {super().finish(value, depth)})"
        )


class Integer(Scalar):
    """A whole number stored as a 32-bit integer."""

    sql_type = cast_type = "int"

    def fits(self, variant: str) -> str:
        return WholeNumber().fits(variant)

    def problem(self, variant: str) -> str:
        overflow_check = f"if(try_cast({variant} AS int) IS NULL, '{TOO_LARGE}', NULL)"
        return f"if({self.fits(variant)}, {overflow_check}, '{WRONG_TYPE}')"


@dataclass(frozen=True)
class Field:
    """A schema field: required, optional, or with a default for missing values (but not explicit nulls)."""

    kind: JsonType
    required: bool = False
    default: int | None = None

    @property
    def nullable(self) -> bool:
        return not self.required and self.default is None

    @property
    def is_scalar(self) -> bool:
        return isinstance(self.kind, Scalar)

    def problem(self, variant: str) -> str:
        """Return the error code, if any, for a scalar field or a container field that could not be cast."""
        missing_error = f"'{MISSING}'" if self.required else "NULL"
        null_error = "NULL" if self.nullable else f"'{NULL}'"
        value_error = (
            self.kind.problem(variant) if self.is_scalar else f"'{WRONG_TYPE}'"
        )
        return f"""CASE WHEN {variant} IS NULL THEN {missing_error}
                        WHEN is_variant_null({variant}) THEN {null_error} ELSE {value_error} END"""

    def problems(self, variant: str, path: str, depth: int) -> str:
        """Return a container field's (path, problem) array: nested errors, or its own if it could not be cast."""
        field_errors = f"array(named_struct('path', concat_ws('.', {path}), 'problem', {self.problem(variant)}))"
        if not self.required:
            field_errors = (
                f"if({self.problem(variant)} IS NULL, array(), {field_errors})"
            )
        return f"coalesce({self.kind.problems(variant, path, depth)}, {field_errors})"

    def finish(self, value: str, depth: int) -> str:
        converted = self.kind.finish(value, depth)
        return (
            converted
            if self.default is None
            else f"coalesce({converted}, {self.default})"
        )

    def is_plain(self, value: str, depth: int) -> str:
        null_check = "IS NULL OR" if self.nullable else "IS NOT NULL AND"
        return f"({value} {null_check} {self.kind.is_plain(value, depth)})"


def _field_check_sql(path_segment: str, field: Field, variant: str) -> str:
    return f"named_struct('step', {path_segment}, 'problem', {field.problem(variant)})"


def _failed_checks_sql(checks: str, path: str) -> str:
    """Convert a container's scalar check results to a (path, problem) array. Paths are built only for failures."""
    return f"""transform(
        filter({checks}, verdict -> verdict.problem IS NOT NULL),
        failure -> named_struct('path', concat_ws('.', {path}, failure.step), 'problem', failure.problem))"""


def _element_errors_sql(
    element: Field,
    transform_args: str,
    path_segment: str,
    variant: str,
    path: str,
    depth: int,
) -> str:
    """Return the (path, problem) array for the elements of an array or map.

    `transform_args` holds the `transform` arguments up to the lambda arrow, which bind the variables
    used in `path_segment` and `variant`.
    """
    if element.is_scalar:
        return _failed_checks_sql(
            f"transform({transform_args} -> {_field_check_sql(path_segment, element, variant)})",
            path,
        )
    return f"flatten(transform({transform_args} -> {element.problems(variant, f'{path}, {path_segment}', depth + 1)}))"


class ListOf(Container):
    """A JSON array with non-null elements."""

    def __init__(self, kind: JsonType):
        self.element = Field(kind, required=True)
        self.sql_type = f"array<{kind.sql_type}>"
        self.cast_type = f"array<{kind.cast_type}>"

    def problems(self, variant: str, path: str, depth: int) -> str:
        item, index = f"item{depth}", f"place{depth}"
        transform_args = f"try_cast({variant} AS array<variant>), ({item}, {index})"
        return _element_errors_sql(
            self.element, transform_args, f"string({index})", item, path, depth
        )

    def finish(self, value: str, depth: int) -> str:
        item = f"item{depth}"
        converted = self.element.finish(item, depth + 1)
        return (
            value if converted == item else f"transform({value}, {item} -> {converted})"
        )

    def is_plain(self, value: str, depth: int) -> str:
        item = f"item{depth}"
        return f"forall({value}, {item} -> {self.element.is_plain(item, depth + 1)})"


class MapOf(Container):
    """A JSON object with arbitrary keys and non-null values."""

    def __init__(self, kind: JsonType):
        self.element = Field(kind, required=True)
        self.sql_type = f"map<string, {kind.sql_type}>"
        self.cast_type = f"map<string, {kind.cast_type}>"

    def problems(self, variant: str, path: str, depth: int) -> str:
        entry = f"entry{depth}"
        transform_args = (
            f"map_entries(try_cast({variant} AS map<string, variant>)), {entry}"
        )
        return _element_errors_sql(
            self.element, transform_args, f"{entry}.key", f"{entry}.value", path, depth
        )

    def finish(self, value: str, depth: int) -> str:
        item = f"item{depth}"
        converted = self.element.finish(item, depth + 1)
        return (
            value
            if converted == item
            else f"transform_values({value}, (key{depth}, {item}) -> {converted})"
        )

    def is_plain(self, value: str, depth: int) -> str:
        return "false"


class Record(Container):
    """A JSON object with declared fields. Unknown keys are ignored."""

    def __init__(self, **fields: Field):
        self.fields = fields
        self.sql_type = self._struct(
            {name: field.kind.sql_type for name, field in fields.items()}
        )
        self.cast_type = self._struct(
            {name: field.kind.cast_type for name, field in fields.items()}
        )

    @staticmethod
    def _struct(field_types: dict[str, str]) -> str:
        return (
            "struct<"
            + ", ".join(f"`{name}`: {dtype}" for name, dtype in field_types.items())
            + ">"
        )

    def _parts(self, record: str) -> list[tuple[str, Field, str]]:
        """Return the quoted name, definition and value expression of each field."""
        return [
            (f"'{name}'", field, f"{record}.`{name}`")
            for name, field in self.fields.items()
        ]

    def problems(self, variant: str, path: str, depth: int) -> str:
        record = f"record{depth}"
        scalar_checks, error_arrays = [], []
        for name, field, field_value in self._parts(record):
            if field.is_scalar:
                scalar_checks.append(_field_check_sql(name, field, field_value))
            else:
                error_arrays.append(
                    field.problems(field_value, f"{path}, {name}", depth + 1)
                )
        if scalar_checks:
            error_arrays.append(
                _failed_checks_sql(f"array({', '.join(scalar_checks)})", path)
            )
        struct_cast = f"try_cast({variant} AS {self._struct(dict.fromkeys(self.fields, 'variant'))})"
        return bind_once(
            record,
            struct_cast,
            f"if({record} IS NULL, NULL, concat({', '.join(error_arrays)}))",
        )

    def finish(self, value: str, depth: int) -> str:
        conversions = [
            (name, field_value, field.finish(field_value, depth))
            for name, field, field_value in self._parts(value)
        ]
        if all(field_value == converted for _, field_value, converted in conversions):
            return value
        return f"if({value} IS NULL, NULL, named_struct({', '.join(f'{name}, {converted}' for name, _, converted in conversions)}))"

    def is_plain(self, value: str, depth: int) -> str:
        return (
            "("
            + " AND ".join(
                field.is_plain(field_value, depth)
                for _, field, field_value in self._parts(value)
            )
            + ")"
        )
