"""Type-preserving field extraction from untrusted JSON objects.

`from_json` coerces types: it cannot distinguish 0 from "0", a number from its string form, or a missing field from a
null one. Validation needs all three distinctions, so documents are parsed as variants.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from latchwork.functions.evaluation import with_pushdown_barrier
from latchwork.functions.identifiers import parse_integer

IS_OBJECT = "_is_object"


@dataclass(frozen=True)
class JsonField:
    """A JSON field matched by exact name. Use dot notation in `name` for nested fields.

    Its column expressions apply to the DataFrame returned by `with_json_fields`.
    """

    name: str

    @property
    def path(self) -> str:
        return "".join(f"['{key}']" for key in self.name.split("."))

    @property
    def kind_column(self) -> str:
        return f"_{self.name}_kind".replace(".", "_")

    @property
    def text_column(self) -> str:
        return f"_{self.name}_text".replace(".", "_")

    def _is(self, *type_names: str) -> Column:
        return col(self.kind_column).isin(*type_names)

    @property
    def is_absent(self) -> Column:
        return self._is("ABSENT")

    @property
    def is_optional_string(self) -> Column:
        """Whether the field is a string, null or absent."""
        return self._is("STRING", "VOID", "ABSENT")

    @property
    def is_blank(self) -> Column:
        """Whether the field is absent, null, false, an empty string or the number 0. The string "0" is not blank."""
        text = col(self.text_column)
        return (
            when(self._is("ABSENT", "VOID"), True)
            .when(self._is("STRING"), text == "")
            .when(self._is("BOOLEAN"), text == "false")
            .otherwise(text.isin("0", "0.0", "-0.0"))
        )

    @property
    def string(self) -> Column:
        """The field's value if it is a JSON string, else null."""
        return when(self._is("STRING"), col(self.text_column))

    @property
    def integer(self) -> Column:
        """The field's value if it is a quoted or unquoted 64-bit integer, else null. 1.0 and 1e2 are not integers."""
        return when(self._is("BIGINT", "STRING"), parse_integer(col(self.text_column)))


def with_json_fields(df: DataFrame, column: str, *fields: JsonField) -> DataFrame:
    """Parse `column` once per row, adding the `IS_OBJECT` flag and type and value columns for `fields`.

    If the text is not exactly one JSON object, the flag is false and every field is absent.
    """
    text = col(column)
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array with its hash
    # as a sentinel: the sentinel is the second element only if the text is exactly one JSON value.
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_object = text.rlike(r"\A[ \t\r\n]*\{") & try_variant_get(
        "_sealed", "$[1]", "bigint"
    ).eqNullSafe(sentinel)

    field_columns = []
    for field in fields:
        path = f"$[0]{field.path}"
        field_type = when(
            col(IS_OBJECT),
            schema_of_variant(try_variant_get("_sealed", path, "variant")),
        )
        value = when(col(IS_OBJECT), try_variant_get("_sealed", path, "string"))
        field_columns += [
            coalesce(field_type, lit("ABSENT")).alias(field.kind_column),
            value.alias(field.text_column),
        ]

    parsed = with_pushdown_barrier(df, wrapped.alias("_sealed")).withColumn(
        IS_OBJECT, is_object
    )
    return with_pushdown_barrier(parsed, *field_columns).drop("_sealed")
