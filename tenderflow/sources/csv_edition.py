"""Parser for the publisher's CSV edition, delivered as one unparsed record per row.

Spark's CSV parser silently repairs stray and unbalanced quotes, which lets truncated records
through. Records are therefore validated and split using a strict grammar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tenderflow.functions.numbers import coerce_numeric
from tenderflow.operators.sizing import repartition_if_small
from tenderflow.schema import ROW_NO

RECORD_SCHEMA = StructType(
    [
        StructField("uid", StringType()),
        StructField("donneesActuelles", BooleanType()),
        StructField("objet", StringType()),
        StructField("montant", DoubleType()),
        StructField("codeCPV", StringType()),
        StructField("nature", StringType()),
        StructField("dureeRestanteMois", DoubleType()),
        StructField("dateNotification", StringType()),
        StructField("acheteur_nom", StringType()),
        StructField("acheteur_departement_nom", StringType()),
        StructField("titulaire_categorie", StringType()),
    ]
)

# A field is fully quoted with inner quotes doubled, or has no quotes, commas or line breaks.
# Possessive quantifiers avoid backtracking and stack growth on long fields.
_ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_BOOLEAN_FIELD_PATTERN = r'(?i:"(?:true|false)?"|true|false|)'


def _record_pattern(schema: StructType) -> str:
    patterns = (
        _BOOLEAN_FIELD_PATTERN if f.dataType == BooleanType() else _ANY_FIELD_PATTERN
        for f in schema
    )
    return rf"\A{','.join(patterns)}\z"


def _cast_field(raw: Column, field: StructField) -> Column:
    unquoted = substring(raw, 2, length(raw) - 2)
    text = (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(raw)
    )
    value = (
        coerce_numeric(text)
        if field.dataType == DoubleType()
        else text.cast(field.dataType)
    )
    return value.alias(field.name)


def split_records(
    records: DataFrame, column: str = "csv_text", schema: StructType = RECORD_SCHEMA
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records, with `column` parsed into `schema`, and the malformed records.

    A record is valid if it has exactly those fields and its boolean fields are true, false or
    empty. Empty fields and unparseable numbers become null.
    """
    text = col(column)
    is_valid = coalesce(text.rlike(_record_pattern(schema)), lit(False))
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_ANY_FIELD_PATTERN}),")
    )
    fields = when(text.contains('"'), quoted_fields).otherwise(split(text, ","))
    valid_df = (
        repartition_if_small(records.filter(is_valid), ROW_NO)
        .withColumn("_fields", fields)
        .select(
            "*",
            *(_cast_field(get("_fields", i), field) for i, field in enumerate(schema)),
        )
        .drop("_fields", column)
    )
    return valid_df, records.filter(~is_valid)
