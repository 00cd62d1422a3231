"""Line validation: check each landing line against the reading contract.

Each non-blank line is parsed once into a VARIANT and every rule is a Column
expression over it, so validation runs in the scan's stage with no shuffle and
no Python. The first failing rule, in contract field order and then unknown
keys in line order, names the line's error.

Error codes:
    malformed_json, not_object   the text is not exactly one JSON object
    missing                      a required field is absent
    type                         null, wrong JSON type, or unreadable text
    range                        outside the inclusive bounds (also NaN, Infinity)
    pattern                      satellite id is not SAT- and three digits
    naive_timestamp              a date or date-time without a UTC offset
    future_timestamp             after the run's as_of instant
    enum                         operating mode is not one of the five names
    extra_field                  a key outside the contract
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundtrack import contract
from groundtrack.functions.timecols import instant_literal

# Bare NaN / Infinity tokens are not JSON. They are rewritten to a number too
# large for a double, which reads back as infinity and so fails its range check.
# Each match takes up the text since the last one, strings as a whole, so that
# the same words inside a string stay as they are.
_NON_FINITE_TOKEN = (
    r'\G(?<lead>(?:[^"NI]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(?<=[:\[,\s-])(?:NaN|Infinity)(?=\s*[,}\]])'
)
_NON_FINITE_REPLACEMENT = "${lead}1e999"

# A timestamp with time and offset: YYYY-MM-DDTHH:MM[:SS[.fraction]](Z|+HH:MM|-HH:MM).
_OFFSET_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# A date or date-time without an offset.
_NAIVE_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"
# A number written as text: optional sign, digits with an optional fraction.
_PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Epoch seconds beyond this magnitude are not instants Spark can hold.
_MAX_EPOCH_SECONDS = 100_000_000_000

MESSAGES = {
    "missing": "field required",
    "type": "value has the wrong type or cannot be read",
    "range": "value is outside its allowed range",
    "pattern": "must be 'SAT-' followed by three digits",
    "naive_timestamp": "timestamp must carry a UTC offset",
    "future_timestamp": "timestamp is in the future",
    "enum": "must be one of " + ", ".join(contract.OPERATING_MODES),
    "extra_field": "extra fields are not permitted",
    "malformed_json": "line is not valid JSON",
    "not_object": "line is not a JSON object",
}

VALIDATION_COLUMNS = ("valid", "error_field", "error_code")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def _fail(ok: Column) -> Column:
    """A rule fails unless its check is definitely true; null counts as failure."""
    return ~F.coalesce(ok, F.lit(False))


def _code(*steps: tuple[Column, str]) -> Column:
    """First failing step's code, or null when all pass."""
    expr = None
    for failed, code in steps:
        expr = F.when(failed, F.lit(code)) if expr is None else expr.when(failed, F.lit(code))
    return expr


def _field_value(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _numeric(value: Column, kind: Column) -> Column:
    """Double value of a JSON number or of text holding a plain decimal; else null."""
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(_is_number(kind), F.try_variant_get(value, "$", "double"))
        .when((kind == "STRING") & text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
    )


def _timestamp(value: Column, kind: Column) -> tuple[Column, Column]:
    """(instant, readable) for ISO text with an offset or a JSON number of epoch seconds."""
    text = F.try_variant_get(value, "$", "string")
    seconds = F.try_variant_get(value, "$", "decimal(38,6)")
    with_seconds = F.regexp_replace(text, r"(T[0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00")
    from_text = F.when(text.rlike(_OFFSET_TIMESTAMP), with_seconds.try_cast("timestamp"))
    from_epoch = F.when(F.abs(seconds) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))
    instant = F.when(kind == "STRING", from_text).when(_is_number(kind), from_epoch)
    return instant, instant.isNotNull()


def _clean_text(text: Column) -> Column:
    suspect = F.contains(text, F.lit("NaN")) | F.contains(text, F.lit("Infinity"))
    return F.when(suspect, F.regexp_replace(text, _NON_FINITE_TOKEN, _NON_FINITE_REPLACEMENT)).otherwise(text)


def with_document(df: DataFrame, text: str = "text", name: str = "document") -> DataFrame:
    """Add ``name``: the line as a VARIANT when it is exactly one JSON object, else null.

    Each step is its own projection, so the line is parsed once per row.
    """
    staged = df.select("*", _clean_text(F.col(text)).alias("_clean"), F.xxhash64(F.col(text)).alias("_hash"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("_clean"), F.lit(","), F.col("_hash").cast("string"), F.lit("]")))
    staged = staged.select("*", wrapped.alias("_wrapped"))
    exact = (F.try_variant_get("_wrapped", "$[1]", "bigint") == F.col("_hash")) & F.try_variant_get("_wrapped", "$[2]", "variant").isNull()
    document = F.when(exact & (F.substring("_clean", 1, 1) == "{"), F.try_variant_get("_wrapped", "$[0]", "variant"))
    # The same always-true barrier as in validate keeps filters on the
    # document from being inlined into the scan.
    return staged.select(*df.columns, F.when(F.spark_partition_id() >= 0, document).alias(name))


def validate(scanned: DataFrame, as_of: datetime, allow_unknown: bool = False, name_rejects: bool = False) -> DataFrame:
    """Validate rows of line_scan (``text`` column) and parse the accepted ones.

    Adds ``valid``, ``error_field``, ``error_code`` and the twelve typed
    reading fields (null where the line is invalid). Other input columns are
    kept. Whether a line is valid depends on that line alone.

    ``allow_unknown`` accepts objects with other fields besides the twelve.
    ``name_rejects`` adds ``named_satellite`` and ``named_instant``: which
    reading a rejected line holds, if those two fields are valid.
    """
    as_of_col = instant_literal(as_of)
    base_cols = [c for c in scanned.columns]

    text = F.col("text")
    cleaned = _clean_text(text)
    # try_parse_json ignores text after the first value, so the line is parsed
    # as the first element of an array whose second element is the line's own
    # hash: anything after the object breaks the array or moves the hash.
    step1 = scanned.select(
        *base_cols,
        cleaned.alias("_clean"),
        F.xxhash64(text).alias("_hash"),
    )
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("_clean"), F.lit(","), F.col("_hash").cast("string"), F.lit("]")))
    step2 = step1.select(*base_cols, "_clean", "_hash", wrapped.alias("_wrapped"))
    well_formed = (
        F.col("_wrapped").isNotNull()
        & (F.try_variant_get("_wrapped", "$[1]", "bigint") == F.col("_hash"))
        & F.try_variant_get("_wrapped", "$[2]", "variant").isNull()
    )
    doc = F.try_variant_get("_wrapped", "$[0]", "variant")
    step3 = step2.select(
        *base_cols,
        "_clean",
        F.coalesce(well_formed, F.lit(False)).alias("_json_ok"),
        (F.substring("_clean", 1, 1) == "{").alias("_object"),
        doc.alias("_doc"),
    )

    values = {name: _field_value(F.col("_doc"), name) for name in contract.READING_FIELDS}
    step4 = step3.select(
        *base_cols,
        "_clean",
        "_json_ok",
        "_object",
        *[values[n].alias(f"_v_{n}") for n in contract.READING_FIELDS],
    )
    step5 = step4.select(
        *step4.columns,
        *[F.when(F.col(f"_v_{n}").isNotNull(), F.schema_of_variant(F.col(f"_v_{n}"))).alias(f"_k_{n}") for n in contract.READING_FIELDS],
    )

    # Typed values are computed once per field in their own projection; the
    # error codes below only test them, so no parse or cast runs twice.
    typed: dict[str, Column] = {}
    for name in contract.READING_FIELDS:
        value, kind = F.col(f"_v_{name}"), F.col(f"_k_{name}")
        if name in (contract.SATELLITE_ID, contract.OPERATING_MODE):
            typed[name] = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        elif name == contract.TIMESTAMP:
            typed[name], _ = _timestamp(value, kind)
        else:
            typed[name] = _numeric(value, kind)
    ts_value, ts_kind = F.col(f"_v_{contract.TIMESTAMP}"), F.col(f"_k_{contract.TIMESTAMP}")
    ts_text = F.try_variant_get(ts_value, "$", "string")
    naive = (ts_kind == "STRING") & ts_text.rlike(_NAIVE_TIMESTAMP) & ts_text.try_cast("timestamp").isNotNull()
    huge_epoch = _is_number(ts_kind) & (F.try_variant_get(ts_value, "$", "double") > _MAX_EPOCH_SECONDS)
    step6 = step5.select(
        *base_cols,
        "_clean",
        "_json_ok",
        "_object",
        *[F.col(f"_v_{n}").isNull().alias(f"_m_{n}") for n in contract.READING_FIELDS],
        *[typed[n].alias(f"_t_{n}") for n in contract.READING_FIELDS],
        F.coalesce(naive, F.lit(False)).alias("_naive"),
        F.coalesce(huge_epoch, F.lit(False)).alias("_huge_epoch"),
    )

    codes: dict[str, Column] = {}
    for name in contract.READING_FIELDS:
        missing, value = F.col(f"_m_{name}"), F.col(f"_t_{name}")
        if name == contract.SATELLITE_ID:
            codes[name] = _code((missing, "missing"), (value.isNull(), "type"), (_fail(value.rlike(contract.SATELLITE_ID_PATTERN)), "pattern"))
        elif name == contract.OPERATING_MODE:
            codes[name] = _code((missing, "missing"), (value.isNull(), "type"), (_fail(value.isin(*contract.OPERATING_MODES)), "enum"))
        elif name == contract.TIMESTAMP:
            codes[name] = _code(
                (missing, "missing"),
                (F.col("_naive"), "naive_timestamp"),
                (F.col("_huge_epoch"), "future_timestamp"),
                (value.isNull(), "type"),
                (_fail(value <= as_of_col), "future_timestamp"),
            )
        else:
            lo, hi = contract.NUMERIC_BOUNDS[name]
            codes[name] = _code((missing, "missing"), (value.isNull(), "type"), (_fail(value.between(lo, hi)), "range"))

    structural = F.when(~F.col("_json_ok"), F.lit("malformed_json")).when(~F.col("_object"), F.lit("not_object"))
    first_field_error = None
    for name in contract.READING_FIELDS:
        entry = F.struct(F.lit(name).alias("field"), codes[name].alias("code"))
        condition = codes[name].isNotNull()
        first_field_error = (
            F.when(condition, entry) if first_field_error is None else first_field_error.when(condition, entry)
        )
    step7 = step6.select(
        *base_cols,
        "_clean",
        *[F.col(f"_t_{n}") for n in contract.READING_FIELDS],
        F.when(structural.isNotNull(), F.struct(F.lit(None).cast("string").alias("field"), structural.alias("code")))
        .otherwise(first_field_error)
        .alias("_field_error"),
    )
    # Unknown keys are looked for only on lines that pass every field rule.
    known = F.array(*[F.lit(n) for n in contract.READING_FIELDS])
    unknown_key = F.get(F.array_except(F.json_object_keys("_clean"), known), 0)
    if allow_unknown:
        unknown_key = F.lit(None).cast("string")
    step8 = step7.select(
        *base_cols,
        *[F.col(f"_t_{n}") for n in contract.READING_FIELDS],
        F.when(F.col("_field_error").isNotNull(), F.col("_field_error"))
        .otherwise(F.when(F.col("_clean").isNotNull(), F.struct(unknown_key.alias("field"), F.lit("extra_field").alias("code"))))
        .alias("_candidate"),
    )
    error = F.when(F.col("_candidate.field").isNotNull() | F.col("_candidate.code").isin("malformed_json", "not_object"), F.col("_candidate"))
    step9 = step8.select(*base_cols, *[F.col(f"_t_{n}") for n in contract.READING_FIELDS], error.alias("_error"))
    # spark_partition_id() >= 0 always holds. It makes every output column
    # opaque to predicate pushdown: a filter on the verdict or on a parsed
    # field is then evaluated on this projection's output instead of being
    # rewritten into the scan's filter, which would copy the rule tree (and
    # the JSON parse) once per use at every level.
    barrier = F.spark_partition_id() >= 0
    passed = F.col("_error").isNull() & barrier
    names: list[Column] = []
    if name_rejects:
        named = ~F.col("_error.code").isin("malformed_json", "not_object") & (
            (F.col("_error.code") == "extra_field") | ~F.col("_error.field").isin(contract.SATELLITE_ID, contract.TIMESTAMP)
        )
        names = [
            F.when(named & barrier, F.col(f"_t_{contract.SATELLITE_ID}")).alias("named_satellite"),
            F.when(named & barrier, F.col(f"_t_{contract.TIMESTAMP}")).alias("named_instant"),
        ]
    return step9.select(
        *base_cols,
        passed.alias("valid"),
        F.when(barrier, F.col("_error.field")).alias("error_field"),
        F.when(barrier, F.col("_error.code")).alias("error_code"),
        *[F.when(passed, F.col(f"_t_{n}")).alias(n) for n in contract.READING_FIELDS],
        *names,
    )


def reason(error_field: Column | str = "error_field", error_code: Column | str = "error_code") -> Column:
    """'FIELD: message' for a field error, the message alone for structural ones."""
    field = F.col(error_field) if isinstance(error_field, str) else error_field
    code = F.col(error_code) if isinstance(error_code, str) else error_code
    message = F.element_at(F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))]), code)
    return F.when(field.isNull(), message).otherwise(F.concat(field, F.lit(": "), message))
